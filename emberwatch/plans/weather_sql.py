"""Reference SQL (DuckDB dialect) for the weather-cube jobs."""

from emberwatch.plans.zone_panel_sql import PENDING_ZONE_DAYS_SQL, ZONE_EDGES_CTE, covers

DAILY_PIXELS_CTE = """
hourly AS (
  SELECT latitude, longitude, CAST(valid_time AS DATE) AS date,
    CAST(t2m AS DOUBLE) - 273.15 AS t, CAST(d2m AS DOUBLE) - 273.15 AS d,
    CAST(u10 AS DOUBLE) AS u, CAST(v10 AS DOUBLE) AS v, CAST(tp AS DOUBLE) AS p
  FROM weather_hourly
),
daily_pixels AS (
  SELECT latitude, longitude, date,
    avg(t) AS temperature,
    avg(100 * exp(17.625 * d / (243.04 + d)) / exp(17.625 * t / (243.04 + t))) AS humidity,
    avg(sqrt(u * u + v * v)) AS wind_speed,
    sum(p * 1000) AS rainfall
  FROM hourly GROUP BY ALL
)"""

DAILY_PIXEL_WEATHER_SQL = f"WITH {DAILY_PIXELS_CTE} SELECT * FROM daily_pixels"

ZONE_WEATHER_BY_POLYGON_SQL = f"""
WITH {DAILY_PIXELS_CTE},
{ZONE_EDGES_CTE},
px AS (SELECT DISTINCT latitude, longitude FROM weather_hourly),
mapping AS (
  SELECT DISTINCT px.latitude, px.longitude, z.district
  FROM px JOIN zone_edges z
    ON px.longitude BETWEEN z.xmin AND z.xmax AND px.latitude BETWEEN z.ymin AND z.ymax
  WHERE {covers('px.longitude', 'px.latitude')}
)
SELECT m.district, d.date, avg(d.temperature) AS temperature, avg(d.humidity) AS humidity,
       avg(d.wind_speed) AS wind_speed, avg(d.rainfall) AS rainfall
FROM daily_pixels d JOIN mapping m USING (latitude, longitude)
GROUP BY ALL
"""

ZONE_CLIMATE_FROM_CUBE_SQL = """
WITH px AS (SELECT DISTINCT latitude, longitude FROM weather_hourly),
mapping AS (
  SELECT DISTINCT px.latitude, px.longitude, z.district
  FROM px JOIN zones z ON px.longitude BETWEEN z.xmin AND z.xmax AND px.latitude BETWEEN z.ymin AND z.ymax
)
SELECT CAST(w.valid_time AS DATE) AS date, m.district,
  avg(CAST(w.t2m AS DOUBLE)) AS temperature, avg(CAST(w.tp AS DOUBLE)) AS rainfall,
  avg(CAST(w.u10 AS DOUBLE)) AS wind_u, avg(CAST(w.v10 AS DOUBLE)) AS wind_v
FROM weather_hourly w JOIN mapping m USING (latitude, longitude)
GROUP BY ALL
"""

REGIONAL_CTE = """
regional AS (
  SELECT CAST(valid_time AS DATE) AS date,
    avg(CAST(t2m AS DOUBLE)) - 273.15 AS temperature,
    avg(CAST(tp AS DOUBLE)) * 1000 AS rainfall,
    sqrt(avg(CAST(u10 AS DOUBLE)) ^ 2 + coalesce(avg(CAST(v10 AS DOUBLE)), 0) ^ 2) AS wind
  FROM weather_hourly GROUP BY 1
)"""

REGIONAL_WEATHER_SQL = f"WITH {REGIONAL_CTE} SELECT * FROM regional"

MONTHLY_FIRE_WEATHER_SQL = f"""
WITH {REGIONAL_CTE},
months AS (
  SELECT strftime(CAST(d AS DATE), '%Y-%m') AS month
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)
),
fires AS (
  SELECT strftime(acq_date, '%Y-%m') AS month, count(*) AS n FROM detections
  WHERE latitude BETWEEN 8.2 AND 12.8 AND longitude BETWEEN 74.8 AND 77.5 GROUP BY 1
),
wx AS (
  SELECT strftime(date, '%Y-%m') AS month, avg(temperature) AS temperature, avg(rainfall) AS rainfall,
         avg(wind) AS wind
  FROM regional GROUP BY 1
)
SELECT months.month, CAST(coalesce(fires.n, 0) AS BIGINT) AS fire_count, wx.temperature, wx.rainfall, wx.wind
FROM months LEFT JOIN fires USING (month) LEFT JOIN wx USING (month)
"""

BACKFILL_ZONE_CLIMATE_SQL = f"""
WITH pending AS ({PENDING_ZONE_DAYS_SQL}), cube AS ({ZONE_CLIMATE_FROM_CUBE_SQL})
SELECT date, district, temperature, rainfall, wind_u, wind_v FROM cube SEMI JOIN pending USING (district, date)
"""
