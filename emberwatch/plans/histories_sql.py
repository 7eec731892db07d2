"""Reference SQL (DuckDB dialect) for the histories."""

from emberwatch.plans.forecasts_sql import EXPLODE_DAILY_FORECAST_SQL
from emberwatch.plans.zone_panel_sql import CLEAN_ZONE_CLIMATE_SQL, CLEAN_ZONE_NDVI_SQL

NDVI_CLIMATE_HISTORY_SQL = f"""
WITH climate AS ({CLEAN_ZONE_CLIMATE_SQL}), ndvi AS ({CLEAN_ZONE_NDVI_SQL}),
days AS (
    SELECT date, avg(temperature) AS temperature, avg(rainfall) AS rainfall, avg(wind_u) AS wind_u, avg(wind_v) AS wind_v
    FROM climate GROUP BY date
)
SELECT district, date, ndvi, temperature, rainfall, wind_u, wind_v FROM ndvi JOIN days USING (date)
"""

VERIFY_DAILY_FORECASTS_SQL = f"""
WITH climate AS ({CLEAN_ZONE_CLIMATE_SQL}), daily AS ({EXPLODE_DAILY_FORECAST_SQL}),
errors AS (
    SELECT district, date_diff('day', r.fetched_at::DATE, d.acq_date::DATE) AS lead_days,
           (d.temperature_max + d.temperature_min) / 2 - c.temperature AS t, d.precipitation - c.rainfall AS r
    FROM daily d JOIN forecast_replies r USING (fetch_id)
    JOIN (SELECT district, date AS acq_date, temperature, rainfall FROM climate) c USING (district, acq_date)
)
SELECT district, lead_days, count(*) AS n, avg(t) AS temperature_bias, avg(abs(t)) AS temperature_mae,
       avg(r) AS rainfall_bias, avg(abs(r)) AS rainfall_mae
FROM errors GROUP BY district, lead_days
"""
