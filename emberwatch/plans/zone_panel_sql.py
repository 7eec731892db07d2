"""Reference SQL (DuckDB dialect) stating what the district panel jobs return.

Each constant is a complete query over views named like the landed tables.
The tests run them beside the Spark jobs and compare the results.
"""

# Trim white space, capitalise each run of letters.
CANON = (
    "array_to_string(list_transform(regexp_extract_all(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'(\\p{{L}}+|[^\\p{{L}}]+)'), lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
    "THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
)


def canon(c: str) -> str:
    return CANON.format(c=c)


def nonan(c: str) -> str:
    """NaN as NULL (tested on the text form, which DuckDB evaluates reliably inside aggregates)."""
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


# Edges of every zones part and the two point predicates.
ZONE_EDGES_CTE = """
zone_edges AS (
  SELECT district, part, xmin, ymin, xmax, ymax,
    flatten(list_transform(rings, lambda r: list_transform(range(1, len(r)),
      lambda i: {'x1': r[i].x, 'y1': r[i].y, 'x2': r[i+1].x, 'y2': r[i+1].y}))) AS e
  FROM zones
)"""


def on_edge(px: str, py: str) -> str:
    return (
        f"list_bool_or(list_transform(e, lambda s: (s.x2 - s.x1) * ({py} - s.y1) = (s.y2 - s.y1) * ({px} - s.x1) "
        f"AND {px} >= least(s.x1, s.x2) AND {px} <= greatest(s.x1, s.x2) "
        f"AND {py} >= least(s.y1, s.y2) AND {py} <= greatest(s.y1, s.y2)))"
    )


def inside(px: str, py: str) -> str:
    return (
        f"(list_sum(list_transform(e, lambda s: CASE WHEN (s.y1 > {py}) <> (s.y2 > {py}) "
        f"AND {px} < s.x1 + ({py} - s.y1) * (s.x2 - s.x1) / (s.y2 - s.y1) THEN 1 ELSE 0 END)) % 2 = 1)"
    )


def covers(px: str, py: str) -> str:
    return f"({on_edge(px, py)} OR {inside(px, py)})"


def contains(px: str, py: str) -> str:
    return f"(NOT {on_edge(px, py)} AND {inside(px, py)})"


DAYS_CTE = """
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
)"""

DETECTION_ROWS_CTE = """
det AS (
  SELECT row_number() OVER () AS rid, * FROM detections
  WHERE latitude BETWEEN 8.2 AND 12.8 AND longitude BETWEEN 74.8 AND 77.5
)"""

FIRE_COUNTS_CTE = f"""
{ZONE_EDGES_CTE},
{DAYS_CTE},
{DETECTION_ROWS_CTE},
matched AS (
  SELECT DISTINCT det.rid, z.district, det.acq_date AS date
  FROM det JOIN zone_edges z
    ON det.longitude BETWEEN z.xmin AND z.xmax AND det.latitude BETWEEN z.ymin AND z.ymax
  WHERE {covers('det.longitude', 'det.latitude')}
),
counts AS (SELECT district, date, count(*) AS n FROM matched GROUP BY ALL),
fire_counts AS (
  SELECT zd.district, days.date, CAST(coalesce(c.n, 0) AS BIGINT) AS thermal_count,
         CAST(coalesce(c.n, 0) > 0 AS INTEGER) AS fire_flag
  FROM (SELECT DISTINCT district FROM zones) zd CROSS JOIN days
  LEFT JOIN counts c ON c.district = zd.district AND c.date = days.date
)"""

DAILY_ZONE_FIRE_COUNTS_SQL = f"WITH {FIRE_COUNTS_CTE} SELECT * FROM fire_counts"

FIRE_SURGE_BODY = """
fire_surge AS (
  SELECT district, date, thermal_count,
    CAST(sum(thermal_count) OVER (PARTITION BY district ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS thermal_7d,
    CAST(coalesce(lead(thermal_count) OVER (PARTITION BY district ORDER BY date)
         >= avg(thermal_count) OVER (PARTITION BY district) + 2, false) AS INTEGER) AS surge_label
  FROM fire_counts
)"""

FIRE_SURGE_CTE = f"""
{FIRE_COUNTS_CTE},
{FIRE_SURGE_BODY}"""

ZONE_FIRE_SURGE_SQL = f"WITH {FIRE_SURGE_CTE} SELECT * FROM fire_surge"

TAG_DETECTIONS_WITH_ZONES_SQL = f"""
WITH {ZONE_EDGES_CTE},
det AS (SELECT row_number() OVER () AS rid, * FROM detections),
matched AS (
  SELECT DISTINCT det.rid, z.district
  FROM det JOIN zone_edges z
    ON det.longitude BETWEEN z.xmin AND z.xmax AND det.latitude BETWEEN z.ymin AND z.ymax
  WHERE {covers('det.longitude', 'det.latitude')}
)
SELECT det.latitude, det.longitude, det.acq_date AS date, det.acq_time, det.satellite, det.confidence, det.frp,
       m.district
FROM matched m JOIN det USING (rid)
"""

LAND_DETECTIONS_SQL = """
SELECT latitude, longitude, acq_date AS date, acq_time, satellite, instrument, confidence, brightness, frp, daynight
FROM detections
WHERE latitude BETWEEN 8.2 AND 12.8 AND longitude BETWEEN 74.8 AND 77.5
"""

MONTHLY_FIRE_COUNTS_SQL = f"""
WITH {FIRE_COUNTS_CTE}
SELECT district, strftime(date, '%Y-%m') AS month, CAST(sum(fire_flag) AS BIGINT) AS fire_days,
       CAST(sum(thermal_count) AS BIGINT) AS detections
FROM fire_counts GROUP BY ALL
"""

CLEAN_CLIMATE_CTE = f"""
clean_climate AS (
  SELECT district, date, temperature - 273.15 AS temperature, rainfall * 1000 AS rainfall, wind_u, wind_v,
         sqrt(wind_u * wind_u + wind_v * wind_v) AS wind
  FROM (
    SELECT {canon('district')} AS district, date,
      avg({nonan('temperature')}) AS temperature,
      avg({nonan('rainfall')}) AS rainfall,
      avg({nonan('wind_u')}) AS wind_u,
      avg({nonan('wind_v')}) AS wind_v
    FROM zone_climate GROUP BY ALL
  )
)"""

CLEAN_ZONE_CLIMATE_SQL = f"WITH {CLEAN_CLIMATE_CTE} SELECT * FROM clean_climate"

CLEAN_NDVI_CTE = f"""
clean_ndvi AS (
  SELECT {canon('region')} AS district, date, avg(mean) AS ndvi
  FROM zone_ndvi WHERE {nonan('mean')} IS NOT NULL
  GROUP BY ALL
)"""

CLEAN_ZONE_NDVI_SQL = f"WITH {CLEAN_NDVI_CTE} SELECT * FROM clean_ndvi"

NDVI_DAILY_CTE = f"""
{CLEAN_NDVI_CTE},
ndvi_next AS (
  SELECT district, date, ndvi,
    lead(date) OVER (PARTITION BY district ORDER BY date) AS d1,
    lead(ndvi) OVER (PARTITION BY district ORDER BY date) AS v1
  FROM clean_ndvi
),
ndvi_daily AS (
  SELECT district, CAST(date + CAST(k AS INTEGER) AS DATE) AS date,
    CASE WHEN k = 0 THEN ndvi ELSE ndvi + (v1 - ndvi) * k / datediff('day', date, d1) END AS ndvi
  FROM ndvi_next, LATERAL (SELECT unnest(range(0, coalesce(datediff('day', date, d1), 1))) AS k)
)"""

INTERPOLATE_ZONE_NDVI_DAILY_SQL = f"WITH {NDVI_DAILY_CTE} SELECT * FROM ndvi_daily"


def _ffill(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY district ORDER BY date "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
        f"(PARTITION BY district ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    )


FUSED_CTE = f"""
{FIRE_COUNTS_CTE},
{CLEAN_CLIMATE_CTE},
{NDVI_DAILY_CTE},
fused_raw AS (
  SELECT coalesce(c.district, n.district, f.district) AS district, coalesce(c.date, n.date, f.date) AS date,
         c.temperature, c.rainfall, c.wind, n.ndvi, CAST(f.thermal_count AS DOUBLE) AS thermal_count
  FROM clean_climate c
  FULL JOIN ndvi_daily n ON c.district = n.district AND c.date = n.date
  FULL JOIN fire_counts f ON coalesce(c.district, n.district) = f.district AND coalesce(c.date, n.date) = f.date
),
fused AS (
  SELECT district, date, {_ffill('temperature')}, {_ffill('rainfall')}, {_ffill('wind')}, {_ffill('ndvi')},
         {_ffill('thermal_count')}
  FROM fused_raw
)"""

FUSE_ZONE_PANEL_SQL = f"WITH {FUSED_CTE} SELECT * FROM fused"

PENDING_ZONE_DAYS_SQL = f"""
WITH {DAYS_CTE}
SELECT z.district, days.date FROM (SELECT DISTINCT district FROM zones) z CROSS JOIN days
WHERE NOT EXISTS (
  SELECT 1 FROM zone_climate c WHERE {canon('c.district')} = z.district AND c.date = days.date
)
"""

ZONE_COVERAGE_SQL = f"""
SELECT 'climate' AS source, {canon('district')} AS district, count(*) AS n_rows, count(DISTINCT date) AS n_days,
  count(DISTINCT CASE WHEN {nonan('temperature')} IS NOT NULL THEN date END) AS n_valid_days,
  min(date) AS first_date, max(date) AS last_date
FROM zone_climate GROUP BY 2
UNION ALL
SELECT 'ndvi', {canon('region')}, count(*), count(DISTINCT date),
  count(DISTINCT CASE WHEN {nonan('mean')} IS NOT NULL THEN date END), min(date), max(date)
FROM zone_ndvi GROUP BY 2
"""

MISSING_ZONE_REPORT_SQL = f"""
WITH {FIRE_COUNTS_CTE},
{CLEAN_CLIMATE_CTE},
{CLEAN_NDVI_CTE},
expected AS (SELECT DISTINCT {canon('district')} AS district FROM zones)
SELECT 'climate' AS source, district FROM expected WHERE district NOT IN (SELECT district FROM clean_climate)
UNION ALL
SELECT 'ndvi', district FROM expected WHERE district NOT IN (SELECT district FROM clean_ndvi)
UNION ALL
SELECT 'thermal', district FROM expected
WHERE district NOT IN (SELECT district FROM fire_counts WHERE thermal_count > 0)
"""

LATEST_COMMON_DATE_SQL = f"""
WITH {CLEAN_CLIMATE_CTE},
{CLEAN_NDVI_CTE},
d AS (
  SELECT max(date) AS date FROM (
    SELECT date FROM clean_climate INTERSECT SELECT date FROM clean_ndvi
    INTERSECT SELECT acq_date FROM detections
      WHERE latitude BETWEEN 8.2 AND 12.8 AND longitude BETWEEN 74.8 AND 77.5)
)
SELECT d.date,
  (SELECT count(DISTINCT district) FROM clean_climate c WHERE c.date = d.date) AS n_districts_climate,
  (SELECT count(DISTINCT district) FROM clean_ndvi n WHERE n.date = d.date) AS n_districts_ndvi
FROM d
"""

# One column per cleaned district name, characters other than letters and digits as "_".
ZONE_NDVI_MATRIX_SQL = f"""
WITH {CLEAN_NDVI_CTE},
named AS (SELECT date, regexp_replace(district, '[^A-Za-z0-9]', '_', 'g') AS name, ndvi FROM clean_ndvi)
SELECT * FROM (PIVOT named ON name USING first(ndvi) GROUP BY date)
"""
