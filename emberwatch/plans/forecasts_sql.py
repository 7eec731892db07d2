"""Reference SQL (DuckDB dialect) for the forecast reply jobs."""

from emberwatch.plans.raster_sql import ENRICHED_CTE

# Entry 16 (about 48 h ahead) of each point reply holding at least 17 entries.
POINT_FORECAST_CTE = """
pf_r AS (
  SELECT fetch_id, lat, lon, fetched_at, json_extract(body, '$.list') AS l FROM forecast_replies WHERE kind = 'point'
),
pf_e AS (SELECT *, json_extract(l, '$[16]') AS x FROM pf_r WHERE l IS NOT NULL AND json_array_length(l) >= 17),
point_forecast AS (
  SELECT fetch_id, lat, lon, fetched_at,
    to_timestamp(CAST(json_extract(x, '$.dt') AS BIGINT)) AS target_ts,
    CAST(json_extract(x, '$.main.temp') AS DOUBLE) AS temperature,
    CAST(json_extract(x, '$.main.humidity') AS DOUBLE) AS humidity,
    CAST(json_extract(x, '$.wind.speed') AS DOUBLE) AS wind,
    coalesce(CAST(json_extract(x, '$.rain."3h"') AS DOUBLE), 0.0) AS rainfall
  FROM pf_e
)"""

EXTRACT_POINT_FORECAST_SQL = f"WITH {POINT_FORECAST_CTE} SELECT * FROM point_forecast"


def attached_cte(as_of: str) -> str:
    """Each cell with the latest point forecast of its 0.1-degree bucket fetched at or before ``as_of``."""
    return f"""
{POINT_FORECAST_CTE},
pf_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY round_even(lat * 10, 0), round_even(lon * 10, 0)
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM point_forecast WHERE fetched_at <= TIMESTAMPTZ '{as_of}+00'
),
attached AS (
  SELECT c.grid_id, c.lat, c.lon, f.fetch_id, f.temperature, f.humidity, f.wind, f.rainfall,
    100 - f.humidity AS dryness_index
  FROM grid_cells c JOIN pf_ranked f
    ON f.rk = 1 AND round_even(f.lat * 10, 0) = round_even(c.lat * 10, 0)
   AND round_even(f.lon * 10, 0) = round_even(c.lon * 10, 0)
)"""


ATTACHED_CTE = attached_cte("2024-12-31 00:00:00")

ATTACH_CELL_FORECAST_SQL = f"WITH {ATTACHED_CTE} SELECT * FROM attached"

EXPLODE_DAILY_FORECAST_SQL = """
WITH d AS (
  SELECT fetch_id, region, json_extract(body, '$.daily') AS j FROM forecast_replies WHERE kind = 'daily'
),
i AS (SELECT *, unnest(range(CAST(json_array_length(json_extract(j, '$.time')) AS BIGINT))) AS k FROM d)
SELECT fetch_id,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(region, '^\\s+|\\s+$', '', 'g'), '(\\p{L}+|[^\\p{L}]+)'),
    lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS district,
  CAST(json_extract_string(j, '$.time[' || k || ']') AS DATE) AS acq_date,
  CAST(json_extract(j, '$.temperature_2m_max[' || k || ']') AS DOUBLE) AS temperature_max,
  CAST(json_extract(j, '$.temperature_2m_min[' || k || ']') AS DOUBLE) AS temperature_min,
  CAST(json_extract(j, '$.precipitation_sum[' || k || ']') AS DOUBLE) AS precipitation,
  CAST(json_extract(j, '$.windspeed_10m_max[' || k || ']') AS DOUBLE) AS wind_max
FROM i
"""

# Stand-in scores of the current cell forecast: fire_prob from hotspots, prob_high from dryness.
ALERTS_CTE = f"""
{ENRICHED_CTE},
{ATTACHED_CTE},
rule_scored AS (
  SELECT e.grid_id, e.lat, e.lon, e.ndvi, e.firs_hotspots / (e.firs_hotspots + 2.0) AS fire_prob,
    a.dryness_index / 100.0 AS prob_high
  FROM enriched e JOIN attached a ON a.grid_id = e.grid_id
),
tiered AS (
  SELECT *, CASE WHEN prob_high IS NULL THEN 'Unknown' WHEN prob_high < 0.33 THEN 'Low'
                 WHEN prob_high < 0.66 THEN 'Medium' ELSE 'High' END AS tier
  FROM rule_scored
),
alerts AS (
  SELECT *, coalesce(fire_prob >= 0.3 AND tier IN ('Low', 'Medium', 'High'), false) AS is_alert,
    CASE WHEN fire_prob < 0.3 THEN 'safe' ELSE tier END AS map_class
  FROM tiered
)"""

CELL_ALERTS_SQL = f"WITH {ALERTS_CTE} SELECT grid_id, lat, lon, fire_prob, tier, is_alert, map_class FROM alerts"

FORECAST_OVERVIEW_SQL = f"""
WITH {ALERTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_cells, CAST(count(*) FILTER (WHERE fire_prob >= 0.3) AS BIGINT) AS n_predicted,
  round(avg(ndvi), 2) AS mean_ndvi,
  CAST(count(*) FILTER (WHERE fire_prob >= 0.3 AND tier = 'High') AS BIGINT) AS n_high_alerts,
  avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM alerts
"""
