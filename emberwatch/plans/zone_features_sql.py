"""Reference SQL (DuckDB dialect) for the district feature jobs."""

from emberwatch.plans.zone_panel_sql import FIRE_COUNTS_CTE, FUSE_ZONE_PANEL_SQL, FUSED_CTE, ZONE_FIRE_SURGE_SQL

W = "OVER (PARTITION BY district ORDER BY date"

SEVERITY_BODY = """
severity AS (
  SELECT district, date, points,
         CAST(CASE WHEN points >= 3 THEN 2 WHEN points = 2 THEN 1 ELSE 0 END AS INTEGER) AS severity
  FROM (
    SELECT district, date, CAST(
      CASE WHEN temperature > 32 THEN 1 ELSE 0 END + CASE WHEN wind > 12 THEN 1 ELSE 0 END +
      CASE WHEN rainfall < 2 THEN 1 ELSE 0 END + CASE WHEN ndvi < 0.3 THEN 1 ELSE 0 END AS INTEGER) AS points
    FROM fused)
)"""

SEVERITY_CTE = f"""
{FUSED_CTE},
{SEVERITY_BODY}"""

ZONE_SEVERITY_LABELS_SQL = f"WITH {SEVERITY_CTE} SELECT * FROM severity"

LAG_DELTA_CTE = f"""
lag_delta AS (
  SELECT district, date,
    CASE WHEN row_number() {W}) = 1 THEN 0.0 ELSE ndvi - lag(ndvi) {W}) END AS ndvi_drop,
    CASE WHEN row_number() {W}) = 1 THEN 0.0 ELSE wind - lag(wind) {W}) END AS wind_surge,
    CASE WHEN row_number() {W}) = 1 THEN 0.0 ELSE lag(thermal_count) {W}) END AS thermal_lag,
    lag(ndvi) {W}) AS ndvi_lag1,
    lag(rainfall) {W}) AS rainfall_lag1
  FROM fused
)"""

ZONE_LAG_DELTA_FEATURES_SQL = f"WITH {FUSED_CTE}, {LAG_DELTA_CTE} SELECT * FROM lag_delta"

ROLLING_CTE = f"""
rolling AS (
  SELECT district, date, rainfall_7d, rainfall_7d - rainfall AS rainfall_deficit, rainfall_3d, wind_3d, ndvi_3d
  FROM (
    SELECT district, date, rainfall,
      avg(rainfall) {W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rainfall_7d,
      avg(rainfall) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rainfall_3d,
      avg(wind) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS wind_3d,
      avg(ndvi) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ndvi_3d
    FROM fused)
)"""

ZONE_ROLLING_FEATURES_SQL = f"WITH {FUSED_CTE}, {ROLLING_CTE} SELECT * FROM rolling"

# The exponentially weighted mean uses every earlier row of the district.
ZONE_STRICT_ROLL_AND_EWMA_SQL = f"""
WITH {FUSED_CTE},
numbered AS (SELECT *, row_number() {W}) AS rn FROM fused),
hist AS (
  SELECT district, date, rn,
    CASE WHEN count(ndvi) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
         THEN avg(ndvi) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ndvi_roll3,
    CASE WHEN count(thermal_count) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
         THEN avg(thermal_count) {W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS thermal_roll3
  FROM numbered
),
ewma AS (
  SELECT a.district, a.date,
    sum(CASE WHEN b.thermal_count IS NOT NULL THEN pow(0.5, a.rn - b.rn) * b.thermal_count END)
      / nullif(sum(CASE WHEN b.thermal_count IS NOT NULL THEN pow(0.5, a.rn - b.rn) END), 0) AS thermal_ema3
  FROM numbered a JOIN numbered b ON a.district = b.district AND b.rn <= a.rn
  GROUP BY a.district, a.date
)
SELECT h.district, h.date, h.ndvi_roll3, h.thermal_roll3, e.thermal_ema3
FROM hist h JOIN ewma e USING (district, date)
"""

WINSOR_CTE = f"""
bounds AS (
  SELECT quantile_cont(rainfall, 0.01) AS r_lo, quantile_cont(rainfall, 0.99) AS r_hi,
         quantile_cont(thermal_count, 0.01) AS t_lo, quantile_cont(thermal_count, 0.99) AS t_hi,
         quantile_cont(temperature, 0.01) AS c_lo, quantile_cont(temperature, 0.99) AS c_hi,
         quantile_cont(wind, 0.01) AS w_lo, quantile_cont(wind, 0.99) AS w_hi
  FROM fused
),
clipped AS (
  SELECT district, date,
    CASE WHEN rainfall IS NULL THEN NULL ELSE least(greatest(rainfall, r_lo), r_hi) END AS rainfall,
    CASE WHEN thermal_count IS NULL THEN NULL ELSE least(greatest(thermal_count, t_lo), t_hi) END AS thermal_count,
    CASE WHEN temperature IS NULL THEN NULL ELSE least(greatest(temperature, c_lo), c_hi) END AS temperature,
    CASE WHEN wind IS NULL THEN NULL ELSE least(greatest(wind, w_lo), w_hi) END AS wind,
    ndvi
  FROM fused, bounds
)"""

WINSORIZE_ZONE_MEASURES_SQL = f"WITH {FUSED_CTE}, {WINSOR_CTE} SELECT * FROM clipped"


def zscore_sql(c: str) -> str:
    return (
        f"({c} - avg({c}) OVER (PARTITION BY district)) / "
        f"(stddev_samp({c}) OVER (PARTITION BY district) + 0.000001) AS {c}_norm"
    )


ZSCORE_BY_ZONE_SQL = f"""
WITH {FUSED_CTE}, {WINSOR_CTE}
SELECT district, date, {zscore_sql('ndvi')}, {zscore_sql('rainfall')}, {zscore_sql('temperature')}, {zscore_sql('wind')}, {zscore_sql('thermal_count')}
FROM clipped
"""


def _std(c: str) -> str:
    return (
        f"({c} - avg({c}) OVER ()) / CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 1 "
        f"ELSE stddev_pop({c}) OVER () END AS {c}"
    )


STANDARD_SCALE_GLOBAL_SQL = f"""
WITH {FUSED_CTE}, {LAG_DELTA_CTE}, {ROLLING_CTE}
SELECT district, date, {_std('ndvi_drop')}, {_std('wind_surge')}, {_std('thermal_lag')}, {_std('rainfall_deficit')}
FROM lag_delta JOIN rolling USING (district, date)
"""

MINMAX_SCALE_BY_ZONE_SQL = f"""
WITH {FUSED_CTE}
SELECT district, date,
  CASE WHEN thermal_count IS NULL THEN NULL
       ELSE (thermal_count - min(thermal_count) OVER (PARTITION BY district))
            / (max(thermal_count) OVER (PARTITION BY district) - min(thermal_count) OVER (PARTITION BY district) + 0.000001)
  END AS thermal_scaled
FROM fused
"""

ZONE_FIRE_HISTORY_SQL = f"""
WITH {FIRE_COUNTS_CTE}
SELECT district, date,
  CAST(coalesce(sum(fire_flag) OVER (PARTITION BY district ORDER BY date
       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) AS BIGINT) AS dist_fire_7d,
  CAST(coalesce(sum(fire_flag) OVER (PARTITION BY district ORDER BY date
       RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) AS BIGINT) AS dist_fire_30d
FROM fire_counts
"""

ZONE_SEQUENCE_WINDOWS_SQL = f"""
WITH {FUSED_CTE},
w AS (
  SELECT district, date, thermal_count AS y,
    list([ndvi, thermal_count, temperature, rainfall, wind]) {W} ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS x
  FROM fused
)
SELECT district, date, x, y FROM w WHERE len(x) = 14
"""

LATEST_ZONE_SEQUENCES_SQL = f"""
WITH {FUSED_CTE},
upto AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY date DESC) AS back FROM fused
  WHERE date <= DATE '2024-12-31'
),
active AS (SELECT DISTINCT district FROM fused WHERE date = DATE '2024-12-31'),
win AS (
  SELECT district, list([ndvi, thermal_count, temperature, rainfall, wind] ORDER BY date) AS x, count(*) AS k
  FROM upto WHERE back <= 14 GROUP BY district
)
SELECT w.district, w.x FROM win w JOIN active a ON a.district = w.district WHERE w.k = 14
"""

COMPLETE_ZONE_PANEL_SQL = f"""
WITH fused AS ({FUSE_ZONE_PANEL_SQL}), surge AS ({ZONE_FIRE_SURGE_SQL}),
kept AS (
  SELECT f.district, f.date, temperature, rainfall, wind, ndvi, CAST(f.thermal_count AS DOUBLE) AS thermal_count,
         CAST(coalesce(s.surge_label, 0) AS INT) AS surge_label, false AS is_placeholder
  FROM fused f LEFT JOIN surge s ON f.district = s.district AND f.date = s.date
  WHERE temperature IS NOT NULL AND rainfall IS NOT NULL AND wind IS NOT NULL AND ndvi IS NOT NULL AND f.thermal_count IS NOT NULL
),
days AS (SELECT date FROM kept WHERE district = (SELECT min(district) FROM kept) ORDER BY date DESC LIMIT 14),
absent AS (SELECT DISTINCT district FROM zones WHERE district NOT IN (SELECT district FROM kept))
SELECT * FROM kept
UNION ALL
SELECT district, date, 0.0, 0.0, 0.0, 0.0, 0.0, 0, true FROM absent, days
"""
