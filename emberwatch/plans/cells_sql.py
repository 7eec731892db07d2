"""Reference SQL (DuckDB dialect) for the grid-cell jobs."""

from emberwatch.functions.geometry import tm_constants
from emberwatch.plans.zone_features_sql import SEVERITY_CTE
from emberwatch.plans.zone_panel_sql import ZONE_EDGES_CTE, contains


def utm_sql(lon: str, lat: str) -> tuple[str, str]:
    """Easting and northing (UTM 43N) of degree columns, the Krueger series written out in SQL."""
    big_a, alpha, ecc = tm_constants()
    k0 = 0.9996
    phi, dlam = f"radians({lat})", f"radians({lon} - 75.0)"
    t = f"sinh(atanh(sin({phi})) - {ecc!r} * atanh({ecc!r} * sin({phi})))"
    xi = f"atan2({t}, cos({dlam}))"
    eta = f"atanh(sin({dlam}) / sqrt(1 + ({t}) * ({t})))"
    east = " + ".join([eta] + [f"{a!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, a in enumerate(alpha, 1)])
    north = " + ".join([xi] + [f"{a!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, a in enumerate(alpha, 1)])
    return f"(500000.0 + {k0 * big_a!r} * ({east}))", f"({k0 * big_a!r} * ({north}))"


_E, _N = utm_sql("lon", "lat")

REPROJECT_CELLS_UTM_SQL = f"SELECT grid_id, {_E} AS easting, {_N} AS northing FROM grid_cells"

# The district whose polygon strictly contains each cell centre (first by name); needs zone_edges.
CELL_ZONES_BODY = f"""
cell_zones AS (
  SELECT c.grid_id, min(z.district) AS district
  FROM grid_cells c JOIN zone_edges z
    ON c.lon BETWEEN z.xmin AND z.xmax AND c.lat BETWEEN z.ymin AND z.ymax
  WHERE {contains('c.lon', 'c.lat')}
  GROUP BY c.grid_id
)"""

ASSIGN_CELLS_TO_ZONES_SQL = f"""
WITH {ZONE_EDGES_CTE},
{CELL_ZONES_BODY}
SELECT c.grid_id, c.lat, c.lon, h.district, c.forest FROM grid_cells c LEFT JOIN cell_zones h USING (grid_id)
"""

DISTINCT_WEATHER_BUCKETS_SQL = """
SELECT CAST(round_even(lat * 10, 0) AS BIGINT) AS lat_bucket, CAST(round_even(lon * 10, 0) AS BIGINT) AS lon_bucket,
       round_even(lat * 10, 0) / 10.0 AS lat, round_even(lon * 10, 0) / 10.0 AS lon, count(*) AS n_cells
FROM grid_cells GROUP BY 1, 2, 3, 4
"""

_DE, _DN = utm_sql("d.longitude", "d.latitude")
_CE, _CN = utm_sql("c.lon", "c.lat")

# Detections of 2024-03-13 to 2024-03-15 within 1 km of each cell.
HOTSPOTS_CTE = f"""
hot_d AS (
  SELECT {_DE} AS e, {_DN} AS n FROM detections d
  WHERE acq_date BETWEEN DATE '2024-03-13' AND DATE '2024-03-15'
),
hot_c AS (SELECT grid_id, {_CE} AS e, {_CN} AS n FROM grid_cells c),
hotspots AS (
  SELECT c.grid_id, CAST(count(d.e) AS BIGINT) AS firs_hotspots
  FROM hot_c c LEFT JOIN hot_d d ON (c.e - d.e) * (c.e - d.e) + (c.n - d.n) * (c.n - d.n) < 1000.0 * 1000.0
  GROUP BY c.grid_id
)"""

HOTSPOTS_WITHIN_RADIUS_SQL = f"WITH {HOTSPOTS_CTE} SELECT * FROM hotspots"

# The cell training panel: district rows with the labels two rows ahead, copied to the district's cells.
CELL_PANEL_CTE = f"""
{SEVERITY_CTE},
{CELL_ZONES_BODY},
zone_rows AS (
  SELECT f.district, f.date, f.ndvi, f.temperature, f.rainfall, f.wind, f.thermal_count,
    lead(fc.fire_flag, 2) OVER w AS fire_d2, lead(s.severity, 2) OVER w AS severity_d2,
    lead(f.date, 2) OVER w AS date_d2
  FROM fused f
  JOIN fire_counts fc ON fc.district = f.district AND fc.date = f.date
  JOIN severity s ON s.district = f.district AND s.date = f.date
  WINDOW w AS (PARTITION BY f.district ORDER BY f.date)
),
cell_panel AS (
  SELECT cz.grid_id, z.date, z.ndvi, z.temperature, z.rainfall, z.wind, CAST(NULL AS DOUBLE) AS dryness_index,
    CAST(z.thermal_count AS BIGINT) AS firs_hotspots, CAST(z.fire_d2 AS INTEGER) AS fire_Dplus2,
    CAST(z.severity_d2 AS INTEGER) AS severity_Dplus2
  FROM zone_rows z JOIN cell_zones cz ON cz.district = z.district
  WHERE z.date_d2 IS NOT NULL
),
panel_pos AS (
  SELECT *, row_number() OVER (ORDER BY date, grid_id) - 1 AS pos, count(*) OVER () AS n_rows FROM cell_panel
)"""

CELL_PANEL_FANOUT_SQL = f"""
WITH {CELL_PANEL_CTE}
SELECT grid_id, date, ndvi, temperature, rainfall, wind, dryness_index, firs_hotspots, fire_Dplus2, severity_Dplus2
FROM cell_panel
"""

# floor(0.8 n) in exact integer arithmetic.
ORDERED_SPLIT_SQL = f"""
WITH {CELL_PANEL_CTE}
SELECT grid_id, date, pos < (4 * n_rows) // 5 AS is_train FROM panel_pos
"""

MIN_CLASS_SPLIT_SQL = f"""
WITH {CELL_PANEL_CTE},
prm AS (
  SELECT count(*) AS n, (4 * count(*)) // 5 AS cut0, count(*) // 2 AS half, greatest(count(*) // 50, 1) AS step
  FROM panel_pos
),
cand AS (
  SELECT k, cut0 - k * step AS cut, n, half FROM prm, range(0, n + 2) t(k)
  WHERE k = 0 OR cut0 - (k - 1) * step > half
),
scored AS (
  SELECT c.*, (SELECT count(*) FROM panel_pos p WHERE p.severity_Dplus2 = 2 AND p.pos >= c.cut) AS test_high
  FROM cand c
)
SELECT CAST(n AS BIGINT) AS n, CAST(cut AS BIGINT) AS cut, CAST(test_high AS BIGINT) AS test_high
FROM scored WHERE test_high >= 500 OR cut <= half ORDER BY k LIMIT 1
"""

CLASS_WEIGHTS_SQL = f"""
WITH {CELL_PANEL_CTE},
c AS (
  SELECT count(*) FILTER (WHERE fire_Dplus2 = 0) AS neg, count(*) FILTER (WHERE fire_Dplus2 = 1) AS pos
  FROM panel_pos WHERE pos < (4 * n_rows) // 5
),
w AS (
  SELECT 'positive' AS scheme, 0 AS label, neg AS n, 1.0 AS weight FROM c
  UNION ALL SELECT 'positive', 1, pos, neg / greatest(1, pos) FROM c
  UNION ALL SELECT 'balanced', 0, neg, (neg + pos) / (2.0 * greatest(1, neg)) FROM c
  UNION ALL SELECT 'balanced', 1, pos, (neg + pos) / (2.0 * greatest(1, pos)) FROM c
)
SELECT scheme, CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n, CAST(weight AS DOUBLE) AS weight FROM w
"""
