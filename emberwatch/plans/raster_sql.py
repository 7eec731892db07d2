"""Reference SQL (DuckDB dialect) for the raster and scene jobs."""

from emberwatch.plans.cells_sql import CELL_PANEL_CTE, HOTSPOTS_CTE, utm_sql
from emberwatch.plans.weather_sql import DAILY_PIXELS_CTE
from emberwatch.plans.zone_panel_sql import DAYS_CTE, ZONE_EDGES_CTE, contains, covers

SLOPE_ASPECT_CTE = """
dem AS (SELECT row, col, CAST(elevation AS DOUBLE) AS e FROM terrain),
grad AS (
  SELECT t.row, t.col, t.e,
    (east.e - west.e) / 200.0 AS p, (north.e - south.e) / 200.0 AS q
  FROM dem t
  LEFT JOIN dem east ON east.row = t.row AND east.col = t.col + 1
  LEFT JOIN dem west ON west.row = t.row AND west.col = t.col - 1
  LEFT JOIN dem north ON north.row = t.row - 1 AND north.col = t.col
  LEFT JOIN dem south ON south.row = t.row + 1 AND south.col = t.col
),
slope_aspect AS (
  SELECT row, col, e AS elevation, degrees(atan(sqrt(p * p + q * q))) AS slope,
    CASE WHEN degrees(atan2(-p, -q)) < 0 THEN degrees(atan2(-p, -q)) + 360 ELSE degrees(atan2(-p, -q)) END AS aspect
  FROM grad
)"""

TERRAIN_SLOPE_ASPECT_SQL = f"WITH {SLOPE_ASPECT_CTE} SELECT * FROM slope_aspect"

_PE, _PN = utm_sql("t.x", "t.y")
_CE, _CN = utm_sql("c.lon", "c.lat")
_SE, _SN = utm_sql("s.x", "s.y")
_WE, _WN = utm_sql("w.longitude", "w.latitude")
_DE, _DN = utm_sql("d.longitude", "d.latitude")


def _within(a: str, b: str, metres: float) -> str:
    return f"({a}.e - {b}.e) * ({a}.e - {b}.e) + ({a}.n - {b}.n) * ({a}.n - {b}.n) < {metres!r} * {metres!r}"


_PIXEL_NDVI = "CASE WHEN b8 + b4 = 0 THEN NULL ELSE CAST(b8 - b4 AS DOUBLE) / (b8 + b4) END"

# Mean terrain values of pixels within 150 m (UTM distance) of each cell.
BUFFERS_CTE = f"""
{SLOPE_ASPECT_CTE},
buf_px AS (
  SELECT CAST(t.elevation AS DOUBLE) AS elevation, CAST(t.forest AS DOUBLE) AS forest, sa.slope, sa.aspect,
    {_PE} AS e, {_PN} AS n
  FROM terrain t LEFT JOIN slope_aspect sa ON sa.row = t.row AND sa.col = t.col
),
buf_c AS (SELECT grid_id, {_CE} AS e, {_CN} AS n FROM grid_cells c),
buffers AS (
  SELECT c.grid_id, CAST(count(p.e) AS BIGINT) AS n_pixels, avg(p.elevation) AS elevation,
    avg(p.forest) AS forest_share, avg(p.slope) AS slope, avg(p.aspect) AS aspect
  FROM buf_c c LEFT JOIN buf_px p ON {_within('c', 'p', 150.0)}
  GROUP BY c.grid_id
)"""

SAMPLE_BUFFERS_SQL = f"WITH {BUFFERS_CTE} SELECT * FROM buffers"

BACKFILL_CELL_TERRAIN_SQL = f"""
WITH {CELL_PANEL_CTE},
{BUFFERS_CTE}
SELECT p.grid_id, p.date, p.fire_Dplus2, p.severity_Dplus2, b.elevation, b.slope, b.aspect
FROM cell_panel p LEFT JOIN buffers b ON b.grid_id = p.grid_id
"""

# Current cell features as of 2024-03-15: hotspots, latest scene NDVI within 150 m, gap-filled terrain.
ENRICHED_CTE = f"""
{HOTSPOTS_CTE},
{BUFFERS_CTE},
veg_px AS (SELECT DISTINCT row, col, {_SE} AS e, {_SN} AS n FROM scenes s),
veg_near AS (
  SELECT c.grid_id, p.row, p.col FROM buf_c c JOIN veg_px p ON {_within('c', 'p', 150.0)}
),
veg_scene AS (
  SELECT v.grid_id, s.scene_ts, avg({_PIXEL_NDVI}) AS ndvi
  FROM veg_near v JOIN scenes s ON s.row = v.row AND s.col = v.col
  WHERE CAST(s.scene_ts AS DATE) <= DATE '2024-03-15'
  GROUP BY ALL
),
veg AS (SELECT grid_id, arg_max(ndvi, scene_ts) AS ndvi FROM veg_scene WHERE ndvi IS NOT NULL GROUP BY grid_id),
enr_base AS (
  SELECT c.grid_id, c.lat, c.lon, coalesce(v.ndvi, 0.0) AS ndvi, h.firs_hotspots, b.elevation, b.slope, b.aspect
  FROM grid_cells c
  LEFT JOIN hotspots h ON h.grid_id = c.grid_id
  LEFT JOIN veg v ON v.grid_id = c.grid_id
  LEFT JOIN buffers b ON b.grid_id = c.grid_id
),
enr_med AS (SELECT median(elevation) AS me, median(slope) AS ms, median(aspect) AS ma FROM enr_base),
enr_fill AS (
  SELECT grid_id, lat, lon, ndvi, firs_hotspots, coalesce(elevation, me, 0.0) AS elevation,
    coalesce(slope, ms, 0.0) AS slope, coalesce(aspect, ma, 0.0) AS aspect
  FROM enr_base, enr_med
),
enriched AS (
  SELECT grid_id, lat, lon, ndvi, firs_hotspots, elevation, slope,
    CASE WHEN slope < 0.5 THEN 0.0 ELSE aspect END AS aspect
  FROM enr_fill
)"""

ENRICH_CELLS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

SITE_DAILY_TABLE_SQL = f"""
WITH {DAILY_PIXELS_CTE},
sc AS (SELECT grid_id, {_CE} AS e, {_CN} AS n FROM grid_cells c),
sdays AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
),
spx AS (
  SELECT CAST(scene_ts AS DATE) AS date, {_PIXEL_NDVI} AS ndvi, {_SE} AS e, {_SN} AS n FROM scenes s
  WHERE CAST(scene_ts AS DATE) >= DATE '2024-01-01' AND CAST(scene_ts AS DATE) < DATE '2024-02-01'
),
sveg AS (SELECT c.grid_id, p.date, avg(p.ndvi) AS ndvi FROM sc c JOIN spx p ON {_within('c', 'p', 10000.0)} GROUP BY ALL),
wpx AS (
  SELECT date, temperature, humidity, wind_speed, rainfall, {_WE} AS e, {_WN} AS n FROM daily_pixels w
  WHERE date >= DATE '2024-01-01' AND date < DATE '2024-02-01'
),
swx AS (
  SELECT c.grid_id, p.date, avg(p.temperature) AS temperature, avg(p.humidity) AS humidity,
    avg(p.wind_speed) AS wind_speed, avg(p.rainfall) AS rainfall
  FROM sc c JOIN wpx p ON {_within('c', 'p', 10000.0)} GROUP BY ALL
),
sdet AS (
  SELECT acq_date AS date, {_DE} AS e, {_DN} AS n FROM detections d
  WHERE acq_date >= DATE '2024-01-01' AND acq_date < DATE '2024-02-01'
),
sfire AS (SELECT c.grid_id, p.date, count(*) AS fire_count FROM sc c JOIN sdet p ON {_within('c', 'p', 10000.0)} GROUP BY ALL)
SELECT c.grid_id, d.date, v.ndvi, w.temperature, w.humidity, w.wind_speed, w.rainfall,
  CAST(coalesce(f.fire_count, 0) AS BIGINT) AS fire_count
FROM sc c CROSS JOIN sdays d
LEFT JOIN sveg v ON v.grid_id = c.grid_id AND v.date = d.date
LEFT JOIN swx w ON w.grid_id = c.grid_id AND w.date = d.date
LEFT JOIN sfire f ON f.grid_id = c.grid_id AND f.date = d.date
"""

NDVI_COMPOSITES_16DAY_SQL = """
WITH s AS (
  SELECT row, col, CAST(floor(datediff('day', DATE '2022-01-01', CAST(scene_ts AS DATE)) / 16) AS INTEGER) AS k,
    CASE WHEN b8 + b4 = 0 THEN NULL ELSE CAST(b8 - b4 AS DOUBLE) / (b8 + b4) END AS ndvi
  FROM scenes
)
SELECT row, col, CAST(DATE '2022-01-01' + k * 16 AS DATE) AS period_start, avg(ndvi) AS ndvi, count(ndvi) AS n_scenes
FROM s GROUP BY row, col, k
"""

PIXEL_ZONES_CTE = f"""
{ZONE_EDGES_CTE},
px AS (SELECT DISTINCT row, col, x, y FROM scenes),
px_zone AS (
  SELECT DISTINCT px.row, px.col, z.district
  FROM px JOIN zone_edges z ON px.x BETWEEN z.xmin AND z.xmax AND px.y BETWEEN z.ymin AND z.ymax
  WHERE {covers('px.x', 'px.y')}
)"""

ZONAL_NDVI_PER_SCENE_SQL = f"""
WITH {PIXEL_ZONES_CTE},
s AS (
  SELECT scene_ts, row, col, CASE WHEN b8 + b4 = 0 THEN NULL ELSE CAST(b8 - b4 AS DOUBLE) / (b8 + b4) END AS ndvi
  FROM scenes
),
per AS (
  SELECT m.district, s.scene_ts, avg(s.ndvi) AS ndvi, count(s.ndvi) AS n
  FROM s JOIN px_zone m USING (row, col) GROUP BY ALL
)
SELECT d.district, t.scene_ts, per.ndvi, CAST(coalesce(per.n, 0) AS BIGINT) AS n_pixels
FROM (SELECT DISTINCT district FROM zones) d CROSS JOIN (SELECT DISTINCT scene_ts FROM scenes) t
LEFT JOIN per ON per.district = d.district AND per.scene_ts = t.scene_ts
"""

CLOUD_FREE_ZONE_NDVI_SQL = f"""
WITH {PIXEL_ZONES_CTE},
{DAYS_CTE},
clear AS (SELECT scene_ts, row, col, b4, b8 FROM scenes WHERE cloud_pct < 20),
med AS (
  SELECT days.date, c.row, c.col, median(CAST(c.b4 AS DOUBLE)) AS m4, median(CAST(c.b8 AS DOUBLE)) AS m8
  FROM days JOIN clear c
    ON c.scene_ts >= CAST(days.date - INTERVAL 10 DAY AS TIMESTAMP) AND c.scene_ts < CAST(days.date AS TIMESTAMP)
  GROUP BY ALL
),
zonal AS (
  SELECT m.district, med.date, avg(CASE WHEN m8 + m4 = 0 THEN NULL ELSE (m8 - m4) / (m8 + m4) END) AS ndvi
  FROM med JOIN px_zone m USING (row, col) GROUP BY ALL
)
SELECT d.district, days.date, coalesce(z.ndvi, 0.0) AS ndvi
FROM (SELECT DISTINCT district FROM zones) d CROSS JOIN days
LEFT JOIN zonal z ON z.district = d.district AND z.date = days.date
"""

ZONE_CENTROIDS_SQL = """
WITH rings AS (
  SELECT district, unnest(rings) AS r, generate_subscripts(rings, 1) AS ri FROM zones
),
sums AS (
  SELECT district, ri,
    list_sum(list_transform(range(1, len(r)), lambda i: r[i].x * r[i+1].y - r[i+1].x * r[i].y)) AS a2,
    list_sum(list_transform(range(1, len(r)), lambda i: (r[i].x + r[i+1].x) * (r[i].x * r[i+1].y - r[i+1].x * r[i].y))) AS sx,
    list_sum(list_transform(range(1, len(r)), lambda i: (r[i].y + r[i+1].y) * (r[i].x * r[i+1].y - r[i+1].x * r[i].y))) AS sy
  FROM rings
),
per AS (
  SELECT district, CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS sign, abs(a2) / 2 AS area, sx / (3 * a2) AS cx, sy / (3 * a2) AS cy
  FROM sums
)
SELECT district, sum(sign * area * cx) / sum(sign * area) AS cx, sum(sign * area * cy) / sum(sign * area) AS cy,
       sum(sign * area) AS area
FROM per GROUP BY district
"""

LATTICE_IN_ZONES_SQL = f"""
WITH {ZONE_EDGES_CTE},
b AS (SELECT min(xmin) AS x0, min(ymin) AS y0, max(xmax) AS x1, max(ymax) AS y1 FROM zones),
cand AS (
  SELECT round(b.y0 + 0.01 * i, 6) AS lat, round(b.x0 + 0.01 * j, 6) AS lon, b.x1, b.y1
  FROM b, range(0, 2000) ti(i), range(0, 2000) tj(j)
  WHERE b.y0 + 0.01 * i < b.y1 + 0.01 AND b.x0 + 0.01 * j < b.x1 + 0.01
),
pts AS (SELECT lat, lon FROM cand WHERE lon < x1 AND lat < y1),
kept AS (
  SELECT p.lat, p.lon, min(z.district) AS district
  FROM pts p JOIN zone_edges z ON p.lon BETWEEN z.xmin AND z.xmax AND p.lat BETWEEN z.ymin AND z.ymax
  WHERE {contains('p.lon', 'p.lat')}
  GROUP BY p.lat, p.lon
)
SELECT printf('GRID_%06d', row_number() OVER (ORDER BY lat, lon) - 1) AS grid_id, lat, lon, district FROM kept
"""

LATTICE_ON_FOREST_MASK_SQL = """
WITH b AS (
  SELECT 74.8 + 0.0009 * min(col) AS x0, 74.8 + 0.0009 * (max(col) + 1) AS x1,
         12.8 - 0.0009 * (max(row) + 1) AS y0, 12.8 - 0.0009 * min(row) AS y1
  FROM terrain
),
pts AS (
  SELECT round(b.y0 + 0.01 * i, 6) AS lat, round(b.x0 + 0.01 * j, 6) AS lon, b.x1, b.y1
  FROM b, range(0, 1000) ti(i), range(0, 1000) tj(j)
  WHERE b.y0 + 0.01 * i < b.y1 + 0.01 AND b.x0 + 0.01 * j < b.x1 + 0.01
),
kept AS (
  SELECT p.lat, p.lon FROM pts p
  JOIN terrain t ON t.col = CAST(floor((p.lon - 74.8) / 0.0009) AS INTEGER)
                AND t.row = CAST(floor((12.8 - p.lat) / 0.0009) AS INTEGER)
  WHERE p.lon < p.x1 AND p.lat < p.y1 AND t.forest = 1
)
SELECT printf('GRID_%06d', row_number() OVER (ORDER BY lat, lon) - 1) AS grid_id, lat, lon FROM kept
"""
