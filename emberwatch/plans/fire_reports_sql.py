"""Reference SQL (DuckDB dialect) for the reports on fire detections."""

FIRE_MAP_TILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections),
tiled AS (
  SELECT d.*, zoom,
    floor(pow(2, zoom) * (longitude + 180) / 360) AS x,
    floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS y
  FROM d, generate_series(5, 14) z(zoom)
)
SELECT CAST(zoom AS INT) AS zoom,
  CAST(least(greatest(x, 0), pow(2, zoom) - 1) AS INT) AS tile_x,
  CAST(least(greatest(y, 0), pow(2, zoom) - 1) AS INT) AS tile_y,
  count(*) AS n_detections, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon,
  sum(frp) AS total_frp, max(acq_date) AS last_date
FROM tiled GROUP BY 1, 2, 3
"""
