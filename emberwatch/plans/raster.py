"""Raster and scene jobs: zonal NDVI, cloud-free composites, terrain derivatives,
buffer sampling, current cell features, lattices and polygon geometry.

Rasters are pixel tables ``(row, col, x, y, bands...)``. Pixel positions are
mapped to districts or cells once over the distinct pixels (small), and the
scene rows, which grow with time and area, only meet that map through an
equi-join on ``(row, col)``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.columns import ndvi as ndvi_expr
from emberwatch.functions.geometry import EDGE_SQL
from emberwatch.operators.cleaning import impute_median
from emberwatch.operators.ordering import number_rows
from emberwatch.operators.spatial import match_points_to_zones, pairs_within_radius, with_utm
from emberwatch.plans import cells as cp
from emberwatch.plans import weather as wx
from emberwatch.plans.common import DEFAULT_AS_OF, PERIOD_END, PERIOD_START, every_day, to_date
from emberwatch.session import store_path
from emberwatch.sources.sinks import export_geojson
from emberwatch.sources.tables import Tables

# Raster transform of the scene and terrain pixel tables: origin (west, north) and pixel size in degrees.
RASTER_X0, RASTER_Y0, RASTER_STEP = 74.8, 12.8, 0.0009


def scene_ndvi(scenes: DataFrame) -> DataFrame:
    return scenes.withColumn("ndvi", ndvi_expr("b8", "b4"))


def scene_pixel_zones(scenes: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct scene pixels (row, col) with every district covering the pixel centre."""
    px = scenes.select("row", "col", "x", "y").distinct()
    return match_points_to_zones(px, zones, lon="x", lat="y", predicate="covers").select("row", "col", "district")


def zone_names(zones: DataFrame) -> list[str]:
    """District names of the boundary table (one per polygon, a short list)."""
    return sorted(r[0] for r in zones.select("district").distinct().collect() if r[0] is not None)


def zonal_ndvi_per_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pixel NDVI per district and scene; NULL and 0 pixels where a district has none."""
    t = Tables(spark, data_dir)
    scenes = scene_ndvi(t.scenes)
    mapping = scene_pixel_zones(t.scenes, t.zones)
    per = scenes.join(mapping, ["row", "col"]).groupBy("district", "scene_ts").agg(
        F.avg("ndvi").alias("ndvi"), F.count("ndvi").alias("n_pixels")
    )
    names = F.array(*[F.lit(n) for n in zone_names(t.zones)])
    dense = scenes.select("scene_ts").distinct().withColumn("district", F.explode(names))
    return dense.join(per, ["district", "scene_ts"], "left").select(
        "district", "scene_ts", "ndvi", F.coalesce("n_pixels", F.lit(0)).cast("bigint").alias("n_pixels")
    )


def cloud_free_ndvi(
    scenes: DataFrame, zones: DataFrame, start=PERIOD_START, end=PERIOD_END, days: int = 10, max_cloud: float = 20.0
) -> DataFrame:
    """Per district and day D: band medians per pixel over clear scenes in [D - days, D), then NDVI, then the zonal mean.

    A scene taken on day s lies in the window of exactly the dates s + 1 to
    s + ``days``, so each clear scene row is sent to those dates and the
    per-pixel medians are one grouped aggregate.
    """
    s, e = to_date(start), to_date(end)
    clear = scenes.where(F.col("cloud_pct") < max_cloud).select("scene_ts", "row", "col", "b4", "b8")
    first = F.date_add(F.to_date("scene_ts"), 1)
    targets = clear.withColumn("date", F.explode(F.sequence(first, F.date_add(first, days - 1)))).where(
        F.col("date").between(F.lit(s), F.lit(e))
    )
    medians = targets.groupBy("row", "col", "date").agg(
        F.median(F.col("b4").cast("double")).alias("m4"), F.median(F.col("b8").cast("double")).alias("m8")
    )
    mapping = scene_pixel_zones(scenes, zones)
    zonal = (
        medians.withColumn("ndvi", ndvi_expr("m8", "m4"))
        .join(mapping, ["row", "col"])
        .groupBy("district", "date")
        .agg(F.avg("ndvi").alias("ndvi"))
    )
    dense = every_day(zones.select("district").distinct(), s, e)
    return dense.join(zonal, ["district", "date"], "left").select(
        "district", "date", F.coalesce("ndvi", F.lit(0.0)).alias("ndvi")
    )


def cloud_free_zone_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud-free NDVI per district and day from the clear scenes of the ten days before."""
    t = Tables(spark, data_dir)
    return cloud_free_ndvi(t.scenes, t.zones)


def ndvi_composites(scenes: DataFrame, origin=PERIOD_START, days: int = 16) -> DataFrame:
    """Per pixel and consecutive ``days``-day period: mean of non-NULL NDVI and the count of such values."""
    o = to_date(origin)
    k = F.floor(F.datediff(F.to_date("scene_ts"), F.lit(o)) / F.lit(days)).cast("int")
    return (
        scene_ndvi(scenes)
        .groupBy("row", "col", k.alias("_k"))
        .agg(F.avg("ndvi").alias("ndvi"), F.count("ndvi").alias("n_scenes"))
        .select("row", "col", F.date_add(F.lit(o), F.col("_k") * days).alias("period_start"), "ndvi", "n_scenes")
    )


def ndvi_composites_16day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel mean NDVI over consecutive 16-day periods from 2022-01-01."""
    return ndvi_composites(Tables(spark, data_dir).scenes)


def slope_aspect(dem: DataFrame, spacing: float = 100.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Slope and aspect (degrees, clockwise from north, downhill) from the four neighbours.

    Every pixel sends its elevation to itself and to the four pixels that use
    it as a neighbour; one grouped aggregate then holds all five values per
    pixel, so the raster is shuffled once instead of joined four times.
    Columns named in ``keep`` ride along with the pixel's own message, so a
    caller needing other bands does not join the raster back.
    """
    e = F.col("elevation").cast("double")

    def message(r, c, role):
        extras = [(F.col(k) if role == "self" else F.lit(None).cast(dem.schema[k].dataType)).alias(k) for k in keep]
        return F.struct(r.alias("r"), c.alias("c"), F.lit(role).alias("role"), e.alias("v"), *extras)

    roles = F.array(
        message(F.col("row"), F.col("col"), "self"),
        message(F.col("row"), F.col("col") - 1, "east"),
        message(F.col("row"), F.col("col") + 1, "west"),
        message(F.col("row") + 1, F.col("col"), "north"),
        message(F.col("row") - 1, F.col("col"), "south"),
    )
    sent = dem.select(F.explode(roles).alias("m")).select("m.*")

    def pick(role):
        return F.max(F.when(F.col("role") == role, F.col("v"))).alias(role)

    def has(role):
        return F.max(F.when(F.col("role") == role, F.lit(1))).alias(f"has_{role}")

    g = sent.groupBy("r", "c").agg(
        pick("self"), pick("east"), pick("west"), pick("north"), pick("south"), has("self"),
        *[F.max(F.when(F.col("role") == "self", F.col(k))).alias(k) for k in keep],
    ).where(F.col("has_self") == 1)
    p = (F.col("east") - F.col("west")) / F.lit(2.0 * spacing)
    q = (F.col("north") - F.col("south")) / F.lit(2.0 * spacing)
    slope = F.degrees(F.atan(F.sqrt(p * p + q * q)))
    raw = F.degrees(F.atan2(-p, -q))
    aspect = F.when(raw < 0, raw + F.lit(360.0)).otherwise(raw)
    return g.select(
        F.col("r").cast("int").alias("row"),
        F.col("c").cast("int").alias("col"),
        F.col("self").alias("elevation"),
        slope.alias("slope"),
        aspect.alias("aspect"),
        *keep,
    )


def terrain_slope_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and aspect for every terrain pixel from its four neighbours (100 m spacing)."""
    return slope_aspect(Tables(spark, data_dir).terrain)


def buffer_means(cells: DataFrame, terrain: DataFrame, radius: float = 150.0) -> DataFrame:
    """Mean elevation, forest share, slope and aspect of terrain pixels within ``radius`` metres of each cell."""
    px = slope_aspect(terrain, keep=("x", "y", "forest"))
    pts = with_utm(px, "x", "y", "_pe", "_pn")
    centres = with_utm(cells.select("grid_id", "lat", "lon"), "lon", "lat", "_ce0", "_cn0").select("grid_id", "_ce0", "_cn0")
    pairs = pairs_within_radius(centres, pts, radius, ("_ce0", "_cn0"), ("_pe", "_pn"))
    agg = pairs.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.avg("elevation").alias("elevation"),
        F.avg(F.col("forest").cast("double")).alias("forest_share"),
        F.avg("slope").alias("slope"),
        F.avg("aspect").alias("aspect"),
    )
    return cells.select("grid_id").join(agg, "grid_id", "left").select(
        "grid_id",
        F.coalesce("n_pixels", F.lit(0)).cast("bigint").alias("n_pixels"),
        "elevation",
        "forest_share",
        "slope",
        "aspect",
    )


def sample_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean terrain values within 150 m of each grid cell."""
    t = Tables(spark, data_dir)
    return buffer_means(t.grid_cells, t.terrain)


def backfill_static(panel: DataFrame, attrs: DataFrame, key: str = "grid_id", cols=("elevation", "slope", "aspect")) -> DataFrame:
    """Set static attributes on every row of a key's history (one attribute row per key).

    Rows whose key has no new value keep the one they have.
    """
    joined = panel.join(attrs.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]), key, "left")
    values = {c: F.coalesce(f"_new_{c}", c) if c in panel.columns else F.col(f"_new_{c}") for c in cols}
    return joined.withColumns(values).drop(*[f"_new_{c}" for c in cols])


def backfill_cell_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell panel's label rows with each cell's elevation, slope and aspect."""
    panel = cp.cell_panel(spark, data_dir)
    buffers = sample_buffers(spark, data_dir)
    return backfill_static(panel, buffers).select(
        "grid_id", "date", "fire_Dplus2", "severity_Dplus2", "elevation", "slope", "aspect"
    )


def latest_scene_ndvi(cells: DataFrame, scenes: DataFrame, as_of=DEFAULT_AS_OF, radius: float = 150.0) -> DataFrame:
    """Mean pixel NDVI within ``radius`` m in the latest scene (on or before ``as_of``) that gives the cell a value."""
    px = scenes.select("row", "col", "x", "y").distinct()
    pts = with_utm(px, "x", "y", "_pe", "_pn")
    centres = with_utm(cells.select("grid_id", "lat", "lon"), "lon", "lat", "_ce0", "_cn0").select("grid_id", "_ce0", "_cn0")
    near = pairs_within_radius(centres, pts, radius, ("_ce0", "_cn0"), ("_pe", "_pn")).select("grid_id", "row", "col")
    recent = scene_ndvi(scenes.where(F.to_date("scene_ts") <= F.lit(to_date(as_of))))
    per_scene = (
        recent.join(near, ["row", "col"])
        .groupBy("grid_id", "scene_ts")
        .agg(F.avg("ndvi").alias("ndvi"))
        .where(F.col("ndvi").isNotNull())
    )
    return per_scene.groupBy("grid_id").agg(F.max_by("ndvi", "scene_ts").alias("ndvi"))


def enrich(cells: DataFrame, detections: DataFrame, scenes: DataFrame, terrain: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current per-cell features: 3-day hotspot count, latest NDVI (0 if none), gap-filled terrain."""
    hot = cp.count_hotspots(cells, detections, as_of, 3)
    veg = latest_scene_ndvi(cells, scenes, as_of)
    terr = buffer_means(cells, terrain).select("grid_id", "elevation", "slope", "aspect")
    out = (
        cells.select("grid_id", "lat", "lon")
        .join(hot, "grid_id", "left")
        .join(veg, "grid_id", "left")
        .join(terr, "grid_id", "left")
        .withColumn("ndvi", F.coalesce("ndvi", F.lit(0.0)))
    )
    out = impute_median(out, ["elevation", "slope", "aspect"])
    out = out.withColumn("aspect", F.when(F.col("slope") < 0.5, F.lit(0.0)).otherwise(F.col("aspect")))
    return out.select("grid_id", "lat", "lon", "ndvi", "firs_hotspots", "elevation", "slope", "aspect")


def enrich_cells(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current features per cell for forecasting."""
    t = Tables(spark, data_dir)
    return enrich(t.grid_cells, t.detections, t.scenes, t.terrain, as_of)


# --- lattices ------------------------------------------------------------------


def lattice(spark: SparkSession, x0: float, y0: float, x1: float, y1: float, step: float = 0.01) -> DataFrame:
    """Half-open lattice over [x0, x1) x [y0, y1), coordinates rounded to 6 decimals, with row index ``i``."""
    nx = max(0, math.ceil((x1 - x0) / step) + 1)
    ny = max(0, math.ceil((y1 - y0) / step) + 1)
    pts = spark.range(nx * ny).select(
        (F.col("id") / nx).cast("bigint").alias("i"), (F.col("id") % nx).alias("j")
    ).select(
        "i",
        F.round(F.lit(y0) + F.lit(step) * F.col("i"), 6).alias("lat"),
        F.round(F.lit(x0) + F.lit(step) * F.col("j"), 6).alias("lon"),
    )
    return pts.where((F.col("lon") < F.lit(x1)) & (F.col("lat") < F.lit(y1)))


def numbered(points: DataFrame, template: str = "GRID_%06d") -> DataFrame:
    """Number points from 0 in (lat, lon) order, ranked within lattice rows."""
    return number_rows(points, ["lat", "lon"], F.col("i")).withColumn("grid_id", F.format_string(template, "pos"))


def lattice_in_zones(spark: SparkSession, data_dir: str, step: float = 0.01) -> DataFrame:
    """The 0.01-degree lattice strictly inside the district polygons, numbered by (lat, lon)."""
    zones = Tables(spark, data_dir).zones
    b = zones.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    pts = lattice(spark, b[0], b[1], b[2], b[3], step)
    inside = match_points_to_zones(pts, zones, lon="lon", lat="lat", predicate="contains", how="first")
    return numbered(inside).select("grid_id", "lat", "lon", "district")


def lattice_on_forest_mask(spark: SparkSession, data_dir: str, step: float = 0.01) -> DataFrame:
    """The 0.01-degree lattice over the terrain raster, kept where the pixel is forest."""
    terrain = Tables(spark, data_dir).terrain
    b = terrain.agg(F.min("col"), F.max("col"), F.min("row"), F.max("row")).first()
    x0 = RASTER_X0 + RASTER_STEP * b[0]
    x1 = RASTER_X0 + RASTER_STEP * (b[1] + 1)
    y1 = RASTER_Y0 - RASTER_STEP * b[2]
    y0 = RASTER_Y0 - RASTER_STEP * (b[3] + 1)
    pts = lattice(spark, x0, y0, x1, y1, step).withColumns(
        {
            "col": F.floor((F.col("lon") - F.lit(RASTER_X0)) / F.lit(RASTER_STEP)).cast("int"),
            "row": F.floor((F.lit(RASTER_Y0) - F.col("lat")) / F.lit(RASTER_STEP)).cast("int"),
        }
    )
    forest = terrain.where(F.col("forest") == 1).select("row", "col")
    kept = pts.join(forest, ["row", "col"], "left_semi")
    return numbered(kept).select("grid_id", "lat", "lon")


def warp_raster(spark: SparkSession, data_dir: str, step: float = 0.001) -> DataFrame:
    """Resample every terrain band onto a regular longitude/latitude grid by nearest source pixel.

    Target pixel centres come from ``spark.range`` over the raster's bounds;
    each centre's nearest source pixel is found by inverting the source
    transform, so the resampling is one equi-join on (row, col).
    """
    terrain = Tables(spark, data_dir).terrain
    b = terrain.agg(F.min("col"), F.max("col"), F.min("row"), F.max("row")).first()
    x0 = RASTER_X0 + RASTER_STEP * b[0]
    x1 = RASTER_X0 + RASTER_STEP * (b[1] + 1)
    y1 = RASTER_Y0 - RASTER_STEP * b[2]
    y0 = RASTER_Y0 - RASTER_STEP * (b[3] + 1)
    nx, ny = max(1, math.floor((x1 - x0) / step)), max(1, math.floor((y1 - y0) / step))
    target = spark.range(nx * ny).select(
        (F.col("id") / nx).cast("bigint").alias("t_row"), (F.col("id") % nx).alias("t_col")
    ).withColumns(
        {
            "lon": F.lit(x0) + (F.col("t_col") + F.lit(0.5)) * F.lit(step),
            "lat": F.lit(y1) - (F.col("t_row") + F.lit(0.5)) * F.lit(step),
        }
    ).withColumns(
        {
            "col": F.floor((F.col("lon") - F.lit(RASTER_X0)) / F.lit(RASTER_STEP)).cast("int"),
            "row": F.floor((F.lit(RASTER_Y0) - F.col("lat")) / F.lit(RASTER_STEP)).cast("int"),
        }
    )
    return target.join(terrain.select("row", "col", "elevation", "forest"), ["row", "col"]).select(
        "t_row", "t_col", "lon", "lat", "elevation", "forest"
    )


# --- polygon geometry ------------------------------------------------------------


def _ring_sums(rings_col: str = "rings") -> str:
    """Per ring: struct(a2, cx6, cy6) with twice the signed area and the centroid numerators."""
    return (
        "transform(" + rings_col + ", r -> aggregate(" + EDGE_SQL.format(rings="array(r)") + ", "
        "named_struct('a2', CAST(0.0 AS DOUBLE), 'cx', CAST(0.0 AS DOUBLE), 'cy', CAST(0.0 AS DOUBLE)), "
        "(acc, e) -> named_struct("
        "'a2', acc.a2 + (e.x1 * e.y2 - e.x2 * e.y1), "
        "'cx', acc.cx + (e.x1 + e.x2) * (e.x1 * e.y2 - e.x2 * e.y1), "
        "'cy', acc.cy + (e.y1 + e.y2) * (e.x1 * e.y2 - e.x2 * e.y1))))"
    )


def centroids(zones: DataFrame, key: str = "district") -> DataFrame:
    """Area-weighted planar centroid and area (square degrees) per key, holes subtracted."""
    rings = zones.select(key, "part", F.posexplode(F.expr(_ring_sums())).alias("ri", "s"))
    per_ring = rings.select(
        key,
        "part",
        (F.abs(F.col("s.a2")) / 2.0).alias("area"),
        F.try_divide(F.col("s.cx"), F.col("s.a2") * 3.0).alias("cx"),
        F.try_divide(F.col("s.cy"), F.col("s.a2") * 3.0).alias("cy"),
        F.when(F.col("ri") == 0, 1.0).otherwise(-1.0).alias("sign"),
    )
    return per_ring.groupBy(key).agg(
        F.sum(F.col("sign") * F.col("area")).alias("area"),
        F.sum(F.col("sign") * F.col("area") * F.col("cx")).alias("_mx"),
        F.sum(F.col("sign") * F.col("area") * F.col("cy")).alias("_my"),
    ).select(key, (F.col("_mx") / F.col("area")).alias("cx"), (F.col("_my") / F.col("area")).alias("cy"), "area")


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid and area of each district over all its parts."""
    return centroids(Tables(spark, data_dir).zones)


def export_zone_geojson(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write district polygons as GeoJSON text, one feature per polygon part, to ``out_path`` or the job's store."""
    return export_geojson(Tables(spark, data_dir).zones, out_path or store_path(spark, data_dir, "zones-geojson"))


# --- per-site daily table ---------------------------------------------------------


def site_daily(
    cells: DataFrame,
    scenes: DataFrame,
    hourly: DataFrame,
    detections: DataFrame,
    start="2024-01-01",
    end="2024-02-01",
    radius: float = 10000.0,
) -> DataFrame:
    """Per cell and day in [start, end): 10 km means of scene NDVI and daily pixel weather, and detections."""
    s, e = to_date(start), to_date(end)
    centres = with_utm(cells.select("grid_id", "lat", "lon"), "lon", "lat", "_ce0", "_cn0").select("grid_id", "_ce0", "_cn0")
    in_range = (F.col("date") >= F.lit(s)) & (F.col("date") < F.lit(e))

    spx = with_utm(scenes.select("row", "col", "x", "y").distinct(), "x", "y", "_pe", "_pn")
    scene_near = pairs_within_radius(centres, spx, radius, ("_ce0", "_cn0"), ("_pe", "_pn")).select("grid_id", "row", "col")
    veg = (
        scene_ndvi(scenes.withColumn("date", F.to_date("scene_ts")).where(in_range))
        .join(scene_near, ["row", "col"])
        .groupBy("grid_id", "date")
        .agg(F.avg("ndvi").alias("ndvi"))
    )
    daily = wx.daily_pixels(hourly.where((F.col("valid_time") >= F.lit(s).cast("timestamp")) & (F.col("valid_time") < F.lit(e).cast("timestamp"))))
    wpx = with_utm(hourly.select("latitude", "longitude").distinct(), "longitude", "latitude", "_pe", "_pn")
    w_near = (
        pairs_within_radius(centres, wpx, radius, ("_ce0", "_cn0"), ("_pe", "_pn")).select("grid_id", "latitude", "longitude")
    )
    weather = daily.join(w_near, ["latitude", "longitude"]).groupBy("grid_id", "date").agg(
        *[F.avg(c).alias(c) for c in ["temperature", "humidity", "wind_speed", "rainfall"]]
    )
    dets = detections.withColumnRenamed("acq_date", "date").where(in_range).groupBy("date", "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("_w")
    )
    dets = with_utm(dets, "longitude", "latitude", "_de", "_dn")
    fires = pairs_within_radius(centres, dets, radius, ("_ce0", "_cn0"), ("_de", "_dn")).groupBy("grid_id", "date").agg(
        F.sum("_w").alias("fire_count")
    )
    grid = every_day(cells.select("grid_id"), s, e - dt.timedelta(days=1))
    return (
        grid.join(veg, ["grid_id", "date"], "left")
        .join(weather, ["grid_id", "date"], "left")
        .join(fires, ["grid_id", "date"], "left")
        .select(
            "grid_id", "date", "ndvi", "temperature", "humidity", "wind_speed", "rainfall",
            F.coalesce("fire_count", F.lit(0)).cast("bigint").alias("fire_count"),
        )
    )


def site_daily_table(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-02-01") -> DataFrame:
    """Per grid cell and day: 10 km means of vegetation and weather and a 10 km detection count."""
    t = Tables(spark, data_dir)
    return site_daily(t.grid_cells, t.scenes, t.weather_hourly, t.detections, start, end)


def zone_snapshot(spark: SparkSession, data_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """For one day: cloud-free NDVI per district beside region-wide weather (30 C, 5 mm, 3 m/s when missing)."""
    t = Tables(spark, data_dir)
    d = to_date(day)
    veg = cloud_free_ndvi(t.scenes, t.zones, d, d)
    hourly = t.weather_hourly.where(F.to_date("valid_time") == F.lit(d))
    weather = wx.regional(hourly)
    names = F.array(*[F.lit(n) for n in zone_names(t.zones)])
    w = weather.agg(
        F.first("temperature", True).alias("temperature"), F.first("rainfall", True).alias("rainfall"), F.first("wind", True).alias("wind")
    ).withColumn("district", F.explode(names))
    return veg.join(w, "district", "left").select(
        "district",
        F.lit(d).alias("date"),
        "ndvi",
        F.coalesce("temperature", F.lit(30.0)).alias("temperature"),
        F.coalesce("rainfall", F.lit(5.0)).alias("rainfall"),
        F.coalesce("wind", F.lit(3.0)).alias("wind"),
    )
