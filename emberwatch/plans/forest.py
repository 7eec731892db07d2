"""Forest geometry from the terrain mask: regions, fishnet cells, clipping to districts,
and the per-cell daily feature matrix.

A forest region (a 4-connected set of forest pixels) is held as its row runs:
one row per maximal horizontal run of forest pixels, each a rectangle in
longitude and latitude. Runs are linked when they touch in adjacent raster
rows, and regions are the connected components of that graph, found by
alternating large-star and small-star rounds with the edges checkpointed
each round.
Nothing collects a region into one task: every output is one row per run or
per piece, and region totals are aggregates. Shapes are intersected within
map tiles or squares.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.geometry import utm_columns, utm_inverse_columns
from emberwatch.functions.overlay import box_edges, centroid, intersect, join_rings, merged_edges, ring_edges, signed_area
from emberwatch.operators.ordering import number_rows
from emberwatch.operators.outlines import trace_outlines
from emberwatch.operators.timeseries import interpolate_daily
from emberwatch.plans import raster as rp
from emberwatch.plans import weather as wx
from emberwatch.session import materialize
from emberwatch.sources.tables import Tables

X0, Y0, STEP = rp.RASTER_X0, rp.RASTER_Y0, rp.RASTER_STEP
BLOCK = 256  # columns per block when linking runs of adjacent rows


def forest_runs(mask: DataFrame, value: int = 1) -> DataFrame:
    """Maximal horizontal runs of pixels equal to ``value``: (run_id, row, c0, c1)."""
    px = mask.where(F.col("forest") == value).select("row", "col")
    w = Window.partitionBy("row").orderBy("col")
    starts = px.withColumn("_new", F.when(F.lag("col").over(w) == F.col("col") - 1, 0).otherwise(1))
    runs = starts.withColumn("_k", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row", "_k").agg(
        F.min("col").alias("c0"), F.max("col").alias("c1")
    )
    return runs.select(
        (F.col("row").cast("bigint") * F.lit(1 << 32) + F.col("c0").cast("bigint")).alias("run_id"), "row", "c0", "c1"
    )


def run_links(runs: DataFrame) -> DataFrame:
    """Pairs of runs in adjacent rows that share at least one column (4-connectivity)."""
    blocks = runs.withColumn("_b", F.explode(F.sequence(F.floor(F.col("c0") / BLOCK), F.floor(F.col("c1") / BLOCK))))
    below = blocks.select(
        F.col("run_id").alias("other"), (F.col("row") - 1).alias("row"), F.col("c0").alias("o0"), F.col("c1").alias("o1"), "_b"
    )
    return (
        blocks.join(below, ["row", "_b"])
        .where((F.col("c0") <= F.col("o1")) & (F.col("o0") <= F.col("c1")))
        .select("run_id", "other")
        .distinct()
    )


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(u, v)``, without self-loops or repeats."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(moved)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v"))
    )
    return _undirected(moved)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) per node by alternating large-star and small-star rounds.

    The rounds of Kiveris et al. (SoCC 2014) turn every component into a
    star around its smallest id; their number grows with the logarithm of
    the component size, not with its diameter, so a long snaking forest
    region converges as fast as a compact one. Each round is two grouped
    minimums and two joins on the node id; the edge set is checkpointed per
    round and the loop ends when a round leaves it unchanged.
    """
    current = materialize(_undirected(edges.select(F.col("run_id").alias("u"), F.col("other").alias("v"))))
    size = current.count()
    while True:
        nxt = materialize(_small_star(_large_star(current)))
        n = nxt.count()
        if n == size and nxt.join(current, ["u", "v"], "left_anti").limit(1).count() == 0:
            break
        current, size = nxt, n
    centre = nxt.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("region_id"))
    return nodes.select("run_id").join(centre.withColumnRenamed("u", "run_id"), "run_id", "left").select(
        "run_id", F.coalesce("region_id", "run_id").alias("region_id")
    )


def _rect(c0, c1, row):
    west = F.lit(X0) + F.col(c0) * F.lit(STEP)
    east = F.lit(X0) + (F.col(c1) + 1) * F.lit(STEP)
    north = F.lit(Y0) - F.col(row) * F.lit(STEP)
    south = F.lit(Y0) - (F.col(row) + 1) * F.lit(STEP)
    return west, south, east, north


def forest_regions(mask: DataFrame) -> DataFrame:
    """One row per run of each 4-connected forest region with its rectangle and the region's totals."""
    runs = materialize(forest_runs(mask))
    comp = connected_components(runs, run_links(runs))
    w, s, e, n = _rect("c0", "c1", "row")
    rect = F.array(
        F.struct(w.alias("x"), s.alias("y")), F.struct(e.alias("x"), s.alias("y")), F.struct(e.alias("x"), n.alias("y")),
        F.struct(w.alias("x"), n.alias("y")), F.struct(w.alias("x"), s.alias("y")),
    )
    out = runs.join(comp, "run_id").select(
        "region_id", "run_id", "row", "c0", "c1", (F.col("c1") - F.col("c0") + 1).alias("n_pixels"),
        w.alias("xmin"), s.alias("ymin"), e.alias("xmax"), n.alias("ymax"), F.array(rect).alias("rings"),
    )
    totals = out.groupBy("region_id").agg(F.sum("n_pixels").alias("region_pixels")).withColumn(
        "region_area_deg2", F.col("region_pixels") * F.lit(STEP * STEP)
    )
    return out.join(totals, "region_id")


def polygonize_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest regions (4-connected forest pixels) as polygons made of row-run rectangles."""
    return forest_regions(Tables(spark, data_dir).terrain)


def region_outlines(mask: DataFrame) -> DataFrame:
    """Boundary rings of every forest region in longitude and latitude, one row per vertex."""
    runs = materialize(forest_runs(mask))
    rings = trace_outlines(runs, connected_components(runs, run_links(runs)))
    return rings.select(
        F.shiftright("region_id", 32).cast("int").alias("region_row"),
        F.col("region_id").bitwiseAND((1 << 32) - 1).cast("int").alias("region_col"),
        "ring",
        F.col("position").cast("int").alias("position"),
        (F.lit(X0) + F.lit(STEP) * F.col("col")).alias("x"),
        (F.lit(Y0) - F.lit(STEP) * F.col("row")).alias("y"),
    )


def forest_region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlines of all forest regions, for drawing them on a map."""
    return region_outlines(Tables(spark, data_dir).terrain)


# --- polygon clipping ------------------------------------------------------------------

RINGS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
TILE = 64  # pixels on each side of the tiles in which forests and districts are intersected


def region_pixels(regions: DataFrame) -> DataFrame:
    """One row per forest pixel with its region and the region's size."""
    return regions.select("region_id", "region_pixels", "row", F.explode(F.sequence("c0", "c1")).alias("col"))


def as_rings(edges: np.ndarray) -> list[list[dict]]:
    return [[{"x": x, "y": y} for x, y in ring] for ring in join_rings(edges)]


def _tile_box(tile_row: int, tile_col: int, margin: float = 0.5) -> np.ndarray:
    """The tile and half a pixel around it, so that its border never runs along that of a pixel."""
    west, north = X0 + STEP * (TILE * tile_col - margin), Y0 - STEP * (TILE * tile_row - margin)
    side = STEP * (TILE + 2 * margin)
    return box_edges(west, north - side, west + side, north)


def within_tile(rings_col: str, row_col: str, col_col: str) -> Column:
    """The part of each polygon in a tile, as a flat list of edges."""

    @F.arrow_udf("array<double>")
    def cut(rings: pa.Array, tile_row: pa.Array, tile_col: pa.Array) -> pa.Array:
        polygons = ([[(p["x"], p["y"]) for p in ring] for ring in polygon] for polygon in rings.to_pylist())
        tiles = zip(tile_row.to_pylist(), tile_col.to_pylist())
        return pa.array([intersect(ring_edges(polygon), _tile_box(*tile)).ravel() for polygon, tile in zip(polygons, tiles)], pa.list_(pa.float64()))

    return cut(rings_col, row_col, col_col)


def pixels_within(pixels_col: str, edges_col: str) -> Column:
    """What a region's pixels and a district share within one tile."""

    @F.arrow_udf("area_deg2 double, rings array<array<struct<x double, y double>>>")
    def cut(pixels: pa.Array, edges: pa.Array) -> pa.Array:
        pieces = []
        for group, district in zip(pixels, edges):
            row, col = (np.array(group.values.field(name)) for name in ("row", "col"))
            west, east, north, south = X0 + STEP * col, X0 + STEP * (col + 1), Y0 - STEP * row, Y0 - STEP * (row + 1)
            cells = np.stack([west, south, east, south, east, north, west, north], axis=1).reshape(-1, 4, 2)
            shared = intersect(merged_edges(cells), np.array(district.values).reshape(-1, 4))
            pieces.append({"area_deg2": signed_area(shared), "rings": as_rings(shared)})
        return pa.array(pieces, pa.struct({"area_deg2": pa.float64(), "rings": RINGS}))

    return cut(pixels_col, edges_col)


def clip_forest(regions: DataFrame, zones: DataFrame) -> DataFrame:
    """Intersection of forest regions with district polygons, both sides' attributes kept.

    One row per region, district part and tile of 64 x 64 pixels, with the
    rings of what they share there: shells counter-clockwise, holes clockwise.
    Each district is cut into tiles once, so the work on a forest never
    depends on how long the district's border is, and no region or district
    comes together in one task.
    """
    tile = {"tile_row": F.floor(F.col("row") / TILE), "tile_col": F.floor(F.col("col") / TILE)}
    forests = region_pixels(regions).groupBy("region_id", "region_pixels", *[place.alias(name) for name, place in tile.items()]).agg(
        F.collect_list(F.struct("row", "col")).alias("pixels")
    )
    span = lambda low, high: F.explode(F.sequence(F.floor(low / (STEP * TILE)), F.floor(high / (STEP * TILE))))
    tiled = zones.withColumn("tile_row", span(Y0 - F.col("ymax"), Y0 - F.col("ymin"))).withColumn("tile_col", span(F.col("xmin") - X0, F.col("xmax") - X0))
    districts = tiled.select("district", "part", "tile_row", "tile_col", within_tile("rings", "tile_row", "tile_col").alias("edges")).where(F.size("edges") > 0)
    pieces = forests.join(districts, ["tile_row", "tile_col"]).withColumn("piece", pixels_within("pixels", "edges"))
    return pieces.where("piece.area_deg2 > 0").select("region_id", "region_pixels", "district", "part", "tile_row", "tile_col", "piece.*")


def clip_forest_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest region pieces intersected with district polygons, with region and district attributes."""
    t = Tables(spark, data_dir)
    return clip_forest(forest_regions(t.terrain), t.zones)


# --- fishnet --------------------------------------------------------------------------


def _within_squares(size: float) -> Callable[..., Column]:
    @F.arrow_udf("area_m2 double, easting double, northing double, rings array<array<struct<x double, y double>>>")
    def cut(quads: pa.Array, sx: pa.Array, sy: pa.Array) -> pa.Array:
        pieces = []
        for group, x, y in zip(quads, sx.to_pylist(), sy.to_pylist()):
            cells = np.array(group.values.flatten()).reshape(-1, 4, 2)
            shared = intersect(merged_edges(cells), box_edges(x * size, y * size, (x + 1) * size, (y + 1) * size))
            area = signed_area(shared)
            easting, northing = centroid(shared) if area > 0 else (None, None)
            pieces.append({"area_m2": area, "easting": easting, "northing": northing, "rings": as_rings(shared)})
        return pa.array(pieces, pa.struct({"area_m2": pa.float64(), "easting": pa.float64(), "northing": pa.float64(), "rings": RINGS}))

    return cut


def fishnet(regions: DataFrame, size: float = 1000.0) -> DataFrame:
    """Metric squares of ``size`` metres (UTM 43N) over the forest, one numbered cell per square and region.

    Each pixel is projected and sent to the squares that it touches. There the
    region's pixels are merged and cut to the square. A cell has the rings of
    that shape in metres, its area and its centre of gravity.
    """
    sides = {"_w": F.lit(X0) + STEP * F.col("col"), "_e": F.lit(X0) + STEP * (F.col("col") + 1), "_n": F.lit(Y0) - STEP * F.col("row"), "_s": F.lit(Y0) - STEP * (F.col("row") + 1)}
    corners = [utm_columns(x, y) for x, y in (("_w", "_s"), ("_e", "_s"), ("_e", "_n"), ("_w", "_n"))]
    quads = region_pixels(regions).withColumns(sides).select("region_id", F.array(*[place for corner in corners for place in corner]).alias("quad"))
    along = lambda first: F.transform(F.array(*[F.lit(place) for place in range(first, 8, 2)]), lambda place: F.floor(F.get("quad", place) / size))
    touched = lambda first: F.explode(F.sequence(F.array_min(along(first)), F.array_max(along(first))))
    squares = quads.withColumn("sx", touched(0)).withColumn("sy", touched(1)).groupBy("sx", "sy", "region_id").agg(F.collect_list("quad").alias("quads"))
    pieces = squares.select("sx", "sy", "region_id", _within_squares(size)("quads", "sx", "sy").alias("piece"))
    cells = materialize(pieces.where("piece.area_m2 > 0").select("sx", "sy", "region_id", "piece.*"))
    lon, lat = utm_inverse_columns("easting", "northing")
    numbered = number_rows(cells, ["sy", "sx", "region_id"], F.col("sy"), out="cell_id")
    return numbered.select("cell_id", "sx", "sy", "region_id", "area_m2", "easting", "northing", lon.alias("lon"), lat.alias("lat"), "rings")


def fishnet_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,000 m squares covering the forest regions, one numbered cell per square and region."""
    return fishnet(forest_regions(Tables(spark, data_dir).terrain))


# --- per-cell daily features -------------------------------------------------------------


def nearest_pixels(cells: DataFrame, pixels: DataFrame, width: float = 0.05) -> DataFrame:
    """The pixel nearest to each cell centre in degrees, on ties the southernmost, then westernmost.

    Distances are worked out on decimals, so pixels equally far are ties.

    Cells look for pixels in their own and the eight adjoining buckets. A
    pixel closer than the bucket width is surely the nearest; cells
    without one try again with buckets twice as wide, until all have theirs.
    Without pixels the result is empty.
    """
    pixels = materialize(pixels)
    left = materialize(cells.select("cell_id", "lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL"))
    found = left.select("cell_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).limit(0)
    if pixels.isEmpty():
        return found
    while not left.isEmpty():
        around = F.sequence(F.lit(-1), F.lit(1))
        spread = pixels.withColumn("_i", F.explode(around)).withColumn("_j", F.explode(around)).select(
            "latitude",
            "longitude",
            (F.floor(F.col("latitude") / width) + F.col("_i")).alias("_y"),
            (F.floor(F.col("longitude") / width) + F.col("_j")).alias("_x"),
        )
        placed = left.withColumns({"_y": F.floor(F.col("lat") / width), "_x": F.floor(F.col("lon") / width)})
        north, east = (F.col(a).cast("decimal(14,10)") - F.col(b).cast("decimal(14,10)") for a, b in (("lat", "latitude"), ("lon", "longitude")))
        nearest = placed.join(spread, ["_y", "_x"]).groupBy("cell_id").agg(
            F.min(F.struct((north * north + east * east).alias("d2"), "latitude", "longitude")).alias("p")
        )
        settled = materialize(nearest.where(F.col("p.d2") < width * width).select("cell_id", "p.latitude", "p.longitude"))
        found = found.unionByName(settled)
        left = materialize(left.join(settled, "cell_id", "left_anti"))
        width *= 2
    return found


def cell_days(cells: DataFrame, scenes: DataFrame, hourly: DataFrame, detections: DataFrame, size: float = 1000.0) -> DataFrame:
    """Per fishnet cell and day: interpolated NDVI inner-joined to weather, with a 0/1 fire flag.

    NDVI: mean pixel NDVI of the scene pixels inside the cell's square per
    scene date, linearly interpolated between scene dates; a cell without
    scene pixels gives no rows. Weather: the daily weather of the reanalysis
    pixel nearest the cell centre. Fire flag: 1 where a detection falls in the
    square that day.
    """
    dated = rp.scene_ndvi(scenes).withColumn("date", F.to_date("scene_ts"))
    e, n = utm_columns("x", "y")
    px = scenes.select("row", "col", "x", "y").distinct().select(
        "row", "col", F.floor(e / size).alias("sx"), F.floor(n / size).alias("sy")
    )
    cell_sq = cells.select("cell_id", "sx", "sy")
    px_cell = px.join(cell_sq, ["sx", "sy"]).select("row", "col", "cell_id")
    ndvi = (
        dated.join(px_cell, ["row", "col"]).groupBy("cell_id", "date").agg(F.avg("ndvi").alias("ndvi"))
        .where(F.col("ndvi").isNotNull())
    )
    ndvi_daily = interpolate_daily(ndvi, "cell_id", "date", "ndvi")
    daily = wx.daily_pixels(hourly)
    cell_px = nearest_pixels(cells, daily.select("latitude", "longitude").distinct())
    weather = daily.join(cell_px, ["latitude", "longitude"]).select(
        "cell_id", "date", "temperature", "humidity", "wind_speed", "rainfall"
    )
    de, dn = utm_columns("longitude", "latitude")
    fires = (
        detections.select(F.col("acq_date").alias("date"), F.floor(de / size).alias("sx"), F.floor(dn / size).alias("sy"))
        .join(cell_sq, ["sx", "sy"])
        .groupBy("cell_id", "date")
        .agg(F.lit(1).alias("fire_flag"))
    )
    return (
        ndvi_daily.join(weather, ["cell_id", "date"])
        .join(fires, ["cell_id", "date"], "left")
        .withColumn("fire_flag", F.coalesce("fire_flag", F.lit(0)))
    )


def cell_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vegetation index, weather and fire flag of the fishnet forest cells."""
    t = Tables(spark, data_dir)
    cells = materialize(fishnet(forest_regions(t.terrain)))
    return cell_days(cells, t.scenes, t.weather_hourly, t.detections)
