"""Outlines of raster regions, traced without bringing a region together.

A region is a 4-connected set of pixels, given as horizontal runs. Its outline
turns only where a run begins or ends, so those corners are the vertices. On
every raster line they pair up: first with second, third with fourth. Each pair
is an edge, and with the region kept on the left each vertex knows the next one.
Pointer doubling then finds every ring's first vertex and the steps to it in
as many rounds as the ring's length has binary digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.session import materialize


def run_corners(runs: DataFrame) -> DataFrame:
    """The corners where outlines turn: vertex, row, col, the run it belongs to and the vertex after it.

    Row and col name the pixel whose upper-left corner it is. Where two pixels
    touch only there, the corner holds two vertices, one for each pixel.
    Vertex numbers ascend from north to south, then from west to east.
    """
    side = lambda col, left: F.struct(col.cast("bigint").alias("col"), F.lit(left).alias("left"))
    sides = runs.select("run_id", F.col("row").cast("bigint").alias("row"), F.inline(F.array(side(F.col("c0"), 1), side(F.col("c1") + 1, 0))))
    ends = sides.select("run_id", "col", "left", "row", F.explode(F.array(F.lit(0), F.lit(1))).alias("above"))
    ends = ends.withColumn("row", F.col("row") + F.col("above"))  # a side that lies above a corner ends in the next row
    # Sides that go on in the next row make no corner.
    corners = ends.groupBy("row", "col", "left").agg(F.count("*").alias("n"), F.first("above").alias("above"), F.first("run_id").alias("run_id")).where("n = 1")
    corners = corners.withColumn("vertex", F.shiftleft("row", 32) + F.shiftleft("col", 1) + F.col("left"))

    def partner(line: str, *order):
        along = Window.partitionBy(line).orderBy(*order)
        return F.when(F.row_number().over(along) % 2 == 1, F.lead("vertex").over(along)).otherwise(F.lag("vertex").over(along))

    # Left sides run south and right sides north; a vertex at a side's end goes on along its row.
    paired = corners.withColumn("along_row", partner("row", "col", "left")).withColumn("along_col", partner("col", "row", F.desc("above")))
    return paired.select("vertex", "row", "col", "run_id", F.when(F.col("left") == F.col("above"), F.col("along_row")).otherwise(F.col("along_col")).alias("next"))


def rank_rings(corners: DataFrame) -> DataFrame:
    """Per vertex its ring's smallest vertex, ``first``, and the steps from there: vertex, first, position."""
    state = materialize(corners.select("vertex", "next", F.col("vertex").alias("first"), F.lit(0).cast("bigint").alias("steps"), F.lit(True).alias("moved")))
    hop = 1
    while not state.where("moved").isEmpty():
        ahead = state.select(F.col("vertex").alias("next"), F.col("next").alias("far"), F.col("first").alias("far_first"), F.col("steps").alias("far_steps"))
        nearer = F.col("far_first") < F.col("first")
        state = materialize(
            state.join(ahead, "next").select(
                "vertex",
                F.col("far").alias("next"),
                F.least("first", "far_first").alias("first"),
                F.when(nearer, F.col("far_steps") + hop).otherwise(F.col("steps")).alias("steps"),
                nearer.alias("moved"),
            )
        )
        hop *= 2
    sizes = state.groupBy("first").agg(F.count("*").alias("size"))
    return state.join(sizes, "first").select("vertex", "first", "size", ((F.col("size") - F.col("steps")) % F.col("size")).alias("position"))


def trace_outlines(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Closed rings of every region, one row per vertex: region_id, ring, position, row, col.

    ``runs`` has run_id, row, c0 and c1, ``regions`` the region_id of every
    run. Ring 0 is the outer one and runs counter-clockwise, north up; holes
    run clockwise and are numbered by their first vertex. Each ring begins at
    its northernmost, then westernmost vertex and repeats it at the end.
    Pixels outside that touch at a corner belong to one hole.
    """
    corners = materialize(run_corners(runs))
    ranked = materialize(rank_rings(corners))
    firsts = ranked.where("position = 0").select("first", "size").join(corners.select(F.col("vertex").alias("first"), "run_id", "row"), "first")
    rings = number_rings(firsts.join(regions, "run_id").select("region_id", "first", "size"))
    closing = rings.select("region_id", "ring", F.col("first").alias("vertex"), F.col("size").alias("position"))
    points = ranked.join(rings.select("first", "region_id", "ring"), "first").select("region_id", "ring", "vertex", "position").unionByName(closing)
    col = F.shiftright(F.col("vertex").bitwiseAND((1 << 32) - 1), 1)
    return points.select("region_id", "ring", "position", F.shiftright("vertex", 32).alias("row"), col.alias("col"))


def number_rings(rings: DataFrame) -> DataFrame:
    """Add ``ring``: the rank of each ring among those of its region by first vertex, from 0.

    A region with very many holes is ranked in parts, by the row of their first vertex.
    """
    part = F.shiftright("first", 32)
    counts = rings.groupBy("region_id", part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("region_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("region_id", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("region_id", "part").orderBy("first")) - 1
    return rings.withColumn("part", part).join(offsets, ["region_id", "part"]).withColumn("ring", (F.col("before") + within).cast("int")).drop("part", "before")
