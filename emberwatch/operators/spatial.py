"""Spatial joins: points to polygons, points to boxes, points within a radius.

Catalyst has no spatial index, so each join adds its own tile keys and turns
the problem into an equi-join:

- Points to polygons: the polygon table becomes a *tile index*, one row per
  tile of ``tile`` degrees holding every zone whose part boxes touch the tile.
  Each point computes its one tile and meets exactly one index row, so the
  join neither multiplies rows nor shuffles the point side when the index is
  broadcast. The exact test (box, then edges) runs in a higher-order
  function over the few candidates of that tile.
- Points within a radius: metric buckets of the radius' size; the smaller
  side is copied to its 3 x 3 neighbour buckets and the exact distance test
  follows the equi-join.

Spark broadcasts the smaller side where its size in bytes allows it; else the
join shuffles, and adaptive execution splits skewed tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.geometry import point_predicate_sql, ring_edges, utm_columns

DEFAULT_TILE = 0.1


def _edge_touches_box_sql(x0: str, y0: str, x1: str, y1: str) -> str:
    """SQL testing whether any edge ``e`` of ``q.edges`` may touch the closed box (conservative).

    A segment meets an axis-aligned box when their boxes overlap and the
    box's corners are not all strictly on one side of the segment's line.
    """
    side = "((e.x2 - e.x1) * ({cy} - e.y1) - (e.y2 - e.y1) * ({cx} - e.x1))"
    corners = [side.format(cx=cx, cy=cy) for cx, cy in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]
    all_pos = " AND ".join(f"{c} > 0" for c in corners)
    all_neg = " AND ".join(f"{c} < 0" for c in corners)
    return (
        f"exists(q.edges, e -> greatest(e.x1, e.x2) >= {x0} AND least(e.x1, e.x2) <= {x1} "
        f"AND greatest(e.y1, e.y2) >= {y0} AND least(e.y1, e.y2) <= {y1} "
        f"AND NOT (({all_pos}) OR ({all_neg})))"
    )


def zone_tile_index(zones: DataFrame, key: str = "district", tile: float = DEFAULT_TILE) -> DataFrame:
    """Tile index of a polygon table (one row per part).

    Columns: ``_tx``, ``_ty`` (tile numbers) and ``candidates``, an array of
    ``struct(name, parts)`` sorted by name, where ``parts`` holds each part's
    box, edges and ``interior``: true when no edge touches the tile (widened
    by a hair) and the tile centre is inside the part, so every point of the
    tile lies strictly inside and needs no edge test.
    """
    parts = zones.where(F.col(key).isNotNull()).select(
        F.col(key).alias("name"),
        "part",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        ring_edges("rings").alias("edges"),
    )
    tiles = (
        parts.withColumn("_tx", F.explode(F.sequence(F.floor(F.col("xmin") / tile), F.floor(F.col("xmax") / tile))))
        .withColumn("_ty", F.explode(F.sequence(F.floor(F.col("ymin") / tile), F.floor(F.col("ymax") / tile))))
    )
    hair = 1e-9
    box = {
        "_bx0": F.col("_tx") * tile - hair,
        "_by0": F.col("_ty") * tile - hair,
        "_bx1": (F.col("_tx") + 1) * tile + hair,
        "_by1": (F.col("_ty") + 1) * tile + hair,
        "_cx": (F.col("_tx") + 0.5) * tile,
        "_cy": (F.col("_ty") + 0.5) * tile,
    }
    touches = _edge_touches_box_sql("_bx0", "_by0", "_bx1", "_by1")
    centre_in = point_predicate_sql("contains", "q.edges", "_cx", "_cy")
    classified = (
        tiles.withColumns(box)
        .withColumn("q", F.struct("edges"))
        .withColumn("interior", F.expr(f"NOT {touches} AND {centre_in}"))
    )
    per_name = classified.groupBy("_tx", "_ty", "name").agg(
        F.array_sort(F.collect_list(F.struct("part", "xmin", "ymin", "xmax", "ymax", "interior", "edges"))).alias("parts")
    )
    return per_name.groupBy("_tx", "_ty").agg(
        F.array_sort(F.collect_list(F.struct("name", "parts"))).alias("candidates")
    )


def _matches_sql(predicate: str) -> str:
    test = point_predicate_sql(predicate, "q.edges", "_px", "_py")
    return (
        "transform(filter(candidates, c -> exists(c.parts, q -> q.interior OR ("
        "_px >= q.xmin AND _px <= q.xmax AND _py >= q.ymin AND _py <= q.ymax AND "
        f"{test}))), c -> c.name)"
    )


def match_points_to_zones(
    points: DataFrame,
    zones: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    predicate: str = "covers",
    how: str = "all",
    key: str = "district",
    out_col: str = "district",
    tile: float = DEFAULT_TILE,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Attach zone names to points.

    ``predicate``: ``covers`` counts the boundary as inside (a point on a
    shared edge matches both zones); ``contains`` needs the point strictly
    inside. ``how``: ``all`` gives one row per matching zone (each zone at
    most once, whatever its number of parts); ``first`` gives the first
    matching zone by name. ``keep_unmatched`` keeps points without a match
    with a NULL zone.
    """
    index = zone_tile_index(zones, key, tile)
    tagged = points.withColumns(
        {
            "_px": F.col(lon).cast("double"),
            "_py": F.col(lat).cast("double"),
        }
    ).withColumns(
        {"_tx": F.floor(F.col("_px") / tile), "_ty": F.floor(F.col("_py") / tile)}
    )
    joined = tagged.join(index, ["_tx", "_ty"], "left").withColumn(
        "_names", F.coalesce(F.expr(_matches_sql(predicate)), F.array().cast("array<string>"))
    )
    if how == "first":
        name = F.when(F.size("_names") > 0, F.element_at("_names", 1))
        out = joined.withColumn(out_col, name)
        if not keep_unmatched:
            out = out.where(F.col(out_col).isNotNull())
    elif how == "all":
        explode = F.explode_outer if keep_unmatched else F.explode
        out = joined.withColumn(out_col, explode("_names"))
    else:
        raise ValueError(f"unknown how {how!r}")
    return out.drop("_px", "_py", "_tx", "_ty", "candidates", "_names")


def match_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    key: str = "district",
    tile: float = DEFAULT_TILE,
) -> DataFrame:
    """Inclusive range join of points to boxes ``(key, xmin, ymin, xmax, ymax)``.

    Overlapping boxes all match; a key with several boxes matches a point at
    most once.
    """
    tiles = (
        boxes.select(
            key, "xmin", "ymin", "xmax", "ymax",
            F.explode(F.sequence(F.floor(F.col("xmin") / tile), F.floor(F.col("xmax") / tile))).alias("_tx"),
        )
        .select(
            key, "xmin", "ymin", "xmax", "ymax", "_tx",
            F.explode(F.sequence(F.floor(F.col("ymin") / tile), F.floor(F.col("ymax") / tile))).alias("_ty"),
        )
        .groupBy("_tx", "_ty")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col(key).alias("name"), "xmin", "ymin", "xmax", "ymax"))).alias(
                "boxes"
            )
        )
    )
    index = tiles
    names = F.expr(
        "array_distinct(transform(filter(boxes, b -> _px >= b.xmin AND _px <= b.xmax "
        "AND _py >= b.ymin AND _py <= b.ymax), b -> b.name))"
    )
    return (
        points.withColumns({"_px": F.col(lon).cast("double"), "_py": F.col(lat).cast("double")})
        .withColumns({"_tx": F.floor(F.col("_px") / tile), "_ty": F.floor(F.col("_py") / tile)})
        .join(index, ["_tx", "_ty"])
        .withColumn(key, F.explode(names))
        .drop("_px", "_py", "_tx", "_ty", "boxes")
    )


def with_utm(df: DataFrame, lon: str, lat: str, east: str = "easting", north: str = "northing") -> DataFrame:
    """Add UTM zone 43 north coordinates of (lon, lat)."""
    e, n = utm_columns(lon, lat)
    return df.withColumns({east: e, north: n})


def _neighbour_buckets(size: float) -> Column:
    return F.expr(
        f"transform(sequence(0, 8), k -> named_struct("
        f"'_bx', CAST(floor(_e / {size}) AS BIGINT) + CAST(k % 3 AS BIGINT) - 1, "
        f"'_by', CAST(floor(_n / {size}) AS BIGINT) + CAST(floor(k / 3) AS BIGINT) - 1))"
    )


def pairs_within_radius(
    centres: DataFrame,
    others: DataFrame,
    radius: float,
    centre_xy: tuple[str, str] = ("easting", "northing"),
    other_xy: tuple[str, str] = ("easting", "northing"),
    broadcast_centres: bool = True,
) -> DataFrame:
    """All (centre, other) pairs whose metric distance is under ``radius``.

    Centres are copied to the 3 x 3 buckets around their own, others keep one
    bucket, so every pair within the radius meets exactly once. Coordinates
    must already be metric (see ``with_utm``). Output keeps both sides'
    columns plus ``dist2`` (squared distance).
    """
    ce, cn = centre_xy
    oe, on_ = other_xy
    c = (
        centres.withColumns({"_e": F.col(ce), "_n": F.col(cn)})
        .withColumn("_b", F.explode(_neighbour_buckets(radius)))
        .select("*", "_b._bx", "_b._by")
        .drop("_b")
        .withColumnsRenamed({"_e": "_ce", "_n": "_cn"})
    )
    o = others.withColumns(
        {
            "_bx": F.floor(F.col(oe) / radius).cast("bigint"),
            "_by": F.floor(F.col(on_) / radius).cast("bigint"),
            "_oe": F.col(oe),
            "_on": F.col(on_),
        }
    )
    if broadcast_centres:
        c = c
    dx = F.col("_ce") - F.col("_oe")
    dy = F.col("_cn") - F.col("_on")
    return (
        o.join(c, ["_bx", "_by"])
        .withColumn("dist2", dx * dx + dy * dy)
        .where(F.col("dist2") < radius * radius)
        .drop("_bx", "_by", "_ce", "_cn", "_oe", "_on")
    )
