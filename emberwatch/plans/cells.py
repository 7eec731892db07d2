"""Grid-cell jobs: zone assignment, weather buckets, projection, hotspot counts,
the cell training panel, splits and class weights.

Cells grow with the data; the district panel they receive is bounded by
(districts x days) and is broadcast behind a size check, so the cell side
keeps its partitioning and never shuffles for the fan-out.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.columns import rint_bucket, severity_from_points, severity_points
from emberwatch.operators import timeseries as ts
from emberwatch.operators.ordering import hash_bucket, hash_order, number_rows
from emberwatch.operators.spatial import match_points_to_zones, pairs_within_radius, with_utm
from emberwatch.plans import zone_panel as zp
from emberwatch.plans.common import DEFAULT_AS_OF, to_date
from emberwatch.session import materialize, store_path
from emberwatch.sources.tables import Tables


def assign_zones(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Each cell with the district whose polygon strictly contains its centre (first by name), else NULL."""
    return match_points_to_zones(
        cells.drop("district"), zones, lon="lon", lat="lat", predicate="contains", how="first", keep_unmatched=True
    ).select("grid_id", "lat", "lon", "district", "forest")


def assign_cells_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with the district that strictly contains each centre; cells outside keep NULL."""
    t = Tables(spark, data_dir)
    return assign_zones(t.grid_cells, t.zones)


def distinct_weather_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 0.1-degree buckets of the cells (one forecast request per bucket) with cell counts."""
    cells = Tables(spark, data_dir).grid_cells
    return (
        cells.groupBy(rint_bucket("lat").alias("lat_bucket"), rint_bucket("lon").alias("lon_bucket"))
        .agg(F.count(F.lit(1)).alias("n_cells"))
        .withColumns({"lat": F.col("lat_bucket") / F.lit(10.0), "lon": F.col("lon_bucket") / F.lit(10.0)})
        .select("lat_bucket", "lon_bucket", "lat", "lon", "n_cells")
    )


def reproject_cells_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell centres in UTM zone 43 north metres."""
    return with_utm(Tables(spark, data_dir).grid_cells, "lon", "lat").select("grid_id", "easting", "northing")


def count_hotspots(
    cells: DataFrame, detections: DataFrame, as_of=DEFAULT_AS_OF, days: int = 3, radius: float = 1000.0
) -> DataFrame:
    """Detections of the ``days`` days up to ``as_of`` within ``radius`` metres of each cell; 0 if none.

    Repeated detection rows are first collapsed to (point, count), so copies
    cost one distance test; the cell side goes to its 3 x 3 neighbour buckets.
    """
    end = to_date(as_of)
    start = F.date_sub(F.lit(end), days - 1)
    recent = (
        detections.where((F.col("acq_date") >= start) & (F.col("acq_date") <= F.lit(end)))
        .groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    pts = with_utm(recent, "longitude", "latitude", "_de", "_dn")
    centres = with_utm(cells.select("grid_id", "lat", "lon"), "lon", "lat", "_ce0", "_cn0").select("grid_id", "_ce0", "_cn0")
    pairs = pairs_within_radius(centres, pts, radius, ("_ce0", "_cn0"), ("_de", "_dn"))
    counts = pairs.groupBy("grid_id").agg(F.sum("_w").alias("firs_hotspots"))
    return cells.select("grid_id").join(counts, "grid_id", "left").select(
        "grid_id", F.coalesce("firs_hotspots", F.lit(0)).cast("bigint").alias("firs_hotspots")
    )


def hotspots_within_radius(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Detections of the last three days within 1 km of each grid cell."""
    t = Tables(spark, data_dir)
    return count_hotspots(t.grid_cells, t.detections, as_of, days)


# --- the cell training panel ---------------------------------------------------

PANEL_COLUMNS = [
    "grid_id", "date", "ndvi", "temperature", "rainfall", "wind", "dryness_index", "firs_hotspots",
    "fire_Dplus2", "severity_Dplus2",
]


def zone_label_rows(spark: SparkSession, data_dir: str, horizon: int = 2) -> DataFrame:
    """District-days with measures and the fire and severity labels ``horizon`` rows ahead."""
    counts = zp.daily_zone_fire_counts(spark, data_dir)
    panel = zp.fuse_panel(zp.clean_zone_climate(spark, data_dir), zp.interpolate_zone_ndvi_daily(spark, data_dir), counts)
    rows = panel.join(counts.select("district", "date", "fire_flag"), ["district", "date"]).withColumn(
        "severity", severity_from_points(severity_points("temperature", "wind", "rainfall", "ndvi"))
    )
    return ts.lead_labels(
        rows, "district", "date", {"fire_flag": "fire_Dplus2", "severity": "severity_Dplus2"}, horizon
    )


CELLS_PER_TASK = 200


def deal_cells(cells: DataFrame, number: int) -> DataFrame:
    """Deal ``number`` cells to tasks, neighbours together and few to a task, as each will carry a row for every day."""
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, math.ceil(number / CELLS_PER_TASK))
    return cells.repartitionByRange(tasks, "district", "grid_id")


def fan_out(zone_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Copy each district-day to every cell of the district; districts without cells vanish."""
    zone_side = (
        zone_rows.select(
            "district", "date", "ndvi", "temperature", "rainfall", "wind",
            F.lit(None).cast("double").alias("dryness_index"),
            F.col("thermal_count").cast("bigint").alias("firs_hotspots"),
            F.col("fire_Dplus2").cast("int"), F.col("severity_Dplus2").cast("int"),
        )
    )
    return cells.where(F.col("district").isNotNull()).select("grid_id", "district").join(F.broadcast(zone_side), "district").select(
        *PANEL_COLUMNS
    )


def cell_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell training panel: each district-day with its D+2 labels copied to the district's cells."""
    cells = deal_cells(assign_cells_to_zones(spark, data_dir), Tables(spark, data_dir).grid_cells.count())
    return fan_out(zone_label_rows(spark, data_dir), cells)


def cell_panel_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored feature and label tables up to date and return the panel that they make up."""
    features, labels = (store_path(spark, data_dir, name) for name in ("cell-features", "cell-labels"))
    panel = materialize(cell_panel(spark, data_dir))
    write_cell_tables(panel, features, labels)
    return panel


def write_cell_tables(panel: DataFrame, features_path: str, labels_path: str) -> None:
    """Upsert the feature and label tables keyed by (grid_id, date), partitioned by month."""
    from emberwatch.sources.sinks import upsert

    month = F.date_format("date", "yyyy-MM")
    feats = panel.select("grid_id", "date", "ndvi", "temperature", "rainfall", "wind", "dryness_index", "firs_hotspots")
    labels = panel.select("grid_id", "date", "fire_Dplus2", "severity_Dplus2")
    upsert(feats.withColumn("month", month), features_path, ["grid_id", "date"], ["month"])
    upsert(labels.withColumn("month", month), labels_path, ["grid_id", "date"], ["month"])


# --- splits and weights ------------------------------------------------------------


def days_in_order(panel: DataFrame) -> list[tuple[dt.date, int, int, int]]:
    """Per day, in order: the date, its rows, the rows before it, and its High rows. Their number grows with the calendar only."""
    high = F.count_if(F.col("severity_Dplus2") == 2) if "severity_Dplus2" in panel.columns else F.lit(0)
    days = panel.groupBy("date").agg(F.count("*").alias("n"), high.alias("high")).orderBy(F.asc_nulls_last("date")).collect()
    before = accumulate((day.n for day in days), initial=0)
    return [(day.date, day.n, start, day.high) for day, start in zip(days, before)]


def rank_days(panel: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The rows of the given days with their position by cell within the day, ranked in parts by the head of the cell's name."""
    chosen = panel.where(reduce(or_, [F.col("date").eqNullSafe(F.lit(date)) for date in dates], F.lit(False)))
    return number_rows(chosen, ["grid_id"], F.substring("grid_id", 1, 9), partition=["date"])


def ordered_split_of(panel: DataFrame, test_frac: float = 0.2) -> DataFrame:
    """Rows with ``is_train`` for the first ``1 - test_frac`` share by (date, grid_id).

    Counts per day tell on which day the cut falls; only that day is ranked.
    """
    panel = materialize(panel)
    days = days_in_order(panel)
    cut = math.floor((1.0 - test_frac) * sum(n for _, n, _, _ in days) + 1e-9)
    split = [(date, before) for date, n, before, _ in days if before < cut < before + n]
    earlier = [date for date, n, before, _ in days if before + n <= cut]
    whole = F.coalesce(F.col("date") <= F.lit(earlier[-1]), F.lit(earlier[-1] is None)) if earlier else F.lit(False)
    if not split:
        return panel.withColumn("is_train", whole)
    (date, before), = split
    ranked = rank_days(panel, [date]).withColumn("is_train", F.col("pos") < cut - before).drop("pos")
    return panel.where(~F.col("date").eqNullSafe(F.lit(date))).withColumn("is_train", whole).unionByName(ranked)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80 percent of panel rows by (date, grid_id) train, the rest test."""
    return ordered_split_of(cell_panel(spark, data_dir)).select("grid_id", "date", "is_train")


def min_class_cut(panel: DataFrame, min_count: int = 500, test_frac: float = 0.2, step_frac: float = 0.02) -> DataFrame:
    """Step the cut back from 80 percent until the test rows hold ``min_count`` High rows or half remains.

    High rows are counted per day; only the days on which a candidate cut
    falls are ranked.
    """
    panel = materialize(panel)
    days = days_in_order(panel)
    n = sum(size for _, size, _, _ in days)
    half, step = math.floor(0.5 * n), max(math.floor(step_frac * n), 1)
    cuts = [math.floor((1.0 - test_frac) * n + 1e-9)]
    while cuts[-1] > half:
        cuts.append(cuts[-1] - step)
    places = [next(((date, cut - before) for date, size, before, _ in days if before <= cut < before + size), (None, 0)) for cut in cuts]
    ranked = rank_days(panel, list({date for date, _ in places})).where(F.col("severity_Dplus2") == 2)
    within = ranked.agg(*[F.count_if(F.col("date").eqNullSafe(F.lit(date)) & (F.col("pos") >= place)) for date, place in places]).first()
    highs = [same_day + sum(high for _, _, before, high in days if before > cut) for cut, same_day in zip(cuts, within)]
    cut, high = next((found for found in zip(cuts, highs) if found[1] >= min_count), (cuts[-1], highs[-1]))
    return panel.sparkSession.createDataFrame([(n, cut, high)], "n bigint, cut bigint, test_high bigint")


def min_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-test cut leaving at least 500 High rows in test, stepped back from 80 percent."""
    return min_class_cut(cell_panel(spark, data_dir))


def stratified_split(df: DataFrame, keys: list[str], label: str, test_frac: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test_frac * m)`` test rows within each label value of m rows.

    The choice depends only on the row keys and the seed: rows are ordered by
    a seeded hash of the keys (keys break ties) and ranked per label through
    hash-prefix buckets, so no label is ranked in a single task.
    """
    df = materialize(df)
    h = hash_order(keys, seed)
    ranked = number_rows(df.withColumn("_h", h), ["_h", *keys], hash_bucket(F.col("_h")), partition=[label])
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = F.coalesce(
        *[F.when(F.col(label) == F.lit(k), F.lit(math.ceil(test_frac * m - 1e-9))) for k, m in sizes.items() if k is not None],
        F.lit(0),
    ) if sizes else F.lit(0)
    return ranked.withColumn("is_test", F.col("pos") < quota).drop("_h", "pos")


def random_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, repeatable 30 percent hold-out of the cell panel stratified by fire label."""
    panel = cell_panel(spark, data_dir).select("grid_id", "date", "fire_Dplus2")
    return stratified_split(panel, ["grid_id", "date"], "fire_Dplus2").select("grid_id", "date", "fire_Dplus2", "is_test")


def class_weight_table(df: DataFrame, label: str) -> DataFrame:
    """Weights under both schemes: ``positive`` (label 1 gets neg / max(1, pos)) and ``balanced``."""
    c = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos"))
    total = F.col("neg") + F.col("pos")
    def row(scheme, label, n, weight):
        return F.struct(
            F.lit(scheme).alias("scheme"), F.lit(label).alias("label"), n.alias("n"), weight.cast("double").alias("weight")
        )

    rows = F.array(
        row("positive", 0, F.col("neg"), F.lit(1.0)),
        row("positive", 1, F.col("pos"), F.col("neg") / F.greatest(F.lit(1), F.col("pos"))),
        row("balanced", 0, F.col("neg"), total / (F.lit(2.0) * F.greatest(F.lit(1), F.col("neg")))),
        row("balanced", 1, F.col("pos"), total / (F.lit(2.0) * F.greatest(F.lit(1), F.col("pos")))),
    )
    return c.select(F.inline(rows)).select(
        "scheme", F.col("label").cast("int"), F.col("n").cast("bigint"), F.col("weight").cast("double")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-label class weights of the panel's training rows under both schemes."""
    split = ordered_split_of(cell_panel(spark, data_dir))
    return class_weight_table(split.where("is_train"), "fire_Dplus2")


# --- temporal features per cell ----------------------------------------------------

BASE6 = ["ndvi", "temperature", "rainfall", "wind", "dryness_index", "firs_hotspots"]
PRESETS = {
    "v2": BASE6 + [
        "rain_3d_sum", "rain_7d_sum", "temp_7d_mean", "dry_7d_mean", "ndvi_7d_mean", "hotspots_lag1", "dry_lag1",
        "temp_lag1", "temp_anom", "dry_anom", "dist_fire_7d", "dist_fire_30d",
    ],
    "v4": BASE6 + ["ndvi_lag1", "dry_lag1", "elevation", "slope", "aspect"],
    "backtest": BASE6 + [
        "rain_7d_sum", "temp_7d_mean", "dry_7d_mean", "hotspots_lag1", "dry_lag1", "temp_anom", "dry_anom",
    ],
    "serving": BASE6 + ["dry_lag1"],
}
PRESETS["v3"] = PRESETS["v2"]


TERRAIN = ("elevation", "slope", "aspect")


def temporal_features(panel: DataFrame, zone_flags: DataFrame | None, preset: str = "v3", key: str = "grid_id") -> DataFrame:
    """Rolling, lag, anomaly and district fire-history features over each ``key``'s dated rows.

    District fire history counts fire days in the 7 and 30 calendar days
    before each date (labels already known on the day); missing values become
    0 as the models expect. Terrain is left to the caller, who knows the cells.
    """
    order = "date"
    out = ts.rolling(panel, key, order, "rainfall", 3, "sum", "rain_3d_sum")
    out = ts.rolling(out, key, order, "rainfall", 7, "sum", "rain_7d_sum")
    out = ts.rolling(out, key, order, "temperature", 7, "mean", "temp_7d_mean")
    out = ts.rolling(out, key, order, "dryness_index", 7, "mean", "dry_7d_mean")
    out = ts.rolling(out, key, order, "ndvi", 7, "mean", "ndvi_7d_mean")
    out = ts.add_lags(
        out, key, order, ["firs_hotspots", "dryness_index", "temperature", "ndvi"],
        names={"firs_hotspots": "hotspots_lag1", "dryness_index": "dry_lag1", "temperature": "temp_lag1", "ndvi": "ndvi_lag1"},
    )
    out = out.withColumns(
        {
            "temp_anom": F.col("temperature") - F.col("temp_7d_mean"),
            "dry_anom": F.col("dryness_index") - F.col("dry_7d_mean"),
        }
    )
    if zone_flags is not None and "district" in out.columns:
        hist = ts.zone_fire_history(zone_flags, "district", "date", "fire_flag").select(
            "district", "date", "dist_fire_7d", "dist_fire_30d"
        )
        out = out.join(hist, ["district", "date"], "left")
    feats = [c for c in PRESETS[preset] if c not in TERRAIN]
    if missing := [c for c in feats if c not in out.columns]:
        raise ValueError(f"the panel has no source for {', '.join(missing)}")
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feats})


def cell_temporal_features(spark: SparkSession, data_dir: str, preset: str = "v3") -> DataFrame:
    """Rolling, lag, anomaly and district fire-history features per cell-day for a model preset.

    Every cell of a district carries the district's dated rows, so the
    windows run once per district over (districts x days) rows and the
    finished features are fanned out to the cells; the cell panel itself is
    never sorted or shuffled by cell.
    """
    cells = assign_cells_to_zones(spark, data_dir)
    zone_rows = zone_label_rows(spark, data_dir).select(
        "district", "date", "ndvi", "temperature", "rainfall", "wind",
        F.lit(None).cast("double").alias("dryness_index"),
        F.col("thermal_count").cast("bigint").alias("firs_hotspots"),
        F.col("fire_Dplus2").cast("int"), F.col("severity_Dplus2").cast("int"),
    )
    flags = zp.daily_zone_fire_counts(spark, data_dir).select("district", "date", "fire_flag")
    cols = [*PRESETS[preset], "fire_Dplus2", "severity_Dplus2"]
    per_zone = [c for c in cols if c not in TERRAIN]
    feats = temporal_features(zone_rows, flags, preset, key="district").select("district", "date", *per_zone)
    cells = cells.where(F.col("district").isNotNull()).select("grid_id", "district")
    if len(per_zone) < len(cols):
        from emberwatch.plans.raster import sample_buffers  # that module builds on this one

        cells = cells.join(sample_buffers(spark, data_dir), "grid_id", "left").fillna(0.0, list(TERRAIN))
    cells = deal_cells(cells, Tables(spark, data_dir).grid_cells.count())
    return cells.join(F.broadcast(feats), "district").select("grid_id", "date", *cols)
