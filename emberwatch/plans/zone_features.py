"""Derived district-day features, labels, sequences and the training matrix.

All jobs start from the fused district panel, which is bounded by
(districts x days). Every window is partitioned by district and ordered by
date, so the panel is exchanged once by district and the windows share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.columns import severity_from_points, severity_points
from emberwatch.operators import cleaning, timeseries as ts
from emberwatch.plans import zone_panel as zp
from emberwatch.plans.common import PERIOD_END
from emberwatch.session import materialize
from emberwatch.sources.tables import Tables

KEY, ORDER = "district", "date"
MEASURES = ["temperature", "rainfall", "wind", "ndvi", "thermal_count"]
SEQUENCE_INPUTS = ["ndvi", "thermal_count", "temperature", "rainfall", "wind"]


def severity_labels(panel: DataFrame) -> DataFrame:
    pts = severity_points("temperature", "wind", "rainfall", "ndvi")
    return panel.select(KEY, ORDER, pts.alias("points")).withColumn("severity", severity_from_points("points"))


def zone_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based severity class (0 Low, 1 Moderate, 2 High) per district and day."""
    return severity_labels(zp.fuse_zone_panel(spark, data_dir))


def lag_delta_features(panel: DataFrame) -> DataFrame:
    out = ts.add_deltas(panel, KEY, ORDER, ["ndvi", "wind"], first_fill=0.0, names={"ndvi": "ndvi_drop", "wind": "wind_surge"})
    out = ts.add_lags(out, KEY, ORDER, ["thermal_count"], fill=0.0, names={"thermal_count": "thermal_lag"})
    out = ts.add_lags(out, KEY, ORDER, ["ndvi", "rainfall"])
    return out


def zone_lag_delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day changes and previous-row values per district."""
    return lag_delta_features(zp.fuse_zone_panel(spark, data_dir)).select(
        KEY, ORDER, "ndvi_drop", "wind_surge", "thermal_lag", "ndvi_lag1", "rainfall_lag1"
    )


def rolling_features(panel: DataFrame) -> DataFrame:
    out = ts.rolling(panel, KEY, ORDER, "rainfall", 7, "mean", "rainfall_7d")
    for c in ["rainfall", "wind", "ndvi"]:
        out = ts.rolling(out, KEY, ORDER, c, 3, "mean", f"{c}_3d")
    return out.withColumn("rainfall_deficit", F.col("rainfall_7d") - F.col("rainfall"))


def zone_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing row-window means and the rainfall deficit per district."""
    return rolling_features(zp.fuse_zone_panel(spark, data_dir)).select(
        KEY, ORDER, "rainfall_7d", "rainfall_deficit", "rainfall_3d", "wind_3d", "ndvi_3d"
    )


def strict_roll_and_ewma(panel: DataFrame) -> DataFrame:
    out = ts.rolling_strict(panel, KEY, ORDER, "ndvi", 3, "ndvi_roll3")
    out = ts.rolling_strict(out, KEY, ORDER, "thermal_count", 3, "thermal_roll3")
    return ts.ewma(out, KEY, ORDER, "thermal_count", span=3, out="thermal_ema3")


def zone_strict_roll_and_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict three-row means and the span-3 exponentially weighted fire count."""
    return strict_roll_and_ewma(zp.fuse_zone_panel(spark, data_dir)).select(
        KEY, ORDER, "ndvi_roll3", "thermal_roll3", "thermal_ema3"
    )


CLIPPED = ["rainfall", "thermal_count", "temperature", "wind"]


def winsorize_zone_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall, fire count, temperature and wind clipped to their global 1st and 99th percentiles."""
    return cleaning.winsorize(zp.fuse_zone_panel(spark, data_dir), CLIPPED).select(
        KEY, ORDER, "rainfall", "thermal_count", "temperature", "wind", "ndvi"
    )


NORM_ORDER = ["ndvi", "rainfall", "temperature", "wind", "thermal_count"]


def zscore_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district z-scores (sample deviation + 1e-6) of the clipped panel's five measures."""
    clipped = winsorize_zone_measures(spark, data_dir)
    return cleaning.zscore(clipped, NORM_ORDER, by=KEY).select(KEY, ORDER, *[f"{c}_norm" for c in NORM_ORDER])


SCALED_GLOBAL = ["ndvi_drop", "wind_surge", "thermal_lag", "rainfall_deficit"]


def standard_scale_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived features standardised over the whole panel with the population deviation."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    feats = materialize(rolling_features(lag_delta_features(panel)))
    return cleaning.standard_scale(feats, SCALED_GLOBAL).select(KEY, ORDER, *SCALED_GLOBAL)


def minmax_scale_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire counts scaled to 0-1 within each district."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    return cleaning.minmax_scale(panel, ["thermal_count"], by=KEY, eps=1e-6, names={"thermal_count": "thermal_scaled"}).select(
        KEY, ORDER, "thermal_scaled"
    )


def zone_fire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire days in the 7 and 30 calendar days before each district-day."""
    counts = zp.daily_zone_fire_counts(spark, data_dir)
    return ts.zone_fire_history(counts, KEY, ORDER, "fire_flag").select(KEY, ORDER, "dist_fire_7d", "dist_fire_30d")


def zone_sequence_windows(spark: SparkSession, data_dir: str, length: int = 14) -> DataFrame:
    """Windows of the 14 preceding rows per district with the row's fire count as target."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    return ts.make_sequences(panel, KEY, ORDER, SEQUENCE_INPUTS, length).select(
        KEY, ORDER, "x", F.col("thermal_count").alias("y")
    )


def latest_zone_sequences(spark: SparkSession, data_dir: str, as_of=PERIOD_END, length: int = 14) -> DataFrame:
    """The last 14-row window per district that has a row on ``as_of``."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    return ts.latest_sequence(panel, KEY, ORDER, SEQUENCE_INPUTS, F.lit(as_of).cast("date"), length)


# --- the training matrix -------------------------------------------------------

STEP5_SCALED = [
    "ndvi_drop",
    "wind_surge",
    "rainfall_deficit",
    "thermal_lag",
    "rainfall_3d",
    "wind_3d",
    "ndvi_3d",
    "thermal_scaled",
    "dry_heat_index",
    "veg_stress_index",
]

MATRIX_COLUMNS = [
    "date", "district", "temperature", "rainfall", "wind_u", "wind_v", "wind", "ndvi", "thermal_count",
    "ndvi_drop", "wind_surge", "rainfall_7d", "rainfall_deficit", "thermal_lag", "rainfall_3d", "wind_3d",
    "ndvi_3d", "thermal_scaled", "surge_label", "dry_heat_index", "veg_stress_index", "ndvi_norm",
    "rainfall_norm", "temperature_norm", "wind_norm", "thermal_count_norm", "ndvi_lag1", "thermal_lag1",
    "rainfall_lag1", "ndvi_roll3", "thermal_roll3", "thermal_ema3", "month", "dayofweek",
]


def training_matrix(
    climate: DataFrame,
    ndvi_daily: DataFrame,
    counts: DataFrame,
    expected_districts: DataFrame | None = None,
    placeholders: bool = False,
) -> DataFrame:
    """The 34-column district-day matrix, steps in the order later steps depend on.

    1. fuse and fill; 2. features from unclipped values; 3. clip; 4. per-district
    z-scores; 5. global standard scaling of the step-2 features; 6. lags,
    strict rolls and EWMA from clipped values, calendar parts; 7. drop
    incomplete rows, optionally add flagged placeholder rows for districts a
    source lacks.
    """
    fused = zp.fuse_panel(climate, ndvi_daily, counts)
    panel = fused.join(climate.select(KEY, ORDER, "wind_u", "wind_v"), [KEY, ORDER], "left")
    panel = ts.fill_forward_back(panel, KEY, ORDER, ["wind_u", "wind_v"])
    # step 2
    out = rolling_features(lag_delta_features(panel)).drop("ndvi_lag1", "rainfall_lag1")
    out = cleaning.minmax_scale(out, ["thermal_count"], by=KEY, eps=1e-6, names={"thermal_count": "thermal_scaled"})
    out = ts.surge_label(out, KEY, ORDER, "thermal_count", lead=1)
    out = out.withColumns(
        {
            "dry_heat_index": F.col("temperature") * F.col("rainfall_deficit"),
            "veg_stress_index": F.col("ndvi_drop") * F.col("wind"),
        }
    )
    # steps 3-5: two global statistics passes read a materialized panel
    out = cleaning.winsorize(out, CLIPPED)
    out = cleaning.zscore(out, NORM_ORDER, by=KEY)
    out = cleaning.standard_scale(materialize(out), STEP5_SCALED)
    # step 6
    out = ts.add_lags(out, KEY, ORDER, ["ndvi", "thermal_count", "rainfall"])
    out = out.withColumnRenamed("thermal_count_lag1", "thermal_lag1")
    out = strict_roll_and_ewma(out)
    out = out.withColumns({"month": F.month(ORDER), "dayofweek": F.weekday(ORDER)})
    matrix = out.select(*MATRIX_COLUMNS).na.drop()
    if not placeholders or expected_districts is None:
        return matrix
    return inject_placeholders(matrix, expected_districts)


def inject_placeholders(
    rows: DataFrame, expected: DataFrame, n: int = 14, donor: str | None = None, zeroed: Sequence[str] = ("surge_label", *MEASURES, *STEP5_SCALED)
) -> DataFrame:
    """Copy a donor district's last ``n`` rows for each expected district without any.

    The copies carry zeros in the columns ``zeroed`` and ``is_placeholder =
    true`` so they are never mistaken for real rows. The donor is the first
    district by name unless another is given.
    """
    rows = materialize(rows)
    # District names are few (one per boundary polygon), so they travel as literals.
    missing = [r[0] for r in expected.select(KEY).subtract(rows.select(KEY)).collect()]
    donor = donor or rows.agg(F.min(KEY)).first()[0]
    marked = rows.withColumn("is_placeholder", F.lit(False))
    if not missing or donor is None:
        return marked
    tail = rows.where(F.col(KEY) == F.lit(donor)).orderBy(F.desc(ORDER)).limit(n)
    copies = tail.withColumn(KEY, F.explode(F.array(*[F.lit(m) for m in missing]))).withColumns(
        {c: F.lit(0).cast(rows.schema[c].dataType) for c in zeroed}
    )
    return marked.unionByName(copies.withColumn("is_placeholder", F.lit(True)))


def complete_panel(panel: DataFrame, surge: DataFrame, zones: DataFrame, donor: str | None = None) -> DataFrame:
    """Complete panel rows with their surge label, and placeholders for districts of ``zones`` that have none."""
    labelled = panel.select(KEY, ORDER, *MEASURES).join(surge.select(KEY, ORDER, "surge_label"), [KEY, ORDER], "left")
    rows = labelled.na.drop(subset=MEASURES).withColumns(
        {"thermal_count": F.col("thermal_count").cast("double"), "surge_label": F.coalesce("surge_label", F.lit(0)).cast("int")}
    )
    return inject_placeholders(rows, zones, donor=donor, zeroed=["surge_label", *MEASURES])


def complete_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district panel ready for models, with rows for every district: those that lack a whole source get marked placeholders."""
    return complete_panel(zp.fuse_zone_panel(spark, data_dir), zp.zone_fire_surge(spark, data_dir), Tables(spark, data_dir).zones)


def zone_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34-column district-day training matrix from climate, vegetation and fire counts."""
    return training_matrix(
        zp.clean_zone_climate(spark, data_dir),
        zp.interpolate_zone_ndvi_daily(spark, data_dir),
        zp.daily_zone_fire_counts(spark, data_dir),
    )


SEQUENCE_FEATURES = [
    "ndvi", "thermal_count", "temperature", "rainfall", "wind", "ndvi_drop", "wind_surge",
    "rainfall_deficit", "thermal_lag", "thermal_scaled", "rainfall_3d", "wind_3d", "ndvi_3d",
]


def sequence_dataset(spark: SparkSession, data_dir: str, length: int = 14) -> DataFrame:
    """14-row windows of 13 per-district min-max scaled features.

    Sources are fused by inner join (district-days present in all three),
    features derived, each feature scaled to 0-1 within its district, and each
    row with 14 preceding rows becomes one window. Targets: the row's scaled
    fire count (``y_reg``) and its same-day surge label (``y_cls``).
    """
    climate = zp.clean_zone_climate(spark, data_dir).select(KEY, ORDER, "temperature", "rainfall", "wind")
    ndvi = zp.interpolate_zone_ndvi_daily(spark, data_dir)
    counts = zp.daily_zone_fire_counts(spark, data_dir).select(
        KEY, ORDER, F.col("thermal_count").cast("double").alias("thermal_count")
    )
    panel = climate.join(ndvi, [KEY, ORDER]).join(counts, [KEY, ORDER])
    feats = rolling_features(lag_delta_features(panel))
    feats = cleaning.minmax_scale(feats, ["thermal_count"], by=KEY, eps=1e-6, names={"thermal_count": "thermal_scaled"})
    feats = ts.surge_label(feats, KEY, ORDER, "thermal_count", lead=0, out="y_cls")
    scaled = cleaning.minmax_scale(feats, [c for c in SEQUENCE_FEATURES if c != "thermal_scaled"], by=KEY)
    windows = ts.make_sequences(scaled, KEY, ORDER, SEQUENCE_FEATURES, length)
    return windows.select(KEY, ORDER, "x", F.col("thermal_scaled").alias("y_reg"), "y_cls")


def latest_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready district features for the latest day all three sources share.

    Outer fusion of the day's rows, gaps filled with the district's all-history
    mean and then the day's mean over districts, measures min-max scaled and
    z-scored across districts, calendar parts added, incomplete rows dropped.
    """
    day = zp.latest_common_date(spark, data_dir).first()["date"]
    climate = zp.clean_zone_climate(spark, data_dir).select(KEY, ORDER, "temperature", "rainfall", "wind")
    ndvi = zp.clean_zone_ndvi(spark, data_dir)
    t = Tables(spark, data_dir)
    counts = zp.fire_counts(t.detections, t.zones, day, day).select(
        KEY, ORDER, F.col("thermal_count").cast("double").alias("thermal_count")
    )
    history = climate.join(ndvi, [KEY, ORDER], "full")
    on_day = (
        climate.where(F.col(ORDER) == F.lit(day))
        .join(ndvi.where(F.col(ORDER) == F.lit(day)), [KEY, ORDER], "full")
        .join(counts, [KEY, ORDER], "full")
    )
    filled = cleaning.impute_group_mean(on_day, history, KEY, ORDER, ["temperature", "rainfall", "wind", "ndvi"])
    scaled = cleaning.minmax_scale(filled, MEASURES, names={c: f"{c}_scaled" for c in MEASURES})
    normed = cleaning.zscore(scaled, MEASURES)
    return normed.withColumns({"month": F.month(ORDER), "dayofweek": F.weekday(ORDER)}).na.drop()
