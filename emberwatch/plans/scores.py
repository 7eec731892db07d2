"""Scores, evaluation reports, published predictions and alerts for districts.

The district jobs here score every district-day with a transparent rule
derived from the weekly detection total (``thermal_7d / (thermal_7d + 10)``)
and the severity rule's points, so the evaluation, publishing and alerting
steps can run without a trained model; a fitted model's scores plug into
the same functions (they take any DataFrame with the named columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.functions.columns import SEVERITY_ACTIONS, canonical_name, recode
from emberwatch.operators import metrics
from emberwatch.operators.cleaning import minmax_scale
from emberwatch.operators.timeseries import rolling
from emberwatch.plans import zone_features as zf
from emberwatch.plans import zone_panel as zp
from emberwatch.plans.common import DEFAULT_AS_OF
from emberwatch.session import materialize, store_path
from emberwatch.sources.sinks import export_csv, upsert
from emberwatch.sources.tables import Tables

KEY, ORDER = "district", "date"
FIRE_CUT = 0.3
MODEL_VERSION = "v3"


def weekly_score(thermal_7d: str = "thermal_7d"):
    """Rule score in [0, 1) rising with the weekly detection total."""
    t = F.col(thermal_7d).cast("double")
    return t / (t + F.lit(10.0))


def surge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district-day of the surge panel with its rule score."""
    return zp.zone_fire_surge(spark, data_dir).withColumn("score", weekly_score())


# --- evaluation --------------------------------------------------------------


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual surge label against the rule forecast (score >= 0.3), all four cells."""
    s = surge_scores(spark, data_dir).withColumn("predicted", (F.col("score") >= FIRE_CUT).cast("int"))
    return metrics.confusion_matrix(s, "surge_label", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the rule forecast of surges."""
    s = surge_scores(spark, data_dir).withColumn("predicted", (F.col("score") >= FIRE_CUT).cast("int"))
    return metrics.classification_report(s, "surge_label", "predicted")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score cut with the best F1 for the surge label."""
    return metrics.best_f1_threshold(surge_scores(spark, data_dir), "surge_label", "score")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the surge score at cuts 0.5 to 0.9."""
    return metrics.threshold_sweep(surge_scores(spark, data_dir), "surge_label", "score")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day fire count against the weekly mean as forecast, with MSE and MAE."""
    s = zp.zone_fire_surge(spark, data_dir)
    w = Window.partitionBy(KEY).orderBy(ORDER)
    pairs = s.select(
        KEY, ORDER, F.lead("thermal_count").over(w).alias("actual"), (F.col("thermal_7d") / F.lit(7.0)).alias("predicted")
    ).where(F.col("actual").isNotNull())
    return metrics.regression_report(pairs, [KEY, ORDER], "actual", "predicted")


# --- smoothing and alerts ------------------------------------------------------


def smooth(df: DataFrame, prob: str = "probability", n: int = 3, threshold: float = 0.6) -> DataFrame:
    """Trailing ``n``-row mean of probabilities within each district; ``predicted = smoothed > threshold``."""
    out = rolling(df, KEY, ORDER, prob, n, "mean", "smoothed_prob")
    return out.withColumn("predicted", (F.col("smoothed_prob") > threshold).cast("int"))


def smooth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day smoothed surge probability per district with a flag above 0.6."""
    s = zp.zone_fire_surge(spark, data_dir).select(KEY, ORDER, weekly_score().alias("probability"))
    return smooth(s).select(KEY, ORDER, "probability", "smoothed_prob", "predicted")


def surge_alert_rows(scored: DataFrame, threshold: float = 0.8) -> DataFrame:
    return scored.where(F.col("probability") > threshold).select(
        KEY,
        ORDER,
        "probability",
        F.lit("Surge Alert").alias("alert_type"),
        F.lit("Predicted surge risk exceeds threshold").alias("message"),
    )


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-days whose surge probability exceeds 0.8; they replace the stored alert table."""
    path = store_path(spark, data_dir, "surge-alerts")
    write_alerts(surge_alert_rows(smooth_scores(spark, data_dir)), path)
    return spark.read.parquet(path)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Replace the alert table with the given rows."""
    alerts.write.mode("overwrite").parquet(path)


def ensemble_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert where the sequence forecast and the classifier agree; also the 60/40 blend."""
    s = zp.zone_fire_surge(spark, data_dir).withColumn("probability", weekly_score())
    s = minmax_scale(s, ["thermal_7d"], by=KEY, eps=1e-6, names={"thermal_7d": "regressor"})
    s = smooth(s).withColumn("classifier", (F.col("probability") >= FIRE_CUT).cast("int"))
    return s.select(
        KEY,
        ORDER,
        "regressor",
        "classifier",
        ((F.col("regressor") > 0.6) & (F.col("classifier") == 1)).alias("alert"),
        (F.lit(0.6) * F.col("smoothed_prob") + F.lit(0.4) * F.col("regressor") > 0.6).alias("blend_alert"),
    )


# --- cascade, published predictions, serving queries ------------------------------------

SEVERITY_ORDER = ["Low", "Moderate", "High"]


def cascade(df: DataFrame, fire_prob: str = "fire_prob", cut: float = FIRE_CUT, inclusive: bool = True) -> DataFrame:
    """Fire cut first; the severity class (first largest probability) only for fire-positive rows."""
    positive = F.col(fire_prob) >= cut if inclusive else F.col(fire_prob) > cut
    probs = F.array("prob_low", "prob_moderate", "prob_high")
    idx = F.array_position(probs, F.array_max(probs)) - 1
    name = recode(idx.cast("int"), dict(enumerate(SEVERITY_ORDER)))
    return df.withColumns({"fire_pred": positive.cast("int")}).withColumn(
        "severity_pred", F.when(F.col("fire_pred") == 1, name)
    )


def score_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-scored cascade forecast per district-day: fire cut, then severity for positives."""
    surge = zp.zone_fire_surge(spark, data_dir)
    panel = zp.fuse_zone_panel(spark, data_dir)
    labels = zf.severity_labels(panel)
    pts = F.col("points").cast("double")
    scored = surge.join(labels, [KEY, ORDER]).select(
        KEY,
        ORDER,
        weekly_score().alias("fire_prob"),
        ((F.lit(4.0) - pts) / F.lit(6.0)).alias("prob_low"),
        (F.lit(1.0) / F.lit(3.0)).alias("prob_moderate"),
        (pts / F.lit(6.0)).alias("prob_high"),
    )
    return cascade(scored).select(
        KEY, ORDER, "fire_prob", "fire_pred", "prob_low", "prob_moderate", "prob_high", "severity_pred"
    )


def publish(scored: DataFrame, version: str = MODEL_VERSION, keys=(KEY, ORDER)) -> DataFrame:
    """Rows as published: keys, forecast date (+2 days), severity name, probabilities, model version."""
    return scored.select(
        *keys,
        F.date_add(ORDER, 2).alias("forecast_date"),
        "fire_prob",
        "severity_pred",
        F.lit(0.0).alias("prob_low"),
        "prob_moderate",
        "prob_high",
        F.lit(version).alias("model_version"),
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """District predictions with forecast date, severity and model version."""
    return publish(score_cascade(spark, data_dir))


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the district predictions: upsert the stored table, export a CSV of the same rows and return them."""
    rows = materialize(predictions(spark, data_dir))
    month = F.date_format(ORDER, "yyyy-MM")
    upsert(rows.withColumn("month", month), store_path(spark, data_dir, "predictions"), [KEY, ORDER], ["month"])
    export_csv(rows, store_path(spark, data_dir, "predictions-csv"))
    return rows


def severity_alerts(spark: SparkSession, data_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """The day's High-severity predictions with the probability of High and the recommended action."""
    return (
        predictions(spark, data_dir)
        .where((F.col(ORDER) == F.lit(day).cast("date")) & (F.col("severity_pred") == "High"))
        .select(KEY, ORDER, "prob_high", recode("severity_pred", SEVERITY_ACTIONS).alias("action"))
    )


def zone_risk_layer(spark: SparkSession, data_dir: str, day=DEFAULT_AS_OF) -> DataFrame:
    """Every district polygon part with the day's risk and severity; unscored districts kept."""
    preds = (
        predictions(spark, data_dir)
        .where(F.col(ORDER) == F.lit(day).cast("date"))
        .select(canonical_name(KEY).alias("_k"), "fire_prob", "severity_pred")
    )
    zones = Tables(spark, data_dir).zones.select(KEY, "part").withColumn("_k", canonical_name(KEY))
    return zones.join(preds, "_k", "left").select(KEY, "part", "fire_prob", "severity_pred")


def zone_trend(spark: SparkSession, data_dir: str, district: str = "Aranmoor") -> DataFrame:
    """Long-form series of one district's fire probability and probability of High."""
    preds = predictions(spark, data_dir).where(canonical_name(KEY) == canonical_name(F.lit(district)))
    return preds.select(ORDER, "fire_prob", "prob_high").unpivot(
        ORDER, ["fire_prob", "prob_high"], "measure", "value"
    )


DRIVER_NAMES = ["ndvi", "rainfall", "temperature", "wind", "thermal_count"]


def top_drivers_of(df: DataFrame, contribution_cols: list[str], names: list[str], k: int = 3) -> DataFrame:
    """Comma-joined names of the ``k`` largest absolute contributions (ties to the earlier name, NULL last)."""
    items = F.array(
        *[
            F.struct(
                F.col(c).isNull().cast("int").alias("_null"),
                (-F.abs(F.col(c))).alias("_neg"),
                F.lit(i).alias("_i"),
                F.lit(n).alias("_name"),
            )
            for i, (c, n) in enumerate(zip(contribution_cols, names))
        ]
    )
    top = F.slice(F.array_sort(items), 1, k)
    return df.withColumn("drivers", F.array_join(F.transform(top, lambda s: s["_name"]), ", "))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each surge day, the three measures with the largest absolute z-score."""
    norms = zf.zscore_by_zone(spark, data_dir)
    surges = zp.zone_fire_surge(spark, data_dir).where(F.col("surge_label") == 1).select(KEY, ORDER)
    rows = norms.join(surges, [KEY, ORDER], "left_semi")
    return top_drivers_of(rows, [f"{n}_norm" for n in DRIVER_NAMES], DRIVER_NAMES).select(KEY, ORDER, "drivers")
