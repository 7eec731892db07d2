"""Model jobs: the two-day-ahead cell fire and severity models, the district
surge models, the sequence regressor, the stacked model, evaluation and the
operational forecast.

Training jobs fit a model and save it under its name and version. Jobs that
explain, rank or serve a model load what is saved, in any later session too,
and only fit the current version where none is.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import cache, partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.operators import metrics
from emberwatch.operators import ml
from emberwatch.operators.cleaning import auto_rescale, standard_scale
from emberwatch.operators.ordering import hash_bucket, hash_order, number_rows
from emberwatch.plans import cells as cp
from emberwatch.plans import forecasts as fc
from emberwatch.plans import raster as rp
from emberwatch.plans import zone_features as zf
from emberwatch.plans import zone_panel as zp
from emberwatch.plans.common import DEFAULT_AS_OF, to_date
from emberwatch.session import materialize, store_path
from emberwatch.sources.sinks import path_exists
from emberwatch.sources.tables import Tables

FIRE_FEATURES = ["ndvi", "temperature", "rainfall", "wind", "dryness_index", "firs_hotspots", "elevation", "slope", "aspect"]
MODEL_VERSION = "v3"
FIRE_CUT = 0.3

def model_dir(spark: SparkSession, data_dir: str, name: str, version: str = MODEL_VERSION) -> str:
    """Where the model of ``name`` and ``version`` fitted to the tables in ``data_dir`` is saved."""
    return store_path(spark, data_dir, "models", name, version)


def trained(spark: SparkSession, data_dir: str, name: str, fit: Callable[[], PipelineModel | float | None]) -> PipelineModel | float | None:
    """Fit a model and save it as the current version."""
    model = fit()
    ml.save_model(model, model_dir(spark, data_dir, name))
    return model


def served(
    spark: SparkSession, data_dir: str, name: str, fit: Callable[[], PipelineModel | float | None], version: str = MODEL_VERSION
) -> PipelineModel | float | None:
    """The saved model of a version; the current one is trained if it isn't there yet."""
    saved = model_dir(spark, data_dir, name, version)
    if path_exists(spark, saved):
        return ml.load_model(saved)
    if version != MODEL_VERSION:
        raise ValueError(f"no {name} model of version {version!r} is saved for {data_dir}")
    return trained(spark, data_dir, name, fit)


# --- the cell panel with terrain, split in time --------------------------------------


def cell_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with terrain attributes and ``is_train`` (first 80 percent by date, cell)."""
    panel = cp.cell_panel(spark, data_dir)
    buffers = rp.sample_buffers(spark, data_dir)
    rows = ml.fill_features(rp.backfill_static(panel, buffers), FIRE_FEATURES)
    return materialize(cp.ordered_split_of(rows))


def fit_fire(rows: DataFrame) -> PipelineModel:
    train = ml.with_weights(rows.where("is_train").withColumn("label", F.col("fire_Dplus2").cast("double")), "label")
    train = ml.placed(ml.alike(train, FIRE_FEATURES, "label"))
    return ml.gbt_pipeline(FIRE_FEATURES, "label", 300, 0.05, 6, weight="weight").fit(train)


def fire_model(
    spark: SparkSession, data_dir: str, version: str = MODEL_VERSION, rows: Callable[[], DataFrame] | None = None
) -> PipelineModel:
    """The saved fire model; ``rows`` gives the training rows, if the caller has them, in case none is saved."""
    rows = rows or partial(cell_training_rows, spark, data_dir)
    return served(spark, data_dir, "fire", lambda: fit_fire(rows()), version)


def actual_rate(probability: str, weight: float) -> Column:
    """The rate of positive rows that a probability stands for, if ``weight`` multiplied their odds in training."""
    return F.try_divide(probability, F.col(probability) + F.lit(weight) * (F.lit(1.0) - F.col(probability)))


def train_fire_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted boosted-tree fire model (D+2) trained on the first 80 percent, scores on the rest."""
    rows = cell_training_rows(spark, data_dir)
    scored = ml.with_probability(rows.where(~F.col("is_train")), trained(spark, data_dir, "fire", lambda: fit_fire(rows)), "fire_prob")
    counts = rows.where("is_train").agg(F.count_if(F.col("fire_Dplus2") == 0).alias("neg"), F.count_if(F.col("fire_Dplus2") == 1).alias("pos")).first()
    calibrated = actual_rate("fire_prob", counts.neg / max(1, counts.pos))
    return scored.select(
        "grid_id",
        "date",
        "fire_Dplus2",
        "fire_prob",
        (F.col("fire_prob") >= FIRE_CUT).cast("int").alias("fire_pred"),
        calibrated.alias("calibrated_prob"),
    )


def fit_severity(rows: DataFrame) -> PipelineModel | float | None:
    """The High-against-Moderate model; a constant when training rows hold one class, None without rows."""
    train = rows.where(F.col("is_train") & (F.col("fire_Dplus2") == 1)).withColumn(
        "label", (F.col("severity_Dplus2") == 2).cast("double")
    )
    labels = {r[0] for r in train.select("label").distinct().collect()}
    if len(labels) < 2:
        return float(labels.pop()) if labels else None
    train = ml.placed(ml.alike(ml.with_weights(train, "label", "balanced"), FIRE_FEATURES, "label"))
    return ml.gbt_pipeline(FIRE_FEATURES, "label", 400, 0.03, 6, weight="weight").fit(train)


def severity_model(
    spark: SparkSession, data_dir: str, version: str = MODEL_VERSION, rows: Callable[[], DataFrame] | None = None
) -> PipelineModel | float | None:
    """The saved severity model; ``rows`` as in ``fire_model``."""
    rows = rows or partial(cell_training_rows, spark, data_dir)
    return served(spark, data_dir, "severity", lambda: fit_severity(rows()), version)


def score_severity(model, rows: DataFrame) -> DataFrame:
    if model is None:
        return rows.withColumns({"prob_high": F.lit(0.0), "prob_moderate": F.lit(0.0), "severity_pred": F.lit("Moderate")})
    out = ml.with_probability(rows, model, "prob_high")
    return out.withColumns(
        {
            "prob_moderate": F.lit(1.0) - F.col("prob_high"),
            "severity_pred": F.when(F.col("prob_high") >= 0.5, "High").otherwise("Moderate"),
        }
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional severity model (High against Moderate) trained on fire-positive rows; test-row scores."""
    rows = cell_training_rows(spark, data_dir)
    model = trained(spark, data_dir, "severity", lambda: fit_severity(rows))
    test = rows.where(~F.col("is_train") & (F.col("fire_Dplus2") == 1))
    return score_severity(model, test).select("grid_id", "date", "severity_Dplus2", "prob_moderate", "prob_high", "severity_pred")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The fire model's features ranked by normalised importance, with the top 15 flagged."""
    gbt = fire_model(spark, data_dir).stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(FIRE_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int")
    )
    return ranked.withColumn("in_top15", F.col("rank") <= top)


def explain_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley attributions of the fire model's log-odds for each test row and feature."""
    from emberwatch.operators.explain import explain_rows

    rows = cell_training_rows(spark, data_dir)
    fire_model(spark, data_dir, rows=lambda: rows)
    return explain_rows(rows.where(~F.col("is_train")), model_dir(spark, data_dir, "fire"), FIRE_FEATURES)


def backtest_severity(spark: SparkSession, data_dir: str, train_year: int = 2022, test_year: int = 2023) -> DataFrame:
    """High-against-rest severity model trained on one year and reported on the next, all rows."""
    rows = cell_training_rows(spark, data_dir).withColumn("label", (F.col("severity_Dplus2") == 2).cast("double"))
    train = rows.where(F.year("date") == train_year)
    test = rows.where(F.year("date") == test_year)
    labels = {r[0] for r in train.select("label").distinct().collect()}
    if len(labels) == 2:
        model = ml.gbt_pipeline(FIRE_FEATURES, "label", 300, 0.03, 6, weight="weight").fit(
            ml.placed(ml.alike(ml.with_weights(train, "label"), FIRE_FEATURES, "label"))
        )
        scored = model.transform(test).withColumn("pred", F.col("prediction").cast("int"))
    else:
        scored = test.withColumn("pred", F.lit(int(next(iter(labels))) if labels else 0))
    return metrics.classification_report(scored.withColumn("label", F.col("label").cast("int")), "label", "pred")


# --- the operational forecast --------------------------------------------------------------


def forecast_cells(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, version: str = MODEL_VERSION) -> DataFrame:
    """D+2 fire and severity forecast per cell from current features, the bucket forecast and the saved models."""
    t = Tables(spark, data_dir)
    training_rows = cache(partial(cell_training_rows, spark, data_dir))
    fire, sev = (model(spark, data_dir, version, training_rows) for model in (fire_model, severity_model))
    feats = rp.enrich(t.grid_cells, t.detections, t.scenes, t.terrain, as_of)
    weather = fc.attach_forecast(t.grid_cells, t.forecast_replies, f"{to_date(as_of)} 00:00:00")
    rows = auto_rescale(feats.join(weather.drop("lat", "lon"), "grid_id"), "ndvi")
    rows = ml.fill_features(rows, FIRE_FEATURES)
    scored = ml.with_probability(rows, fire, "fire_prob")
    scored = scored.withColumn("fire_pred", (F.col("fire_prob") >= FIRE_CUT).cast("int"))
    with_sev = score_severity(sev, scored)
    return with_sev.select(
        "grid_id", "lat", "lon", "ndvi", "temperature", "rainfall", "wind", "dryness_index", "fire_prob", "fire_pred",
        F.when(F.col("fire_pred") == 1, F.col("severity_pred")).alias("severity_pred"),
        F.date_add(F.lit(to_date(as_of)), 2).alias("forecast_date"),
    )


def write_forecast(forecast: DataFrame, path: str, date: dt.date) -> DataFrame:
    """Write the forecast for ``date`` in place of an earlier one for it, also if there are no rows, and read it back."""
    day = f"{path}/forecast_date={date}"
    forecast.drop("forecast_date").write.mode("overwrite").parquet(day)
    return forecast.sparkSession.read.schema(forecast.drop("forecast_date").schema).parquet(day).withColumn("forecast_date", F.lit(date))


def forecast_cells_d2(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Operational two-day-ahead fire and severity forecast per grid cell."""
    date = to_date(as_of) + dt.timedelta(days=2)
    return write_forecast(forecast_cells(spark, data_dir, as_of), os.path.join(model_dir(spark, data_dir, "forecasts"), "table"), date)


# --- district surge models -------------------------------------------------------------------

SURGE_FEATURES = [
    "temperature", "rainfall", "wind", "ndvi", "thermal_count", "ndvi_drop", "wind_surge", "thermal_lag",
    "ndvi_lag1", "rainfall_lag1", "rainfall_7d", "rainfall_deficit", "rainfall_3d", "wind_3d", "ndvi_3d",
]
SMOTE_FEATURES = ["temperature", "rainfall", "wind", "ndvi", "thermal_count"]


def surge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-days with lag, delta and rolling features, the surge label and ``is_train`` (first 80 percent)."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    feats = zf.rolling_features(zf.lag_delta_features(panel))
    labels = zp.zone_fire_surge(spark, data_dir).select("district", "date", "surge_label")
    rows = ml.fill_features(feats.join(labels, ["district", "date"]), SURGE_FEATURES)
    rows = materialize(rows)
    n = rows.count()
    cut = int(0.8 * n)
    return materialize(number_rows(rows, ["date", "district"], F.col("date")).withColumn("is_train", F.col("pos") < cut))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """District rows plus SMOTE rows of the minority surge label, so both labels have equal counts."""
    panel = zp.fuse_zone_panel(spark, data_dir)
    labels = zp.zone_fire_surge(spark, data_dir).select("district", "date", "surge_label")
    rows = ml.fill_features(panel.join(labels, ["district", "date"]), SMOTE_FEATURES).select(
        "district", "date", *SMOTE_FEATURES, "surge_label"
    )
    return ml.oversample(rows, SMOTE_FEATURES, "surge_label", key_cols=["district", "date"])


def fit_surge(rows: DataFrame) -> PipelineModel:
    train = rows.where("is_train").select("district", "date", *SURGE_FEATURES, "surge_label")
    balanced = ml.oversample(
        train, SURGE_FEATURES, "surge_label", key_cols=["district", "date"], distance_features=SMOTE_FEATURES
    )
    data = ml.placed(balanced.withColumn("label", F.col("surge_label").cast("double")))
    return ml.gbt_pipeline(SURGE_FEATURES, "label", 300, 0.03, 6).fit(data)


def train_zone_surge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """District surge classifier trained on oversampled rows; hold-out probabilities."""
    rows = surge_rows(spark, data_dir)
    model = trained(spark, data_dir, "surge", lambda: fit_surge(rows))
    scored = model.transform(rows.where(~F.col("is_train"))).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "district", "date", "surge_label", "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted")
    )


def cross_validate_forest(spark: SparkSession, data_dir: str, folds: int = 5, trees: int = 100, seed: int = 42) -> DataFrame:
    """Five-fold accuracy of a 100-tree random forest for the surge label, folds fixed by key hash."""
    rows = surge_rows(spark, data_dir).drop("pos", "is_train").withColumn("label", F.col("surge_label").cast("double"))
    h = hash_order(["district", "date"], seed)
    ranked = number_rows(rows.withColumn("_h", h), ["_h", "district", "date"], hash_bucket(F.col("_h")))
    data = ml.placed(ranked.withColumn("fold", (F.col("pos") % folds).cast("int")).drop("_h", "pos"))
    results = []
    for k in range(folds):
        model = ml.forest_pipeline(SURGE_FEATURES, "label", trees, seed).fit(data.where(F.col("fold") != k))
        held = model.transform(data.where(F.col("fold") == k))
        r = held.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        results.append((k, int(r["n"]), float(r["acc"] or 0.0)))
    total = sum(n for _, n, _ in results)
    mean = sum(a for _, _, a in results) / len(results)
    results.append((-1, total, mean))
    return spark.createDataFrame(results, "fold int, n_rows bigint, accuracy double")


# --- sequence regressor and the stacked model ---------------------------------------------------


def sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day windows flattened time-major to 70 values (NULL as 0), last 20 percent by (date, district) held out."""
    wins = zf.zone_sequence_windows(spark, data_dir)
    flat = wins.withColumn("_flat", F.transform(F.flatten("x"), lambda v: F.coalesce(v, F.lit(0.0))))
    cols = [F.col("_flat")[i].alias(f"x{i}") for i in range(70)]
    rows = materialize(flat.select("district", "date", F.col("y").cast("double").alias("y"), *cols))
    n = rows.count()
    cut = int(0.8 * n)
    return materialize(number_rows(rows, ["date", "district"], F.col("date")).withColumn("is_val", F.col("pos") >= cut))


def fit_sequence(rows: DataFrame) -> PipelineModel:
    data = ml.placed(rows.withColumn("y", F.coalesce("y", F.lit(0.0))))
    return ml.gbt_pipeline([f"x{i}" for i in range(70)], "y", 100, 0.1, 5, regression=True, validation="is_val").fit(data)


def train_sequence_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day district fire count from the 14 preceding days; predictions on the held-out windows."""
    rows = sequence_rows(spark, data_dir)
    model = trained(spark, data_dir, "sequence", lambda: fit_sequence(rows))
    return model.transform(rows.where("is_val")).select("district", "date", "y", "prediction")


def train_stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge classifier on district features plus the sequence forecast and its 3-row mean, cut at best F1."""
    windows = sequence_rows(spark, data_dir)
    seq = served(spark, data_dir, "sequence", lambda: fit_sequence(windows)).transform(windows).select(
        "district", "date", F.col("prediction").alias("seq_pred")
    )
    rows = surge_rows(spark, data_dir).join(seq, ["district", "date"], "left").withColumn(
        "seq_pred", F.coalesce("seq_pred", F.lit(0.0))
    )
    from emberwatch.operators.timeseries import rolling

    rows = rolling(rows, "district", "date", "seq_pred", 3, "mean", "seq_pred_3d")
    feats = SURGE_FEATURES + ["seq_pred", "seq_pred_3d"]
    rows = materialize(standard_scale(rows, feats, fit_on=rows.where("is_train")))
    train = ml.placed(ml.with_weights(rows.where("is_train").withColumn("label", F.col("surge_label").cast("double")), "label"))
    model = ml.gbt_pipeline(feats, "label", 300, 0.03, 6, weight="weight").fit(train)
    train_scores = model.transform(train).withColumn("probability", vector_to_array("probability")[1])
    cut = metrics.best_f1_threshold(train_scores, "surge_label", "probability").first()
    threshold = float(cut["threshold"]) if cut else 0.5
    test = rows.where(~F.col("is_train"))
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "district", "date", "surge_label", "probability", F.lit(threshold).alias("threshold"),
        (F.col("probability") >= F.lit(threshold)).cast("int").alias("predicted"),
    )
