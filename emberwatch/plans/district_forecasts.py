"""District forecasts from saved models: the day's severity level, and tomorrow's fire surge."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators import metrics, ml
from emberwatch.operators import timeseries as ts
from emberwatch.operators.ordering import number_rows
from emberwatch.plans import zone_features as zf
from emberwatch.plans import zone_panel as zp
from emberwatch.plans.models import MODEL_VERSION, model_dir, served, trained
from emberwatch.session import materialize

KEY, ORDER = zf.KEY, zf.ORDER
LEVELS = {0: "Low", 1: "Moderate", 2: "High"}
FOLLOWED = ["ndvi", "temperature", "rainfall", "wind"]  # measures whose previous value and change count
LEVEL_FEATURES = zf.MEASURES + [f"{c}_{what}" for c in FOLLOWED for what in ("lag1", "change")]

SURGE_CUT = 0.3
WINDOW = 14
WINDOW_FEATURES = [f"x{i}" for i in range(WINDOW * len(zf.SEQUENCE_INPUTS))]


def split_in_time(rows: DataFrame) -> DataFrame:
    """Add ``is_train``: the first 80 percent of the rows by date, then district."""
    rows = materialize(rows)
    return materialize(number_rows(rows, [ORDER, KEY], F.col(ORDER)).withColumn("is_train", F.col("pos") < int(0.8 * rows.count())).drop("pos"))


# --- severity levels ---------------------------------------------------------------


def level_rows(panel: DataFrame) -> DataFrame:
    """District-days with their severity and all features; days that lack a feature are left out."""
    rows = ts.add_lags(panel, KEY, ORDER, FOLLOWED)
    rows = rows.withColumns({f"{c}_change": F.col(c) - F.col(f"{c}_lag1") for c in FOLLOWED})
    labels = zf.severity_labels(panel).select(KEY, ORDER, "severity")
    return split_in_time(rows.join(labels, [KEY, ORDER]).select(KEY, ORDER, "severity", *[F.col(c).cast("double") for c in LEVEL_FEATURES]).na.drop())


def fit_levels(rows: DataFrame, rounds: int = 300) -> dict[int, PipelineModel | float | None]:
    """A boosted-tree model per severity level; a constant for a level that no training row has, or that all have."""
    train = ml.placed(rows.where("is_train"))
    models = ml.fit_classes(train, "severity", ml.gbt_pipeline(LEVEL_FEATURES, "is_class", rounds, 0.03, 6).fit)
    only = train.select("severity").first()
    return {level: models.get(level, float(not models and only is not None and only[0] == level)) for level in LEVELS}


def score_levels(rows: DataFrame, models: dict[int, PipelineModel | float | None]) -> DataFrame:
    """Add each level's probability and ``severity_pred``, the likeliest, on ties the lower."""
    columns = {level: f"prob_{name.lower()}" for level, name in LEVELS.items()}
    scored = ml.class_probabilities(rows, models, columns)
    likeliest = F.array_position(F.array(*columns.values()), F.greatest(*columns.values())).cast("int")
    return scored.withColumn("severity_pred", F.element_at(F.array(*map(F.lit, LEVELS.values())), likeliest))


def saved_levels(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> dict[int, PipelineModel | float | None]:
    """The models of all levels as ``train_severity_levels`` saved them."""
    return {level: ml.load_model(model_dir(spark, data_dir, f"severity-{name.lower()}", version)) for level, name in LEVELS.items()}


def train_severity_levels(spark: SparkSession, data_dir: str, rounds: int = 300) -> DataFrame:
    """Train the severity model of the districts and give the last fifth of the days their probabilities.

    The models and a report on those days are saved (``severity_report``).
    """
    rows = level_rows(materialize(zp.fuse_zone_panel(spark, data_dir)))
    models = fit_levels(rows, rounds)
    for level, name in LEVELS.items():
        trained(spark, data_dir, f"severity-{name.lower()}", lambda: models[level])
    scored = materialize(score_levels(rows.where(~F.col("is_train")), models))
    numbered = scored.withColumn("predicted", F.array_position(F.array(*map(F.lit, LEVELS.values())), F.col("severity_pred")).cast("int") - 1)
    report = metrics.classification_report(numbered, "severity", "predicted", tuple(LEVELS))
    report.write.mode("overwrite").parquet(model_dir(spark, data_dir, "severity-report"))
    metrics.confusion_matrix(numbered, "severity", "predicted", tuple(LEVELS)).write.mode("overwrite").parquet(model_dir(spark, data_dir, "severity-confusion"))
    return scored.select(KEY, ORDER, "severity", "prob_low", "prob_moderate", "prob_high", "severity_pred")


def severity_report(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> tuple[DataFrame, DataFrame]:
    """How well a saved severity model did on the days held out: precision, recall and F1 per level, and confusion counts."""
    read = lambda name: spark.read.parquet(model_dir(spark, data_dir, name, version))
    return read("severity-report"), read("severity-confusion")


# --- tomorrow's surge ---------------------------------------------------------------


def flat_windows(windows: DataFrame) -> DataFrame:
    """Windows with one column per day and measure, oldest day first; missing values count as 0."""
    flat = windows.withColumn("x", F.flatten("x"))
    return flat.select("*", *[F.coalesce(F.col("x")[i], F.lit(0.0)).alias(name) for i, name in enumerate(WINDOW_FEATURES)]).drop("x")


def surge_windows(panel: DataFrame) -> DataFrame:
    """Every window with ``surge``: whether the day after it has two fires more than the district's mean."""
    usual = panel.groupBy(KEY).agg(F.avg("thermal_count").alias("usual"))
    windows = ts.make_sequences(panel, KEY, ORDER, zf.SEQUENCE_INPUTS, WINDOW).select(KEY, ORDER, "x", "thermal_count")
    surge = F.coalesce((F.col("thermal_count") >= F.col("usual") + 2).cast("int"), F.lit(0))
    return split_in_time(flat_windows(windows.join(usual, KEY).select(KEY, ORDER, "x", surge.alias("surge"))))


def fit_surge_forecast(rows: DataFrame) -> PipelineModel | float | None:
    """A random forest over the windows; a constant when training rows hold one class, None without rows."""
    train = rows.where("is_train")
    labels = {row[0] for row in train.select("surge").distinct().collect()}
    if len(labels) < 2:
        return float(labels.pop()) if labels else None
    return ml.forest_pipeline(WINDOW_FEATURES, "surge").fit(ml.placed(train))


def score_surge(rows: DataFrame, model: PipelineModel | float | None) -> DataFrame:
    scored = ml.with_probability(rows, model, "probability")
    return scored.select(KEY, ORDER, "surge", "probability", (F.col("probability") > SURGE_CUT).cast("int").alias("predicted"))


def next_day_surge(panel: DataFrame, model: PipelineModel | float | None) -> DataFrame:
    """The forecast for the day after the panel's last, from a model that is already there."""
    last = panel.agg(F.max(ORDER)).first()[0]
    windows = ts.latest_sequence(panel, KEY, ORDER, zf.SEQUENCE_INPUTS, F.lit(last).cast("date"), WINDOW)
    dated = windows.select(KEY, F.date_add(F.lit(last).cast("date"), 1).alias(ORDER), "x", F.lit(None).cast("int").alias("surge"))
    return score_surge(flat_windows(dated), model)


def forecast_surge_tomorrow(spark: SparkSession, data_dir: str, version: str = MODEL_VERSION) -> DataFrame:
    """Whether each district sees a fire surge tomorrow, by the saved model; trains only where none is saved."""
    panel = materialize(zp.fuse_zone_panel(spark, data_dir))
    return next_day_surge(panel, served(spark, data_dir, "surge-forecast", lambda: fit_surge_forecast(surge_windows(panel)), version))


def forecast_zone_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the surge forecast, test it on the last fifth of the days, and forecast tomorrow."""
    panel = materialize(zp.fuse_zone_panel(spark, data_dir))
    rows = surge_windows(panel)
    model = trained(spark, data_dir, "surge-forecast", lambda: fit_surge_forecast(rows))
    return score_surge(rows.where(~F.col("is_train")), model).unionByName(next_day_surge(panel, model))
