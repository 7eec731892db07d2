"""Which generation of the two-day-ahead fire model to serve: train each, compare them on later days, record the choice."""

from __future__ import annotations

from collections.abc import Mapping
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from emberwatch.operators import ml
from emberwatch.plans.cells import PRESETS, cell_temporal_features
from emberwatch.plans.common import to_date
from emberwatch.plans.models import actual_rate, model_dir
from emberwatch.session import materialize

GENERATIONS = {"v3": (400, 0.03), "v4": (300, 0.05)}  # boosting rounds and learning rate
TEST_START = "2024-01-01"
STORE = "fire-generations"


def alike(panel: DataFrame, features: list[str], test_start: str = TEST_START) -> DataFrame:
    """Panel rows that no model could tell apart, as one row with their number ``n``.

    Cells of a district share its weather, so most rows of the panel repeat others.
    """
    rows = ml.fill_features(panel.where("fire_Dplus2 IS NOT NULL"), features)
    is_train = (F.col("date") < F.lit(to_date(test_start))).alias("is_train")
    return rows.groupBy(*features, F.col("fire_Dplus2").cast("double").alias("label"), is_train).agg(F.count(F.lit(1)).alias("n"))


def evaluate(rows: DataFrame, features: list[str], rounds: int, rate: float) -> tuple[PipelineModel | float | None, dict]:
    """Fit one model on the training rows and measure it on the others.

    Training rows of a single class give a constant in place of a model. The
    log loss is NULL without test rows, the area under the ROC curve also where they hold one class.
    """
    rows = materialize(rows)
    count = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0))
    neg, pos = rows.where("is_train").agg(count(0), count(1)).first()
    weight = neg / max(1, pos)
    if neg and pos:
        train = rows.where("is_train").withColumn("weight", F.col("n") * F.when(F.col("label") == 1, weight).otherwise(1.0))
        model = ml.gbt_pipeline(features, "label", rounds, rate, 6, weight="weight").fit(ml.placed(train))
        rate_of_fires = actual_rate("probability", weight)
    else:
        model = 1.0 if pos else 0.0 if neg else None
        rate_of_fires = F.col("probability")
    test = materialize(ml.with_probability(rows.where("NOT is_train"), model, "probability").withColumn("rate", rate_of_fires))
    kept = F.least(F.greatest("rate", F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -F.log(F.when(F.col("label") == 1, kept).otherwise(1 - kept))
    found = test.agg(count(0).alias("quiet"), count(1).alias("fires"), F.try_divide(F.sum(loss * F.col("n")), F.sum("n")).alias("loss")).first()
    curve = BinaryClassificationEvaluator(rawPredictionCol="rate", labelCol="label", weightCol="n", numBins=0)
    auc = curve.evaluate(test) if found.quiet and found.fires else None
    return model, {"n_test": found.quiet + found.fires, "n_fires": found.fires, "log_loss": found.loss, "auc": auc}


def compare_generations(spark: SparkSession, data_dir: str, generations: Mapping[str, tuple[int, float]] = GENERATIONS) -> DataFrame:
    """Train, save and measure each generation, and record the one with the lowest log loss (the latest on a tie).

    They are trained side by side, as each leaves much of a cluster idle between its rounds.
    """

    def run(version: str) -> dict:
        features = PRESETS[version]
        model, report = evaluate(alike(cell_temporal_features(spark, data_dir, version), features), features, *generations[version])
        ml.save_model(model, model_dir(spark, data_dir, STORE, version))
        return {"model_version": version, **report}

    with ThreadPool(len(generations)) as pool:
        reports = pool.map(inheritable_thread_target(spark)(run), generations)
    loss = lambda report: float("inf") if report["log_loss"] is None else report["log_loss"]
    best = min(sorted(reports, key=lambda report: report["model_version"], reverse=True), key=loss)
    table = spark.createDataFrame(
        [{**report, "selected": report is best} for report in reports],
        "model_version string, n_test bigint, n_fires bigint, log_loss double, auc double, selected boolean",
    )
    path = model_dir(spark, data_dir, STORE, "comparison")
    table.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def selected_model(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel | float | None]:
    """The version chosen by the last comparison, and its model as saved; nothing is trained."""
    version = spark.read.parquet(model_dir(spark, data_dir, STORE, "comparison")).where("selected").first().model_version
    return version, ml.load_model(model_dir(spark, data_dir, STORE, version))


def select_fire_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two generations of the fire model on the days after their training, and choose the one to serve."""
    return compare_generations(spark, data_dir)
