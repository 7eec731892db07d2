"""Evaluation of binary and regression forecasts as aggregates.

Each report is one or two aggregate passes over the scored rows; the small
results (confusion cells, distinct-score sums) are finished with ordinary
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.ordering import running_sums
from emberwatch.session import materialize


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) class pair, zero cells included."""
    spark = df.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(a) for a in classes])).alias("actual")
    ).select("actual", F.explode(F.array(*[F.lit(p) for p in classes])).alias("predicted"))
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(df: DataFrame, actual: str, predicted: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means; 0 on zero division."""
    exprs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col(actual) == F.col(predicted)).alias("correct")]
    for c in classes:
        exprs += [
            F.count_if((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"tp{c}"),
            F.count_if(F.col(predicted) == c).alias(f"pp{c}"),
            F.count_if(F.col(actual) == c).alias(f"ap{c}"),
        ]
    s = df.agg(*exprs)

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double"))), F.lit(0.0))

    per_class = []
    for c in classes:
        p = div(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = div(F.col(f"tp{c}"), F.col(f"ap{c}"))
        f1 = F.coalesce(F.try_divide(2 * p * r, F.when(p + r != 0, p + r)), F.lit(0.0))
        per_class.append((str(c), p, r, f1, F.col(f"ap{c}")))
    acc = div(F.col("correct"), F.col("total"))
    k = float(len(classes))
    macro = [sum((pc[i] for pc in per_class), F.lit(0.0)) / k for i in (1, 2, 3)]
    weighted = [
        F.coalesce(
            F.try_divide(sum((pc[i] * pc[4] for pc in per_class), F.lit(0.0)), F.when(F.col("total") != 0, F.col("total").cast("double"))),
            F.lit(0.0),
        )
        for i in (1, 2, 3)
    ]
    rows = [F.struct(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), sup.cast("bigint").alias("support")) for n, p, r, f, sup in per_class]
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("total").cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("label"), *[m.alias(n) for m, n in zip(macro, ["precision", "recall", "f1"])], F.col("total").cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), *[m.alias(n) for m, n in zip(weighted, ["precision", "recall", "f1"])], F.col("total").cast("bigint").alias("support")))
    return s.select(F.inline(F.array(*rows)))


def best_f1_threshold(df: DataFrame, label: str, score: str, eps: float = 1e-8) -> DataFrame:
    """The distinct score maximising F1 when rows with ``score >= t`` are positive; lowest t on ties."""
    # one row per distinct score, computed once: several passes read it
    scored = materialize(
        df.where(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("t"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"))
    )
    total_pos = scored.agg(F.sum("pos")).first()[0] or 0
    cum = running_sums(scored, "t", ["n", "pos"], descending=True)
    precision = F.coalesce(F.try_divide(F.col("cum_pos").cast("double"), F.when(F.col("cum_n") > 0, F.col("cum_n").cast("double"))), F.lit(0.0))
    recall = F.lit(0.0) if not total_pos else F.col("cum_pos").cast("double") / F.lit(float(total_pos))
    ranked = cum.select("t", precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(eps))
    )
    # Top-1 by (f1 desc, t asc): a distributed take-ordered over one row per distinct score.
    return ranked.orderBy(F.col("f1").desc(), F.col("t").asc()).limit(1).select(
        F.col("t").alias("threshold"), "precision", "recall", "f1"
    )


def threshold_sweep(df: DataFrame, label: str, score: str, cuts: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Precision, recall and predicted positives for ``score > t`` at each cut, in one aggregate pass."""
    exprs = [F.count_if(F.col(label) == 1).alias("pos")]
    for i, t in enumerate(cuts):
        exprs += [
            F.count_if(F.col(score) > t).alias(f"pp{i}"),
            F.count_if((F.col(score) > t) & (F.col(label) == 1)).alias(f"tp{i}"),
        ]
    s = df.agg(*exprs)
    rows = []
    for i, t in enumerate(cuts):
        p = F.coalesce(F.try_divide(F.col(f"tp{i}").cast("double"), F.when(F.col(f"pp{i}") > 0, F.col(f"pp{i}").cast("double"))), F.lit(0.0))
        r = F.coalesce(F.try_divide(F.col(f"tp{i}").cast("double"), F.when(F.col("pos") > 0, F.col("pos").cast("double"))), F.lit(0.0))
        rows.append(F.struct(F.lit(float(t)).alias("threshold"), p.alias("precision"), r.alias("recall"), F.col(f"pp{i}").cast("bigint").alias("n_pred")))
    return s.select(F.inline(F.array(*rows)))


def regression_report(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """Per-row actual, predicted and error, plus one summary row (keys NULL) with MSE and MAE."""
    rows = df.select(
        *keys,
        F.col(actual).cast("double").alias("actual"),
        F.col(predicted).cast("double").alias("predicted"),
    ).withColumn("error", F.col("predicted") - F.col("actual"))
    summary = rows.agg(
        F.avg(F.col("error") * F.col("error")).alias("mse"), F.avg(F.abs("error")).alias("mae")
    ).select(
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit(None).cast("double").alias("actual"),
        F.lit(None).cast("double").alias("predicted"),
        F.lit(None).cast("double").alias("error"),
        "mse",
        "mae",
    )
    return rows.withColumns({"mse": F.lit(None).cast("double"), "mae": F.lit(None).cast("double")}).unionByName(summary)
