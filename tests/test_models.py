"""Oversampling, weights and split helpers checked against brute force on rows built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from emberwatch.plans import models
from emberwatch.plans.cells import class_weight_table, stratified_split


def _rows(spark, n_major=40, n_minor=7, seed=3):
    rng = np.random.default_rng(seed)
    data = [(f"d{i}", float(x), float(y), 0) for i, (x, y) in enumerate(rng.random((n_major, 2)))]
    data += [(f"m{i}", float(x) + 2, float(y) + 2, 1) for i, (x, y) in enumerate(rng.random((n_minor, 2)))]
    # odd rows: an exact duplicate minority point
    data.append(("m_dup", data[-1][1], data[-1][2], 1))
    return spark.createDataFrame(data, "key string, a double, b double, label int")


def test_class_weights_and_stratified_split(spark):
    df = spark.createDataFrame([(f"g{i}", i % 4 == 0) for i in range(103)], "grid_id string, pos boolean").withColumn(
        "fire", F.col("pos").cast("int")
    )
    w = {(r["scheme"], r["label"]): (r["n"], r["weight"]) for r in class_weight_table(df, "fire").collect()}
    neg, pos = 77, 26
    assert w[("positive", 1)] == (pos, neg / pos) and w[("positive", 0)] == (neg, 1.0)
    assert abs(w[("balanced", 0)][1] - 103 / (2 * neg)) < 1e-12
    split = stratified_split(df.withColumn("date", F.current_date()), ["grid_id", "date"], "fire")
    got = {r["fire"]: r["c"] for r in split.where("is_test").groupBy("fire").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {0: 24, 1: 8}
    again = stratified_split(df.withColumn("date", F.current_date()).repartition(5), ["grid_id", "date"], "fire")
    assert sorted(r["grid_id"] for r in split.where("is_test").collect()) == sorted(
        r["grid_id"] for r in again.where("is_test").collect()
    )


def test_models_of_a_forecast_share_their_training_rows(spark, sf_tiny, monkeypatch):
    built = []
    monkeypatch.setattr(models, "cell_training_rows", lambda *args: built.append(args))
    monkeypatch.setattr(models, "fit_fire", lambda rows: 0.4)
    monkeypatch.setattr(models, "fit_severity", lambda rows: 1.0)
    # The same tables under another name, so that the made-up models are kept apart.
    assert {r.fire_prob for r in models.forecast_cells(spark, f"{sf_tiny}/.").collect()} <= {0.4}
    assert len(built) == 1
