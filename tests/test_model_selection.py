"""The comparison of fire models: figures against those worked out row by row, and the recorded choice."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from emberwatch.plans import cells, model_selection


def made_up_panel(spark, days=120):
    """Rows whose label mostly follows the first feature; each day comes three times, as for cells of one district."""
    rng = random.Random(4)
    rows = []
    for day in range(days):
        a, b = rng.random(), rng.choice([None, 1.0, 2.0])
        rows += [(dt.date(2023, 11, 1) + dt.timedelta(days=day), a, b, int(a + rng.gauss(0, 0.2) > 0.7))] * 3
    return spark.createDataFrame([*rows, (dt.date(2024, 1, 5), 0.5, 1.0, None)], "date date, a double, b double, fire_Dplus2 int")


def test_one_class_gives_a_constant(spark):
    panel = made_up_panel(spark).withColumn("fire_Dplus2", F.lit(0))
    model, report = model_selection.evaluate(model_selection.alike(panel, ["a"]), ["a"], 2, 0.1)
    assert model == 0.0 and report["auc"] is None and report["log_loss"] < 1e-9
    model, report = model_selection.evaluate(model_selection.alike(panel.limit(0), ["a"]), ["a"], 2, 0.1)
    assert model is None and report["n_test"] == 0 and report["log_loss"] is None
