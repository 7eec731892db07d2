"""Small panels for operators whose edge cases the jobs rarely meet."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emberwatch.functions.columns import parse_iso_utc
from emberwatch.operators.ordering import number_rows
from emberwatch.operators.timeseries import ewma
from emberwatch.plans import scores, zone_panel
from emberwatch.plans.raster import backfill_static
from emberwatch.session import store_path
from emberwatch.sources.sinks import upsert


def test_ewma_holds_its_value_over_a_long_gap(spark):
    values = [1.0, 4.0, *[None] * 1500, 2.0]
    rows = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, t int, x double")
    found = [r.x_ema for r in ewma(rows, "k", "t", "x").orderBy("t").collect()]
    assert found[:2] == pytest.approx([1.0, (4 + 0.5) / 1.5]) and found[2:1502] == pytest.approx([3.0] * 1500)
    assert found[-1] == pytest.approx(2.0)


def test_rows_without_a_bucket_are_numbered(spark):
    rows = spark.createDataFrame([(3,), (None,), (1,), (None,), (3,)], "x int")
    found = number_rows(rows, ["x"], F.col("x")).orderBy("pos").collect()
    assert [(r.pos, r.x) for r in found] == [(0, 1), (1, 3), (2, 3), (3, None), (4, None)]


def test_first_upsert_keeps_one_row_per_key(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int, month string")
    upsert(rows((1, 5, "a"), (1, 7, "a"), (2, 1, "b")), path, ["k"], ["month"])
    upsert(rows((1, 6, "a")), path, ["k"], ["month"])
    assert {(r.k, r.v) for r in spark.read.parquet(path).collect()} == {(1, 6), (2, 1)}


def test_static_values_survive_without_new_ones(spark):
    panel = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "grid_id string, slope double")
    attrs = spark.createDataFrame([("a", 9.0)], "grid_id string, slope double")
    assert {tuple(r) for r in backfill_static(panel, attrs, cols=("slope",)).collect()} == {("a", 9.0), ("b", 2.0)}


def test_dates_without_a_time_parse(spark):
    rows = spark.createDataFrame([("2024-03-01",), ("2024-03-01T05:30+05:30",), ("2024-3-1",), ("soon",)], "s string")
    assert [r[0] for r in rows.select(F.date_format(parse_iso_utc("s"), "yyyy-MM-dd HH:mm")).collect()] == ["2024-03-01 00:00"] * 2 + [None] * 2


def test_published_tables_hold_one_copy_after_two_runs(spark, sf_tiny):
    for job, name in ((zone_panel.land_detections, "detections"), (scores.surge_alerts, "surge-alerts"), (scores.prediction_table, "predictions")):
        expected = job(spark, sf_tiny).count()
        job(spark, sf_tiny)
        assert spark.read.parquet(store_path(spark, sf_tiny, name)).count() == expected, name
    exported = spark.read.option("header", True).csv(store_path(spark, sf_tiny, "predictions-csv"))
    assert exported.count() == expected and exported.columns[:2] == ["district", "date"]
