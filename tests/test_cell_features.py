"""Cell temporal features on a small panel with results worked out by hand, and the stored cell tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberwatch.plans import cells, raster


def test_features_of_a_small_panel(spark):
    start = dt.date(2024, 3, 1)
    # day, rain, temperature, dryness, vegetation, hotspots; one district with one cell
    days = [(0, 8.0, 30.0, 4.0, 0.5, 2), (1, None, 32.0, 6.0, None, 0), (2, 1.0, 34.0, None, 0.7, 5), (3, 3.0, 36.0, 8.0, 0.6, 1)]
    schema = (
        "grid_id string, district string, date date, rainfall double, temperature double, dryness_index double, "
        "ndvi double, firs_hotspots bigint, wind double"
    )
    panel = spark.createDataFrame([("c", "d", start + dt.timedelta(n), *values, 1.0) for n, *values in days], schema)
    flags = spark.createDataFrame([("d", start + dt.timedelta(n), flag) for n, flag in ((0, 1), (1, 0), (2, 1), (3, 1))], "district string, date date, fire_flag int")
    last = cells.temporal_features(panel, flags).orderBy("date").collect()[-1]
    expected = {
        "rain_3d_sum": 4.0,  # the missing day adds nothing
        "rain_7d_sum": 12.0,
        "temp_7d_mean": 33.0,
        "temp_anom": 3.0,
        "dry_7d_mean": 6.0,
        "dry_anom": 2.0,
        "ndvi_7d_mean": 0.6,
        "hotspots_lag1": 5.0,
        "dry_lag1": 0.0,  # missing the day before
        "temp_lag1": 34.0,
        "dist_fire_7d": 2.0,  # days before this one
        "dist_fire_30d": 2.0,
    }
    assert {name: last[name] for name in expected} == pytest.approx(expected)


def test_terrain_comes_from_the_cells(spark, sf_small):
    found = cells.cell_temporal_features(spark, sf_small, "v4").select("grid_id", "elevation", "slope").distinct()
    means = {r.grid_id: (r.elevation or 0.0, r.slope or 0.0) for r in raster.sample_buffers(spark, sf_small).collect()}
    assert {r.grid_id: (r.elevation, r.slope) for r in found.collect()}.items() <= means.items()
    with pytest.raises(ValueError, match="dist_fire_7d"):
        cells.temporal_features(cells.cell_panel(spark, sf_small), None, "v3")


def test_cell_tables_replace_rows_by_key(spark, scratch_dir):
    import os

    schema = (
        "grid_id string, date date, ndvi double, temperature double, rainfall double, wind double, "
        "dryness_index double, firs_hotspots bigint, fire_Dplus2 int, severity_Dplus2 int"
    )
    d1, d2, d3 = dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 1)
    first = [
        ("GRID_0000001", d1, 0.5, 30.0, 1.0, 2.0, None, 3, 1, 2),
        ("GRID_0000002", d1, 0.4, 31.0, 0.0, 3.0, None, 0, 0, 0),
        ("GRID_0000001", d3, 0.3, 29.0, 2.0, 1.0, None, 1, 0, 1),
    ]
    second = [
        ("GRID_0000001", d1, None, 33.0, 1.5, 2.5, None, 5, 0, 1),  # replaces the first row, NULL included
        ("GRID_0000002", d2, 0.6, 28.0, 0.0, 4.0, None, 2, 1, 0),
    ]
    feats, labels = os.path.join(scratch_dir, "features"), os.path.join(scratch_dir, "labels")
    cells.write_cell_tables(spark.createDataFrame(first, schema), feats, labels)
    cells.write_cell_tables(spark.createDataFrame(second, schema), feats, labels)
    f = {(r.grid_id, r.date): r for r in spark.read.parquet(feats).collect()}
    lab = {(r.grid_id, r.date): (r.fire_Dplus2, r.severity_Dplus2) for r in spark.read.parquet(labels).collect()}
    assert set(f) == set(lab) == {("GRID_0000001", d1), ("GRID_0000002", d1), ("GRID_0000001", d3), ("GRID_0000002", d2)}
    assert f[("GRID_0000001", d1)].ndvi is None and f[("GRID_0000001", d1)].firs_hotspots == 5
    assert lab[("GRID_0000001", d1)] == (0, 1)
    assert f[("GRID_0000001", d3)].temperature == 29.0


def tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_the_panel_is_made_by_many_tasks(spark, sf_small):
    assert tasks_with_rows(cells.cell_panel(spark, sf_small)) > 1


def test_temporal_features_are_made_by_many_tasks(spark, sf_small):
    assert tasks_with_rows(cells.cell_temporal_features(spark, sf_small)) > 1
