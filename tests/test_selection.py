"""Exact percentiles against sorting all values, and ordered splits against ranking all rows."""

import datetime as dt

import numpy as np
import pytest

from emberwatch.operators.cleaning import winsorize
from emberwatch.plans import cells


def test_splits_match_ranking_all_rows(spark):
    dice = np.random.default_rng(2)
    start = dt.date(2024, 1, 1)
    keys = [(start + dt.timedelta(int(day)), f"GRID_{cell:07d}") for day in range(9) for cell in dice.choice(5000, dice.integers(1, 60), replace=False)]
    rows = [(cell, day, int(dice.integers(0, 3))) for day, cell in keys]
    panel = spark.createDataFrame(rows, "grid_id string, date date, severity_Dplus2 int").repartition(3)
    ordered = sorted(rows, key=lambda row: (row[1], row[0]))
    cut = len(rows) * 4 // 5
    train = {row[:2] for row in ordered[:cut]}
    assert {(row.grid_id, row.date) for row in cells.ordered_split_of(panel).where("is_train").collect()} == train
    for least in (1, len(rows) // 8, len(rows)):
        at, step = cut, max(len(rows) // 50, 1)
        while sum(row[2] == 2 for row in ordered[at:]) < least and at > len(rows) // 2:
            at -= step
        assert tuple(cells.min_class_cut(panel, least).first()) == (len(rows), at, sum(row[2] == 2 for row in ordered[at:]))
    assert cells.ordered_split_of(panel.limit(0)).count() == 0
    assert tuple(cells.min_class_cut(panel.limit(0)).first()) == (0, 0, 0)
