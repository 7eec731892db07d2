"""Intersections of polygons against testing points one by one, and forest pieces against pixel counts. All shapes are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from emberwatch.plans import forest


def star(dice, centre, low, high, corners):
    """A concave ring around a centre."""
    angles = np.sort(dice.uniform(0, 2 * np.pi, corners))
    points = centre + dice.uniform(low, high, (corners, 1)) * np.column_stack([np.cos(angles), np.sin(angles)])
    return [*map(tuple, points.tolist()), tuple(points[0].tolist())]


@pytest.fixture(scope="module")
def mask():
    return np.random.default_rng(3).random((90, 150)) < 0.7


@pytest.fixture(scope="module")
def regions(spark, mask):
    pixels = [(int(row), int(col), int(mask[row, col])) for row in range(mask.shape[0]) for col in range(mask.shape[1])]
    return forest.materialize(forest.forest_regions(spark.createDataFrame(pixels, "row int, col int, forest int")))


def test_fishnet_cells_cover_the_forest_once(mask, regions):
    cells = forest.fishnet(regions)
    found = cells.collect()
    assert sorted(row.cell_id for row in found) == list(range(len(found)))
    assert len({(row.sx, row.sy, row.region_id) for row in found}) == len(found)
    pixel = 0.0009**2 * 111_320 * 110_600 * np.cos(np.radians(12.76))  # square metres, roughly
    assert sum(row.area_m2 for row in found) == pytest.approx(mask.sum() * pixel, rel=0.01)
    for row in found:
        assert all(row.sx * 1000 - 1e-6 <= p.x <= row.sx * 1000 + 1000 + 1e-6 for ring in row.rings for p in ring)
    assert cells.where(F.abs(F.col("easting") / 1000 - F.col("sx") - 0.5) > 0.5).count() == 0
