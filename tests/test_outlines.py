"""Region outlines against pixel-by-pixel tracing, and ring areas against pixel counts."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwatch.plans import forest
from emberwatch.plans.raster import RASTER_STEP, RASTER_X0, RASTER_Y0
from emberwatch.sources.tables import Tables

SHAPES = {
    "one pixel": ["#"],
    "ring with an island": ["#####", "#...#", "#.#.#", "#...#", "#####"],
    "holes that touch at a corner": ["####", "#.##", "##.#", "####"],
    "hole open at a corner": ["###.", "#.#.", "##.#", ".###"],
    "corner contact": ["#.#", ".#.", "#.#"],
    "two holes": ["#####", "#.#.#", "#####", "##.##", "#####"],
}


def labelled(mask: np.ndarray, value: int, diagonal: bool) -> dict[tuple[int, int], tuple[int, int]]:
    """The first pixel of the group that each pixel of ``value`` belongs to."""
    steps = [(0, 1), (1, 0), (0, -1), (-1, 0)] + ([(1, 1), (1, -1), (-1, 1), (-1, -1)] if diagonal else [])
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for start in zip(*np.nonzero(mask == value)):
        waiting = [] if start in found else [start]
        found.setdefault(start, start)
        while waiting:
            row, col = waiting.pop()
            for near in ((row + i, col + j) for i, j in steps):
                if 0 <= near[0] < mask.shape[0] and 0 <= near[1] < mask.shape[1] and mask[near] == value and near not in found:
                    found[near] = found[start]
                    waiting.append(near)
    return found


def traced(mask: np.ndarray) -> dict[tuple[int, int], list[list[tuple[int, int]]]]:
    """Rings per region, followed edge by edge with the region on the left; at a corner the walk keeps to its pixel."""
    mask = np.pad(mask, 1)
    regions = labelled(mask, 1, diagonal=False)
    sides = {(1, 0): ((1, 0), (0, 1)), (0, 1): ((1, 1), (-1, 0)), (-1, 0): ((0, 1), (0, -1)), (0, -1): ((0, 0), (1, 0))}
    follow: dict[tuple, dict] = defaultdict(dict)  # (corner, heading) -> pixel
    for pixel in regions:
        for outside, (begin, heading) in sides.items():
            if not mask[pixel[0] + outside[0], pixel[1] + outside[1]]:
                follow[pixel[0] + begin[0], pixel[1] + begin[1]][heading] = pixel
    rings = defaultdict(list)
    while any(follow.values()):
        at = start = min(corner for corner, ways in follow.items() if ways)
        heading = begin = min(follow[at], key=lambda way: way != (1, 0))
        ring, region = [], regions[follow[at][heading]]
        while True:
            del follow[at][heading]
            at = at[0] + heading[0], at[1] + heading[1]
            left = -heading[1], heading[0]
            if (at, begin) == (start, begin) and begin not in follow[at] and (left == begin or left not in follow[at]):
                break
            turned = next(way for way in (left, heading, (-left[0], -left[1])) if way in follow[at])
            if turned != heading:
                ring.append(at)
            heading = turned
        rings[region[0] - 1, region[1] - 1].append([(row - 1, col - 1) for row, col in [start, *ring, start]])
    return {region: sorted(found) for region, found in rings.items()}


def outlines(spark, mask: np.ndarray):
    cells = [(int(row), int(col), int(value)) for (row, col), value in np.ndenumerate(mask)]
    found = defaultdict(lambda: defaultdict(dict))
    for r in forest.region_outlines(spark.createDataFrame(cells, "row int, col int, forest int")).collect():
        corner = round((RASTER_Y0 - r.y) / RASTER_STEP), round((r.x - RASTER_X0) / RASTER_STEP)
        found[r.region_row, r.region_col][r.ring][r.position] = corner
    return {region: [[ring[i] for i in range(len(ring))] for _, ring in sorted(rings.items())] for region, rings in found.items()}


@pytest.mark.parametrize("shape", SHAPES)
def test_made_up_shapes(spark, shape):
    mask = np.array([[int(sign == "#") for sign in line] for line in SHAPES[shape]])
    assert outlines(spark, mask) == traced(mask)


def test_random_mask_and_hole_count(spark):
    mask = (np.random.default_rng(4).random((30, 40)) < 0.62).astype(int)
    found = outlines(spark, mask)
    assert found == traced(mask)
    # Every group outside, joined over corners, makes one ring for each region that it borders.
    outside = labelled(np.pad(mask, 1), 0, diagonal=True)
    regions = labelled(np.pad(mask, 1), 1, diagonal=False)
    borders = {(region, outside[near]) for (row, col), region in regions.items() for near in ((row + 1, col), (row - 1, col), (row, col + 1), (row, col - 1)) if near in outside}
    assert sum(map(len, found.values())) == len(borders)


def test_no_forest(spark):
    assert outlines(spark, np.zeros((2, 2), int)) == {}


def test_ring_areas_add_up_to_the_pixels(spark, sf_small):
    rings = forest.forest_region_outlines(spark, sf_small).toPandas().sort_values(["region_row", "region_col", "ring", "position"])
    keys = [rings.region_row, rings.region_col, rings.ring]
    after = rings.groupby(keys)[["x", "y"]].shift(-1)
    signed = ((rings.x * after.y - after.x * rings.y) / 2).groupby(keys).sum()
    assert ((signed > 0) == (signed.index.get_level_values("ring") == 0)).all()
    pixels = forest.forest_regions(Tables(spark, sf_small).terrain).groupBy(F.shiftright("region_id", 32).alias("row"), F.col("region_id").bitwiseAND((1 << 32) - 1).alias("col")).agg(F.first("region_pixels").alias("n"))
    areas = signed.groupby(level=[0, 1]).sum()
    for row in pixels.collect():
        assert areas[row["row"], row["col"]] == pytest.approx(row.n * RASTER_STEP**2, rel=1e-5)
