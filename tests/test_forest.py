"""Forest regions against a breadth-first search over masks built here, and the GeoJSON export round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import deque

import numpy as np
from pyspark.sql import functions as F

from emberwatch.functions.geometry import utm_columns
from emberwatch.plans import forest, raster
from emberwatch.sources.tables import Tables


def _mask(rows: int = 40, cols: int = 70, seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    m = (rng.random((rows, cols)) < 0.45).astype(int)
    # a long snake: one region whose run graph has a diameter of about 40 rows
    m[:, 0] = 0
    m[:, 1] = 1
    m[:, 2] = 0
    # pixels touching only at a corner are separate regions
    m[0, 10:14] = [1, 0, 0, 0]
    m[1, 10:14] = [0, 1, 0, 0]
    m[0, 9] = 0
    m[1, 9] = 0
    m[2, 10:12] = 0
    return m


def _bfs_regions(m: np.ndarray) -> dict[tuple[int, int], int]:
    seen: dict[tuple[int, int], int] = {}
    label = 0
    for r0, c0 in zip(*np.nonzero(m)):
        if (r0, c0) in seen:
            continue
        q = deque([(r0, c0)])
        seen[(r0, c0)] = label
        while q:
            r, c = q.popleft()
            for dr, dc in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                rr, cc = r + dr, c + dc
                if 0 <= rr < m.shape[0] and 0 <= cc < m.shape[1] and m[rr, cc] and (rr, cc) not in seen:
                    seen[(rr, cc)] = label
                    q.append((rr, cc))
        label += 1
    return seen


def test_regions_match_breadth_first_search(spark):
    m = _mask()
    cells = [(int(r), int(c), int(m[r, c])) for r in range(m.shape[0]) for c in range(m.shape[1])]
    mask = spark.createDataFrame(cells, "row int, col int, forest int")
    regions = forest.forest_regions(mask).collect()
    got: dict[tuple[int, int], int] = {}
    pixels: dict[int, int] = {}
    for r in regions:
        for c in range(r.c0, r.c1 + 1):
            assert (r.row, c) not in got
            got[(r.row, c)] = r.region_id
        pixels[r.region_id] = r.region_pixels
    want = _bfs_regions(m)
    assert set(got) == set(want)
    pairs = {(got[p], want[p]) for p in want}
    assert len(pairs) == len({g for g, _ in pairs}) == len({w for _, w in pairs})
    sizes = {}
    for p, label in got.items():
        sizes[label] = sizes.get(label, 0) + 1
    assert sizes == pixels
    snake = got[(0, 1)]
    assert all(got[(r, 1)] == snake for r in range(m.shape[0]))
    assert got[(0, 10)] != got[(1, 11)]


def test_components_of_a_path_and_isolated_nodes(spark):
    """A path numbered against its order, plus nodes without edges."""
    order = [5, 3, 9, 1, 7, 2, 8, 4, 6, 0]
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])], "run_id bigint, other bigint")
    nodes = spark.createDataFrame([(i,) for i in range(13)], "run_id bigint")
    got = {r.run_id: r.region_id for r in forest.connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(10)}, 10: 10, 11: 11, 12: 12}


def test_geojson_export_round_trips(spark, sf_tiny, scratch_dir):
    out = os.path.join(scratch_dir, "zones.geojson")
    rows = raster.export_zone_geojson(spark, sf_tiny, out).collect()
    zones = {(z.district, z.part): z for z in Tables(spark, sf_tiny).zones.collect()}
    assert {(r.district, r.part) for r in rows} == set(zones)
    for r in rows:
        f = json.loads(r.feature)
        z = zones[(r.district, r.part)]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Polygon"
        assert f["properties"] == {"district": z.district, "part": z.part}
        assert f["geometry"]["coordinates"] == [[[p.x, p.y] for p in ring] for ring in z.rings]
    lines = spark.read.text(out).collect()
    assert sorted(json.loads(x.value)["properties"]["part"] for x in lines) == sorted(r.part for r in rows)
    raster.export_zone_geojson(spark, sf_tiny, out)
    assert spark.read.text(out).count() == len(rows)


def test_warp_takes_the_nearest_source_pixel(spark, sf_small):
    terrain = Tables(spark, sf_small).terrain.toPandas()
    warped = raster.warp_raster(spark, sf_small).toPandas()
    assert len(warped) > 0
    src_x = terrain["x"].to_numpy()
    src_y = terrain["y"].to_numpy()
    for t in warped.itertuples():
        d = (src_x - t.lon) ** 2 + (src_y - t.lat) ** 2
        best = np.flatnonzero(d <= d.min() + 1e-15)
        elev = terrain["elevation"].to_numpy()[best]
        assert any((np.isnan(e) and (t.elevation is None or np.isnan(t.elevation))) or e == t.elevation for e in elev)
        assert t.forest in set(terrain["forest"].to_numpy()[best])


def test_nearest_pixel_matches_brute_force(spark):
    """Dense and far-off pixels, so that the search has to widen."""
    rng = np.random.default_rng(4)
    centres = np.r_[rng.uniform(8, 9, (60, 2)), rng.uniform(20, 30, (5, 2))]
    spots = np.r_[rng.uniform(8, 8.4, (40, 2)), [[12.0, 12.0]]]
    cells = spark.createDataFrame([(i, float(y), float(x)) for i, (y, x) in enumerate(centres)], "cell_id bigint, lat double, lon double")
    pixels = spark.createDataFrame([(float(y), float(x)) for y, x in spots], "latitude double, longitude double")
    got = {r.cell_id: (r.latitude, r.longitude) for r in forest.nearest_pixels(cells, pixels).collect()}
    nearest = np.linalg.norm(centres[:, None] - spots[None], axis=2).argmin(axis=1)
    assert got == {i: tuple(spots[k]) for i, k in enumerate(nearest)}
    assert forest.nearest_pixels(cells, pixels.limit(0)).count() == 0


def test_cell_days_join_vegetation_weather_and_fires(spark):
    """One cell with two scenes five days apart, the only weather pixel 0.4 degrees off, one fire."""
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    site = spark.createDataFrame([(76.0, 10.0)], "x double, y double")
    e, n = utm_columns("x", "y")
    cells = site.select(
        F.lit(0).cast("bigint").alias("cell_id"), F.floor(e / 1000).alias("sx"), F.floor(n / 1000).alias("sy"), F.col("y").alias("lat"), F.col("x").alias("lon")
    )
    scenes = spark.createDataFrame([(day(1, 5), 1, 1, 76.0, 10.0, 2000, 2000), (day(6, 5), 1, 1, 76.0, 10.0, 1000, 3000)],
                                   "scene_ts timestamp, row int, col int, x double, y double, b4 int, b8 int")
    hourly = spark.createDataFrame([(day(d, h), 10.4, 76.0, 300.15, 290.15, 0.001, 3.0, 4.0) for d in range(2, 9) for h in (0, 12)],
                                   "valid_time timestamp, latitude double, longitude double, t2m double, d2m double, tp double, u10 double, v10 double")
    fires = spark.createDataFrame([(10.0, 76.0, day(4).date())], "latitude double, longitude double, acq_date date")
    got = sorted(forest.cell_days(cells, scenes, hourly, fires).collect(), key=lambda r: r.date)
    assert [(r.date.day, round(r.ndvi, 9), r.fire_flag) for r in got] == [(2, 0.1, 0), (3, 0.2, 0), (4, 0.3, 1), (5, 0.4, 0), (6, 0.5, 0)]
    assert all((round(r.temperature, 6), round(r.wind_speed, 6), round(r.rainfall, 6)) == (27.0, 5.0, 2.0) for r in got)
