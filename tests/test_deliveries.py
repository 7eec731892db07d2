"""Delivered files against Python's own CSV and JSON readers, and cubes against a plain loop."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

from emberwatch.plans import deliveries
from emberwatch.session import store_path
from emberwatch.sources.tables import Tables

NAMES = {"district", "name", "name_2", "dist_name"}


def _polygons(body: str | None):
    """The polygons of one file, or the reason for which it is rejected."""
    try:
        found = json.loads(body or "")
    except ValueError:
        return "not_geojson"
    if not isinstance(found, dict) or found.get("type") != "FeatureCollection":
        return "not_geojson"
    names = [p for f in found["features"] for p in (f["properties"] or {}) if p.lower() in NAMES]
    if not names:
        return "no_name"
    rows = []
    for i, feature in enumerate(found["features"]):
        shape = feature["geometry"] or {"type": None}
        members = {"Polygon": lambda s: [s["coordinates"]], "MultiPolygon": lambda s: s["coordinates"]}.get(shape["type"], lambda s: [])
        for part, rings in enumerate(members(shape)):
            rows.append((i, part, (feature["properties"] or {}).get(names[0]), [[tuple(p[:2]) for p in ring] for ring in rings]))
    return rows


def _check_boundaries(spark, files):
    parsed = deliveries.parse_boundaries(files)
    reasons = {r.file_name: r.reason for r in parsed.collect()}
    got = {}
    for r in deliveries.boundary_polygons(parsed).collect():
        rings = [[(p.x, p.y) for p in ring] for ring in r.rings]
        got.setdefault(r.file_name, []).append((r.feature, r.part, r.district, rings))
        xs, ys = zip(*rings[0])
        assert (r.xmin, r.ymin, r.xmax, r.ymax) == (min(xs), min(ys), max(xs), max(ys))
    for f in files.collect():
        want = _polygons(f.body)
        assert reasons[f.file_name] == (want if isinstance(want, str) else None), f.file_name
        assert sorted(got.get(f.file_name, []), key=lambda r: r[:2]) == ([] if isinstance(want, str) else want)


def test_boundaries_match_a_json_reader(spark, data_dir):
    _check_boundaries(spark, Tables(spark, data_dir).boundary_files)


def test_boundaries_of_odd_files(spark):
    square = [[[0, 0], [2, 0], [2.5, 1, 7], [0, 0]]]
    feature = lambda props, shape: {"type": "Feature", "properties": props, "geometry": shape}
    good = {
        "type": "FeatureCollection",
        "features": [
            feature(None, None),
            feature({"code": 1, "NAME": " a b\t"}, {"type": "MultiPolygon", "coordinates": [square, square]}),
            feature({"district": "other"}, {"type": "Polygon", "coordinates": square}),
            feature({"NAME": None}, {"type": "Point", "coordinates": [1, 2]}),
        ],
    }
    text = json.dumps(good)
    bodies = [text, text[:-20], None, "", "[]", json.dumps({"type": "Feature"}), json.dumps({"type": "FeatureCollection", "features": []})]
    files = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "file_name string, body string")
    _check_boundaries(spark, files)


def _day(text: str):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def _number(text: str):
    try:
        value = float(text)
    except ValueError:
        return None
    return None if math.isnan(value) else value


def _records(body: str | None):
    """Accepted rows and reasons of rejection of one file, or the reason for the whole of it."""
    rows = [r for r in csv.reader(io.StringIO(body or "", newline="")) if r]
    heads = [{"region": "district", "mean": "ndvi"}.get(h.strip().lower(), h.strip().lower()) for h in rows[0]] if rows else []
    if not {"district", "date", "ndvi"} <= set(heads):
        return [], ["missing_column"]
    kept, bad = [], []
    for row in rows[1:]:
        name, day, value = (row[heads.index(c)] if heads.index(c) < len(row) else "" for c in ("district", "date", "ndvi"))
        if _day(day) is None:
            bad.append("bad_date")
        elif _number(value) is not None:
            name = re.sub(r"[^\W\d_]+", lambda m: m.group().capitalize(), name.strip())
            kept.append((name, _day(day), _number(value)))
    return kept, bad


def _check_exports(files):
    got = {}
    for r in deliveries.parse_ndvi_exports(files).collect():
        kept, bad = got.setdefault(r.file_name, ([], []))
        if r.reason:
            bad.append(r.reason)
        elif r.ndvi is not None:
            kept.append((r.district, r.date, r.ndvi))
    for f in files.collect():
        kept, bad = _records(f.body)
        found = got.get(f.file_name, ([], []))
        assert (sorted(found[0]), found[1]) == (sorted(kept), bad), f.file_name


def test_exports_match_a_csv_reader(spark, data_dir):
    _check_exports(Tables(spark, data_dir).ndvi_exports)


def test_exports_of_odd_files(spark):
    bodies = [
        'mean, Region ,DATE,note\r\n0.5," north-tallen\t",2024-02-29,"a ""b"", c\nd"\r\n,x,2024-02-30,\r\n.7e-1,,2024-01-01\r\n\r\n',
        "date,ndvi,district\n2024-01-01,NaN,a\n2024-01-01,1.5f,a\n2024-01-01\nn/a,0.1,a\n2024-1-1,0.1,a",
        "date,ndvi\n2024-01-01,1",
        "district,date,ndvi",
        "",
        None,
    ]
    _check_exports(spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "file_name string, body string"))


def test_cubes_match_a_plain_loop(spark, data_dir):
    cubes = Tables(spark, data_dir).weather_cubes.collect()
    want = {}
    for c in sorted((c for c in cubes if c.fetched_at), key=lambda c: (c.fetched_at, c.cube)):
        axes = [c.valid_time, c.latitude, c.longitude]
        if any(not a or None in a or len(set(a)) < len(a) for a in axes):
            continue
        values = [c.t2m, c.d2m, c.tp, c.u10, c.v10]
        size = math.prod(map(len, axes))
        if any(v is not None and len(v) != size for v in values):
            continue
        places = [(t, y, x) for t in axes[0] for y in axes[1] for x in axes[2]]
        for i, place in enumerate(places):
            at = [None if v is None or v[i] is None or math.isnan(v[i]) else v[i] for v in values]
            want[place] = (*at, c.cube)
    rows = deliveries.land_weather_cubes(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want
    rejected = spark.read.parquet(store_path(spark, data_dir, "cubes-rejected"))
    assert rejected.where("reason IS NULL").count() == 0
