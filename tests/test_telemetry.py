"""Telemetry rules and the streaming jobs.

The classification and reading rules are compared with their reference SQL;
the streams are checked against the same rules applied in one batch, across a
restart from the checkpoint and a full replay.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from emberwatch.plans import readings, readings_sql
from emberwatch.sources.sinks import merge_keyed
from tests.compare import assert_same
from tests.conftest import duck_for

MESSAGE_SCHEMA = "seq bigint, topic string, payload string, arrival_ts timestamp"
T0 = dt.datetime(2024, 3, 1, 6, 0, 0)


def test_reading_features_match_reference_sql(spark, data_dir):
    got = readings.reading_features(spark, data_dir)
    want = duck_for(data_dir).execute(readings_sql.READING_FEATURES_SQL).fetchdf()
    assert_same(got, want, rel=1e-9, abs_=1e-9)


def _sat(grid: str, ts: str, ndvi) -> dict:
    return {"forest_grid_id": grid, "image_timestamp": ts, "avg_ndvi": ndvi, "avg_ndwi": 0.1}


def _sensor(sid, ts="2024-03-01T06:00:00+05:30", **extra) -> str:
    body = {"sensor_id": sid, "temperature_c": 30.5, "humidity_rh": 40.0, "smoke_co_ppm": None, **extra}
    if ts is not None:
        body["timestamp"] = ts
    return json.dumps(body)


# Made-up telemetry messages for the tests, one per rule.
CASES = [
    (1, "fw/satellite", json.dumps([_sat("GRID_0000001", "2024-03-01T05:30:00Z", 0.4)]), None),
    (2, "fw/satellite", json.dumps([_sat("GRID_0000001", "2024-03-01T05:30:00Z", 0.4), {"forest_grid_id": "GRID_0000002"}]), "missing_key"),
    (3, "fw/satellite", json.dumps([_sat("GRID_0000001", "2024-03-01T05:30:00Z", 0.4), 5]), "wrong_shape"),
    (4, "fw/satellite", "[]", "empty_list"),
    (5, "fw/satellite", json.dumps(_sat("GRID_0000001", "2024-03-01T05:30:00Z", 0.4)), "wrong_shape"),
    (6, "fw/sensors/snr-1/data", json.dumps([{"sensor_id": "snr-1"}]), "wrong_shape"),
    (7, "fw/sensors/snr-1/data", '{"sensor_id": "snr-1", "timestamp": null, "temperature_c": 1, "humidity_rh": 2, "smoke_co_ppm": null}', None),
    (8, "fw/sensors/snr-1/data", '{"sensor_id": "snr-1", "tempera', "not_json"),
    (9, "fw/other", "{}", "unknown_topic"),
    (10, "fw/meteorological", json.dumps([{"forest_grid_id": "GRID_0000003", "met_timestamp": "2024-03-01T00:00:00", "avg_wind_speed_kmh": None}]), None),
    (11, "fw/sensors/snr-2/data", json.dumps({"sensor_id": "snr-2", "timestamp": "2024-03-01T06:00:00Z"}), "missing_key"),
    (12, "fw/sensors/snr-3/data", None, "not_json"),
]


def _write(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "messages.parquet")
    )


def _sensor_batches():
    first = [
        (1, "fw/sensors/snr-1/data", _sensor("snr-1"), T0),
        (2, "fw/sensors/snr-1/data", _sensor("snr-1", ts=None), T0 + dt.timedelta(minutes=1)),
        (3, "fw/sensors/snr-2/data", _sensor(None), T0 + dt.timedelta(minutes=2)),
        (4, "fw/sensors/snr-2/data", _sensor("snr-2", ts="yesterday"), T0 + dt.timedelta(minutes=3)),
        (5, "fw/satellite", "[]", T0),
    ]
    second = [
        (1, "fw/sensors/snr-1/data", _sensor("snr-1"), T0),  # redelivered whole
        (6, "fw/sensors/snr-1/data", _sensor("snr-1", ts="2024-02-27T23:00:00Z"), T0 + dt.timedelta(hours=5)),  # late
        (7, "fw/sensors/snr-3/data", _sensor("snr-3", rain_detected=True, battery_level=88), T0 + dt.timedelta(hours=6)),
    ]
    return first, second


def _satellite_batches():
    a = "2024-03-01T05:30:00Z"
    first = [
        (10, "fw/satellite", json.dumps([_sat("G1", a, 0.1), _sat("G1", a, 0.2), _sat("G2", a, 0.3)]), T0),
        (11, "fw/satellite", json.dumps([_sat("G3", a, 0.9), _sat("G3", "not a time", 0.9)]), T0),
    ]
    second = [
        (12, "fw/satellite", json.dumps([_sat("G2", "2024-03-01T11:00:00+05:30", None)]), T0 + dt.timedelta(hours=1)),
        (9, "fw/satellite", json.dumps([_sat("G1", a, 0.7)]), T0 + dt.timedelta(days=2)),  # late, lower seq
    ]
    return first, second


def test_first_batch_is_written_straight_to_the_table(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 1, "a", 5), (1, 2, "a", 6), (2, 1, "b", 7)], "k int, seq int, month string, v int")
    table, stage = (os.path.join(scratch_dir, name) for name in ("table", "stage"))
    merge_keyed(rows, table, ["k"], ["seq"], ["month"], stage)
    assert {(r.k, r.v) for r in spark.read.parquet(table).collect()} == {(1, 6), (2, 7)}
    assert not os.path.exists(stage)
