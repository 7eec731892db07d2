"""District feature and score jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from emberwatch.plans import scores, scores_sql, zone_features, zone_features_sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (zone_features, "zone_severity_labels", zone_features_sql.ZONE_SEVERITY_LABELS_SQL),
    (zone_features, "zone_lag_delta_features", zone_features_sql.ZONE_LAG_DELTA_FEATURES_SQL),
    (zone_features, "zone_rolling_features", zone_features_sql.ZONE_ROLLING_FEATURES_SQL),
    (zone_features, "zone_strict_roll_and_ewma", zone_features_sql.ZONE_STRICT_ROLL_AND_EWMA_SQL),
    (zone_features, "winsorize_zone_measures", zone_features_sql.WINSORIZE_ZONE_MEASURES_SQL),
    (zone_features, "zscore_by_zone", zone_features_sql.ZSCORE_BY_ZONE_SQL),
    (zone_features, "standard_scale_global", zone_features_sql.STANDARD_SCALE_GLOBAL_SQL),
    (zone_features, "minmax_scale_by_zone", zone_features_sql.MINMAX_SCALE_BY_ZONE_SQL),
    (zone_features, "zone_fire_history", zone_features_sql.ZONE_FIRE_HISTORY_SQL),
    (zone_features, "zone_sequence_windows", zone_features_sql.ZONE_SEQUENCE_WINDOWS_SQL),
    (scores, "confusion_matrix", scores_sql.CONFUSION_MATRIX_SQL),
    (scores, "classification_report", scores_sql.CLASSIFICATION_REPORT_SQL),
    (scores, "best_f1_threshold", scores_sql.BEST_F1_THRESHOLD_SQL),
    (scores, "threshold_sweep", scores_sql.THRESHOLD_SWEEP_SQL),
    (scores, "regression_report", scores_sql.REGRESSION_REPORT_SQL),
    (scores, "smooth_scores", scores_sql.SMOOTH_SCORES_SQL),
    (scores, "surge_alerts", scores_sql.SURGE_ALERTS_SQL),
    (scores, "ensemble_alerts", scores_sql.ENSEMBLE_ALERTS_SQL),
    (scores, "score_cascade", scores_sql.SCORE_CASCADE_SQL),
    (scores, "prediction_table", scores_sql.PREDICTION_TABLE_SQL),
    (scores, "severity_alerts", scores_sql.SEVERITY_ALERTS_SQL),
    (scores, "zone_trend", scores_sql.ZONE_TREND_SQL),
    (scores, "zone_risk_layer", scores_sql.ZONE_RISK_LAYER_SQL),
    (scores, "top_drivers", scores_sql.TOP_DRIVERS_SQL),
    (zone_features, "complete_zone_panel", zone_features_sql.COMPLETE_ZONE_PANEL_SQL),
    (zone_features, "latest_zone_sequences", zone_features_sql.LATEST_ZONE_SEQUENCES_SQL),
]


@pytest.mark.parametrize("module,name,query", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, module, name, query):
    got = getattr(module, name)(spark, data_dir)
    want = duck_for(data_dir).execute(query).fetchdf()
    assert_same(got, want, rel=1e-8, abs_=1e-9)


def test_worked_examples(spark):
    """Worked examples of the window operators on rows built here."""
    from pyspark.sql import functions as F

    from emberwatch.operators import timeseries as ts

    rows = spark.createDataFrame(
        [("A", i, v) for i, v in enumerate([1.0, 2.0, None, 4.0])], "k string, t int, v double"
    )
    got = [r["m"] for r in ts.rolling(rows, "k", "t", "v", 3, "mean", "m").orderBy("t").collect()]
    assert got == [1.0, 1.5, 1.5, 3.0]
    ew = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([1, 2, 3])], "k string, t int, v double")
    got = [round(r["e"], 6) for r in ts.ewma(ew, "k", "t", "v", 3, "e").orderBy("t").collect()]
    assert got == [1.0, 1.666667, 2.428571]
    ff = spark.createDataFrame([("A", i, v) for i, v in enumerate([None, 2.0, None, 5.0, None])], "k string, t int, v double")
    got = [r["v"] for r in ts.fill_forward_back(ff, "k", "t", ["v"]).orderBy("t").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]
    sl = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([0, 0, 6, 0])], "k string, t int, c double")
    got = [r["s"] for r in ts.surge_label(sl, "k", "t", "c", lead=1, out="s").orderBy("t").collect()]
    assert got == [0, 1, 0, 0]
    nd = spark.createDataFrame([("A", "2024-01-01", 0.2), ("A", "2024-01-05", 0.6)], "k string, d string, v double")
    nd = nd.withColumn("d", F.to_date("d"))
    got = [round(r["v"], 9) for r in ts.interpolate_daily(nd, "k", "d", "v").orderBy("d").collect()]
    assert got == [0.2, 0.3, 0.4, 0.5, 0.6]


def test_districts_without_a_source_get_placeholders(spark):
    """B has no vegetation, C no rows at all; A has twenty days, one of them incomplete."""
    day = lambda n: dt.date(2024, 1, n)
    rows = [("A", day(n), 30.0, 1.0, 2.0, None if n == 20 else 0.5, 3) for n in range(1, 21)] + [("B", day(1), 30.0, 1.0, 2.0, None, 3)]
    panel = spark.createDataFrame(rows, "district string, date date, temperature double, rainfall double, wind double, ndvi double, thermal_count int")
    surge = spark.createDataFrame([("A", day(2), 1)], "district string, date date, surge_label int")
    zones = spark.createDataFrame([("A", 0), ("B", 0), ("C", 0), ("C", 1)], "district string, part int")
    found = sorted(map(tuple, zone_features.complete_panel(panel, surge, zones).collect()))
    real = [("A", day(n), 30.0, 1.0, 2.0, 0.5, 3.0, int(n == 2), False) for n in range(1, 20)]
    assert found == real + [(name, day(n), 0.0, 0.0, 0.0, 0.0, 0.0, 0, True) for name in "BC" for n in range(6, 20)]
    assert zone_features.complete_panel(panel.limit(0), surge, zones).count() == 0
