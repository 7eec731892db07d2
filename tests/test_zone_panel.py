"""District panel jobs against their reference SQL, on the small data set."""

from __future__ import annotations

import pytest

from emberwatch.plans import zone_panel as zp
from emberwatch.plans import zone_panel_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("daily_zone_fire_counts", sql.DAILY_ZONE_FIRE_COUNTS_SQL),
    ("zone_fire_surge", sql.ZONE_FIRE_SURGE_SQL),
    ("tag_detections_with_zones", sql.TAG_DETECTIONS_WITH_ZONES_SQL),
    ("land_detections", sql.LAND_DETECTIONS_SQL),
    ("monthly_fire_counts", sql.MONTHLY_FIRE_COUNTS_SQL),
    ("clean_zone_climate", sql.CLEAN_ZONE_CLIMATE_SQL),
    ("clean_zone_ndvi", sql.CLEAN_ZONE_NDVI_SQL),
    ("interpolate_zone_ndvi_daily", sql.INTERPOLATE_ZONE_NDVI_DAILY_SQL),
    ("fuse_zone_panel", sql.FUSE_ZONE_PANEL_SQL),
    ("pending_zone_days", sql.PENDING_ZONE_DAYS_SQL),
    ("zone_coverage", sql.ZONE_COVERAGE_SQL),
    ("missing_zone_report", sql.MISSING_ZONE_REPORT_SQL),
    ("latest_common_date", sql.LATEST_COMMON_DATE_SQL),
    ("zone_ndvi_matrix", sql.ZONE_NDVI_MATRIX_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, query):
    got = getattr(zp, name)(spark, data_dir)
    want = duck_for(data_dir).execute(query).fetchdf()
    assert_same(got, want)


def test_edge_points_count_for_both_neighbours(spark):
    """A point on a shared edge tags both districts; a point in a hole tags none."""
    def square(x0, y0, x1, y1):
        return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]

    zones = spark.createDataFrame(
        [
            ("A", 0, [square(75.0, 9.0, 76.0, 9.5)], 75.0, 9.0, 76.0, 9.5),
            ("B", 0, [square(75.0, 9.5, 76.0, 10.0), square(75.4, 9.7, 75.6, 9.9)], 75.0, 9.5, 76.0, 10.0),
        ],
        "district string, part int, rings array<array<struct<x double, y double>>>, "
        "xmin double, ymin double, xmax double, ymax double",
    )
    dets = spark.createDataFrame(
        [(9.5, 75.3, "2024-01-01"), (9.8, 75.5, "2024-01-01"), (9.7, 75.5, "2024-01-01"), (9.2, 75.2, "2024-01-01"),
         (9.2, 75.2, "2024-01-01"), (11.0, 75.0, "2024-01-01")],
        "latitude double, longitude double, acq_date string",
    ).selectExpr("*", "CAST(acq_date AS DATE) AS d").drop("acq_date").withColumnRenamed("d", "acq_date")
    from emberwatch.operators.spatial import match_points_to_zones

    tagged = match_points_to_zones(dets, zones, predicate="covers")
    got = sorted((r.latitude, r.longitude, r.district) for r in tagged.collect())
    assert got == [(9.2, 75.2, "A"), (9.2, 75.2, "A"), (9.5, 75.3, "A"), (9.5, 75.3, "B"), (9.7, 75.5, "B")]
    strict = match_points_to_zones(dets, zones, predicate="contains", how="first", keep_unmatched=True)
    got = sorted((r.latitude, r.longitude, r.district or "") for r in strict.collect())
    assert got == [(9.2, 75.2, "A"), (9.2, 75.2, "A"), (9.5, 75.3, ""), (9.7, 75.5, ""), (9.8, 75.5, ""),
                   (11.0, 75.0, "")]
