"""Weather-cube jobs against their reference SQL."""

from __future__ import annotations

import pytest

from emberwatch.plans import weather as wx
from emberwatch.plans import weather_sql as sql
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("daily_pixel_weather", sql.DAILY_PIXEL_WEATHER_SQL),
    ("zone_weather_by_polygon", sql.ZONE_WEATHER_BY_POLYGON_SQL),
    ("zone_climate_from_cube", sql.ZONE_CLIMATE_FROM_CUBE_SQL),
    ("regional_weather", sql.REGIONAL_WEATHER_SQL),
    ("monthly_fire_weather", sql.MONTHLY_FIRE_WEATHER_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, query):
    got = getattr(wx, name)(spark, data_dir)
    want = duck_for(data_dir).execute(query).fetchdf()
    assert_same(got, want)


def test_humidity_example(spark):
    """30 C with a 20 C dew point gives 55.08 percent."""
    from pyspark.sql import functions as F

    from emberwatch.functions.columns import relative_humidity

    v = spark.range(1).select(relative_humidity(F.lit(30.0), F.lit(20.0)).alias("h")).first()["h"]
    assert round(v, 2) == 55.08
