"""Cell, raster and forecast-reply jobs against their reference SQL."""

from __future__ import annotations

import pytest

from emberwatch.plans import  raster


def test_utm_origin(spark):
    """Longitude 75, latitude 0 projects to easting 500,000 and northing 0."""
    from pyspark.sql import functions as F

    from emberwatch.functions.geometry import utm_columns

    e, n = utm_columns(F.lit(75.0), F.lit(0.0))
    row = spark.range(1).select(e.alias("e"), n.alias("n")).first()
    assert abs(row["e"] - 500000.0) < 1e-6 and abs(row["n"]) < 1e-6
