"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Period covered by the landed history, inclusive.
PERIOD_START = "2022-01-01"
PERIOD_END = "2024-12-31"

# Default clock for the operational jobs.
DEFAULT_AS_OF = "2024-03-15"


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def calendar(spark: SparkSession, start=PERIOD_START, end=PERIOD_END, col: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(to_date(start)), F.lit(to_date(end)))).alias(col)
    )


def every_day(keys: DataFrame, start=PERIOD_START, end=PERIOD_END, col: str = "date") -> DataFrame:
    """Each row of ``keys`` once per day from ``start`` to ``end`` inclusive (a dense key-day grid)."""
    return keys.withColumn(col, F.explode(F.sequence(F.lit(to_date(start)), F.lit(to_date(end)))))
