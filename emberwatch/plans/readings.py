"""Field station readings prepared for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.cleaning import minmax_scale
from emberwatch.sources.tables import Tables

READING_MEASURES = ["temperature", "humidity", "wind_speed", "vegetation_index"]


def reading_rows(readings: DataFrame, fmt: str = "dd-MM-yyyy HH:mm") -> DataFrame:
    """Readings with a parsed timestamp and its parts; rows whose text does not parse are dropped."""
    ts = F.try_to_timestamp(F.col("timestamp"), F.lit(fmt))
    return (
        readings.withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .select(
            "location",
            "ts",
            F.hour("ts").alias("hour"),
            F.dayofmonth("ts").alias("day"),
            F.month("ts").alias("month"),
            *[F.col(c).cast("double").alias(c) for c in READING_MEASURES],
        )
    )


def reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with time parts and the four measures min-max scaled over all kept rows."""
    return minmax_scale(reading_rows(Tables(spark, data_dir).readings), READING_MEASURES)
