"""Declared schemas of the landed tables and a reader that never infers.

Every table is read as Parquet with its declared ``StructType``, so column
pruning and predicate pushdown reach the scan and a drifted file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
_TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "zones": T.StructType(
        [
            T.StructField("district", T.StringType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("rings", T.ArrayType(T.ArrayType(_POINT))),
            T.StructField("xmin", T.DoubleType()),
            T.StructField("ymin", T.DoubleType()),
            T.StructField("xmax", T.DoubleType()),
            T.StructField("ymax", T.DoubleType()),
        ]
    ),
    "zone_climate": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("district", T.StringType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("rainfall", T.DoubleType()),
            T.StructField("wind_u", T.DoubleType()),
            T.StructField("wind_v", T.DoubleType()),
        ]
    ),
    "zone_ndvi": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("region", T.StringType()),
            T.StructField("mean", T.DoubleType()),
        ]
    ),
    "grid_cells": T.StructType(
        [
            T.StructField("grid_id", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("district", T.StringType()),
            T.StructField("forest", T.StringType()),
        ]
    ),
    "detections": T.StructType(
        [
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("brightness", T.DoubleType()),
            T.StructField("acq_date", T.DateType()),
            T.StructField("acq_time", T.StringType()),
            T.StructField("satellite", T.StringType()),
            T.StructField("instrument", T.StringType()),
            T.StructField("confidence", T.StringType()),
            T.StructField("frp", T.DoubleType()),
            T.StructField("daynight", T.StringType()),
        ]
    ),
    "weather_hourly": T.StructType(
        [
            T.StructField("valid_time", T.TimestampType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("t2m", T.FloatType()),
            T.StructField("d2m", T.FloatType()),
            T.StructField("tp", T.FloatType()),
            T.StructField("u10", T.FloatType()),
            T.StructField("v10", T.FloatType()),
        ]
    ),
    "scenes": T.StructType(
        [
            T.StructField("scene_ts", T.TimestampType()),
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("cloud_pct", T.DoubleType()),
            T.StructField("b4", T.IntegerType()),
            T.StructField("b8", T.IntegerType()),
        ]
    ),
    "terrain": T.StructType(
        [
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("elevation", T.FloatType()),
            T.StructField("forest", T.IntegerType()),
        ]
    ),
    "readings": T.StructType(
        [
            T.StructField("location", T.StringType()),
            T.StructField("timestamp", T.StringType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("humidity", T.DoubleType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("vegetation_index", T.DoubleType()),
        ]
    ),
    "messages": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("payload", T.StringType()),
            T.StructField("arrival_ts", T.TimestampType()),
        ]
    ),
    "forecast_replies": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("kind", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("region", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "map_elements": T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("nodes", T.ArrayType(T.LongType())),
            T.StructField("tags", T.ArrayType(_TAG)),
        ]
    ),
    "boundary_files": T.StructType([T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]),
    "ndvi_exports": T.StructType([T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]),
    "weather_cubes": T.StructType(
        [
            T.StructField("cube", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("valid_time", T.ArrayType(T.TimestampType())),
            *[T.StructField(axis, T.ArrayType(T.DoubleType())) for axis in ("latitude", "longitude")],
            *[T.StructField(name, T.ArrayType(T.FloatType())) for name in ("t2m", "d2m", "tp", "u10", "v10")],
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, d).detections``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
