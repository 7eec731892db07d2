"""Weather-cube jobs: daily pixel weather, district weather, region-wide weather.

Hours are collapsed to pixel-days before any spatial join, and the spatial
join runs once over the distinct pixels (a small table) instead of over the
hourly rows; the pixel-to-district map is then broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.columns import relative_humidity
from emberwatch.operators.cleaning import filter_bbox
from emberwatch.operators.spatial import match_points_to_boxes, match_points_to_zones
from emberwatch.plans.common import PERIOD_END, PERIOD_START, to_date
from emberwatch.plans.zone_panel import pending_days
from emberwatch.session import materialize, store_path
from emberwatch.sources.sinks import path_exists
from emberwatch.sources.tables import Tables

PIXEL = ["latitude", "longitude"]


def daily_pixels(hourly: DataFrame) -> DataFrame:
    """Per pixel and UTC day: mean temperature (C), humidity (%) and wind (m/s), total rain (mm)."""
    t = F.col("t2m").cast("double") - F.lit(273.15)
    d = F.col("d2m").cast("double") - F.lit(273.15)
    u, v = F.col("u10").cast("double"), F.col("v10").cast("double")
    return hourly.groupBy(*PIXEL, F.to_date("valid_time").alias("date")).agg(
        F.avg(t).alias("temperature"),
        F.avg(relative_humidity(t, d)).alias("humidity"),
        F.avg(F.sqrt(u * u + v * v)).alias("wind_speed"),
        F.sum(F.col("tp").cast("double") * F.lit(1000.0)).alias("rainfall"),
    )


def daily_pixel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per reanalysis pixel in everyday units."""
    return daily_pixels(Tables(spark, data_dir).weather_hourly)


def pixel_zones(pixels: DataFrame, zones: DataFrame, predicate: str = "covers") -> DataFrame:
    """Distinct pixel centres with every district whose polygon covers them."""
    distinct = pixels.select(*PIXEL).distinct()
    return match_points_to_zones(distinct, zones, predicate=predicate, how="all")


def zone_weather(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Unweighted mean of daily pixel weather over the pixels of each district."""
    mapping = pixel_zones(daily, zones)
    return (
        daily.join(mapping, PIXEL)
        .groupBy("district", "date")
        .agg(*[F.avg(c).alias(c) for c in ["temperature", "humidity", "wind_speed", "rainfall"]])
    )


def zone_weather_by_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily district weather: mean of pixel-day weather over pixels whose centres fall in the district."""
    t = Tables(spark, data_dir)
    return zone_weather(daily_pixels(t.weather_hourly), t.zones)


RAW = ["t2m", "tp", "u10", "v10"]
RAW_NAMES = {"t2m": "temperature", "tp": "rainfall", "u10": "wind_u", "v10": "wind_v"}


def zone_climate_by_box(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw means of t2m, tp, u10, v10 over all hours and pixels in each district's boxes.

    Hours are first reduced to per pixel-day sums and counts, so the exact
    means over (hours x pixels) need only the small pixel-day table joined to
    the pixel-to-district map.
    """
    sums = hourly.groupBy(*PIXEL, F.to_date("valid_time").alias("date")).agg(
        *[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in RAW],
        *[F.count(c).alias(f"n_{c}") for c in RAW],
    )
    boxes = zones.select("district", "xmin", "ymin", "xmax", "ymax")
    mapping = match_points_to_boxes(hourly.select(*PIXEL).distinct(), boxes).select(*PIXEL, "district")
    agg = sums.join(mapping, PIXEL).groupBy("district", "date").agg(
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in RAW], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in RAW]
    )
    return agg.select(
        "date",
        "district",
        *[F.try_divide(F.col(f"s_{c}"), F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}").cast("double"))).alias(RAW_NAMES[c]) for c in RAW],
    )


def zone_climate_from_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily raw climate per district from the hourly cube over each district's bounding box."""
    t = Tables(spark, data_dir)
    return zone_climate_by_box(t.weather_hourly, t.zones)


def backfill_climate(climate: DataFrame, zones: DataFrame, hourly: DataFrame, path: str) -> DataFrame:
    """Append district-days that the climate panel lacks to its stored copy, and return all rows so appended.

    The copy at ``path`` has two parts: ``origin=landed``, written once from
    ``climate``, and ``origin=computed``. Each run reads both back and works
    out only what neither holds, from the hours of the days concerned; so a
    run after a stop halfway goes on where that one ended, and one with nothing
    left to do appends nothing. Days without weather stay pending.
    """
    spark = climate.sparkSession
    landed, computed = f"{path}/origin=landed", f"{path}/origin=computed"
    columns = ["date", "district", *RAW_NAMES.values()]
    if not path_exists(spark, f"{landed}/_SUCCESS"):
        climate.write.mode("overwrite").parquet(landed)
    schema = zone_climate_by_box(hourly, zones).select(*columns).schema
    if not path_exists(spark, computed):
        spark.createDataFrame([], schema).write.parquet(computed)
    done = spark.read.schema(schema).parquet(computed)
    pending = pending_days(zones, spark.read.schema(climate.schema).parquet(landed)).join(done, ["district", "date"], "left_anti")
    pending = materialize(pending)
    first, last = pending.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        hours = hourly.where((F.col("valid_time") >= F.lit(first)) & (F.col("valid_time") < F.lit(last + dt.timedelta(days=1))))
        hours = hours.join(pending.select("date").distinct(), F.to_date("valid_time") == F.col("date"), "left_semi")
        missing = zone_climate_by_box(hours, zones).join(pending, ["district", "date"], "left_semi")
        missing.select(*columns).write.mode("append").parquet(computed)
    return spark.read.schema(schema).parquet(computed)


def backfill_zone_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the daily climate load from the hourly cube; returns what the stored panel holds beyond the landed rows."""
    t = Tables(spark, data_dir)
    return backfill_climate(t.zone_climate, t.zones, t.weather_hourly, store_path(spark, data_dir, "zone-climate"))


def regional(hourly: DataFrame, by=None) -> DataFrame:
    """Region-wide means per day: Celsius, millimetres, and wind from the mean components (absent v as 0)."""
    key = by if by is not None else F.to_date("valid_time").alias("date")
    m = hourly.groupBy(key).agg(
        F.avg(F.col("t2m").cast("double")).alias("_t"),
        F.avg(F.col("tp").cast("double")).alias("_p"),
        F.avg(F.col("u10").cast("double")).alias("_u"),
        F.avg(F.col("v10").cast("double")).alias("_v"),
    )
    v = F.coalesce(F.col("_v"), F.lit(0.0))
    return m.select(
        "date",
        (F.col("_t") - F.lit(273.15)).alias("temperature"),
        (F.col("_p") * F.lit(1000.0)).alias("rainfall"),
        F.sqrt(F.col("_u") * F.col("_u") + v * v).alias("wind"),
    )


def regional_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily region-wide weather in everyday units."""
    return regional(Tables(spark, data_dir).weather_hourly)


def month_list(start=PERIOD_START, end=PERIOD_END) -> list[str]:
    s, e = to_date(start), to_date(end)
    out, y, m = [], s.year, s.month
    while dt.date(y, m, 1) <= e:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_fire_weather(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Monthly in-region detections beside monthly means of region-wide daily weather."""
    t = Tables(spark, data_dir)
    months = spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in month_list(start, end)])).alias("month"))
    fires = filter_bbox(t.detections).groupBy(F.date_format("acq_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("fire_count")
    )
    weather = regional(t.weather_hourly).groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.avg("temperature").alias("temperature"), F.avg("rainfall").alias("rainfall"), F.avg("wind").alias("wind")
    )
    return (
        months.join(fires, "month", "left")
        .join(weather, "month", "left")
        .select("month", F.coalesce("fire_count", F.lit(0)).cast("bigint").alias("fire_count"), "temperature", "rainfall", "wind")
    )
