"""District-day panels: fire counts, cleaned climate and vegetation, the fused panel.

The district panels are bounded by (districts x days); detections, which grow
with the data, are reduced to district-day counts before any window runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.columns import canonical_name, nan_to_null, wind_speed
from emberwatch.operators.cleaning import filter_bbox
from emberwatch.operators.spatial import match_points_to_zones
from emberwatch.operators.timeseries import fill_forward_back, interpolate_daily, rolling, surge_label
from emberwatch.plans.common import PERIOD_END, PERIOD_START, every_day, to_date
from emberwatch.session import store_path
from emberwatch.sources.tables import Tables

DETECTION_COLUMNS = [
    "latitude",
    "longitude",
    "date",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "brightness",
    "frp",
    "daynight",
]


# --- detections --------------------------------------------------------------


def clean_detections(detections: DataFrame) -> DataFrame:
    """Detections inside the study region, ``acq_date`` renamed ``date``; repeats stay."""
    return filter_bbox(detections).withColumnRenamed("acq_date", "date").select(*DETECTION_COLUMNS)


def land_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw fire detections inside the study region in a table by month, and return it."""
    path = store_path(spark, data_dir, "detections")
    write_detections(clean_detections(Tables(spark, data_dir).detections), path)
    return spark.read.parquet(path).select(*DETECTION_COLUMNS)


def write_detections(points: DataFrame, path: str) -> None:
    """Write landed detections partitioned by month, replacing the months written."""
    (
        points.withColumn("month", F.date_format("date", "yyyy-MM"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def tag_detections(detections: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (detection row, district covering the point)."""
    return match_points_to_zones(
        detections.withColumnRenamed("acq_date", "date"), zones, predicate="covers", how="all"
    ).select("latitude", "longitude", "date", "acq_time", "satellite", "confidence", "frp", "district")


def tag_detections_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections with the districts whose polygons contain or touch them."""
    t = Tables(spark, data_dir)
    return tag_detections(t.detections, t.zones)


def fire_counts(
    detections: DataFrame, zones: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Dense district-day detection counts with a fire flag.

    Points are counted per district and day before meeting the dense
    calendar, so only (districts x days) rows reach the final join.
    """
    s, e = to_date(start), to_date(end)
    inside = filter_bbox(detections).where(F.col("acq_date").between(F.lit(s), F.lit(e)))
    counts = (
        match_points_to_zones(inside.select("longitude", "latitude", "acq_date"), zones, predicate="covers")
        .groupBy("district", F.col("acq_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("thermal_count"))
    )
    dense = every_day(zones.select("district").distinct(), s, e)
    return (
        dense.join(counts, ["district", "date"], "left")
        .withColumn("thermal_count", F.coalesce("thermal_count", F.lit(0)).cast("bigint"))
        .withColumn("fire_flag", (F.col("thermal_count") > 0).cast("int"))
    )


def daily_zone_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily detection counts per district over the whole period (the thermal panel)."""
    t = Tables(spark, data_dir)
    return fire_counts(t.detections, t.zones)


def fire_surge(counts: DataFrame) -> DataFrame:
    """Weekly totals and the next-day surge label on a dense district-day count panel."""
    weekly = rolling(counts, "district", "date", "thermal_count", 7, "sum", "thermal_7d")
    labelled = surge_label(weekly, "district", "date", "thermal_count", lead=1, margin=2.0)
    return labelled.select(
        "district",
        "date",
        "thermal_count",
        F.col("thermal_7d").cast("bigint").alias("thermal_7d"),
        "surge_label",
    )


def zone_fire_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts are about to see a fire surge: weekly totals and next-day surge labels."""
    return fire_surge(daily_zone_fire_counts(spark, data_dir))


def monthly_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire days and detections per district and calendar month."""
    return (
        daily_zone_fire_counts(spark, data_dir)
        .groupBy("district", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.sum("fire_flag").cast("bigint").alias("fire_days"),
            F.sum("thermal_count").cast("bigint").alias("detections"),
        )
    )


# --- climate and vegetation ----------------------------------------------------


def clean_climate(climate: DataFrame) -> DataFrame:
    """One row per canonical district and day in Celsius, millimetres and m/s."""
    measures = ["temperature", "rainfall", "wind_u", "wind_v"]
    daily = climate.select(
        canonical_name("district").alias("district"),
        "date",
        *[nan_to_null(c).alias(c) for c in measures],
    ).groupBy("district", "date").agg(*[F.avg(c).alias(c) for c in measures])
    return daily.select(
        "district",
        "date",
        (F.col("temperature") - F.lit(273.15)).alias("temperature"),
        (F.col("rainfall") * F.lit(1000.0)).alias("rainfall"),
        "wind_u",
        "wind_v",
        wind_speed("wind_u", "wind_v").alias("wind"),
    )


def clean_zone_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed district climate panel, cleaned: one row per district and day."""
    return clean_climate(Tables(spark, data_dir).zone_climate)


def clean_ndvi(ndvi: DataFrame) -> DataFrame:
    """Canonical names, ``region``/``mean`` renamed, NULL and NaN dropped, one mean per district-day."""
    return (
        ndvi.select(canonical_name("region").alias("district"), "date", nan_to_null("mean").alias("ndvi"))
        .where(F.col("ndvi").isNotNull())
        .groupBy("district", "date")
        .agg(F.avg("ndvi").alias("ndvi"))
    )


def clean_zone_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed district vegetation index, cleaned: one value per district and day."""
    return clean_ndvi(Tables(spark, data_dir).zone_ndvi)


def interpolate_zone_ndvi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily vegetation index per district, linear between observations, no extrapolation."""
    return interpolate_daily(clean_zone_ndvi(spark, data_dir), "district", "date", "ndvi")


def fuse_panel(climate: DataFrame, ndvi_daily: DataFrame, counts: DataFrame) -> DataFrame:
    """Full outer fusion of the three district sources, gaps filled forward then backward."""
    fused = (
        climate.select("district", "date", "temperature", "rainfall", "wind")
        .join(ndvi_daily.select("district", "date", "ndvi"), ["district", "date"], "full")
        .join(
            counts.select("district", "date", F.col("thermal_count").cast("double").alias("thermal_count")),
            ["district", "date"],
            "full",
        )
    )
    return fill_forward_back(
        fused, "district", "date", ["temperature", "rainfall", "wind", "ndvi", "thermal_count"]
    ).select("district", "date", "temperature", "rainfall", "wind", "ndvi", "thermal_count")


def fuse_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily panel per district fusing climate, vegetation and fire counts."""
    return fuse_panel(
        clean_zone_climate(spark, data_dir),
        interpolate_zone_ndvi_daily(spark, data_dir),
        daily_zone_fire_counts(spark, data_dir),
    )


# --- reports over the landed panels ------------------------------------------


def missing_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of the boundary table that a source lacks entirely, per source."""
    t = Tables(spark, data_dir)
    expected = t.zones.select(canonical_name("district").alias("district")).distinct()
    sources = {
        "climate": clean_zone_climate(spark, data_dir).select("district"),
        "ndvi": clean_zone_ndvi(spark, data_dir).select("district"),
        "thermal": daily_zone_fire_counts(spark, data_dir).where("thermal_count > 0").select("district"),
    }
    parts = [
        expected.subtract(df.distinct()).select(F.lit(name).alias("source"), "district")
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct days and valid days per district for each landed district source."""
    t = Tables(spark, data_dir)

    def cover(df: DataFrame, name_col: str, value_col: str, source: str) -> DataFrame:
        v = nan_to_null(value_col)
        return df.groupBy(canonical_name(name_col).alias("district")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("date").alias("n_days"),
            F.count_distinct(F.when(v.isNotNull(), F.col("date"))).alias("n_valid_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ).select(F.lit(source).alias("source"), "*")

    return cover(t.zone_climate, "district", "temperature", "climate").unionByName(
        cover(t.zone_ndvi, "region", "mean", "ndvi")
    )


def pending_days(zones: DataFrame, climate: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """District-days of the period that the climate panel has no row for."""
    wanted = every_day(zones.select("district").distinct(), start, end)
    done = climate.select(canonical_name("district").alias("district"), "date")
    return wanted.join(done, ["district", "date"], "left_anti")


def pending_zone_days(spark: SparkSession, data_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """District-days not yet loaded into the climate panel, for a resumable daily load."""
    t = Tables(spark, data_dir)
    return pending_days(t.zones, t.zone_climate, start, end)


def latest_common_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest day present in climate, vegetation and in-region detections.

    Fails when the three sources share no day.
    """
    t = Tables(spark, data_dir)
    climate = clean_zone_climate(spark, data_dir)
    ndvi = clean_zone_ndvi(spark, data_dir)
    fire_days = filter_bbox(t.detections).select(F.col("acq_date").alias("date"))
    common = climate.select("date").intersect(ndvi.select("date")).intersect(fire_days)
    day = common.agg(F.max("date").alias("d")).first()["d"]
    if day is None:
        raise ValueError("climate, vegetation and fire data share no date")
    on_day = (
        climate.where(F.col("date") == F.lit(day))
        .select(F.lit("climate").alias("source"), "district")
        .unionByName(ndvi.where(F.col("date") == F.lit(day)).select(F.lit("ndvi").alias("source"), "district"))
    )
    return on_day.agg(
        F.lit(day).alias("date"),
        F.count_distinct(F.when(F.col("source") == "climate", F.col("district"))).alias("n_districts_climate"),
        F.count_distinct(F.when(F.col("source") == "ndvi", F.col("district"))).alias("n_districts_ndvi"),
    )


def pivot_wide(df: DataFrame, index: str, columns: str, value: str) -> DataFrame:
    """Index x column matrix; duplicate (index, column) keys are an error.

    Column names are the column values with characters other than letters and
    digits replaced by ``_``, in sorted order.
    """
    dup = df.groupBy(index, columns).count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"duplicate ({index}, {columns}) keys")
    names = sorted(r[0] for r in df.select(columns).distinct().collect() if r[0] is not None)
    wide = df.groupBy(index).pivot(columns, names).agg(F.first(value))
    return wide.select(index, *[F.col(f"`{n}`").alias(re.sub(r"[^A-Za-z0-9]", "_", n)) for n in names])


def zone_ndvi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide date x district matrix of the cleaned vegetation index."""
    return pivot_wide(clean_zone_ndvi(spark, data_dir), "date", "district", "ndvi")
