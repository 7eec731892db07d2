"""Reports on fire detections: tiles for the web map, and the weather that led up to each incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.plans.forest import nearest_pixels
from emberwatch.plans.histories import fire_incidents
from emberwatch.plans.weather import PIXEL, daily_pixel_weather
from emberwatch.session import materialize
from emberwatch.sources.tables import Tables

ZOOMS = (5, 14)
RAINY_DAY_MM = 2.0


def map_tiles(detections: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Detections summed up per web map tile, at each zoom level from the first to the last.

    Rows equal in every column are one detection. Detections meet once, in the
    tiles of the closest zoom; wider tiles add those up, four to one each level,
    so the work after that depends on the burnt ground, not on the detections.
    """
    low, high = zooms
    side = 1 << high
    within = lambda place: F.least(F.greatest(F.floor(place), F.lit(0)), F.lit(side - 1)).cast("int")
    x = side * (F.col("longitude") + 180) / 360
    y = side * (1 - F.asinh(F.tan(F.radians("latitude"))) / F.pi()) / 2
    closest = detections.distinct().groupBy(within(x).alias("_x"), within(y).alias("_y")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("latitude").alias("_lat"),
        F.sum("longitude").alias("_lon"),
        F.sum("frp").alias("_frp"),
        F.max("acq_date").alias("_last"),
    )
    at_zoom = lambda place: F.floor(F.col(place) / F.pow(F.lit(2), high - F.col("zoom"))).cast("int")
    levels = closest.withColumn("zoom", F.explode(F.sequence(F.lit(low), F.lit(high))))
    return levels.groupBy("zoom", at_zoom("_x").alias("tile_x"), at_zoom("_y").alias("tile_y")).agg(
        F.sum("_n").alias("n_detections"),
        (F.sum("_lat") / F.sum("_n")).alias("mean_lat"),
        (F.sum("_lon") / F.sum("_n")).alias("mean_lon"),
        F.sum("_frp").alias("total_frp"),
        F.max("_last").alias("last_date"),
    )


def fire_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fire detections as map tiles, so that a map shows any area without drawing each detection."""
    return map_tiles(Tables(spark, data_dir).detections)


def weather_before(starts: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Weather at pixels in the ``days`` before given dates, and the days since it last rained.

    ``starts`` holds distinct (latitude, longitude, start_date). They are put
    among the pixel's days in order of time, so no pair of a date and an
    earlier day is ever formed. Nothing from the date itself on is seen.
    """
    asked = starts.withColumnRenamed("start_date", "date").withColumn("_asked", F.lit(True))
    run = daily.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.unix_date("date"))
    by_day = Window.partitionBy(*PIXEL).orderBy("_day")
    recent, earlier = by_day.rangeBetween(-days, -1), by_day.rangeBetween(Window.unboundedPreceding, -1)
    last_rain = F.max(F.when(F.col("rainfall") >= RAINY_DAY_MM, F.col("_day"))).over(earlier)
    seen = run.withColumns(
        {
            "n_days": F.count(F.when(F.col("_asked").isNull(), 1)).over(recent),
            **{f"_{name}": F.avg(name).over(recent) for name in ("temperature", "humidity", "wind_speed")},
            "_rainfall": F.sum("rainfall").over(recent),
            "dry_days": F.col("_day") - last_rain,
        }
    )
    measures = [F.col(f"_{name}").alias(name) for name in ("temperature", "humidity", "wind_speed", "rainfall")]
    return seen.where("_asked").select(*PIXEL, F.col("date").alias("start_date"), "n_days", *measures, "dry_days")


def weather_of_incidents(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Each incident with the weather before it, at the pixel nearest to the tile where it started.

    Without any weather the incidents stay, with no pixel and no measures.
    """
    incidents, daily = materialize(incidents.select("start_date", "tile_lat", "tile_lon")), materialize(daily)
    centre = lambda tile: (F.col(tile) * 10 + 5) / 1000
    tiles = incidents.select(F.struct("tile_lat", "tile_lon").alias("cell_id"), centre("tile_lat").alias("lat"), centre("tile_lon").alias("lon")).distinct()
    nearest = nearest_pixels(tiles, daily.select(*PIXEL).distinct()).select("cell_id.*", *PIXEL)
    placed = incidents.join(nearest, ["tile_lat", "tile_lon"], "left")
    before = weather_before(placed.select(*PIXEL, "start_date").where("latitude IS NOT NULL").distinct(), daily)
    return placed.join(before, [*PIXEL, "start_date"], "left").select(
        "start_date", "tile_lat", "tile_lon", *PIXEL, F.coalesce("n_days", F.lit(0)).alias("n_days"),
        "temperature", "humidity", "wind_speed", "rainfall", "dry_days",
    )


def incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather that led up to each fire incident: the week before, and the days since the last real rain."""
    return weather_of_incidents(fire_incidents(spark, data_dir), daily_pixel_weather(spark, data_dir))
