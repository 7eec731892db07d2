"""Files and cubes as delivered: district polygons, vegetation exports, weather cubes.

Each job checks what came, writes the accepted rows to a table and everything
it turned away, with the reason, to a quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.columns import canonical_name, nan_to_null
from emberwatch.session import materialize, store_path
from emberwatch.sources.sinks import publish
from emberwatch.sources.tables import Tables

# --- district polygons -----------------------------------------------------------

# Properties that may hold the district's name.
NAME_PROPERTIES = ["district", "name", "name_2", "dist_name"]

_COLLECTION = (
    "type string, features array<struct<properties: map<string,string>, "
    "geometry: struct<type: string, coordinates: string>>>, _broken string"
)


def parse_boundaries(files: DataFrame) -> DataFrame:
    """Each file with its features, the property that holds the name, and why it is rejected (NULL if it isn't)."""
    parsed = files.select(
        "file_name", "body", F.from_json("body", _COLLECTION, {"columnNameOfCorruptRecord": "_broken"}).alias("_c")
    )
    valid = F.col("body").rlike(r"^\s*\{") & F.col("_c._broken").isNull() & F.col("_c.features").isNotNull()
    is_collection = F.coalesce(valid & (F.col("_c.type") == "FeatureCollection"), F.lit(False))
    no_names = F.array().cast("array<string>")
    properties = F.flatten(F.transform("_c.features", lambda f: F.coalesce(F.map_keys(f["properties"]), no_names)))
    name_property = F.get(F.filter(properties, lambda p: F.lower(p).isin(NAME_PROPERTIES)), F.lit(0))
    return parsed.select(
        "file_name",
        F.col("_c.features").alias("features"),
        name_property.alias("name_property"),
        F.when(~is_collection, "not_geojson").when(name_property.isNull(), "no_name").alias("reason"),
    )


def _point(position: Column) -> Column:
    return F.struct(F.get(position, F.lit(0)).alias("x"), F.get(position, F.lit(1)).alias("y"))


def boundary_polygons(parsed: DataFrame) -> DataFrame:
    """One row per polygon of the accepted files, with its rings and the bounds of its shell."""
    features = parsed.where("reason IS NULL").select("file_name", "name_property", F.posexplode("features").alias("feature", "_f"))
    kind, coordinates = F.col("_f.geometry.type"), F.col("_f.geometry.coordinates")
    members = F.when(kind == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>"))).when(
        kind == "MultiPolygon", F.from_json(coordinates, "array<array<array<array<double>>>>")
    )
    polygons = features.select(
        "file_name",
        "feature",
        F.try_element_at("_f.properties", F.col("name_property")).alias("district"),
        F.posexplode(members).alias("part", "_p"),
    ).where("_p IS NOT NULL")
    rings = polygons.withColumn("rings", F.transform("_p", lambda ring: F.transform(ring, _point)))
    shell = F.get("rings", F.lit(0))
    return rings.select(
        "file_name",
        "feature",
        "part",
        "district",
        "rings",
        F.array_min(shell["x"]).alias("xmin"),
        F.array_min(shell["y"]).alias("ymin"),
        F.array_max(shell["x"]).alias("xmax"),
        F.array_max(shell["y"]).alias("ymax"),
    )


def load_zone_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """District polygons from delivered GeoJSON files, whatever property holds the name."""
    parsed = parse_boundaries(Tables(spark, data_dir).boundary_files)
    publish(parsed.where("reason IS NOT NULL").select("file_name", "reason"), store_path(spark, data_dir, "boundaries-rejected"))
    return publish(boundary_polygons(parsed), store_path(spark, data_dir, "boundaries"))


# --- vegetation exports ------------------------------------------------------------

# A record ends at a line end outside quotes, a field at a comma outside quotes.
_RECORD = r'[^"\n]*+(?:"[^"]*+"[^"\n]*+)*+'
_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _fields(record: Column) -> Column:
    """The fields of one CSV record, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            F.trim(f).startswith('"'), F.replace(F.regexp_replace(f, r'^\s*"|"\s*$', ""), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def parse_ndvi_exports(files: DataFrame) -> DataFrame:
    """Records of all files: file_name, record, district, date, ndvi, and why one is rejected (NULL if it isn't).

    A file that lacks a column gives one rejected row without a record.
    """
    lines = F.transform(F.regexp_extract_all("body", F.lit(_RECORD), 0), lambda r: F.regexp_replace(r, r"\r$", ""))
    split = files.select("file_name", F.filter(lines, lambda r: r != "").alias("lines"))
    heads = F.transform(_fields(F.get("lines", F.lit(0))), lambda h: F.lower(F.regexp_replace(h, r"^[\s\x{FEFF}]+|\s+$", "")))
    headed = split.withColumn("heads", heads)

    def place(*names: str) -> Column:
        return F.array_position(F.transform("heads", lambda h: h.isin(*names)), F.lit(True)).cast("int")

    placed = headed.select(
        "file_name",
        "lines",
        place("district", "region").alias("d"),
        place("date").alias("t"),
        place("ndvi", "mean").alias("v"),
    )
    complete = F.coalesce((F.col("d") > 0) & (F.col("t") > 0) & (F.col("v") > 0), F.lit(False))
    no_file = placed.where(~complete).selectExpr(
        "file_name", "CAST(NULL AS STRING) record", "CAST(NULL AS STRING) district", "CAST(NULL AS DATE) date",
        "CAST(NULL AS DOUBLE) ndvi", "'missing_column' reason",
    )
    records = placed.where(complete).select(
        "file_name", "d", "t", "v", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("record")
    ).withColumn("f", _fields(F.col("record")))
    day, value = F.trim(F.get("f", F.col("t") - 1)), F.get("f", F.col("v") - 1)
    read = records.select(
        "file_name",
        "record",
        canonical_name(F.get("f", F.col("d") - 1)).alias("district"),
        F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date")).alias("date"),
        F.when(value.rlike(_NUMBER), F.trim(value).try_cast("double")).alias("ndvi"),
    )
    return read.withColumn("reason", F.when(F.col("date").isNull(), "bad_date")).unionByName(no_file)


def land_ndvi_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vegetation exports with differing headers as one clean table of district, date and index."""
    records = materialize(parse_ndvi_exports(Tables(spark, data_dir).ndvi_exports))
    rejected = records.where("reason IS NOT NULL").select("file_name", "record", "reason")
    publish(rejected, store_path(spark, data_dir, "ndvi-exports-rejected"))
    accepted = records.where("reason IS NULL AND ndvi IS NOT NULL").select("file_name", "district", "date", "ndvi")
    return publish(accepted, store_path(spark, data_dir, "ndvi-exports"))


# --- weather cubes ------------------------------------------------------------------

AXES = ["valid_time", "latitude", "longitude"]
CUBE_VARIABLES = ["t2m", "d2m", "tp", "u10", "v10"]


def check_cubes(cubes: DataFrame) -> DataFrame:
    """Cubes with the reason for which each is rejected whole (NULL if it isn't)."""
    bad_axis, bad_length, cells = F.lit(False), F.lit(False), F.lit(1)
    for axis in AXES:
        sound = (F.size(axis) > 0) & ~F.exists(axis, lambda v: v.isNull()) & (F.size(F.array_distinct(axis)) == F.size(axis))
        bad_axis = bad_axis | ~F.coalesce(sound, F.lit(False))
        cells = cells * F.size(axis)
    for name in CUBE_VARIABLES:
        bad_length = bad_length | (F.col(name).isNotNull() & (F.size(name) != cells))
    reason = F.when(F.col("fetched_at").isNull(), "no_fetch_time").when(bad_axis, "bad_axis").when(bad_length, "bad_length")
    return cubes.withColumn("reason", reason)


def flatten_cubes(checked: DataFrame) -> DataFrame:
    """One row per hour and pixel of the accepted cubes; the latest delivery gives the whole row."""
    n_lat, n_lon = F.size("latitude"), F.size("longitude")

    def cell(i: Column) -> Column:
        values = [nan_to_null(F.get(name, i)).alias(name) for name in CUBE_VARIABLES]
        return F.struct(
            F.get("valid_time", F.floor(i / (n_lat * n_lon)).cast("int")).alias("valid_time"),
            F.get("latitude", F.floor(i / n_lon).cast("int") % n_lat).alias("latitude"),
            F.get("longitude", i % n_lon).alias("longitude"),
            F.struct("fetched_at", "cube", *values).alias("_row"),
        )

    places = F.sequence(F.lit(0), F.size("valid_time") * n_lat * n_lon - 1)
    rows = checked.where("reason IS NULL").select(F.inline(F.transform(places, cell)))
    latest = rows.groupBy(*AXES).agg(F.max("_row").alias("_row"))
    return latest.select(*AXES, *[f"_row.{name}" for name in CUBE_VARIABLES], "_row.cube")


def land_weather_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered weather cubes as an hourly table by month, later deliveries replacing earlier ones."""
    checked = check_cubes(Tables(spark, data_dir).weather_cubes)
    publish(checked.where("reason IS NOT NULL").select("cube", "reason"), store_path(spark, data_dir, "cubes-rejected"))
    hourly = flatten_cubes(checked).withColumn("month", F.date_format("valid_time", "yyyy-MM"))
    return publish(hourly.hint("rebalance", "month"), store_path(spark, data_dir, "weather-from-cubes"), "month").drop("month")
