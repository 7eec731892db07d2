"""Sinks: CSV and GeoJSON exports, append-only history, keyed upserts, managed tables.

Parquet has no MERGE, so ``upsert`` merges the touched partitions of the
target with the updates, stages the result below the shared checkpoint
folder, and then overwrites exactly those partitions (dynamic partition
overwrite) and deletes its own staging folder. Untouched partitions are never
read or rewritten, and a replayed batch gives the same table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.session import checkpoint_path


def export_csv(df: DataFrame, path: str, cols: Sequence[str] | None = None) -> None:
    """Overwrite a header CSV folder with the requested columns that exist."""
    keep = [c for c in (cols or df.columns) if c in df.columns]
    df.select(*keep).write.mode("overwrite").option("header", True).csv(path)


def export_geojson(polygons: DataFrame, path: str, key_cols: Sequence[str] = ("district", "part")) -> DataFrame:
    """Write polygons as GeoJSON Feature text, one feature per line, replacing any earlier export.

    Returns the ``(keys..., feature)`` rows that were written.
    """
    coords = F.transform("rings", lambda r: F.transform(r, lambda p: F.array(p["x"], p["y"])))
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(*[F.col(k) for k in key_cols]).alias("properties"),
            F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        )
    )
    out = polygons.select(*key_cols, feature.alias("feature"))
    if path:
        out.select("feature").write.mode("overwrite").text(path)
    return out


def append_history(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a batch, creating the table on first use; no de-duplication."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as written."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, number: int) -> int:
    """How many tasks sort ``number`` rows, so that the share of one doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-number // ROWS_PER_TASK))


def dealt(df: DataFrame, number: int, *keys: str) -> DataFrame:
    """Deal ``number`` rows by ``keys`` to as many tasks as they need."""
    return df.repartition(tasks_for(df.sparkSession, number), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order`` (later wins); the whole row is kept, NULLs included."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def in_partitions_of(updates: DataFrame, partition_by: Sequence[str]) -> Column:
    """Condition on the partition columns, as literals, so that only the partitions of ``updates`` are read."""
    touched = updates.select(*partition_by).distinct().collect()
    same = [reduce(and_, (F.col(c).eqNullSafe(F.lit(row[c])) for c in partition_by)) for row in touched]
    return reduce(or_, same, F.lit(False))


def upsert(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Whole-row replace by key: the last write wins and its NULLs overwrite values.

    ``order`` ranks update rows that share a key (later wins); without it the
    row of the greatest values stays. Existing rows always lose to updates.
    Only partitions holding updated keys are read and rewritten.
    """
    spark = updates.sparkSession
    number = updates.count()
    ranked = latest_per_key(dealt(updates, number, *keys), keys, order or updates.columns)
    if not path_exists(spark, path):
        return create_table(ranked, path, partition_by)
    kept = spark.read.parquet(path).where(in_partitions_of(updates, partition_by)).withColumn("_prio", F.lit(0))
    both = kept.unionByName(ranked.withColumn("_prio", F.lit(1)), allowMissingColumns=True)
    merged = latest_per_key(dealt(both, number + kept.count(), *keys), keys, ["_prio"]).drop("_prio")
    replace_partitions(merged, path, partition_by, checkpoint_path(spark, "upsert-stage", uuid.uuid4().hex))


def create_table(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a table that isn't there yet, each partition in files of even size."""
    rows.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(merged: DataFrame, path: str, partition_by: Sequence[str], stage: str) -> None:
    """Overwrite the partitions that ``merged`` holds; as it reads them itself, it is written to ``stage`` first."""
    spark = merged.sparkSession
    create_table(merged, stage, partition_by)
    (
        spark.read.parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    _remove_stage(spark, stage)


def merge_keyed(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str],
    stage_root: str,
) -> None:
    """Keep, per key, the row with the greatest ``order`` among the table and the updates.

    Only partitions holding updated keys are read and rewritten; applying the
    same updates twice leaves the table unchanged.
    """
    spark = updates.sparkSession
    if not path_exists(spark, path):
        return create_table(latest_per_key(updates, keys, order), path, partition_by)
    current = spark.read.parquet(path).where(in_partitions_of(updates, partition_by))
    merged = latest_per_key(current.unionByName(updates), keys, order)
    replace_partitions(merged, path, partition_by, os.path.join(stage_root, uuid.uuid4().hex))


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Create a managed table if absent (``mode="ignore"``) or replace its contents."""
    df.write.mode(mode).saveAsTable(name)


def staging_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for intermediate results."""
    return os.path.join(checkpoint_path(spark, name), uuid.uuid4().hex)
