"""Shared storage for intermediate tables and for files that tasks write.

Everything lies below the folder named by ``spark.checkpoint.dir``, which all
executors can reach, so results outlive the executor that made them.
"""

from __future__ import annotations

import posixpath
from typing import BinaryIO

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emberwatch.session import state_root


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and read it back.

    Use it where several actions or joins read the same costly rows. Unlike
    cached blocks, the files survive a lost executor. ``compression`` is a
    codec of Parquet files, by default that of the session.
    """
    folder = state_root(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_part(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """Open a file of the running task for writing: (its path, the stream).

    The name holds the task attempt, so a retried or speculative task never
    touches another attempt's file. Readers find the files of successful
    attempts through the manifest rows that the tasks return.
    """
    task = TaskContext.get()
    path = posixpath.join(folder, f"part-{task.partitionId():06d}-{task.taskAttemptId()}{suffix}")
    system, inner = pafs.FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(inner), recursive=True)
    return path, system.open_output_stream(inner, compression=None)


def open_part(path: str) -> BinaryIO:
    """Open a file for reading at any position."""
    system, inner = pafs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def one_per_task(manifest: DataFrame, key: str) -> DataFrame:
    """Spread manifest rows so that each file is read by a task of its own."""
    return manifest.repartitionByRange(max(1, manifest.count()), key)
