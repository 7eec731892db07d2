"""From raw documents to packed training tokens.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept. All but the last return rows with the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.llm import decontamination, mixing, quality, queries, simhash
from emberwatch.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return docs.withColumn("_quality", quality.quality()).where("_quality.kept").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share passages with test items."""
    marked = decontamination.mark_benchmark_text(docs, queries.table(spark, data_dir, "benchmark"), into="_leak")
    return marked.where("size(_leak.passages) = 0").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight allows; a document taken twice comes twice."""
    return mixing.mix_sources(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write packed token files and return their index."""
    return queries.tokenize(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each returns before the next begins."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
