"""The corpus operators applied to the landed tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Every function takes the session and the folder of the tables and covers the
whole table. Results are short: ids with counts, checksums and verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm import boilerplate, byte_bpe, decontamination, fill_in_middle, language_model, licenses, mixing
from emberwatch.llm import personal_data, quality, simhash, token_files, warc, whitening
from emberwatch.session import state_root

VOCABULARY = "word_bpe_49k.json"  # drops white space, so texts can be encoded word by word
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize(docs: DataFrame) -> DataFrame:
    """Write packed token files of ``docs`` and return their index: doc_id, start, n_tokens, ids_crc32.

    The vocabulary file lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    folder = state_root(docs.sparkSession, "token-files")
    return token_files.read_token_index(token_files.write_token_files(docs, folder, vocabulary, END_ID, by_word=True))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed files, with a checksum read back from them."""
    return tokenize(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the basic ones."""
    judged = table(spark, data_dir, "documents").select("doc_id", quality.quality(measures=BASE_MEASURES).alias("q")).select("doc_id", "q.*")
    too_repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return judged.select("doc_id", *BASE_MEASURES, ((F.col("n_words") < 50) | too_repetitive).alias("base_failed"), "kept")


def _of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data: counts of the plain kinds, all spans, a checksum of the plain ones."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data().alias("spans"))
    plain = [kind.name for kind in personal_data.PLAIN_KINDS]
    counts = [F.size(_of_kinds(F.col("spans"), [kind])).cast("bigint").alias(f"n_{kind}") for kind in plain]
    checksum = F.sha2(_listed(_of_kinds(F.col("spans"), plain)), 256)
    return found.select("doc_id", *counts, checksum.alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def site_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return boilerplate.drop_boilerplate(table(spark, data_dir, "pages")).select("page_id", "host", "n_lines", "n_dropped", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and what its source was to give."""
    measured = mixing.measure(table(spark, data_dir, "documents"))
    planned = mixing.attach_plan(measured, mixing.plan_mix(measured))
    taken = F.col("size") * mixing.taken_times(F.col("key"))
    return planned.select("doc_id", "size", F.col("_plan.source_size"), F.col("_plan.target"), taken.alias("taken"), "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share passages with test items, how many words of them, and with which items."""
    marked = decontamination.mark_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    passages = F.col("leak.passages")
    items = F.array_sort(F.array_distinct(F.transform(passages, lambda p: F.coalesce(p["item_id"], F.lit("")))))
    found = marked.select("doc_id", F.col("leak.n_words"), decontamination.count_hit_words(passages).cast("bigint").alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, with the place of each notice, and apart from these the licences that sentences name."""
    found = table(spark, data_dir, "documents").select("doc_id", licenses.license_notices().alias("found")).select("doc_id", "found.*")
    names = F.array_sort(F.array_union("notices.license", "named.license"))
    return found.select("doc_id", F.size("notices").cast("bigint").alias("n_notices"), names.alias("licenses"), "notices", "named")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    manifest = warc.write_archives(table(spark, data_dir, "pages"), state_root(spark, "warc"))
    return warc.read_archives(manifest, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    marked = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by models learnt from four fifths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score_texts(docs, model, keep=("doc_id", "held_out"))
    return scored.withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in up to eight uncorrelated directions of unit variance, and how far it lies from the mean.

    Embeddings that are null or hold a null or non-finite entry are left out,
    as are those shorter than the longest.
    """
    rows = table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector")).where("vector is not null")
    rows = rows.where(F.size("vector") == (rows.agg(F.max(F.size("vector"))).first()[0] or 0))
    model = whitening.fit(rows)
    error = whitening.identity_error(rows, model)
    explained = F.array(*[F.lit(float(variance / model.total_variance)) for variance in model.variances]).cast("array<double>")
    found = rows.select("vec_id", whitening.deviation(model).alias("deviation"), F.posexplode(F.arrays_zip(whitening.whiten(model).alias("whitened"), explained.alias("explained"))))
    return found.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "col.whitened",
        "col.explained",
        F.lit(error).alias("identity_error"),
    )


def middles_filled_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    cut = table(spark, data_dir, "documents").select("doc_id", fill_in_middle.fill_in_middle().alias("cut")).select("doc_id", "cut.*")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's byte-level tokens and of the bytes decoded from them.

    The vocabulary file lies in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(ranks).alias("data"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
