"""Mixing sources to target weights, whole documents at a time.

Every document gets a hash as its random key. Within a source, documents are
taken in the order of that key until the source's budget of words is met,
going round again where the budget exceeds the source. The order is never
materialised as a whole: word counts are summed per range of keys, running
sums over the ranges find the range that holds the cut, and only that range
is sorted. The cut is one key per source, so documents are then taken by
comparing their key with it. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
KEY_RANGES = 12  # bits of the key that number its range


def count_words(text: Column) -> Column:
    """Words parted by ASCII white space; a null text has none.

    Each word becomes one letter, and their number is the length; a list of
    all words would take many times the memory of the text.
    """
    letters = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.length(letters)).otherwise(0).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target``, the words to take, to the table (source, source_size) of one row per source.

    Sources in the order of their name, null last, get the ``weights`` in turn
    and divide ``share`` of all words by weight. No target exceeds
    ``max_epochs`` times its source; what is cut off there goes to the others
    by weight. That is the smaller of the limit and ``level`` times the weight,
    with the one level at which all targets add up. Going through the sources
    from the lowest limit per weight, the level left for the rest rises while
    limits bind and falls afterwards, so it is the maximum on the way.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.element_at(turns, (F.row_number().over(by_name) - 1) % len(weights) + 1)).withColumn(
        "limit", F.col("source_size") * F.lit(max_epochs)
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (
        weighted.withColumn("level", budget / F.sum("weight").over(later))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_key(seed: int, id_col: str, text_col: str) -> Column:
    """A document's random key; rows that repeat both id and text share it."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def plan_mix(measured: DataFrame, **recipe) -> DataFrame:
    """Where to cut each source: source, source_size, target, epochs, last_range, last_key.

    ``measured`` has one row per document: source, size (words) and key.
    ``recipe`` goes to ``source_targets``. A source is taken ``epochs`` times
    whole and once more up to the cut, which lies at the document boundary
    nearest to the target.
    """
    in_range = F.shiftright("key", 64 - KEY_RANGES)
    ranges = measured.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("range_size"))
    ranges = stored(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **recipe)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .join(targets.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
        .select("_source", F.col("range").alias("last_range"), "before", "rest")
    )
    cut = stored(cut, "mix-cuts")
    so_far = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_keys = (
        measured.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (in_range == F.col("last_range")))
        .withColumn("reached", F.col("before") + F.sum("size").over(so_far))
        .where(F.col("reached") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    same = lambda name: F.col("source").eqNullSafe(F.col(name))
    plan = (
        targets.join(cut.select("_source", "last_range"), same("_source"), "left")
        .join(last_keys.withColumnRenamed("source", "_keyed"), same("_keyed"), "left")
        .select("source", "source_size", "target", "epochs", "last_range", "last_key")
    )
    return stored(plan, "mix-plan")


def taken_times(key: Column) -> Column:
    """How often the mix takes a document of this key, by the plan that ``attach_plan`` has joined."""
    plan = F.col("_plan")
    before_cut = (F.shiftright(key, 64 - KEY_RANGES) < plan["last_range"]) | (key <= plan["last_key"])
    return plan["epochs"] + F.coalesce(before_cut, F.lit(False)).cast("bigint")


def measure(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One short row per document for ``plan_mix``, with its id."""
    columns = {"doc_id": F.col(id_col), "source": F.col(source_col), "size": count_words(F.col(text_col)), "key": mixing_key(seed, id_col, text_col)}
    return stored(docs.select(*[column.alias(name) for name, column in columns.items()]), "mix-documents")


def attach_plan(docs: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``_plan``, the plan of the document's source, null matching null. The plan has one row per source."""
    rows = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    return docs.join(rows, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(
    docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **recipe
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each repeated as often as the mix takes it.

    The same rows and seed give the same mix. Documents without words have no
    part in the budgets and follow their key like any other; an empty table
    gives an empty mix.
    """
    plan = plan_mix(measure(docs, seed, id_col, text_col, source_col), **recipe)
    times = taken_times(mixing_key(seed, id_col, text_col))
    taken = attach_plan(docs, plan, source_col).withColumn("_times", times).where("_times > 0")
    return taken.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)
