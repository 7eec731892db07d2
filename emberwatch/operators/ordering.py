"""Global order without a single-partition window.

A total order over a large table is cut into ordered buckets (for example
the leading date, or a prefix of a hash). Rows are ranked within their
bucket, which parallelises over buckets, and each bucket's offset is the
running total of the bucket counts, a table with one row per bucket. Positions,
splits and running sums are then exact and the big side is never collected
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _order_cols(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_last() for c in cols]


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    bucket: Column,
    out: str = "pos",
    descending: bool = False,
    partition: Sequence[str] = (),
) -> DataFrame:
    """0-based gap-free position of each row in ``order`` (within ``partition``).

    ``bucket`` must be monotone with the order (ascending with it, or
    descending when ``descending``): the leading order column itself, or a
    coarse function of it.
    """
    parts = list(partition)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc_nulls_last() if descending else F.col("_bucket").asc_nulls_last()
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*parts, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*parts, "_bucket").orderBy(*_order_cols(order, descending))) - 1
    keys = [*parts, "_bucket"]
    offsets = offsets.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)], "_offset")
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)]
    return (
        tagged.join(offsets, same)
        .withColumn(out, (F.col("_offset") + local).cast("bigint"))
        .drop("_bucket", "_offset", *[f"_key{i}" for i in range(len(keys))])
    )


def running_sums(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    n_buckets: int = 256,
    descending: bool = True,
    inclusive: bool = True,
) -> DataFrame:
    """Running sums of ``sums`` along a numeric ``order`` column (rows with equal order values first aggregated).

    Buckets come from approximate quantiles of the order column, which only
    decide the work split; the sums are exact.
    """
    grouped = df.groupBy(order).agg(*[F.sum(c).alias(c) for c in sums])
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = sorted(set(x for x in grouped.approxQuantile(order, probs, 0.001) if x is not None))
    if splits:
        arr = F.array(*[F.lit(float(s)) for s in splits])
        bucket = F.aggregate(arr, F.lit(0), lambda acc, s: acc + F.when(F.col(order) >= s, 1).otherwise(0))
    else:
        bucket = F.lit(0)
    if descending:
        bucket = -bucket
    tagged = grouped.withColumn("_bucket", bucket)
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_tot = Window.orderBy(F.col("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(w_tot), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    key = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy("_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    out = tagged.join(offsets, "_bucket")
    return out.select(
        order,
        *sums,
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(f"cum_{c}") for c in sums],
    )


def hash_order(cols: Sequence[str], seed: int = 42) -> Column:
    """A seeded pseudo-random order key that depends only on the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Top ``bits`` of a 64-bit hash, monotone with the hash value."""
    return F.shiftright(h, 64 - bits)
