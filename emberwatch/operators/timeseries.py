"""Window and time-series operators over entity-day panels.

Frames and offsets count rows, not days, unless the operator says calendar.
Every window is partitioned by the entity key, so the panel is shuffled once
by key and all windows over the same key and order share that exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key: str | Sequence[str], order: str | Sequence[str]):
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def add_lags(
    df: DataFrame,
    key,
    order,
    cols: Sequence[str],
    fill=None,
    suffix: str = "_lag1",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Previous row's value. ``fill`` replaces the missing predecessor of the first row only."""
    w = _w(key, order)
    out = {}
    for c in cols:
        prev = F.lag(c).over(w)
        if fill is not None:
            prev = F.when(F.row_number().over(w) == 1, F.lit(fill)).otherwise(prev)
        out[(names or {}).get(c, c + suffix)] = prev
    return df.withColumns(out)


def add_deltas(
    df: DataFrame,
    key,
    order,
    cols: Sequence[str],
    first_fill=None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Current minus previous row. ``first_fill`` is the value on a key's first row."""
    w = _w(key, order)
    out = {}
    for c in cols:
        delta = F.col(c) - F.lag(c).over(w)
        if first_fill is not None:
            delta = F.when(F.row_number().over(w) == 1, F.lit(first_fill)).otherwise(delta)
        out[(names or {}).get(c, c + "_delta")] = delta
    return df.withColumns(out)


def lead_labels(
    df: DataFrame, key, order, cols: dict[str, str], horizon: int = 2, drop_tail: bool = True
) -> DataFrame:
    """Label from ``horizon`` rows ahead; each key's last ``horizon`` rows are dropped."""
    w = _w(key, order)
    out = df.withColumns({new: F.lead(src, horizon).over(w) for src, new in cols.items()})
    if drop_tail:
        tail = F.lead(F.lit(1), horizon).over(w)
        out = out.withColumn("_has_lead", tail.isNotNull()).where("_has_lead").drop("_has_lead")
    return out


def rolling(df: DataFrame, key, order, col: str, n: int, agg: str = "mean", out: str | None = None) -> DataFrame:
    """Trailing ``n``-row sum or mean; partial frames allowed, NULLs skipped, all-NULL frame NULL."""
    f = _w(key, order).rowsBetween(1 - n, 0)
    fn = {"mean": F.avg, "sum": F.sum}[agg]
    return df.withColumn(out or f"{col}_{n}{agg}", fn(col).over(f))


def rolling_strict(df: DataFrame, key, order, col: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Trailing mean that is NULL until the frame holds ``n`` non-NULL values."""
    f = _w(key, order).rowsBetween(1 - n, 0)
    return df.withColumn(out or f"{col}_roll{n}", F.when(F.count(col).over(f) == n, F.avg(col).over(f)))


def ewma_ratio(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def ewma(df: DataFrame, key, order, col: str, span: float = 3, out: str | None = None) -> DataFrame:
    """Adjusted exponentially weighted mean ``sum(r^i x[t-i]) / sum(r^i)``, ``r = 1 - 2 / (span + 1)``.

    NULL terms drop out of both sums, so a NULL row repeats the mean before it.
    The frame reaches back over as many values as it takes for ``r^i`` to fall
    below double precision (57 at span 3), so older ones could not change the
    result. Weights count from the latest value; both sums have the same factor.
    """
    r = ewma_ratio(span)
    depth = max(1, math.ceil(math.log(1e-17) / math.log(r))) if 0 < r < 1 else 1
    keys = [key] if isinstance(key, str) else list(key)
    w = _w(key, order)
    # Rows are framed by the number of values so far; NULL rows share the number of the value before them.
    tmp = df.withColumns({"_rn": F.row_number().over(w), "_values": F.count(col).over(w.rowsBetween(Window.unboundedPreceding, 0))})
    value = F.when(F.col(col).isNotNull(), F.struct(F.col("_rn").alias("i"), F.col(col).cast("double").alias("v")))
    tmp = tmp.withColumn("_hist", F.collect_list(value).over(Window.partitionBy(*keys).orderBy("_values").rangeBetween(-depth, 0)))
    tmp = tmp.withColumn("_latest", F.max(F.when(F.col(col).isNotNull(), F.col("_rn"))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    weight = lambda e: F.pow(F.lit(r), F.col("_latest") - e.i)
    num = F.aggregate("_hist", F.lit(0.0), lambda acc, e: acc + weight(e) * e.v)
    den = F.aggregate("_hist", F.lit(0.0), lambda acc, e: acc + weight(e))
    return tmp.withColumn(out or f"{col}_ema", F.try_divide(num, F.when(den > 0, den))).drop("_rn", "_values", "_hist", "_latest")


def fill_forward_back(df: DataFrame, key, order, cols: Sequence[str]) -> DataFrame:
    """Forward fill from the latest earlier value, then fill leading gaps from the first value."""
    w = _w(key, order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(whole)) for c in cols}
    )


def interpolate_daily(df: DataFrame, key: str, date: str, col: str) -> DataFrame:
    """One row per day from a key's first to last observation, linear in between.

    Each observation emits its own day and the days up to (not including)
    the next observation, so the work is one window and one explode.
    """
    w = _w(key, date)
    nxt = df.withColumns({"_d1": F.lead(date).over(w), "_v1": F.lead(col).over(w)})
    span = F.coalesce(F.datediff("_d1", date), F.lit(1))
    exploded = nxt.withColumn("_k", F.explode(F.sequence(F.lit(0), span - 1)))
    value = F.when(F.col("_k") == 0, F.col(col)).otherwise(
        F.col(col) + (F.col("_v1") - F.col(col)) * F.col("_k") / F.datediff("_d1", date)
    )
    return exploded.select(
        key, F.date_add(date, F.col("_k").cast("int")).alias(date), value.alias(col)
    )


def surge_label(
    df: DataFrame, key, order, count_col: str, lead: int = 1, margin: float = 2.0, out: str = "surge_label"
) -> DataFrame:
    """1 if the count ``lead`` rows ahead is at least the key's mean count plus ``margin``."""
    w = _w(key, order)
    mean = F.avg(count_col).over(Window.partitionBy(key))
    target = F.lead(count_col, lead).over(w) if lead else F.col(count_col)
    return df.withColumn(out, F.when(target >= mean + F.lit(margin), 1).otherwise(0).cast("int"))


def zone_fire_history(
    df: DataFrame, key: str, date: str, flag: str, sizes: Sequence[int] = (7, 30), names: Sequence[str] | None = None
) -> DataFrame:
    """Sum of ``flag`` over the ``n`` calendar days before each date (the date itself excluded)."""
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))
    base = df.withColumn("_day", day)
    out = {}
    for i, n in enumerate(sizes):
        f = Window.partitionBy(key).orderBy("_day").rangeBetween(-n, -1)
        out[(names or [f"dist_fire_{n}d" for n in sizes])[i]] = F.coalesce(F.sum(flag).over(f), F.lit(0)).cast(
            "bigint"
        )
    return base.withColumns(out).drop("_day")


def feature_vector(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def make_sequences(
    df: DataFrame, key: str, order: str, features: Sequence[str], length: int = 14, out: str = "x"
) -> DataFrame:
    """The ``length`` preceding rows (oldest first) as input for each row with a full history."""
    w = _w(key, order)
    frame = w.rowsBetween(-length, -1)
    return (
        df.withColumn(out, F.collect_list(feature_vector(features)).over(frame))
        .where(F.size(out) == length)
    )


def latest_sequence(
    df: DataFrame,
    key: str,
    order: str,
    features: Sequence[str],
    as_of,
    length: int = 14,
    out: str = "x",
) -> DataFrame:
    """Each key's last ``length`` rows up to ``as_of``, oldest first, for keys with a row on ``as_of``."""
    upto = df.where(F.col(order) <= F.lit(as_of))
    active = upto.where(F.col(order) == F.lit(as_of)).select(key).distinct()
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    last = (
        upto.join(active, key, "left_semi")
        .withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") <= length)
    )
    return (
        last.groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), feature_vector(features).alias("_v")))).alias("_s"))
        .where(F.size("_s") == length)
        .select(key, F.transform("_s", lambda s: s["_v"]).alias(out))
    )
