"""Projection, filtering, imputation and scaling.

Global statistics are computed in one aggregate pass, quantiles in a few, and
applied as literals, so the big side is never joined or
shuffled to receive them. Per-key statistics are a grouped aggregate (partial
aggregation before the shuffle, so a hot key costs one row per task) joined
back on the key, broadcast when the key count is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.columns import canonical_name, nan_to_null
from emberwatch.operators.selection import exact_percentiles
from emberwatch.session import materialize


def with_group_stats(df: DataFrame, by: str, stats: Mapping[str, Column]) -> DataFrame:
    """``df`` with per-``by`` statistics as extra columns (NULL keys form one group, as in a window)."""
    table = df.groupBy(F.col(by).alias("_gk")).agg(*[e.alias(k) for k, e in stats.items()])
    return df.join(table, F.col(by).eqNullSafe(F.col("_gk")), "left").drop("_gk")

# Study region of the project: latitude and longitude bounds, inclusive.
REGION_BOX = {"lat_min": 8.2, "lat_max": 12.8, "lon_min": 74.8, "lon_max": 77.5}

# Defaults used when a feature or forecast column is absent.
COLUMN_DEFAULTS = {"severity_pred": "Low", "ndvi": 0.4}


def conform_columns(
    df: DataFrame, aliases: Mapping[str, str] | None = None, required: Sequence[str] = ()
) -> DataFrame:
    """Strip and lower-case headers, apply aliases (``region`` to ``district``, ``mean`` to ``ndvi``)."""
    aliases = {"region": "district", "mean": "ndvi", **(aliases or {})}
    cleaned = df.toDF(*[c.strip().lower() for c in df.columns])
    renamed = cleaned.withColumnsRenamed({k: v for k, v in aliases.items() if k in cleaned.columns})
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return renamed.select(*required) if required else renamed


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns with constant defaults; existing columns (and their NULLs) stay."""
    return df.withColumns({c: F.lit(v) for c, v in defaults.items() if c not in df.columns})


def normalize_keys(df: DataFrame, col: str = "district", case: str = "title") -> DataFrame:
    if case == "title":
        return df.withColumn(col, canonical_name(col))
    return df.withColumn(col, F.lower(F.regexp_replace(col, r"^\s+|\s+$", "")))


def filter_bbox(
    df: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    box: Mapping[str, float] = REGION_BOX,
    min_confidence: float | None = None,
) -> DataFrame:
    """Rows inside the inclusive box; optionally numeric ``confidence >= min_confidence``."""
    out = df.where(
        F.col(lat).between(box["lat_min"], box["lat_max"]) & F.col(lon).between(box["lon_min"], box["lon_max"])
    )
    if min_confidence is not None:
        out = out.where(F.col("confidence").try_cast("double") >= min_confidence)
    return out


def slice_panel(df: DataFrame, start=None, end=None, date: str = "date", keys=None, key: str = "district") -> DataFrame:
    out = df
    if start is not None:
        out = out.where(F.col(date) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col(date) <= F.lit(end).cast("date"))
    if keys is not None:
        out = out.where(F.col(key).isin(list(keys)))
    return out


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, cols: Sequence[str], fill=None, cast: str = "double") -> DataFrame:
    """Unparseable text and NaN become NULL; optional constant fill."""
    out = {}
    for c in cols:
        v = nan_to_null(F.col(c).try_cast("double"))
        if fill is not None:
            v = F.coalesce(v, F.lit(fill))
        out[c] = v.cast(cast)
    return df.withColumns(out)


def column_stats(df: DataFrame, exprs: Mapping[str, object]) -> dict:
    """Evaluate one-row aggregates and return them as Python scalars."""
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict() if row else {k: None for k in exprs}


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL with the column median (mean of the middle pair), or 0.0 if the column is all NULL."""
    df = materialize(df)
    stats = exact_percentiles(df, {c: (c, 0.5) for c in cols})
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(stats[c] if stats[c] is not None else 0.0).cast("double")) for c in cols}
    )


def impute_group_mean(df: DataFrame, history: DataFrame, key: str, date: str, cols: Sequence[str]) -> DataFrame:
    """Fill with the key's all-history mean, else with that day's mean over keys."""
    key_means = history.groupBy(key).agg(*[F.avg(c).alias(f"_km_{c}") for c in cols])
    joined = with_group_stats(df.join(key_means, key, "left"), date, {f"_dm_{c}": F.avg(c) for c in cols})
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_km_{c}"), F.col(f"_dm_{c}")) for c in cols}
    ).drop(*[f"_km_{c}" for c in cols], *[f"_dm_{c}" for c in cols])


def auto_rescale(df: DataFrame, col: str, limit: float = 1.5, divisor: float = 10000.0) -> DataFrame:
    """Divide the whole column by ``divisor`` only if its maximum exceeds ``limit``."""
    top = column_stats(df, {"m": F.max(col)})["m"]
    if top is not None and top > limit:
        return df.withColumn(col, F.col(col) / F.lit(divisor))
    return df


def winsorize(df: DataFrame, cols: Sequence[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip each column to its exact global quantiles (linear interpolation between order statistics)."""
    df = materialize(df)
    ends = {"lo": lower, "hi": upper}
    stats = exact_percentiles(df, {f"{c}_{end}": (c, share) for c in cols for end, share in ends.items()})
    out = {}
    for c in cols:
        lo, hi = stats[f"{c}_lo"], stats[f"{c}_hi"]
        if lo is None:
            continue
        v = F.col(c)
        out[c] = F.when(v.isNull(), None).when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
    return df.withColumns(out)


def zscore(df: DataFrame, cols: Sequence[str], by: str | None = None, eps: float = 1e-6, suffix: str = "_norm") -> DataFrame:
    """``(x - mean) / (sample std + eps)``, per key or over the whole table."""
    if by is None:
        stats = column_stats(
            df, {**{f"{c}_m": F.avg(c) for c in cols}, **{f"{c}_s": F.stddev_samp(c) for c in cols}}
        )
        return df.withColumns(
            {
                c + suffix: (F.col(c) - F.lit(stats[f"{c}_m"])) / (F.lit(stats[f"{c}_s"]).cast("double") + F.lit(eps))
                for c in cols
            }
        )
    stats = {**{f"_m_{c}": F.avg(c) for c in cols}, **{f"_s_{c}": F.stddev_samp(c) for c in cols}}
    out = with_group_stats(df, by, stats).withColumns(
        {c + suffix: (F.col(c) - F.col(f"_m_{c}")) / (F.col(f"_s_{c}") + F.lit(eps)) for c in cols}
    )
    return out.drop(*stats)


def standard_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """In place ``(x - mean) / population std``; a constant column is divided by 1.

    Statistics come from ``fit_on`` (for example the training rows) when given.
    """
    stats = column_stats(
        fit_on if fit_on is not None else df,
        {**{f"{c}_m": F.avg(c) for c in cols}, **{f"{c}_s": F.stddev_pop(c) for c in cols}},
    )
    out = {}
    for c in cols:
        m, s = stats[f"{c}_m"], stats[f"{c}_s"]
        if m is None:
            continue
        s = 1.0 if not s else s
        out[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def minmax_scale(
    df: DataFrame, cols: Sequence[str], by: str | None = None, eps: float = 0.0, names: Mapping[str, str] | None = None
) -> DataFrame:
    """``(x - min) / (max - min + eps)``; with ``eps = 0`` a constant column maps to 0."""
    names = names or {}
    extra: dict[str, Column] = {}
    if by is not None:
        extra = {**{f"_lo_{c}": F.min(c) for c in cols}, **{f"_hi_{c}": F.max(c) for c in cols}}
        df = with_group_stats(df, by, extra)
        mins = {c: F.col(f"_lo_{c}") for c in cols}
        maxs = {c: F.col(f"_hi_{c}") for c in cols}
    else:
        stats = column_stats(df, {**{f"{c}_lo": F.min(c) for c in cols}, **{f"{c}_hi": F.max(c) for c in cols}})
        mins = {c: F.lit(stats[f"{c}_lo"]).cast("double") for c in cols}
        maxs = {c: F.lit(stats[f"{c}_hi"]).cast("double") for c in cols}
    out = {}
    for c in cols:
        rng = maxs[c] - mins[c] + F.lit(eps)
        scaled = F.when(rng == 0, F.lit(0.0)).otherwise((F.col(c) - mins[c]) / rng)
        out[names.get(c, c)] = F.when(F.col(c).isNotNull(), scaled)
    return df.withColumns(out).drop(*extra)
