"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(spark_df, duck_rel_df: pd.DataFrame, columns=None, rel=1e-9, abs_=1e-9):
    """Both results hold the same multiset of rows over ``columns``."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.select(*columns).collect()], columns)
    want = rows_of(duck_rel_df.to_dict("records"), columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            raise AssertionError(f"rows differ:\n  spark     {g}\n  reference {w}")
