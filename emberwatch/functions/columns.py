"""Column expressions shared by the jobs.

All of these are native Catalyst expressions: they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that comparisons and means treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def canonical_name(c: ColumnOrName) -> Column:
    """District key: white space trimmed at both ends, each run of letters capitalised.

    ``' north-tallen\\t'`` becomes ``North-Tallen``. ``initcap`` would only
    split on spaces, so the text is cut into letter and non-letter runs and
    each letter run is capitalised.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    runs = F.regexp_extract_all(trimmed, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(trimmed.isNotNull(), F.array_join(fixed, ""))


def wind_speed(u: ColumnOrName, v: ColumnOrName) -> Column:
    """Magnitude of the wind vector; NULL if a component is NULL."""
    u, v = _col(u), _col(v)
    return F.sqrt(u * u + v * v)


def saturation_pressure(celsius: Column) -> Column:
    return F.exp(F.lit(17.625) * celsius / (F.lit(243.04) + celsius))


def relative_humidity(temp_c: ColumnOrName, dew_c: ColumnOrName) -> Column:
    """Relative humidity in percent from temperature and dew point in Celsius; not capped."""
    return F.lit(100.0) * saturation_pressure(_col(dew_c)) / saturation_pressure(_col(temp_c))


# Unit conversions used across the project: kelvin to Celsius, metres to
# millimetres, scaled NDVI integers to NDVI, and scaled land surface
# temperature to Celsius.
_UNITS = {
    "kelvin": lambda c: c - F.lit(273.15),
    "metres": lambda c: c * F.lit(1000.0),
    "ndvi": lambda c: c * F.lit(0.0001),
    "lst": lambda c: c * F.lit(0.02) - F.lit(273.15),
}


def convert_units(c: ColumnOrName, kind: str) -> Column:
    return _UNITS[kind](_col(c))


def dryness_index(rh: ColumnOrName, ndvi: ColumnOrName | None = None) -> Column:
    """``100 - rh``; with NDVI, ``(1 - ndvi) * (1 - rh / 100)``."""
    rh = _col(rh)
    if ndvi is None:
        return F.lit(100.0) - rh
    return (F.lit(1.0) - _col(ndvi)) * (F.lit(1.0) - rh / F.lit(100.0))


def ndvi(nir: ColumnOrName, red: ColumnOrName) -> Column:
    """``(nir - red) / (nir + red)``; NULL if a band is NULL or the sum is 0."""
    nir, red = _col(nir).cast("double"), _col(red).cast("double")
    return F.try_divide(nir - red, nir + red)


def severity_points(
    temperature: ColumnOrName, wind: ColumnOrName, rainfall: ColumnOrName, ndvi_col: ColumnOrName
) -> Column:
    """One point each for heat (> 32), wind (> 12), dry (rain < 2) and sparse vegetation (< 0.3).

    A NULL measure scores no point.
    """
    conds = [_col(temperature) > 32, _col(wind) > 12, _col(rainfall) < 2, _col(ndvi_col) < 0.3]
    total = F.lit(0)
    for cond in conds:
        total = total + F.when(cond, 1).otherwise(0)
    return total.cast("int")


def severity_from_points(points: ColumnOrName) -> Column:
    """2 (High) with three or more points, 1 (Moderate) with two, else 0 (Low)."""
    p = _col(points)
    return F.when(p >= 3, 2).when(p == 2, 1).otherwise(0).cast("int")


def risk_tier(score: ColumnOrName, low: float = 0.33, high: float = 0.66) -> Column:
    """Unknown when missing, Low below ``low``, Medium below ``high``, else High."""
    s = _col(score)
    return (
        F.when(s.isNull(), "Unknown").when(s < low, "Low").when(s < high, "Medium").otherwise("High")
    )


# Severity codes and their names.
SEVERITY_NAMES = {0: "Low", 1: "Moderate", 2: "High"}

# Recommended field action per severity class.
SEVERITY_ACTIONS = {
    "Low": "Routine monitoring and patrolling.",
    "Moderate": "Deploy local forest watchers and prepare fire lines.",
    "High": "Mobilize rapid response teams, water units, and coordinate with district control room.",
}


def recode(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look a value up in a literal map; unknown values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def calendar_parts(c: ColumnOrName) -> dict[str, Column]:
    """Year, month, day, hour and day of week with Monday = 0."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "dayofweek": F.weekday(c),
    }


def format_key(template: str, *cols: ColumnOrName) -> Column:
    return F.format_string(template, *[_col(c) for c in cols])


def argmax(probs: ColumnOrName) -> Column:
    """0-based index of the first largest element."""
    a = _col(probs)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def rint_bucket(c: ColumnOrName, decimals: int = 1) -> Column:
    """``c * 10**decimals`` rounded to the nearest integer, halves to even."""
    return F.rint(_col(c) * F.lit(10.0**decimals)).cast("bigint")


def parse_iso_utc(c: ColumnOrName) -> Column:
    """ISO 8601 text to a UTC timestamp; ``Z`` and offsets honoured, no zone means UTC.

    Returns NULL for text that does not parse. The session clock must be UTC.
    """
    s = _col(c)
    pattern = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"
    with_seconds = F.regexp_replace(s, r"(?<=[T ]\d{2}:\d{2})(?=Z|[+-])", ":00")
    return F.when(s.rlike(pattern), F.try_to_timestamp(with_seconds))
