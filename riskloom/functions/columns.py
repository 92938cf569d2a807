"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Timestamp as integer microseconds since the epoch."""
    return F.unix_micros(col(ts))


def round6(x: str | Column) -> Column:
    """Round half-even to 6 decimal places through the integer grid.

    ``rint(x * 1e6) / 1e6`` reproduces Python's ``round(x, 6)`` for the
    magnitudes features take far more often than ``bround`` does.
    """
    return F.rint(col(x) * F.lit(1e6)) / F.lit(1e6)


def strip_ws(s: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col(s), r"(?U)^\s+|\s+$", "")


def casefold(s: str | Column) -> Column:
    """Case-insensitive comparison key; ``lower(upper(x))`` folds more than ``lower``."""
    return F.lower(F.upper(col(s)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; the inner term is clamped to [0, 1]."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(EARTH_RADIUS_KM * 2) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def safe_div(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(num / den)


def as_decimal(x: Column) -> Column:
    """Money sums are kept exact: 2,000 amounts of 10^15 overflow a long."""
    return x.cast("decimal(38,0)")
