"""Time helpers. Every job takes ``as_of`` explicitly and never reads the clock."""

from __future__ import annotations

import functools

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts(value: str) -> Column:
    """A UTC timestamp literal from ``'YYYY-MM-DD[ HH:MM:SS]'`` (the session zone is UTC)."""
    return F.lit(value).cast("timestamp")


def days_before(as_of: str, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-days), ts(as_of))


def in_window(col, as_of: str, days: int) -> Column:
    """``col`` in ``[as_of - days, as_of)``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= days_before(as_of, days)) & (c < ts(as_of))


def fractional_days(later, earlier) -> Column:
    """Difference of two timestamps in fractional days."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS_PER_DAY))


def seconds_between(later, earlier) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


@functools.cache
def zone_names() -> tuple[str, ...]:
    """Names of all time zones that Spark's own functions accept."""
    java = SparkSession.active().sparkContext._jvm.java
    return tuple(sorted(java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(",")))


def known_zone(col) -> Column:
    """A time-zone name, UTC when it is absent or unknown."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*zone_names()), c).otherwise(F.lit("UTC"))
