"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` all apply the session time zone and
shift timestamps that fall into a daylight-saving gap. Working in epoch microseconds avoids that.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, rint, to_timestamp_ltz, unix_micros

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    # Passing a format makes Spark change the type without a time zone shift. The format is ignored.
    return unix_micros(to_timestamp_ltz(timestamp, lit("yyyy")))


def from_micros(micros: Column, origin: date = EPOCH) -> Column:
    """Convert microseconds since the start of ``origin`` to a ``timestamp_ntz``."""
    return midnight(origin) + lit(timedelta(microseconds=1)) * micros


def steps_since(
    timestamp: Column | str, step: int, origin: date = EPOCH, up: bool = False
) -> Column:
    """Count intervals of ``step`` microseconds since ``origin``, rounding down unless ``up`` is set."""
    elapsed = to_micros(timestamp) - (
        (origin - EPOCH).days * DAY - (step - 1 if up else 0)
    )
    return rint((elapsed - pmod(elapsed, lit(step))) / step).cast("long")


def elapsed_between(
    start: Column | str, end: Column | str, unit: int = SECOND
) -> Column:
    """Return ``end - start`` as a signed, fractional duration in the given unit."""
    return (to_micros(end) - to_micros(start)) / unit
