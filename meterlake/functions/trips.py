"""Measures and validation rules for processed trips."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, when

from meterlake.functions.numeric import finite_or_null, is_finite
from meterlake.functions.wallclock import MINUTE, elapsed_between
from meterlake.period import Period

CORE_MEASURES = ("passenger_count", "total_amount", "duration_seconds")


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return col("pickup_datetime").cast("date").alias("pickup_date")


def pickup_hour() -> Column:
    """Return the pickup hour, from 0 to 23."""
    return hour("pickup_datetime").alias("pickup_hour")


def weekday() -> Column:
    """Return the ISO weekday of the pickup, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday("pickup_datetime") + 1).alias("weekday")


def duration_seconds() -> Column:
    """Return the signed wall-clock duration from pickup to dropoff in fractional seconds."""
    return elapsed_between("pickup_datetime", "dropoff_datetime")


def duration_minutes() -> Column:
    """Return the signed wall-clock duration from pickup to dropoff in fractional minutes."""
    return elapsed_between("pickup_datetime", "dropoff_datetime", MINUTE)


DERIVED_MEASURES = {"duration_seconds": duration_seconds, "pickup_hour": pickup_hour}


def finite_measures(names: Iterable[str] = CORE_MEASURES) -> dict[str, Column]:
    """Return stored or derived measures by name, as doubles with non-finite values set to null."""
    values = {
        n: DERIVED_MEASURES[n]() if n in DERIVED_MEASURES else col(n) for n in names
    }
    return {
        name: finite_or_null(value.cast("double")).alias(name)
        for name, value in values.items()
    }


def rejection_reason(period: Period) -> Column:
    """Return the first validation rule that a trip fails, or null if it is valid."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    return (
        when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(~period.covers_pickup(), "outside_period")
        .when(dropoff < pickup, "dropoff_before_pickup")
        .when(_is_invalid_or_below("total_amount", 0), "bad_amount")
        .when(_is_invalid_or_below("passenger_count", 1), "bad_passengers")
    )


def is_plausible_ride() -> Column:
    """Return true for a paid ride of up to 100 miles that took 1 to 180 minutes."""
    amount = col("total_amount")
    distance = col("trip_distance")
    is_paid = is_finite(amount) & (amount > 0)
    return (
        is_paid
        & (distance > 0)
        & (distance <= 100)
        & duration_minutes().between(1, 180)
    )


def _is_invalid_or_below(column_name: str, min_value: float) -> Column:
    return coalesce(finite_or_null(column_name) < min_value, lit(True))
