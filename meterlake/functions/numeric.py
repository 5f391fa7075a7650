"""Expressions for doubles that may be null, NaN, infinite or large enough to overflow."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# Any finite double scaled by this factor can be squared and summed without overflow.
OVERFLOW_SCALE_FACTOR = 2.0**-600


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds. Not null-safe: a null becomes the upper bound."""
    return greatest(least(value, lit(upper)), lit(lower))


def bin_index(value: Column | str, width: float) -> Column:
    """Return ``floor(value / width)``, or null if it doesn't fit in a bigint."""
    quotient = as_column(value) / width
    return when((quotient >= -(2.0**63)) & (quotient < 2.0**63), floor(quotient))


def with_overflow_scaling(compute: Callable[[float], Column]) -> Column:
    """Evaluate ``compute(scale)`` unscaled, falling back to scaled-down inputs if it isn't finite."""
    return coalesce(
        finite_or_null(compute(1.0)),
        compute(OVERFLOW_SCALE_FACTOR) / OVERFLOW_SCALE_FACTOR,
    )


def weighted_stddev(
    value: Column, centre: Column, weight: Column, divisor: Column
) -> Column:
    """Aggregate ``sqrt(sum(weight * (value - centre)**2) / divisor)``, avoiding overflow."""

    def scaled_stddev(scale: float) -> Column:
        deviation = value * scale - centre * scale
        return sqrt(try_divide(F.sum(weight * deviation * deviation), divisor))

    return with_overflow_scaling(scaled_stddev)
