"""Type conversions that return null instead of raising, with or without ANSI mode.

Spark's casts accept more than the feed allows ('5d', a 'T' in a timestamp, control characters as
padding), so each string is validated against a regex before it is cast. The patterns use possessive
quantifiers and no repeated groups, so matching takes linear time even on very long strings.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from meterlake.functions.numeric import finite_or_null
from meterlake.functions.wallclock import from_micros

# In Java patterns \s and \d are ASCII only.
INTEGER_TEXT = r"\A\s*+[+-]?\d++\s*+\z"
DECIMAL_TEXT = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
TIMESTAMP_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
LENIENT_INTEGER_TEXT = (
    r"\A\p{IsWhite_Space}*+([+-]?\d[\d_]*+)(?<!_)\p{IsWhite_Space}*+\z"
)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit ASCII integer with optional sign and surrounding whitespace."""
    return when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point, exponent and surrounding whitespace."""
    return when(text.rlike(DECIMAL_TEXT), finite_or_null(text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date and time in exactly ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


TEXT_PARSERS = {
    IntegerType(): parse_int,
    DoubleType(): parse_decimal,
    TimestampNTZType(): parse_timestamp,
}


def try_convert(value: Column, stored: DataType, target_type: DataType) -> Column:
    """Convert a value from its stored type to ``target_type``, returning null on failure.

    ``timestamp`` values are converted to ``timestamp_ntz`` in UTC, never in the session time zone.
    """
    if stored == target_type:
        return value
    if isinstance(stored, StringType) and target_type in TEXT_PARSERS:
        return TEXT_PARSERS[target_type](value)
    if (stored, target_type) == (TimestampType(), TimestampNTZType()):
        return from_micros(unix_micros(value))
    if (stored, target_type) == (LongType(), IntegerType()):
        # try_cast would throw and catch an exception for every value that overflows.
        return when(value.between(-(2**31), 2**31 - 1), value.cast("int"))
    return value.try_cast(target_type.simpleString())


def coerce_long(value: Column, stored: DataType = StringType()) -> Column:
    """Convert a value to a 64-bit integer with Python ``int`` semantics, or null on failure.

    Strings may have Unicode whitespace padding, digits of any script and single underscores between
    digits. Fractional numbers are truncated toward zero, but fractional strings become null.
    """
    if not isinstance(stored, StringType):
        return value.try_cast("long")
    normalized = translate(value, *_decimal_digits())
    is_lenient_match = normalized.rlike(LENIENT_INTEGER_TEXT) & ~value.contains("__")
    stripped = replace(regexp_extract(normalized, LENIENT_INTEGER_TEXT, 1), lit("_"))
    return (
        when(value.rlike(INTEGER_TEXT), value)
        .when(is_lenient_match, stripped)
        .try_cast("long")
    )


@cache
def _decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
