"""Test column expressions against Python equivalents, using a session time zone with a DST gap."""

import math
import sys
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from meterlake.functions import numeric, parsing, wallclock
from meterlake.period import Period
from tests.builders import from_arrow
from tests.odd_tables import NUMBER_TEXTS

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


@pytest.fixture(params=["true", "false"])
def any_mode(request, spark):
    """Yield the Spark session with ANSI mode enabled, then disabled."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def evaluate(spark, column_fn, values):
    df = from_arrow(spark, pa.table({"value": values}))
    return df.select(column_fn(col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, expected: dict):
    assert dict(zip(expected, evaluate(spark, column_fn, list(expected)))) == expected


def reference_parse_long(text):
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


@few_examples
@given(st.lists(st.text("019_+-. \t\n\x1c\x85\xa0​　e٣９𝟗²", max_size=5), min_size=60))
def test_coerce_long_matches_python_int(spark, texts):
    assert evaluate(spark, parsing.coerce_long, texts) == [
        reference_parse_long(text) for text in texts
    ]


def test_coerce_long_handles_int64_limits_and_long_strings(any_mode):
    limits = [str(n) for n in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)]
    expected = {
        t: reference_parse_long(t)
        for t in NUMBER_TEXTS + limits
        if len(t or "") < 1_000
    }
    expected |= {
        "0" * 50_000 + "7": 7,
        "0_" * 50_000 + "8": 8,
        " " * 50_000 + "x": None,
    }
    assert_maps(any_mode, parsing.coerce_long, expected)


def test_coerce_long_accepts_all_unicode_decimal_digits(spark):
    digits = filter(str.isdecimal, map(chr, range(sys.maxunicode + 1)))
    assert_maps(
        spark, parsing.coerce_long, {f"-1{digit}": -10 - int(digit) for digit in digits}
    )


def test_coerce_long_truncates_toward_zero(any_mode):
    values = [2.7, -2.7, math.nan, math.inf, 1e30, None]
    actual = evaluate(
        any_mode, lambda value: parsing.coerce_long(value, DoubleType()), values
    )
    assert actual == [2, -2, None, None, None, None]


def test_parse_int_accepts_only_plain_ascii_integers(any_mode):
    valid = {" 12 ": 12, "+5\n": 5, "-2147483648": -(2**31), "007": 7}
    invalid = dict.fromkeys(
        [None, "", "2.0", "1e3", "1_000", "２", "2\xa0", "\x002", "2147483648"]
    )
    assert_maps(any_mode, parsing.parse_int, valid | invalid)


def test_parse_decimal_accepts_only_finite_values(any_mode):
    valid = {".5": 0.5, "5.": 5.0, "1E3": 1000.0, "\t-2.3400E+01 ": -23.4}
    invalid = dict.fromkeys(
        [None, "", ".", "5d", "1e", "1e999", "NaN", "Infinity", "0x1p3", "23,40"]
    )
    assert_maps(any_mode, parsing.parse_decimal, valid | invalid)


def test_parse_timestamp_requires_exact_format_and_valid_date(any_mode):
    valid = ["2023-03-12 02:30:00", "2024-02-29 23:59:59", "0001-01-01 00:00:00"]
    invalid = ["2023-02-30 00:00:00", "2023-01-01 24:00:00", "0000-01-01 00:00:00"]
    invalid += [valid[0] + "\n", None]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_maps(any_mode, parsing.parse_timestamp, expected)


def test_narrowing_cast_returns_null_on_overflow(any_mode):
    expected = {
        2: 2,
        2**31 - 1: 2**31 - 1,
        2**31: None,
        2**32 + 1: None,
        -(2**31) - 1: None,
    }
    assert_maps(
        any_mode,
        lambda value: parsing.try_convert(value, LongType(), IntegerType()),
        expected,
    )


def test_timestamp_to_ntz_conversion_uses_utc(spark):
    wall_clock = datetime(2023, 2, 1, 2, 30)
    expected = {wall_clock.replace(tzinfo=timezone.utc): wall_clock}
    assert_maps(
        spark,
        lambda v: parsing.try_convert(v, TimestampType(), TimestampNTZType()),
        expected,
    )


@few_examples
@given(st.lists(st.datetimes(), min_size=20))
def test_wall_clock_arithmetic_matches_python(spark, generated_timestamps):
    timestamps = [
        *generated_timestamps,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
    ]
    origin = datetime(2023, 1, 1)
    hour = timedelta(hours=1)

    def build_result_struct(ts):
        return struct(
            wallclock.from_micros(wallclock.to_micros(ts)).alias("same"),
            wallclock.elapsed_between(wallclock.midnight(origin.date()), ts).alias(
                "seconds"
            ),
            wallclock.steps_since(ts, wallclock.HOUR, origin.date()).alias("down"),
            wallclock.steps_since(ts, wallclock.HOUR, origin.date(), up=True).alias(
                "up"
            ),
        )

    assert evaluate(spark, build_result_struct, timestamps) == [
        {
            "same": ts,
            "seconds": pytest.approx((ts - origin).total_seconds(), rel=1e-15),
            "down": (ts - origin) // hour,
            "up": -((origin - ts) // hour),
        }
        for ts in timestamps
    ]


def test_bin_index_rounds_down_and_returns_null_for_invalid_values(any_mode):
    expected = {
        5.0: 1,
        4.99: 0,
        -0.01: -1,
        1e300: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_maps(any_mode, lambda value: numeric.bin_index(value, 5), expected)


def test_period_parsing_and_validation():
    assert (
        Period.parse("2023:1-5")
        == Period.parse(str(Period(2023, 1, 5)))
        == Period(2023, 1, 5)
    )
    assert Period.parse("2023").end == date(2024, 1, 1)
    assert len(Period.parse("2024:2").days) == 29
    with pytest.raises(ValueError, match="not a period"):
        Period(2023, 6, 5)
