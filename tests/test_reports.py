"""Tests for reports and quality checks on small inputs with hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from meterlake import Period
from meterlake.quality import completeness
from meterlake.quality import trips as trip_checks
from meterlake.reports import amounts, distributions, passengers, previews
from tests.builders import processed

# A non-default analysis period that includes a leap day.
WINTER = Period(2024, 1, 3)


def collect_sorted_rows(report, *sort_columns):
    return [
        tuple(row.values())
        for row in report.orderBy(*sort_columns).toArrow().to_pylist()
    ]


def test_averages_skip_nulls_include_zeros_and_propagate_infinity(spark):
    pickups = [
        None,
        *["2023-03-12 02:30"] * 3,
        "2023-01-01 05:00",
        *["2041-01-01 09:00"] * 2,
    ]
    counts = [4.0, None, 0.0, 2.0, None, 1.0, math.inf]
    trips = processed(
        spark, [(pickup, 1) for pickup in pickups], passenger_count=counts
    )
    report = passengers.hourly_avg_passengers(trips).collect()
    assert report == [(None, 1, 4.0), (2, 3, 1.0), (5, 1, None), (9, 2, math.inf)]


def test_rollup_distinguishes_null_vendor_from_total_row(spark):
    trips = [("2024-01-05", 10), ("2024-02-05", 30), ("2024-02-05", math.nan)]
    report = amounts.monthly_revenue_rollup(
        processed(spark, trips, VendorID=[None, None, 1])
    )
    assert collect_sorted_rows(report.where("month IS NULL"), "level", "vendorid") == [
        ("total", None, None, 3, 40.0, 20.0, 20.0),
        ("vendor", None, None, 2, 40.0, 20.0, 20.0),
        ("vendor", None, 1, 1, None, None, None),
    ]


def test_revenue_trend_includes_empty_days_and_resets_running_total_monthly(spark):
    trips = processed(
        spark, [("2024-02-23", 14), ("2024-02-29", 7), ("2024-03-01", 28)]
    )
    daily_rows = collect_sorted_rows(
        amounts.daily_revenue_trend(trips, WINTER), "pickup_date"
    )
    assert len(daily_rows) == 91
    assert daily_rows[59:61] == [
        (date(2024, 2, 29), 1, 7.0, 3.0, None, 21.0),
        (date(2024, 3, 1), 1, 28.0, 5.0, 2.0, 28.0),
    ]


def test_trip_interval_includes_pickup_and_excludes_dropoff(spark):
    trips = processed(
        spark,
        [("2001-01-01", 1), ("2024-01-01 00:15", 1), ("2024-01-01 00:16", 1)],
        tpep_dropoff_datetime=[
            datetime(2024, 1, 1, 0, minute) for minute in (16, 45, 29)
        ],
        passenger_count=[2, None, 5],
    )
    occupancy = collect_sorted_rows(
        passengers.passengers_on_board(trips, WINTER), "instant"
    )
    assert len(occupancy) == 91 * 96
    assert [row[1:] for row in occupancy[:4]] == [
        (1, 2.0),
        (2, 2.0),
        (1, 0.0),
        (0, 0.0),
    ]


def test_distribution_shift_groups_tied_values(spark):
    by_month = {1: [1, 1, 2, 3], 2: [1, 3, 3, 3, 4]}
    trips = processed(
        spark, [(f"2024-0{m}-05", a) for m in by_month for a in by_month[m]]
    )
    shifts = distributions.monthly_distribution_shift(trips, WINTER, ["total_amount"])
    assert collect_sorted_rows(shifts, "month") == [
        (2, "total_amount", 5, 4, pytest.approx(3 / 4 - 1 / 5)),
        (3, "total_amount", 0, 5, None),
    ]


def test_preview_sorts_nulls_first_and_nan_last(spark):
    trips = processed(
        spark, [("2024-01-05", a) for a in (math.nan, math.inf, None, -1, -1)]
    )
    preview = previews.ordered_preview(trips, size=4).select("position", "total_amount")
    assert preview.collect() == [(1, None), (2, -1.0), (3, -1.0), (4, math.inf)]


def test_feed_gap_must_exceed_one_wall_clock_hour(spark):
    pickups = ["2024-03-10 00:59", "2024-03-10 01:59", "2024-03-10 02:59:00.500"]
    gaps = completeness.vendor_feed_gaps(
        processed(spark, [(pickup, 1) for pickup in pickups])
    )
    assert collect_sorted_rows(gaps, "gap_start") == [
        (2, *map(datetime.fromisoformat, pickups[1:]), 3_600.5)
    ]


def test_unusual_days_flags_missing_and_doubled_volume_but_not_weekend_dips(spark):
    counts = {day: 25 if day.weekday() > 4 else 50 for day in WINTER.days}
    missing_day = date(2024, 2, 6)
    counts |= {
        missing_day: 0,
        missing_day + timedelta(1): 100,
        missing_day + timedelta(2): 58,
    }
    trips = processed(
        spark, [(str(day), 1) for day, count in counts.items() for _ in range(count)]
    )
    anomalies = collect_sorted_rows(
        completeness.unusual_days(trips, WINTER), "pickup_date"
    )
    assert anomalies == [
        (missing_day, 0, 50.0, 0.0),
        (missing_day + timedelta(1), 100, 50.0, 2.0),
    ]


def test_each_charge_matches_at_most_one_reversal(spark):
    trips = processed(
        spark, [(None, amount) for amount in (5, -5, -5, -5, 7, 7, -7, 9, -0.0)]
    )
    matches = collect_sorted_rows(trip_checks.reversal_matching(trips), "amount")
    assert [row[3:] for row in matches] == [(5.0, 1, 3, 2), (7.0, 2, 1, 0)]


def test_duplicates_report_exact_distinct_delivery_count(spark):
    deliveries = {1: [4], 2: [4, 4, 4], 3: [6, 4], 4: [4, 6, 6], 5: [6, 5, 4, 5]}
    rows = [(None, amount) for amount, ids in deliveries.items() for _ in ids]
    trips = processed(
        spark, rows, delivery_id=[n for ids in deliveries.values() for n in ids]
    )
    duplicates = collect_sorted_rows(trip_checks.repeated_trips(trips), "total_amount")
    assert [row[5:] for row in duplicates] == [
        (3, 1, 4),
        (2, 2, 4),
        (3, 2, 4),
        (4, 3, 4),
    ]
