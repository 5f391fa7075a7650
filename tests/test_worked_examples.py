"""Tests for reports and quality checks on synthetic trips with hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.queries import get_all_queries
from meterlake.sources import feed
from tests.odd_tables import make_raw_schema, write_log

MONDAY = datetime(2023, 1, 2, 8)
TUESDAY = datetime(2023, 1, 3, 8, 30)
FEBRUARY = datetime(2023, 2, 1, 23)
STRAY = datetime(2022, 12, 31, 8)

FIELDS = (
    *("delivery_id", "vendorid", "tpep_pickup_datetime", "minutes", "passenger_count"),
    *("total_amount", "fare_amount", "pulocationid", "dolocationid"),
)
FIRST_FILE_ROWS = [
    (1, 1, MONDAY, 10, 1, 10.0, 10.0, 7, 8),
    (1, 1, MONDAY, 10, 1, 10.0, 10.0, 7, 8),
    (1, 1, TUESDAY, 14, 4, 16.0, 15.0, 7, 8),
    (1, 2**32, TUESDAY, -1, None, -2.0, -2.004, 7, 8),
]
SECOND_FILE_ROWS = [
    (2, 2, FEBRUARY, 4, 0, 400.0, 390.0, 7, 7),
    (2, 2, FEBRUARY, 5, 2, math.nan, 1.0, 8, 7),
    (2, 2, STRAY, 12, 3, 12.0, None, 7, 8),
    (2, 2, None, None, None, None, None, None, None),
]
# Reissue of the second file: one amount corrected, one trip duplicated, the undated trip removed.
LATER_ROWS = [
    (3, 2, FEBRUARY, 4, 0, 40.0, 39.0, 7, 7),
    (3, 2, FEBRUARY, 5, 2, math.nan, 1.0, 8, 7),
    *[(3, 2, STRAY, 12, 3, 12.0, None, 7, 8)] * 2,
    (4, 2, MONDAY, 1, 1, 99.0, 99.0, 1, 1),
    (9, 2, MONDAY, 1, 1, 99.0, 99.0, 1, 1),
]
TEXT_DATA = {
    "delivery_id": [5] * 5,
    "VendorID": ["1", " +2\n", "2.0", "2147483648", None],
    "passenger_count": ["1", ".5", "5.", "1E3", "-0"],
    "total_amount": ["5d", "", "", "NaN", "7"],
    "tpep_pickup_datetime": [
        "2023-01-02 08:00:00",
        "2023-02-30 00:00:00",
        None,
        None,
        None,
    ],
    "tpep_dropoff_datetime": pa.array([None] * 5, pa.string()),
    "meter_note": ["", None, None, None, None],
}
DELIVERY_LOG = [
    (1, "t_2023-01.parquet", 1, True),
    (2, "t_2023-02.parquet", 2, True),
    (3, "t_2023-02.parquet", 4, True),
    (4, "t_2023-01.parquet", 5, False),
    (5, "old/t.parquet", 6, True),
    (6, "t_2023-02.parquet", 3, True),
    (7, "notes.txt", 7, True),
]


def up_to_rounding(value):
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the tables above and collects filtered, sorted rows."""
    input_dir = tmp_path_factory.mktemp("worked")
    for table_name, trips in (
        (feed.JANUARY, FIRST_FILE_ROWS),
        (feed.MAIN, SECOND_FILE_ROWS),
        (feed.LATER, LATER_ROWS),
    ):
        records = [dict(zip(FIELDS, trip)) for trip in trips]
        for record in records:
            pickup = record["tpep_pickup_datetime"]
            minutes = record["minutes"]
            record["tpep_dropoff_datetime"] = pickup and pickup + timedelta(
                minutes=minutes
            )
        schema = make_raw_schema(is_old_layout=table_name == feed.JANUARY)
        pq.write_table(pa.Table.from_pylist(records, schema), input_dir / table_name)
    pq.write_table(pa.table(TEXT_DATA), input_dir / feed.TEXT)
    write_log(input_dir / feed.LOG, DELIVERY_LOG)

    def run_query(query_name, predicate="true"):
        df = get_all_queries()[query_name](spark, str(input_dir)).where(predicate)
        records = df.orderBy(*df.columns).toArrow().to_pylist()
        return [tuple(map(up_to_rounding, record.values())) for record in records]

    return run_query


def test_daily_avg_passengers(result):
    assert result("daily_avg_passengers") == [
        (None, None),
        (date(2022, 12, 31), 3),
        (date(2023, 1, 2), 1),
        (date(2023, 1, 3), 4),
        (date(2023, 2, 1), 1),
    ]


def test_amount_by_passenger_count(result):
    assert result("amount_by_passenger_count") == [
        (1, None, 1, 1 / 4, -2, None),
        (1, 1, 2, 2 / 4, 10, 10),
        (1, 4, 1, 1 / 4, 16, 4),
        (2, 0, 1, 1 / 2, 400, None),
        (2, 2, 1, 1 / 2, None, None),
    ]


def test_day_hour_avg_passengers(result):
    assert result("day_hour_avg_passengers") == [
        (date(2022, 12, 31), 8, 1, 3, 3),
        (date(2023, 1, 2), 8, 2, 1, (1 + 1 + 4) / 3),
        (date(2023, 1, 3), 8, 2, 4, (1 + 1 + 4) / 3),
        (date(2023, 2, 1), 23, 2, 1, 1),
    ]


def test_weekday_hour_profile(result):
    # The 151-day period starts on a Sunday, so Sunday through Wednesday each occur 22 times.
    profile = result("weekday_hour_profile")
    assert len(profile) == 168 and profile[0] == (1, 0, 0, 0, None, None)
    assert [row for row in profile if row[2]] == [
        (1, 8, 2, 2 / 22, 1, 10),
        (2, 8, 2, 2 / 22, 4, 7),
        (3, 23, 2, 2 / 22, 1, 400),
    ]


def test_amount_duration_density(result):
    expected = [(-1, -1, 1, 1), (0, 80, 1, 1), (2, 2, 3, 3 / 4), (2, 3, 1, 1 / 4)]
    assert result("amount_duration_density") == expected


def test_zone_pair_flows(result):
    assert result("zone_pair_flows", "pulocationid = 7") == [
        (7, 7, 1, 1 / 5, 1, 400, 4),
        (7, 8, 4, 4 / 5, 1, 34 / 4, 10),
    ]
    ((*leading_values, _, minutes),) = result(
        "zone_pair_flows", "isnan(avg_total_amount)"
    )
    assert (*leading_values, minutes) == (8, 7, 1, 1, 4, 5)


def test_schema_drift_report(result):
    column_filter = "column_name IN ('vendorid', 'meter_note', 'fare_amount')"
    assert result("schema_drift_report", column_filter) == [
        ("tripdata_jan", "fare_amount", "double", "double", "same", 4),
        ("tripdata_jan", "vendorid", "bigint", "int", "retyped", 4),
        ("tripdata_later", "fare_amount", "double", "double", "same", 4),
        ("tripdata_later", "vendorid", "int", "int", "same", 6),
        ("tripdata_main", "fare_amount", "double", "double", "same", 2),
        ("tripdata_main", "vendorid", "int", "int", "same", 4),
        ("tripdata_text", "fare_amount", None, "double", "missing", 0),
        ("tripdata_text", "meter_note", "string", None, "extra", 1),
        ("tripdata_text", "vendorid", "string", "int", "retyped", 4),
    ]


def test_conversion_loss_audit(result):
    assert result("conversion_loss_audit") == [
        (5, "passenger_count", 0, 5, 0, None),
        (5, "total_amount", 0, 1, 4, ""),
        (5, "tpep_dropoff_datetime", 5, 0, 0, None),
        (5, "tpep_pickup_datetime", 3, 1, 1, "2023-02-30 00:00:00"),
        (5, "vendorid", 1, 2, 2, "2.0"),
    ]


def test_column_profile(result):
    column_filter = "column_name IN ('extra', 'passenger_count', 'total_amount', 'tpep_pickup_datetime')"
    assert result("column_profile", f"delivery_id = 2 AND {column_filter}") == [
        (2, "extra", 4, 4, 0, None, None),
        (2, "passenger_count", 4, 1, 3, 0, 3),
        (2, "total_amount", 4, 1, 3, 12, 400),
        (2, "tpep_pickup_datetime", 4, 1, 2, None, None),
    ]


def test_delivery_outcomes(result):
    assert [(row[0], *row[3:]) for row in result("delivery_outcomes")] == [
        (1, "only_edition", 4),
        (2, "first_edition", 4),
        (3, "last_edition", 4),
        (4, "incomplete", 1),
        (5, "in_subfolder", 5),
        (6, "middle_edition", 0),
        (7, "not_parquet", 0),
        (9, "not_logged", 1),
    ]


def test_stray_trips_by_file(result):
    assert result("stray_trips_by_file", "delivery_id IN (2, 4, 9)") == [
        (2, "t_2023-02.parquet", None, None, None, 1, 1 / 4),
        (2, "t_2023-02.parquet", 2022, 12, -2, 1, 1 / 4),
        (2, "t_2023-02.parquet", 2023, 2, 0, 2, 2 / 4),
        (4, "t_2023-01.parquet", 2023, 1, 0, 1, 1),
        (9, None, 2023, 1, None, 1, 1),
    ]


def test_reissue_diff(result):
    file_and_vendor = ("t_2023-02.parquet", 2)
    assert result("reissue_diff") == [
        (*file_and_vendor, None, None, None, None, 1, 0),
        (*file_and_vendor, 0, 40, FEBRUARY, FEBRUARY + timedelta(minutes=4), 0, 1),
        (*file_and_vendor, 0, 400, FEBRUARY, FEBRUARY + timedelta(minutes=4), 1, 0),
        (*file_and_vendor, 3, 12, STRAY, STRAY + timedelta(minutes=12), 1, 2),
    ]


def test_restated_monthly_avg_amount(result):
    expected = [(2023, 1, 4, 8.5, 4, 8.5, 0), (2023, 2, 2, 400, 2, 40, -360)]
    assert result("restated_monthly_avg_amount") == expected


def test_reconcile_published(result):
    assert result("reconcile_published") == [
        (None, None, 1, 0, 0, 1),
        (2022, 12, 1, 2, 1, 0),
        (2023, 1, 4, 4, 0, 0),
        (2023, 2, 2, 2, 1, 1),
    ]


def test_total_amount_check(result):
    expected = [(1, None, 1, 1, 0, 0), (1, 1, 3, 3, 1, 1), (2, 2, 4, 2, 2, 10 + 12)]
    assert result("total_amount_check") == expected


def test_amount_outliers(result):
    # Zone 7 has amounts -2, 10, 10, 12, 16 and 400, so its outlier bounds are -5 and 30.
    assert result("amount_outliers") == [(2, 7, FEBRUARY, 400, 10, 15)]


def test_cleaned_monthly_avg_amount(result):
    expected = [(2023, 1, 4, 8.5, 2, 13), (2023, 2, 2, 400, 0, None)]
    assert result("cleaned_monthly_avg_amount") == expected
