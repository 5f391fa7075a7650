"""Tests that multi-pass jobs scan their input once and leave nothing cached."""

import pytest

from meterlake.models import prices, segments
from meterlake.sources import feed
from meterlake.sources.raw import Layout
from meterlake.sources.scratch import create_local_dataframe
from meterlake.streaming import loads
from meterlake.streaming.runner import stream_files
from tests.builders import read_stored_amounts, write_raw


class RowReadCounter:
    """Counts the rows read from instrumented DataFrames using an accumulator."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df):
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def reads(spark):
    spark.catalog.clearCache()
    yield RowReadCounter(spark)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.fixture
def files(spark, tmp_path, monkeypatch, reads):
    """Return an instrumented two-trip stream; the first trip is late with a malformed vendor ID."""
    original_scan = Layout.scan
    monkeypatch.setattr(
        Layout,
        "scan",
        lambda *args, **kwargs: reads.watch(original_scan(*args, **kwargs)),
    )
    trips = [("2023-01-20 08:00", 1.0), ("2023-02-20 08:00", 2.0)]
    write_raw(
        tmp_path / "in" / "a.parquet", trips, delivery_id=1, VendorID=["none", "2"]
    )
    return stream_files(spark, [str(tmp_path / "in")])


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("out", "aside", "checkpoint")]


def test_segment_fitting_scans_input_once(spark, sample_dir, reads):
    trips = feed.period_trips(spark, sample_dir, keep=["trip_distance"])
    segments.trip_segments(reads.watch(trips))
    assert reads.rows.value == trips.count()


def test_price_and_surcharge_training_scans_input_once(spark, sample_dir, reads):
    trips = feed.period_trips(spark, sample_dir, keep=prices.PREDICTION_INPUTS)
    prices.predict_amounts(reads.watch(trips), trips)
    assert reads.rows.value == trips.count()


def test_late_trip_routing_scans_input_once(spark, files, folders, reads):
    delivery_log = create_local_dataframe(
        spark, [(1, "trips_2023-02.parquet")], "delivery_id long, file_name string"
    )
    loads.route_late_trips(files, delivery_log, *folders)
    assert reads.rows.value == 2
    assert read_stored_amounts(spark, folders[0]) == [2.0]
    assert [row.days_late for row in spark.read.parquet(folders[1]).collect()] == [12]


def test_load_with_quarantine_scans_input_once(spark, files, folders, reads):
    loads.load_with_quarantine(files, *folders)
    assert reads.rows.value == 2
    assert read_stored_amounts(spark, folders[0]) == [2.0]
    assert [row.failed_column for row in spark.read.parquet(folders[1]).collect()] == [
        "vendorid"
    ]
