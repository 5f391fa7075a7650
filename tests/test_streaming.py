"""Tests for streaming jobs across micro-batches, restarts and failures."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake import ANALYSIS_PERIOD
from meterlake.sources import feed
from meterlake.sources.dataset import read_dataset
from meterlake.sources.files import FileSystem, ManagedFolder
from meterlake.streaming import closed_hours, live_reports, loads, queries
from meterlake.streaming.runner import stream_files
from tests.builders import (
    SimulatedCrash,
    data_files,
    make_raw_table,
    stopping_at,
    read_stored_amounts,
    write_raw,
)
from tests.compare import select
from tests.odd_tables import write_log


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def land(tmp_path):
    """Return a function that adds a file to the landing directory read by ``stream``."""

    def write_landing_file(trips, **kwargs):
        landing_dir = tmp_path / "landing"
        write_raw(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", trips, **kwargs
        )

    return write_landing_file


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory for streams over the landing directory, with one file per micro-batch."""
    return lambda: stream_files(spark, [str(tmp_path / "landing")], batch_bytes=1)


def make_trips_at_hours(*hour_offsets):
    """Build one trip at each hour offset from the start of 2023."""
    return [
        (str(datetime(2023, 1, 1) + timedelta(hours=offset)), 1)
        for offset in hour_offsets
    ]


@contextmanager
def failing_at(owner, name, call):
    """Inject an OSError into the given call of a function and expect the stream to fail."""
    with stopping_at(owner, name, call, OSError), pytest.raises(
        StreamingQueryException
    ):
        yield


def test_loads_mixed_layouts_incrementally_into_one_dataset(
    spark, tmp_path, out, checkpoint
):
    write_raw(tmp_path / "old [1].parquet", [("2023-01-05", 1)] * 2, old_layout=True)
    write_raw(tmp_path / "new-a.parquet", [("2041-05-09", 2)])
    source_paths = [str(tmp_path / "old [1].parquet"), str(tmp_path / "new-*")]
    loads.load_trips(stream_files(spark, source_paths), out, checkpoint)
    write_raw(tmp_path / "new-b.parquet", [("2023-01-05", 3), (None, 4)])
    write_raw(tmp_path / "new-c.parquet.tmp", [("2023-01-05", 99)])
    for _ in range(2):
        loads.load_trips(stream_files(spark, source_paths), out, checkpoint)
        assert read_stored_amounts(spark, out) == [1, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "stop",
    [(FileSystem, "touch", 3), (FileSystem, "rename", 2), (ManagedFolder, "remove", 1)],
)
def test_batch_replay_is_idempotent(spark, land, stream, out, checkpoint, stop):
    land([("2023-01-05", 1), ("2022-12-05", 2)])
    land([("2023-01-05", 3)])
    with failing_at(*stop):
        loads.load_trips(stream(), out, checkpoint)
    loads.load_trips(stream(), out, checkpoint)
    assert read_stored_amounts(spark, out) == [1, 2, 3]


def test_glob_characters_in_file_name_do_not_cause_duplicates(
    spark, tmp_path, land, out, checkpoint
):
    land([("2023-01-05", 1)])
    write_raw(tmp_path / "landing" / "copy [2].parquet", [("2023-01-05", 2)])
    loads.load_trips(stream_files(spark, [str(tmp_path / "landing")]), out, checkpoint)
    assert read_stored_amounts(spark, out) == [1, 2]


def test_stream_starts_on_empty_directory(
    spark, tmp_path, land, stream, out, checkpoint
):
    (tmp_path / "landing").mkdir()
    loads.load_trips(stream(), out, checkpoint)
    assert read_stored_amounts(spark, out) == []
    land([("2023-01-05", 1)])
    loads.load_trips(stream(), out, checkpoint)
    assert read_stored_amounts(spark, out) == [1]


def test_directory_stream_handles_schema_drift(spark, tmp_path, land, out, checkpoint):
    def run_stream():
        loads.load_trips(
            stream_files(spark, [str(tmp_path / "landing")]), out, checkpoint
        )
        return read_stored_amounts(spark, out)

    land([("2023-01-05", 1)], old_layout=True)
    assert run_stream() == [1]
    land([("2023-02-05", 2)])
    write_raw(
        tmp_path / "landing" / "é [text] 100%.parquet", [(None, 0)], total_amount="3."
    )
    write_raw(tmp_path / "landing" / "old" / "a.parquet", [("2023-01-05", 99)])
    assert run_stream() == run_stream() == [1, 2, 3]

    pq.write_table(
        make_raw_table([]).drop_columns("VendorID"),
        tmp_path / "landing" / "short.parquet",
    )
    with pytest.raises(
        StreamingQueryException, match="short.parquet has no column vendorid"
    ):
        run_stream()


def test_multi_file_batch_writes_one_file_per_small_partition(
    spark, tmp_path, land, checkpoint
):
    for amount in range(6):
        land([("2023-01-05", amount), ("2001-01-01", amount)])
    trips = stream_files(spark, [str(tmp_path / "landing")])
    loads.load_trips(trips, str(tmp_path / "out"), checkpoint)
    assert len(data_files(tmp_path / "out")) == 2


def test_streams_with_separate_checkpoints_append_to_same_dataset(spark, tmp_path, out):
    for amount in (1, 2):
        write_raw(tmp_path / f"{amount}.parquet", [("2023-01-05", amount)])
        trips = stream_files(spark, [str(tmp_path / f"{amount}.parquet")])
        loads.load_trips(trips, out, str(tmp_path / f"checkpoint-{amount}"))
    assert read_stored_amounts(spark, out) == [1, 2]


def test_deduplicates_across_restarts(spark, land, stream, out, checkpoint):
    land([("2023-01-05", 1), ("2023-01-05", 1), (None, 2), ("2041-05-09", 3)])
    land([("2023-01-05", 1), ("2023-01-05", 0.0)])
    loads.load_distinct_trips(stream(), out, checkpoint)
    land([("2023-01-05", 1), (None, 2), ("2023-01-05", -0.0), ("2001-01-01", 4)])
    loads.load_distinct_trips(stream(), out, checkpoint)
    assert read_stored_amounts(spark, out) == [0, 1, 2, 3, 4]


def test_routes_trips_exactly_once_after_failure(
    spark, tmp_path, land, stream, out, checkpoint
):
    deliveries = [(1, "2023-02.parquet", 1, False), (2, "recovered.parquet", 1, True)]
    delivery_log = spark.read.parquet(write_log(tmp_path / "log.parquet", deliveries))
    late_dir = str(tmp_path / "late")
    land([("2023-01-31 23:59:59", 1), ("2023-02-01", 2), (None, 3)], delivery_id=1)
    land([("2001-01-01", 4), ("2001-01-01", 5)], delivery_id=[2, 3])

    with failing_at(loads, "write_unpartitioned", 1):
        loads.route_late_trips(stream(), delivery_log, out, late_dir, checkpoint)
    loads.route_late_trips(stream(), delivery_log, out, late_dir, checkpoint)

    assert read_stored_amounts(spark, out) == [2, 3, 4, 5]
    assert [
        (r.total_amount, r.days_late) for r in spark.read.parquet(late_dir).collect()
    ] == [(1, 1)]


def test_every_text_row_is_loaded_or_quarantined(
    spark, odd_dir, tmp_path, out, checkpoint
):
    quarantine_dir = str(tmp_path / "quarantine")
    source_path = f"{odd_dir}/{feed.TEXT}"
    for _ in range(2):
        loads.load_with_quarantine(
            stream_files(spark, [source_path]), out, quarantine_dir, checkpoint
        )
    loaded = read_dataset(spark, out).count()
    rejected = spark.read.parquet(quarantine_dir).count()
    assert (
        loaded
        and rejected
        and loaded + rejected == spark.read.parquet(source_path).count()
    )


@pytest.mark.parametrize(
    "stop",
    [
        (live_reports, "write_dataset", 1),
        (FileSystem, "rename", 1),
        (ManagedFolder, "remove", 1),
    ],
)
def test_late_rows_update_monthly_report(spark, land, stream, out, checkpoint, stop):
    land([("2023-01-05", 1), ("2023-02-05", 5), ("2041-05-09", 9), (None, 9)])
    live_reports.update_monthly_amounts(stream(), out, checkpoint, ANALYSIS_PERIOD)
    land([("2023-01-06", 3), ("2023-03-05", 7)])
    with failing_at(*stop):
        live_reports.update_monthly_amounts(stream(), out, checkpoint, ANALYSIS_PERIOD)
    live_reports.update_monthly_amounts(stream(), out, checkpoint, ANALYSIS_PERIOD)

    report = sorted(map(tuple, live_reports.read_monthly_amounts(spark, out).collect()))
    assert report == [(2023, 1, 2, 2.0), (2023, 2, 1, 5.0), (2023, 3, 1, 7.0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sliding_windows_accept_late_rows_after_future_timestamp(
    spark, land, stream, out, checkpoint
):
    land([("2023-03-12 02:30", 1), ("2041-05-09", 1)])
    live_reports.update_sliding_passengers(stream(), out, checkpoint)
    land([("2023-03-12 02:14:59", 1), (None, 1)], passenger_count=3)
    land([(None, 1)])
    live_reports.update_sliding_passengers(stream(), out, checkpoint)

    windows = live_reports.read_sliding_passengers(spark, out)
    rows = windows.orderBy("window_start").toArrow().to_pylist()
    actual = [
        (f"{r['window_start']:%H:%M}", r["trips"], r["avg_passenger_count"])
        for r in rows
    ]
    assert actual[:-4] == [
        ("01:15", 1, 3.0),
        ("01:30", 1, 3.0),
        ("01:45", 2, 2.0),
        ("02:00", 2, 2.0),
        ("02:15", 1, 1.0),
        ("02:30", 1, 1.0),
    ]


def test_closed_hours_are_final_and_ignore_future_timestamps(
    spark, land, stream, out, checkpoint
):
    def run_stream():
        closed_hours.publish_closed_hours(stream(), out, checkpoint, wait_hours=5)
        rows = closed_hours.read_hours(spark, out).orderBy("hour_start").collect()
        return [tuple(row)[1:] for row in rows]

    final_row = ("final", 1, 1.0, 0)
    open_row = ("open", 1, 1.0, 0)
    land(make_trips_at_hours(*range(1, 48), 100_000))
    assert run_stream() == [final_row] * 41 + [open_row] * 7
    land(make_trips_at_hours(200_000))
    assert run_stream() == [final_row] * 41 + [open_row] * 8

    land([*make_trips_at_hours(0, 41, 42), (None, 1)], passenger_count=3)
    run_stream()
    land(make_trips_at_hours(*range(48, 72)))
    assert run_stream() == [
        ("undated", 1, 3.0, 0),
        ("final", 0, None, 1),
        *[final_row] * 40,
        ("final", 1, 1.0, 1),
        ("final", 2, 2.0, 0),
        *[final_row] * 23,
        *[open_row] * 8,
    ]
    assert spark.read.parquet(f"{out}/{closed_hours.FINAL_FOLDER}").count() == 65


def test_future_duplicates_do_not_advance_watermark(
    spark, land, stream, out, checkpoint
):
    land(
        [(f"2023-01-01 {hour:02}:00", 1) for hour in range(24)]
        + [("2041-05-09", 1)] * 12
    )
    closed_hours.publish_closed_hours(stream(), out, checkpoint)
    assert {row.status for row in closed_hours.read_hours(spark, out).collect()} == {
        "open"
    }


def test_old_duplicates_do_not_stall_watermark(spark, land, stream, out, checkpoint):
    land(make_trips_at_hours(*range(720)) + make_trips_at_hours(30) * 800)
    closed_hours.publish_closed_hours(stream(), out, checkpoint)
    assert closed_hours.read_hours(spark, out).where("status = 'open'").count() == 25


@pytest.mark.parametrize(
    "far_ahead",
    [make_trips_at_hours(160_000), make_trips_at_hours(*range(160_008, 160_032))],
)
def test_future_timestamps_in_first_batch_do_not_mark_trips_late(
    spark, land, stream, out, checkpoint, far_ahead
):
    for trips in (
        make_trips_at_hours(0, 1, 2) + far_ahead,
        make_trips_at_hours(*range(3, 243)),
    ):
        land(trips)
        closed_hours.publish_closed_hours(stream(), out, checkpoint)
    hours = closed_hours.read_hours(spark, out)
    # The last day has only three hours of data so far, so event time only advances to hour 239.
    assert hours.selectExpr(
        "sum(late_trips)", "count_if(status = 'final')"
    ).first() == (0, 215)


def test_hours_close_on_restart_after_crash(spark, land, stream, out, checkpoint):
    land(make_trips_at_hours(*range(72)), delivery_id=9)
    land(make_trips_at_hours(0, *range(72, 120)), delivery_id=4)
    with stopping_at(closed_hours, "staged_append", 1), pytest.raises(SimulatedCrash):
        closed_hours.publish_closed_hours(stream(), out, checkpoint)
    closed_hours.publish_closed_hours(stream(), out, checkpoint)
    hours = closed_hours.read_hours(spark, out)
    assert hours.selectExpr(
        "sum(late_trips)", "count_if(status = 'final')"
    ).first() == (1, 95)


def test_closed_hours_account_for_every_trip(spark, data_dir):
    hours = (
        queries.stream_closed_hours(spark, data_dir)
        .orderBy("hour_start")
        .toArrow()
        .to_pandas()
    )
    expected = select(
        data_dir,
        "SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS n "
        "FROM trips GROUP BY hour ORDER BY hour NULLS FIRST",
    )
    assert hours.hour_start.equals(expected.hour)
    assert (hours.trips + hours.late_trips).equals(expected.n)
    assert set(hours.status[hours.late_trips > 0]) == {"final"}
