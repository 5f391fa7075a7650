"""Test that incremental runs give the same result as a single run over all deliveries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake import ANALYSIS_PERIOD
from meterlake.plans import analysis, append, ingest, reissue, summary
from meterlake.queries import load_expected_sql
from meterlake.sources import feed
from meterlake.sources.dataset import read_dataset, write_dataset
from meterlake.sources.landing import TRIPS_WITH_LINEAGE_SCHEMA, open_landing_zone
from meterlake.streaming import closed_hours, live_reports, loads, queries
from meterlake.streaming.runner import stream_files
from tests.compare import assert_same_rows, run_duckdb
from tests.odd_tables import DELIVERY_LOG, write_log


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def assert_equals_query(odd_dir):
    return lambda df, name: assert_same_rows(
        df, run_duckdb(odd_dir, load_expected_sql()[name])
    )


@pytest.fixture
def growing_logs(tmp_path):
    """Write three successive snapshots of the delivery log, ending with the full log."""
    return [
        write_log(tmp_path / f"log-{count}.parquet", DELIVERY_LOG[:count])
        for count in (3, 9, len(DELIVERY_LOG))
    ]


@pytest.fixture
def landings(spark, odd_dir, growing_logs):
    return [
        open_landing_zone(spark, odd_dir, log_path, feed.TYPED)
        for log_path in growing_logs
    ]


@pytest.fixture
def trickle(spark, odd_dir, tmp_path):
    """Return a function that streams the given tables in three round-robin micro-batches."""

    def stream_tables(table_names, data_dir=odd_dir):
        for name in table_names:
            arrow_table = pq.read_table(Path(data_dir, name))
            (tmp_path / name).mkdir()
            for batch in range(3):
                pq.write_table(
                    arrow_table[batch::3], tmp_path / name / f"{batch}.parquet"
                )
        return stream_files(
            spark, [str(tmp_path / name) for name in table_names], batch_bytes=1
        )

    return stream_tables


def test_incremental_ingest_matches_batch(
    spark, odd_dir, growing_logs, out, assert_equals_query
):
    for log_path in growing_logs:
        ingest.ingest_once(spark, odd_dir, out, log_path, feed.ALL_TRIPS)
    assert_equals_query(ingest.read_ingested_files(spark, out), "ingest_once")


def test_ingest_handles_files_logged_before_arrival(
    spark, odd_dir, out, assert_equals_query
):
    for table_names in ([], feed.FIRST_LOAD, feed.ALL_TRIPS, feed.ALL_TRIPS):
        ingest.ingest_once(spark, odd_dir, out, f"{odd_dir}/{feed.LOG}", table_names)
    assert_equals_query(ingest.read_ingested_files(spark, out), "ingest_once")


def test_pipeline_handles_files_logged_before_arrival(
    spark, odd_dir, out, table, assert_equals_query
):
    pipeline_args = (
        odd_dir,
        f"{out}-raw",
        out,
        table,
        ANALYSIS_PERIOD,
        f"{odd_dir}/{feed.LOG}",
    )
    for table_names in ([feed.JANUARY], feed.TYPED):
        report_df = analysis.landing_to_report(spark, *pipeline_args, table_names)
    assert_equals_query(report_df, "landing_to_report")


def test_incremental_append_matches_batch(spark, landings, out, assert_equals_query):
    for landing in landings:
        append.append_new_files(landing, out)
    assert_equals_query(read_dataset(spark, out), "append_new_files")


def test_incremental_replace_matches_batch(spark, landings, out, assert_equals_query):
    for landing in landings:
        reissue.replace_reissued_files(landing, out)
    stored_df = read_dataset(spark, out, TRIPS_WITH_LINEAGE_SCHEMA).drop("source_file")
    assert_equals_query(stored_df, "replace_reissued_files")


def test_incremental_summary_matches_batch(spark, landings, out, assert_equals_query):
    for landing in landings:
        summary.update_monthly_summary(landing, out)
    assert_equals_query(
        summary.read_monthly_summary(spark, out), "monthly_summary_upsert"
    )


def test_incremental_merge_matches_batch(spark, odd_dir, out, assert_equals_query):
    write_dataset(feed.trips(spark, odd_dir), out)
    later_df = feed.trips(spark, odd_dir, [feed.LATER], keep=["delivery_id"])
    for delivery_filter in ("delivery_id >= 6", "delivery_id <= 7"):
        append.merge_unseen_trips(later_df.where(delivery_filter), out)
    assert_equals_query(read_dataset(spark, out), "merge_unseen_trips")


def test_streaming_deduplication_matches_batch(
    spark, tmp_path, trickle, out, assert_equals_query
):
    loads.load_distinct_trips(trickle(feed.TYPED), out, str(tmp_path / "checkpoint"))
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()
    assert_equals_query(read_dataset(spark, out), "stream_distinct_trips")


def test_streaming_monthly_average_matches_batch(
    spark, tmp_path, trickle, out, assert_equals_query
):
    checkpoint = str(tmp_path / "checkpoint")
    live_reports.update_monthly_amounts(
        trickle(feed.FIRST_LOAD), out, checkpoint, ANALYSIS_PERIOD
    )
    assert_equals_query(
        live_reports.read_monthly_amounts(spark, out), "stream_monthly_avg_amount"
    )


def test_streaming_sliding_windows_match_batch(
    spark, tmp_path, trickle, out, assert_equals_query
):
    checkpoint = str(tmp_path / "checkpoint")
    live_reports.update_sliding_passengers(trickle(feed.FIRST_LOAD), out, checkpoint)
    windows_df = live_reports.read_sliding_passengers(spark, out)
    assert_equals_query(windows_df, "stream_sliding_passengers")


def test_streaming_closed_hours_match_single_run(
    spark, sample_dir, tmp_path, trickle, out
):
    file_stream = trickle(feed.FIRST_LOAD, sample_dir)
    closed_hours.publish_closed_hours(file_stream, out, str(tmp_path / "checkpoint"))
    hours_df = closed_hours.read_hours(spark, out)
    assert_same_rows(hours_df, queries.stream_closed_hours(spark, sample_dir))
    late_df = hours_df.where("late_trips > 0 AND year(hour_start) = 2023").selectExpr(
        "month(hour_start)"
    )
    assert {month for (month,) in late_df.collect()} == {1, 2, 3, 4}
    assert hours_df.selectExpr("sum(late_trips) / sum(trips)").first()[0] < 0.01
