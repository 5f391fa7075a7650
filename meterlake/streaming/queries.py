"""Entry points that run the streaming jobs on the standard tables of a data folder.

Each streams the tables into a new scratch folder and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.period import ANALYSIS_PERIOD
from meterlake.schema import PUBLISHED_FIELDS
from meterlake.sources import feed
from meterlake.sources.dataset import read_dataset
from meterlake.sources.scratch import create_scratch_folder
from meterlake.streaming import closed_hours, live_reports, loads
from meterlake.streaming.runner import stream_files


def stream_trips_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job as a stream, producing the same rows as the batch job."""
    folder = create_scratch_folder(spark, "processed")
    loads.load_trips(_files(spark, data_dir), folder, _checkpoint(spark))
    return read_dataset(spark, folder)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips from the typed tables."""
    folder = create_scratch_folder(spark, "processed")
    loads.load_distinct_trips(
        _files(spark, data_dir, feed.TYPED), folder, _checkpoint(spark)
    )
    return read_dataset(spark, folder)


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips delivered in a later month's file, with the days from pickup to that month."""
    folder = create_scratch_folder(spark, "processed")
    late_folder = create_scratch_folder(spark, "late")
    files = _files(spark, data_dir, feed.TYPED)
    delivery_log = feed.table(spark, data_dir, feed.LOG)
    loads.route_late_trips(files, delivery_log, folder, late_folder, _checkpoint(spark))
    return read_dataset(spark, late_folder, loads.LATE_TRIPS_SCHEMA).select(
        "delivery_id", "file_name", "pickup_datetime", "total_amount", "days_late"
    )


def stream_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined text rows, each with the first column that failed to convert."""
    folder = create_scratch_folder(spark, "processed")
    quarantine = create_scratch_folder(spark, "quarantine")
    files = _files(spark, data_dir, [feed.TEXT])
    raw = feed.table(spark, data_dir, feed.TEXT)
    loads.load_with_quarantine(files, folder, quarantine, _checkpoint(spark))
    rejected = read_dataset(
        spark, quarantine, f"{raw.schema.toDDL()}, failed_column string"
    )
    return rejected.select("delivery_id", *PUBLISHED_FIELDS, "failed_column")


def stream_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount per month of the analysis period, computed incrementally."""
    folder = create_scratch_folder(spark, "report")
    files = _files(spark, data_dir)
    live_reports.update_monthly_amounts(
        files, folder, _checkpoint(spark), ANALYSIS_PERIOD
    )
    return live_reports.read_monthly_amounts(spark, folder)


def stream_sliding_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and average passengers for one-hour windows sliding every 15 minutes."""
    folder = create_scratch_folder(spark, "report")
    live_reports.update_sliding_passengers(
        _files(spark, data_dir), folder, _checkpoint(spark)
    )
    return live_reports.read_sliding_passengers(spark, folder)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aggregates and late-trip counts, using a 24-hour watermark delay."""
    folder = create_scratch_folder(spark, "hours")
    closed_hours.publish_closed_hours(
        _files(spark, data_dir), folder, _checkpoint(spark)
    )
    return closed_hours.read_hours(spark, folder)


def _files(
    spark: SparkSession, data_dir: str, names: Sequence[str] = feed.FIRST_LOAD
) -> DataFrame:
    return stream_files(spark, [f"{data_dir}/{name}" for name in names])


def _checkpoint(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")
