"""Data quality check entry points for the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.period import ANALYSIS_PERIOD
from meterlake.quality import completeness, deliveries, profile, raw_files, trips
from meterlake.schema import CHARGE_COLUMNS
from meterlake.sources import feed
from meterlake.sources.dataset import read_dataset, write_dataset
from meterlake.sources.landing import read_part_columns
from meterlake.sources.raw import find_layouts, list_raw_files, scan_layouts
from meterlake.sources.scratch import create_scratch_folder


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each trip table and the main table."""
    layouts = find_layouts(spark, data_dir, feed.ALL_TRIPS)
    return raw_files.detect_schema_drift(
        spark, layouts, feed.table(spark, data_dir, feed.MAIN).schema
    )


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the text exports that become null during type conversion."""
    return raw_files.count_conversion_failures(
        scan_layouts(spark, data_dir, [feed.TEXT])
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max for every column of each typed delivery."""
    return profile.column_profile(scan_layouts(spark, data_dir, feed.TYPED))


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's row count and its version label or rejection reason."""
    lineage_df = read_part_columns(
        spark, list_raw_files(spark, data_dir, feed.ALL_TRIPS)
    )
    return deliveries.delivery_outcomes(
        lineage_df, feed.table(spark, data_dir, feed.LOG)
    )


def stray_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each typed delivery's trips by actual pickup month."""
    return deliveries.stray_trips_by_file(*_read_deliveries_and_log(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that were removed, added or duplicated in reissued files."""
    return deliveries.reissue_diff(*_read_deliveries_and_log(spark, data_dir))


def restated_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how reissued files change the period's monthly trip counts and average amounts."""
    delivered, delivery_log = _read_deliveries_and_log(spark, data_dir)
    period_trips = delivered.where(ANALYSIS_PERIOD.covers_pickup())
    return deliveries.restated_monthly_avg_amount(period_trips, delivery_log)


def reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial load and reconcile it with current deliveries to find stale months."""
    output_path = create_scratch_folder(spark, "processed")
    write_dataset(feed.trips(spark, data_dir), output_path)
    return deliveries.reconcile(
        read_dataset(spark, output_path), *_read_deliveries_and_log(spark, data_dir)
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour in each vendor's trips during the analysis period."""
    return completeness.vendor_feed_gaps(feed.period_trips(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the analysis period with anomalous trip counts for their weekday."""
    return completeness.unusual_days(
        feed.period_trips(spark, data_dir), ANALYSIS_PERIOD
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in the initial load."""
    return trips.repeated_trips(feed.trips(spark, data_dir, keep=["delivery_id"]))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative amounts to the charges they reverse."""
    return trips.reversal_matching(feed.trips(spark, data_dir))


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges, by delivery and vendor."""
    return trips.total_amount_check(
        feed.trips(spark, data_dir, keep=["delivery_id", *CHARGE_COLUMNS])
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose amount is an outlier for their pickup zone."""
    return trips.amount_outliers(
        feed.trips(spark, data_dir, keep=["delivery_id", "pulocationid"])
    )


def cleaned_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the period's monthly averages with and without duplicate and invalid trips."""
    return trips.cleaned_monthly_avg_amount(
        feed.trips(spark, data_dir), ANALYSIS_PERIOD
    )


def _read_deliveries_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    delivered = feed.trips(spark, data_dir, feed.TYPED, keep=["delivery_id"])
    return delivered, feed.table(spark, data_dir, feed.LOG)
