"""Batch job entry points for the standard tables in a data directory.

Each function runs its job in a new scratch directory and returns the job's output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from meterlake.functions.wallclock import midnight
from meterlake.operators.conform import union_by_name
from meterlake.operators.lookup import join_null_safe
from meterlake.period import ANALYSIS_PERIOD
from meterlake.plans import (
    analysis,
    append,
    compaction,
    etl,
    ingest,
    reissue,
    summary,
    widening,
)
from meterlake.schema import PARTITION_COLUMNS, TRIP_VALUE_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources import catalog, feed
from meterlake.sources.dataset import (
    get_partition_sizes,
    read_dataset,
    read_period,
    write_dataset,
)
from meterlake.sources.landing import TRIPS_WITH_LINEAGE_SCHEMA, hand_over
from meterlake.sources.scratch import materialize, create_scratch_folder
from meterlake.sources.staging import append_rows
from meterlake.streaming.loads import load_trips
from meterlake.streaming.runner import stream_files


def trips_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job: load monthly raw files into a dataset partitioned by year and month."""
    return read_dataset(spark, _publish_trips(spark, data_dir))


def mixed_layout_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job on both typed files and all-string exports."""
    return read_dataset(
        spark, _publish_trips(spark, data_dir, (*feed.FIRST_LOAD, feed.TEXT))
    )


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January's file, then fully overwrite the dataset with the other months."""
    output_path = _publish_trips(spark, data_dir, [feed.JANUARY])
    etl.run_etl(spark, data_dir, output_path, [feed.MAIN])
    return read_dataset(spark, output_path)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and pickup range of each partition directory the ETL job writes."""
    partition_dir = regexp_extract("file_path", r"/(year=[^/]+/month=[^/]+)/[^/]+\z", 1)
    trips = read_dataset(spark, _publish_trips(spark, data_dir))
    file_stats = trips.groupBy("_metadata.file_path").agg(
        *_trip_count_and_pickup_range_aggs()
    )
    return file_stats.groupBy(partition_dir.alias("folder")).agg(
        F.sum("trips").alias("trips"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published trips that fall within the analysis period."""
    return read_period(spark, _publish_trips(spark, data_dir), ANALYSIS_PERIOD)


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly amount and hourly passenger reports from the published dataset."""
    return analysis.explore(spark, _publish_trips(spark, data_dir), ANALYSIS_PERIOD)


def scan_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null values per month, reading the dataset by path."""
    return _count_non_null_by_month(
        read_dataset(spark, _publish_trips(spark, data_dir))
    )


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null values per month, reading through the external table."""
    with catalog.scratch_table_name(spark) as table:
        catalog.declare_table(spark, _publish_trips(spark, data_dir), table)
        return materialize(_count_non_null_by_month(spark.table(table)))


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the table's trips per month before and after partition recovery.

    The table is created before data from the period's last month onward is written.
    """
    last_month = ANALYSIS_PERIOD.start.replace(month=ANALYSIS_PERIOD.last_month)
    is_before_cutoff = coalesce(
        col("pickup_datetime") < midnight(last_month), lit(False)
    )
    trips = feed.trips(spark, data_dir)
    output_path = create_scratch_folder(spark, "processed")

    def count_trips_by_month(table: str, alias: str) -> DataFrame:
        by_month = spark.table(table).groupBy(*PARTITION_COLUMNS)
        return materialize(by_month.agg(count("*").alias(alias)))

    with catalog.scratch_table_name(spark) as table:
        write_dataset(trips.where(is_before_cutoff), output_path)
        catalog.declare_table(spark, output_path, table)
        append_rows(trips.where(~is_before_cutoff), output_path)
        before = count_trips_by_month(table, "trips_before")
        catalog.recover_partitions(spark, table)
        after = count_trips_by_month(table, "trips_after")
    joined = join_null_safe(after, before, PARTITION_COLUMNS, "left").fillna(
        {"trips_before": 0}
    )
    return joined.select(*PARTITION_COLUMNS, "trips_before", "trips_after")


def ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed files into a raw zone and list the ingested deliveries with row counts."""
    raw_zone = create_scratch_folder(spark, "raw")
    ingest.ingest_once(
        spark, data_dir, raw_zone, f"{data_dir}/{feed.LOG}", feed.ALL_TRIPS
    )
    return ingest.read_ingested_files(spark, raw_zone)


def landing_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from typed deliveries to monthly averages over the published table."""
    with catalog.scratch_table_name(spark) as table:
        report = analysis.landing_to_report(
            spark,
            landing_folder=data_dir,
            raw_zone=create_scratch_folder(spark, "raw"),
            processed=create_scratch_folder(spark, "processed"),
            table=table,
            period=ANALYSIS_PERIOD,
            delivery_log=f"{data_dir}/{feed.LOG}",
            names=feed.TYPED,
        )
        return materialize(report)


def append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then incrementally append the files that landed later."""
    output_path = create_scratch_folder(spark, "processed")
    with catalog.scratch_table_name(spark) as table:
        for file_names in (feed.FIRST_LOAD, feed.TYPED):
            append.append_new_files(
                feed.landing(spark, data_dir, file_names), output_path, table
            )
    return read_dataset(spark, output_path)


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then replace superseded file versions with their reissues."""
    output_path = create_scratch_folder(spark, "processed")
    reissue.load_with_lineage(
        feed.landing(spark, data_dir, feed.FIRST_LOAD), output_path
    )
    reissue.replace_reissued_files(
        feed.landing(spark, data_dir, feed.TYPED), output_path
    )
    return read_dataset(spark, output_path, TRIPS_WITH_LINEAGE_SCHEMA).drop(
        "source_file"
    )


def backfill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then backfill February 2023 from the latest file versions."""
    output_path = _publish_trips(spark, data_dir)
    reissue.backfill_month(
        feed.landing(spark, data_dir, feed.TYPED), output_path, year=2023, month=2
    )
    return read_dataset(spark, output_path)


def merge_unseen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then merge in missing trips from all later deliveries."""
    output_path = _publish_trips(spark, data_dir)
    append.merge_unseen_trips(
        feed.trips(spark, data_dir, [feed.LATER], ["delivery_id"]), output_path
    )
    return read_dataset(spark, output_path)


def monthly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from the initial load, then upsert changes from later files."""
    output_path = create_scratch_folder(spark, "summary")
    initial_load = feed.landing(spark, data_dir, feed.FIRST_LOAD).for_job(output_path)
    summary.update_monthly_summary(
        initial_load, output_path, deliveries=initial_load.parts
    )
    summary.update_monthly_summary(
        feed.landing(spark, data_dir, feed.TYPED), output_path
    )
    return summary.read_monthly_summary(spark, output_path)


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each typed delivery separately, compact, and return row and file counts per month."""
    output_path = create_scratch_folder(spark, "processed")

    def count_files(alias: str) -> DataFrame:
        return get_partition_sizes(spark, output_path).select(
            *PARTITION_COLUMNS, col("files").alias(alias)
        )

    append.append_each_delivery(
        feed.trips(spark, data_dir, feed.TYPED, ["delivery_id"]), output_path
    )
    files_before = materialize(count_files("files_before"))
    compaction.compact_partitions(spark, output_path)
    monthly_stats = (
        read_dataset(spark, output_path)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*_trip_count_and_pickup_range_aggs())
    )
    for file_counts in (files_before, count_files("files_after")):
        monthly_stats = join_null_safe(monthly_stats, file_counts, PARTITION_COLUMNS)
    return monthly_stats


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trips and return both clean and quarantined rows, with rejection reasons."""
    clean_path = create_scratch_folder(spark, "clean")
    quarantine_path = create_scratch_folder(spark, "quarantine")
    etl.validate_and_quarantine(
        spark,
        data_dir,
        clean_path,
        quarantine_path,
        ANALYSIS_PERIOD,
        names=feed.FIRST_LOAD,
    )
    rejected = read_dataset(spark, quarantine_path, etl.QUARANTINE_SCHEMA)
    return read_dataset(spark, clean_path).unionByName(
        rejected, allowMissingColumns=True
    )


def trace_trips_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries, then publish each trip with its raw zone source file name."""
    raw_zone = create_scratch_folder(spark, "raw")
    output_path = create_scratch_folder(spark, "processed")
    ingest.ingest_once(
        spark, data_dir, raw_zone, f"{data_dir}/{feed.LOG}", feed.ALL_TRIPS
    )
    etl.run_etl(spark, raw_zone, output_path, with_source=True)
    return read_dataset(spark, output_path, etl.PROCESSED_WITH_SOURCE_SCHEMA)


def add_published_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January with seven columns, then add ``trip_distance`` and load the other months."""
    output_path = create_scratch_folder(spark, "processed")
    with catalog.scratch_table_name(spark) as table:
        append.append_new_files(
            hand_over(spark, data_dir, [feed.JANUARY]), output_path, table
        )
        landing = hand_over(spark, data_dir, feed.FIRST_LOAD)
        widening.add_published_columns(landing, output_path, ["trip_distance"], table)
        return materialize(spark.table(table))


def keep_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions registered right after each load type runs against January's dataset."""
    create_landing = partial(hand_over, spark, data_dir)
    reissued_landing = create_landing({feed.MAIN: feed.JANUARY})
    stream = stream_files(spark, [f"{data_dir}/{feed.MAIN}"])
    loaders = {
        "overwrite": partial(etl.run_etl, spark, data_dir, names=[feed.MAIN]),
        "reissue": partial(reissue.replace_reissued_files, reissued_landing),
        "backfill": partial(
            reissue.backfill_month, create_landing(feed.FIRST_LOAD), year=2023, month=3
        ),
        "stream": partial(
            load_trips, stream, checkpoint=create_scratch_folder(spark, "stream")
        ),
        "merge": partial(append.merge_unseen_trips, reissued_landing.select().trips()),
    }

    def load_and_list_partitions(kind: str, loader: Callable[..., None]) -> DataFrame:
        output_path = create_scratch_folder(spark, "processed")
        with catalog.scratch_table_name(spark) as table:
            if kind == "reissue":
                reissue.load_with_lineage(
                    create_landing([feed.JANUARY]), output_path, table
                )
            else:
                etl.run_etl(spark, data_dir, output_path, [feed.JANUARY], table)
            loader(output_path, table=table)
            partitions = catalog.list_registered_partitions(spark, table)
            return materialize(partitions.select(lit(kind).alias("load_kind"), "*"))

    jobs = (
        partial(load_and_list_partitions, kind, loader)
        for kind, loader in loaders.items()
    )
    return union_by_name(run_concurrently(spark, jobs))


def _publish_trips(
    spark: SparkSession, data_dir: str, names: Sequence[str] = feed.FIRST_LOAD
) -> str:
    output_path = create_scratch_folder(spark, "processed")
    etl.run_etl(spark, data_dir, output_path, names)
    return output_path


def _count_non_null_by_month(trips: DataFrame) -> DataFrame:
    non_null_counts = (count(name).alias(f"with_{name}") for name in TRIP_VALUE_COLUMNS)
    return trips.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("trips"), *non_null_counts
    )


def _trip_count_and_pickup_range_aggs() -> list[Column]:
    return [
        count("*").alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    ]
