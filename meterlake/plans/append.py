"""Append-only incremental loads into the processed dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from meterlake.operators.bags import repeat_rows
from meterlake.operators.conform import (
    added_columns,
    conform_to_published_schema,
    with_partition_columns,
)
from meterlake.schema import PROCESSED_SCHEMA, PUBLISHED_FIELDS, TRIP_VALUE_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.catalog import sync_table_partitions
from meterlake.sources.dataset import (
    has_partitions,
    get_published_schema,
    read_if_present,
    read_possible_matches,
    write_dataset,
)
from meterlake.sources.deliveries import get_first_versions
from meterlake.sources.files import FileSystem
from meterlake.sources.landing import LandingZone
from meterlake.sources.staging import append_rows, commit_pending_changes, staged_append

LOADED_PARTS_FOLDER = "_ledger/loaded"
LOADED_PARTS_SCHEMA = "source_file string, delivery_id long, file_name string"


def append_new_files(
    landing: LandingZone, destination: str, table: str | None = None
) -> None:
    """Append the first version of each file not yet loaded, then sync the table's partitions.

    Rows outside their file's month are appended to the correct partition, since overwriting it
    would delete existing data. The load ledger is stored in the dataset and committed with the rows.
    """
    spark = landing.spark
    landing = landing.for_job(destination)
    loaded_df = read_loaded_parts(spark, destination)
    schema = get_published_schema(spark, destination)
    # A loaded version remains authoritative even after it is removed from the delivery log.
    new_files = get_first_versions(landing.log).join(loaded_df, "file_name", "anti")
    delivery_ids = new_files.select("delivery_id").union(
        loaded_df.select("delivery_id")
    )

    extra_cols = added_columns(schema)
    selection = landing.select(
        delivery_ids, loaded_df, needed=[*PUBLISHED_FIELDS, *extra_cols]
    )
    if selection:
        ledger_df = selection.parts.join(landing.log, "delivery_id", "left").select(
            loaded_df.columns
        )
        with staged_append(spark, destination) as stage:
            write_dataset(
                conform_to_published_schema(selection.trips(extra_cols), schema), stage
            )
            ledger_df.coalesce(1).write.parquet(f"{stage}/{LOADED_PARTS_FOLDER}")
    sync_table_partitions(spark, destination, table)


def read_loaded_parts(spark: SparkSession, destination: str) -> DataFrame:
    """Read the ledger of appended parts. Raise if the dataset was loaded by a different job."""
    ledger = f"{destination}/{LOADED_PARTS_FOLDER}"
    if has_partitions(spark, destination) and not FileSystem(spark, ledger).exists(
        ledger
    ):
        raise ValueError(
            f"{destination} was loaded by another job; appending could double rows"
        )
    return read_if_present(spark, ledger, LOADED_PARTS_SCHEMA)


def merge_unseen_trips(
    delivered: DataFrame, destination: str, table: str | None = None
) -> None:
    """Merge overlapping deliveries into a dataset with no primary key, then sync the table.

    Each trip's final row count is the greater of its existing count and its highest count in any
    single ``delivery_id``. This preserves legitimate duplicates and makes the merge idempotent.
    """
    commit_pending_changes(delivered.sparkSession, destination)
    existing_df = read_possible_matches(destination, delivered)
    incoming_counts = delivered.groupBy(*TRIP_VALUE_COLUMNS, "delivery_id").agg(
        count("*").alias("offered")
    )
    missing_counts = (
        incoming_counts.drop("delivery_id")
        .unionByName(existing_df.select(*TRIP_VALUE_COLUMNS), allowMissingColumns=True)
        .groupBy(*TRIP_VALUE_COLUMNS)
        .agg((F.max("offered") - count_if(col("offered").isNull())).alias("missing"))
    )
    append_rows(
        with_partition_columns(repeat_rows(missing_counts, "missing")), destination
    )
    sync_table_partitions(delivered.sparkSession, destination, table)


def append_each_delivery(delivered: DataFrame, destination: str) -> None:
    """Append trips separately for each ``delivery_id``, as if each were loaded on arrival.

    Each append skips the row groups of other deliveries. Appends are staged concurrently.
    """

    def append_delivery(delivery_id: int) -> None:
        delivery_df = delivered.where(col("delivery_id") == delivery_id)
        append_rows(delivery_df.select(PROCESSED_SCHEMA.names), destination)

    commit_pending_changes(delivered.sparkSession, destination)
    ids = delivered.select("delivery_id").distinct().toLocalIterator()
    run_concurrently(
        delivered.sparkSession,
        (partial(append_delivery, row.delivery_id) for row in ids),
    )
