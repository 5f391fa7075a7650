"""Streaming jobs that append trips to the processed dataset. Late rows are never dropped.

Each job takes a stream of ``files``, processes all that are available, syncs the table and stops.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when
from pyspark.sql.types import StructType

from meterlake.functions.parsing import try_convert
from meterlake.operators.bags import count_both_sides
from meterlake.operators.conform import (
    added_columns,
    conform_to_published_schema,
    lowercase_names,
    union_by_name,
    with_partition_columns,
)
from meterlake.operators.lookup import Lookup
from meterlake.schema import PROCESSED_SCHEMA, PUBLISHED_FIELDS, TRIP_VALUE_COLUMNS
from meterlake.sources.catalog import sync_table_partitions
from meterlake.sources.dataset import (
    get_published_schema,
    read_possible_matches,
    write_dataset,
    write_unpartitioned,
)
from meterlake.sources.deliveries import claimed_month
from meterlake.sources.scratch import cached
from meterlake.streaming.runner import MicroBatch, run_available

LATE_TRIPS_SCHEMA = (
    StructType(list(PROCESSED_SCHEMA))
    .add("delivery_id", "long")
    .add("file_name", "string")
    .add("days_late", "integer")
)


def load_trips(
    files: DataFrame, destination: str, checkpoint: str, table: str | None = None
) -> None:
    """Append every streamed trip exactly once, conformed to the dataset's published schema."""
    published_schema = get_published_schema(files.sparkSession, destination)

    def append_batch(batch: MicroBatch) -> None:
        trips = conform_to_published_schema(
            batch.trips(added_columns(published_schema)), published_schema
        )
        batch.append_once(destination, partial(write_dataset, trips))

    run_available(files, checkpoint, append_batch)
    sync_table_partitions(files.sparkSession, destination, table)


def load_distinct_trips(
    files: DataFrame, destination: str, checkpoint: str, table: str | None = None
) -> None:
    """Append the first occurrence of each trip, dropping duplicates however late they arrive.

    A state store would have to hold every trip ever seen. The dataset already does, so each batch
    is instead deduplicated against the month partitions it affects.
    """

    def write_new_trips(incoming: DataFrame, stage: str) -> None:
        existing = read_possible_matches(destination, incoming)
        new_trips = count_both_sides(incoming, existing, TRIP_VALUE_COLUMNS).where(
            col("right_copies") == 0
        )
        write_dataset(
            with_partition_columns(new_trips.select(*TRIP_VALUE_COLUMNS)), stage
        )

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(destination, partial(write_new_trips, batch.trips()))

    run_available(files, checkpoint, append_batch)
    sync_table_partitions(files.sparkSession, destination, table)


def route_late_trips(
    files: DataFrame,
    log: DataFrame,
    destination: str,
    late_folder: str,
    checkpoint: str,
    table: str | None = None,
) -> None:
    """Route trips picked up before their file's month to ``late_folder`` and append the rest.

    The side output tells users which closed months have changed. The input must have a
    ``delivery_id`` column. A trip is not considered late if it has no pickup time, no delivery log
    entry or no month in its file name.
    """
    days_late = datediff("claimed_month", col("pickup_datetime").cast("date"))
    is_late = coalesce(days_late > 0, lit(False))
    delivery_lookup = Lookup.of(log.select("delivery_id", "file_name", claimed_month()))

    def route_batch(batch: MicroBatch) -> None:
        enriched = delivery_lookup.attach(
            batch.trips(["delivery_id"]), ["delivery_id"], "left"
        )
        late_trips = (
            enriched.where(is_late)
            .withColumn("days_late", days_late)
            .drop("claimed_month")
        )
        on_time_trips = enriched.where(~is_late).select(PROCESSED_SCHEMA.names)
        with cached(enriched):
            _append_with_side_output(
                batch, on_time_trips, destination, late_trips, late_folder
            )

    run_available(files, checkpoint, route_batch)
    sync_table_partitions(files.sparkSession, destination, table)


def load_with_quarantine(
    files: DataFrame,
    destination: str,
    quarantine: str,
    checkpoint: str,
    table: str | None = None,
) -> None:
    """Append the raw rows whose values can all be converted, and quarantine the rest.

    Null inputs are not conversion failures. Quarantined rows keep all their original columns, plus
    ``failed_column``, the name of the first column that failed to convert.
    """
    is_valid = col("failed_column").isNull()

    def route_batch(batch: MicroBatch) -> None:
        raw_dfs = (
            layout.scan(batch.spark, list(PUBLISHED_FIELDS))
            for layout in batch.layouts()
        )
        converted_dfs = [_try_convert_rows(lowercase_names(raw)) for raw in raw_dfs]
        trips = union_by_name(
            [df.where(is_valid).select(*TRIP_VALUE_COLUMNS) for df in converted_dfs]
        )
        rejected_dfs = [
            df.where(~is_valid).select("raw.*", "failed_column") for df in converted_dfs
        ]
        trips = with_partition_columns(trips)
        with ExitStack() as stack:
            for df in converted_dfs:
                stack.enter_context(cached(df))
            _append_with_side_output(
                batch, trips, destination, union_by_name(rejected_dfs), quarantine
            )

    run_available(files, checkpoint, route_batch)
    sync_table_partitions(files.sparkSession, destination, table)


def _try_convert_rows(raw: DataFrame) -> DataFrame:
    """Return converted values, plus the first ``failed_column`` and the ``raw`` row on failure."""
    value_exprs, failure_exprs = [], []
    for name, field in PUBLISHED_FIELDS.items():
        converted = try_convert(col(name), raw.schema[name].dataType, field.dataType)
        value_exprs.append(converted.alias(field.name))
        failure_exprs.append(
            when(col("raw")[name].isNotNull() & col(field.name).isNull(), name)
        )
    return (
        raw.select(*value_exprs, struct("*").alias("raw"))
        .withColumn("failed_column", coalesce(*failure_exprs))
        .withColumn("raw", when(col("failed_column").isNotNull(), col("raw")))
    )


def _append_with_side_output(
    batch: MicroBatch,
    trips: DataFrame,
    destination: str,
    side_output: DataFrame,
    side_folder: str,
) -> None:
    """Append to both outputs.

    Each has its own commit marker, so a replay recovers from a failure between the two writes.
    """
    batch.append_once(destination, partial(write_dataset, trips))
    batch.append_once(side_folder, partial(write_unpartitioned, side_output))
