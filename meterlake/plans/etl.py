"""Full loads from a raw folder into the processed dataset, with optional validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.functions.trips import rejection_reason
from meterlake.period import Period
from meterlake.schema import PROCESSED_SCHEMA
from meterlake.session import run_concurrently
from meterlake.sources.catalog import sync_table_partitions
from meterlake.sources.dataset import write_dataset, write_unpartitioned
from meterlake.sources.files import require_outside
from meterlake.sources.raw import SOURCE_FILE, read_raw_trips

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = StructType([*PROCESSED_SCHEMA, StructField("reason", StringType())])
PROCESSED_WITH_SOURCE_SCHEMA = StructType(
    [StructField(SOURCE_FILE, StringType()), *PROCESSED_SCHEMA]
)


def run_etl(
    spark: SparkSession,
    raw_folder: str,
    destination: str,
    names: Sequence[str] | None = None,
    table: str | None = None,
    with_source: bool = False,
) -> None:
    """Overwrite ``destination`` with one processed row per raw row, then sync the table.

    No data cleaning is applied. Source schemas may vary and may be typed or all strings. A corrupt
    footer or missing column fails the job before the destination is modified. If ``with_source``
    is set, each trip's raw file name is published as ``source_file``.
    """
    require_outside(spark, destination, raw_folder)
    trips = read_raw_trips(
        spark, raw_folder, names, [SOURCE_FILE] if with_source else []
    )
    log.info("publishing %s to %s", raw_folder, destination)
    write_dataset(trips, destination)
    sync_table_partitions(spark, destination, table)


def validate_and_quarantine(
    spark: SparkSession,
    raw_folder: str,
    clean_path: str,
    quarantine_path: str,
    period: Period,
    names: Sequence[str] | None = None,
    table: str | None = None,
) -> None:
    """Split trips into valid rows and quarantined rows with a reason, overwriting both outputs."""
    require_outside(spark, clean_path, raw_folder, quarantine_path)
    require_outside(spark, quarantine_path, raw_folder, clean_path)
    trips = read_raw_trips(spark, raw_folder, names).withColumn(
        "reason", rejection_reason(period)
    )
    is_valid = col("reason").isNull()
    writes = [
        partial(write_dataset, trips.where(is_valid).drop("reason"), clean_path),
        partial(write_unpartitioned, trips.where(~is_valid), quarantine_path),
    ]
    run_concurrently(spark, writes)
    sync_table_partitions(spark, clean_path, table)
