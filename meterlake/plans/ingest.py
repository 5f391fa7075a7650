"""Ingest landed files into the raw zone, exactly once per file name."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from meterlake.session import run_concurrently
from meterlake.sources.dataset import read_if_present
from meterlake.sources.deliveries import get_first_versions
from meterlake.sources.files import FileSystem, ManagedFolder, map_in_parallel
from meterlake.sources.landing import (
    PART_SCHEMA,
    PartSelection,
    open_landing_zone,
    read_part_columns,
)
from meterlake.sources.raw import list_raw_files, place_raw_file
from meterlake.sources.scratch import materialize
from meterlake.sources.staging import staged_append

log = logging.getLogger(__name__)

HISTORY_FOLDER = "_ledger/taken"
HISTORY_SCHEMA = "file_name string, delivery_id long, landed_at timestamp_ntz"

# Ledger of the parts already written to the raw zone.
STORED_FOLDER = "_ledger/stored"


def ingest_once(
    spark: SparkSession,
    landing_folder: str,
    raw_zone: str,
    delivery_log: str | None = None,
    names: Sequence[str] | None = None,
) -> None:
    """Copy the first usable delivery of each file into the raw zone, preserving its file name.

    Rows keep their source schema and include their ``delivery_id``. The log may list a delivery
    before its data is visible, so the job tracks ingested parts and picks up the rest on a later
    run. Ledger entries are staged with the data and become visible after it, so reruns are
    idempotent and an interrupted run loses no data.
    """
    landing = open_landing_zone(spark, landing_folder, delivery_log, names).for_job(
        raw_zone
    )
    fs = FileSystem(spark, raw_zone)
    history = _read_history(spark, raw_zone)
    if fs.exists(f"{raw_zone}/{HISTORY_FOLDER}") and not fs.exists(
        f"{raw_zone}/{STORED_FOLDER}"
    ):
        raise ValueError(
            f"{raw_zone} has no record of its parts; collecting could double rows"
        )
    new_deliveries = materialize(
        get_first_versions(landing.log).join(history, "file_name", "anti")
    )
    accepted_deliveries = history.unionByName(new_deliveries)
    ingested_parts = read_if_present(spark, f"{raw_zone}/{STORED_FOLDER}", PART_SCHEMA)
    selection = landing.select(accepted_deliveries, ingested_parts, needed=())
    if not selection and new_deliveries.isEmpty():
        log.info("nothing new in %s", landing_folder)
        return

    with staged_append(spark, raw_zone) as stage:
        writes = [
            partial(_write_by_file_name, selection, accepted_deliveries, stage),
            partial(
                selection.parts.coalesce(1).write.parquet, f"{stage}/{STORED_FOLDER}"
            ),
            partial(new_deliveries.write.parquet, f"{stage}/{HISTORY_FOLDER}"),
        ]
        run_concurrently(spark, writes)


def read_ingested_files(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Return the raw zone's ingestion history with the actual stored ``row_count`` per file."""
    raw_df = read_part_columns(spark, list_raw_files(spark, raw_zone))
    row_counts = raw_df.groupBy("delivery_id").agg(count("*").alias("row_count"))
    history = _read_history(spark, raw_zone)
    history_with_counts = history.join(row_counts, "delivery_id", "left").fillna(
        {"row_count": 0}
    )
    return history_with_counts.select(*history.columns, "row_count")


def _write_by_file_name(new: PartSelection, taken: DataFrame, stage: str) -> None:
    """Write each schema in one job, partitioned by delivery, then move outputs to their file names."""
    spark = taken.sparkSession
    temp_dir = ManagedFolder(spark, stage, "_unnamed")
    dfs_by_path = {
        f"{temp_dir.uri}/{index}": df for index, df in enumerate(new.raw_tables)
    }

    def write_by_delivery(path: str, df: DataFrame) -> None:
        output_df = df.drop("source_file").withColumn("_delivery", col("delivery_id"))
        output_df.write.partitionBy("_delivery").parquet(path)

    def move_delivery(delivery: tuple[int, str]) -> None:
        for path in dfs_by_path:
            if temp_dir.exists(partition_path := f"{path}/_delivery={delivery[0]}"):
                place_raw_file(temp_dir, partition_path, stage, delivery[1])

    run_concurrently(
        spark, (partial(write_by_delivery, *item) for item in dfs_by_path.items())
    )
    deliveries = taken.join(new.parts, "delivery_id", "semi").select(
        "delivery_id", "file_name"
    )
    map_in_parallel(move_delivery, deliveries.collect())
    temp_dir.remove()


def _read_history(spark: SparkSession, raw_zone: str) -> DataFrame:
    return read_if_present(spark, f"{raw_zone}/{HISTORY_FOLDER}", HISTORY_SCHEMA)
