"""Compact the small files that repeated appends create in each monthly partition."""

from __future__ import annotations

import logging
import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import ceil, col, floor, pmod, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from meterlake.operators.lookup import Lookup
from meterlake.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA
from meterlake.sources.catalog import sync_table_partitions
from meterlake.sources.dataset import in_months, get_partition_sizes, read_dataset
from meterlake.sources.files import read_parquet
from meterlake.sources.scratch import create_local_dataframe
from meterlake.sources.staging import commit_pending_changes, staged_change

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Consecutive rows are shuffled in runs of (target file size / this value) rows. This keeps a run
# small relative to a file, but long enough to compress well and fill a shuffle block.
TARGET_BYTES_PER_RUN_ROW = 4_096


def compact_partitions(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    table: str | None = None,
) -> None:
    """Compact each partition's small files to about ``target_bytes``, one task per output file.

    A file is small if it is under half the target size, so any two small files are worth merging.
    Larger files are neither read nor rewritten. All columns in the dataset are preserved.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    commit_pending_changes(spark, path)
    threshold_bytes = math.ceil(target_bytes / 2)
    fragmented_df = get_partition_sizes(spark, path, threshold_bytes).where(
        col("files") > 1
    )
    target_file_count = ceil(col("bytes") / target_bytes)
    plan = fragmented_df.select(
        *PARTITION_COLUMNS, target_file_count.alias("files")
    ).collect()
    log.info("compacting %d months of %s", len(plan), path)
    if plan:
        months = {(partition.year, partition.month) for partition in plan}
        is_small_file = col("_metadata.file_size") < threshold_bytes
        df = _read_all_columns(spark, path).where(in_months(months) & is_small_file)
        with staged_change(spark, path, months, kept_bytes=threshold_bytes) as stage:
            _repartition_by_plan(df, plan, target_bytes).write.partitionBy(
                *PARTITION_COLUMNS
            ).parquet(stage)
    sync_table_partitions(spark, path, table)


def _repartition_by_plan(
    df: DataFrame, plan: list[Row], target_bytes: int
) -> DataFrame:
    """Repartition to one Spark partition per planned output file.

    Rows are assigned by source file and row index rather than by value, so the output is balanced
    even if every row in a month is identical.
    """
    *offsets, total_files = accumulate(
        (partition.files for partition in plan), initial=0
    )
    plan_rows = [(*partition, offset) for partition, offset in zip(plan, offsets)]
    schema = "year int, month int, _files int, _first int"
    plan_lookup = Lookup.of(create_local_dataframe(df.sparkSession, plan_rows, schema))

    file_hash = shiftrightunsigned(xxhash64("_metadata.file_path"), 32)
    run_length = max(1, target_bytes // TARGET_BYTES_PER_RUN_ROW)
    run_index = file_hash + floor(col("_metadata.row_index") / run_length)
    output_file_id = (col("_first") + pmod("_run", "_files")).cast("int")
    assigned_df = plan_lookup.attach(
        df.withColumn("_run", run_index), PARTITION_COLUMNS
    )
    assigned_df = assigned_df.withColumn("_file", output_file_id).drop(
        "_run", "_files", "_first"
    )
    return assigned_df.repartitionById(total_files, "_file").drop("_file")


def _read_all_columns(spark: SparkSession, path: str) -> DataFrame:
    merged_schema = read_parquet(spark, path, mergeSchema=True).schema
    fields = [
        PROCESSED_SCHEMA[f.name] if f.name in PARTITION_COLUMNS else f
        for f in merged_schema
    ]
    return read_dataset(spark, path, StructType(fields))
