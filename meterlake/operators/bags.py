"""Multiset operations for comparing and replicating rows that have no key.

Duplicate rows are pre-aggregated into counts before they are shuffled to a single task, so a row
that occurs a billion times causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from meterlake.sources.files import get_input_bytes

COPIES_PER_CHUNK = 100_000

# Grouping mostly distinct rows takes many times their Parquet size in memory.
FILE_BYTES_PER_TASK = 16 * 2**20


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to group by all columns while keeping task size bounded.

    Adaptive query execution (AQE) coalesces aggregation partitions but never splits them. Input
    that is not file-backed has no known size and uses the session's shuffle partition count.
    """
    spark = rows.sparkSession
    input_bytes = get_input_bytes(rows)
    if not input_bytes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(input_bytes / FILE_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def partial_counts(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct row with its ``count``, once per input partition that contains it.

    Unlike Spark's partial aggregation, this never holds a whole input partition in memory.
    Duplicate rows have the same hash, so they are salted with their source partition ID.
    """
    salted = rows.withColumn("_origin", spark_partition_id())
    # Partitioning by the columns directly would add a second shuffle if one of them is constant.
    row_hash = xxhash64(*salted.columns)
    shuffled = salted.repartition(num_partitions, row_hash).select(
        *rows.columns, row_hash.alias("_hash")
    )
    return shuffled.groupBy(*shuffled.columns).count().drop("_hash")


def count_both_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct row with its ``left_copies`` and ``right_copies``, in one shuffle."""
    is_left = col("is_left")
    combined = left.select(*columns, lit(True).alias("is_left")).unionByName(
        right.select(*columns, lit(False).alias("is_left"))
    )
    return combined.groupBy(*columns).agg(
        count_if(is_left).alias("left_copies"), count_if(~is_left).alias("right_copies")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    The first chunk of copies is exploded in the row's current partition. Only additional chunks are
    shuffled, to spread them across tasks. ``rows`` is read twice; if it is the result of a shuffle,
    this rereads the shuffle files rather than the original input.
    """
    count = col(count_col)
    start = col("chunk_start")
    chunk_size = lit(COPIES_PER_CHUNK)
    extra_starts = sequence(chunk_size, greatest(count - 1, chunk_size), chunk_size)
    extra_chunks = rows.where(count > chunk_size).withColumn(
        "chunk_start", explode(extra_starts)
    )
    # Set the partition count explicitly, since AQE would size partitions before the rows explode.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_chunks = rows.where(count > 0).withColumn("chunk_start", lit(0))
    chunks = first_chunks.union(
        extra_chunks.repartition(num_partitions, *extra_chunks.columns)
    )
    copy_indices = sequence(lit(1), least(count - start, chunk_size))
    return chunks.withColumn("copy", explode(copy_indices)).drop(
        count_col, "chunk_start", "copy"
    )
