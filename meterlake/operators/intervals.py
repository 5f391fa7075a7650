"""Aggregate overlapping intervals at each point of a grid without a range join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)


def sum_weights_per_slot(
    df: DataFrame, num_slots: int, weights: Sequence[str]
) -> DataFrame:
    """For each zero-based ``slot``, sum the weights of intervals where ``start <= slot < stop``.

    Identical intervals are pre-aggregated, then split into aligned blocks of about
    ``sqrt(num_slots)`` slots, plus single slots at either end. Unlike a running sum over start and
    stop events, this never subtracts, so a very large weight cannot cause precision loss in the
    slots after its interval.
    """
    block_size = max(1, math.isqrt(num_slots))
    sums = [F.sum(weight).alias(weight) for weight in weights]
    start, stop = col("start"), col("stop")
    clamped_bounds = {
        "start": greatest(start, lit(0)),
        "stop": least(stop, lit(num_slots)),
    }
    merged_df = (
        df.withColumns(clamped_bounds)
        .where(start < stop)
        .groupBy(start, stop)
        .agg(*sums)
    )

    blocks_start = least(ceil(start / block_size) * block_size, stop)
    blocks_stop = greatest(floor(stop / block_size) * block_size, blocks_start)
    segments = concat(
        _split_interval(start, blocks_start, 1),
        _split_interval(blocks_start, blocks_stop, block_size),
        _split_interval(blocks_stop, stop, 1),
    )
    segments_df = (
        merged_df.select(inline(segments), *weights).groupBy("first", "last").agg(*sums)
    )

    exploded_df = segments_df.select(
        explode(sequence("first", "last")).alias("slot"), *weights
    )
    grid_df = df.sparkSession.range(num_slots, numPartitions=1).toDF("slot")
    zeros_df = grid_df.withColumns({weight: lit(0) for weight in weights})
    return exploded_df.unionByName(zeros_df).groupBy("slot").agg(*sums)


def _split_interval(start: Column, stop: Column, length: int) -> Column:
    """Split ``[start, stop)`` into consecutive segments of ``length`` slots."""
    starts = when(start < stop, sequence(start, stop - 1, lit(length))).otherwise(
        array()
    )
    return transform(
        starts, lambda n: struct(n.alias("first"), (n + length - 1).alias("last"))
    )
