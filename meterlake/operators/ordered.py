"""Exact order statistics for groups of any size.

Spark's ``percentile`` and per-group windows both process an entire group in a single task. This
module instead computes value counts, range-partitions them evenly, and calculates a running sum
within each partition, offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from meterlake.functions.numeric import (
    OVERFLOW_SCALE_FACTOR,
    weighted_stddev,
    with_overflow_scaling,
)
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group."""
    return df.where(col("value").isNotNull()).groupBy(*keys, "value").count()


def count_measure_values(
    df: DataFrame, measures: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the measures and count by ``column_name`` and ``value`` in one scan, keeping nulls."""
    # Group by the measure's index, which is much cheaper to hash than its name.
    exploded = posexplode(array(*measures.values())).alias("column_name", "value")
    counts = df.select(*keys, exploded).groupBy(*keys, "column_name", "value").count()
    return counts.withColumn(
        "column_name", get(lit(list(measures)), col("column_name"))
    )


def add_running_totals(
    counts: DataFrame, keys: Sequence[str], weights: Sequence[str] = ("count",)
) -> DataFrame:
    """Add running totals ordered by ascending ``value``. Expects one row per group and value.

    For each weight column ``w``, adds ``running_w`` (the cumulative sum including the current row)
    and ``total_w`` (the group total).
    """
    # Materialize so that every use below sees the same range boundaries.
    ranged_df = counts.repartitionByRange(*keys, "value").withColumn(
        "range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    group_window = Window.partitionBy(*keys)
    totals = _window_sums(weights, "total", group_window)
    if ranged_df.rdd.getNumPartitions() <= 1:
        running_totals = _window_sums(weights, "running", group_window.orderBy("value"))
        return ranged_df.withColumns(running_totals | totals).drop("range")

    preceding_ranges = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = ranged_df.groupBy(*keys, "range").agg(
        *(F.sum(w).alias(w) for w in weights)
    )
    offsets = range_sums.withColumns(
        _window_sums(weights, "offset", preceding_ranges) | totals
    )
    range_window = Window.partitionBy(*keys, "range").orderBy("value")
    running_totals = {
        f"running_{w}": coalesce(f"offset_{w}", lit(0)) + F.sum(w).over(range_window)
        for w in weights
    }
    joined_df = Lookup.of(offsets.drop(*weights)).attach(ranged_df, [*keys, "range"])
    return joined_df.withColumns(running_totals).drop(
        "range", *(f"offset_{w}" for w in weights)
    )


def percentile(fraction: float) -> Column:
    """Compute a percentile from running counts, interpolating at ``fraction * (n - 1)``."""
    position = (col("total_count") - 1) * fraction
    lower, upper = (
        F.min(when(col("running_count") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def weighted_mean() -> Column:
    """Compute the mean of ``value`` weighted by ``count``, rescaling if the sum overflows."""
    value, count = col("value"), col("count")
    return with_overflow_scaling(
        lambda factor: F.sum(value * factor * count) / F.sum(count)
    )


def mid_rank() -> Column:
    """Compute each value's rank from running counts, assigning ties their average rank."""
    return col("running_count") - (col("count") - 1) / 2


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group count, mean, sample stddev, min, quartiles and max from value counts."""
    value, count = col("value"), col("count")
    sum_cols = {1.0: "sum", OVERFLOW_SCALE_FACTOR: "shrunk_sum"}
    sums_df = counts.withColumns(
        {name: value * factor * count for factor, name in sum_cols.items()}
    )
    mean = with_overflow_scaling(
        lambda factor: col(f"total_{sum_cols[factor]}") / col("total_count")
    )
    center = when(count == col("total_count"), value).otherwise(mean)
    return (
        add_running_totals(sums_df, keys, ["count", *sum_cols.values()])
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("n"),
            F.max(mean).alias("mean"),
            weighted_stddev(value, center, count, F.sum(count) - 1).alias("stddev"),
            F.min(value).alias("min"),
            *(percentile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("max"),
        )
    )


def _window_sums(
    weights: Sequence[str], prefix: str, window: WindowSpec
) -> dict[str, Column]:
    return {f"{prefix}_{weight}": F.sum(weight).over(window) for weight in weights}
