"""Low-cost approximate aggregates with known error, using mergeable sketches or sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    month,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from meterlake.functions.numeric import finite_or_null, is_finite
from meterlake.functions.trips import (
    CORE_MEASURES,
    finite_measures,
    pickup_date,
    pickup_hour,
)
from meterlake.sources.dataset import read_dataset

# Pre-merge sketches in this many groups so that no task receives one from every upstream task.
MERGE_GROUPS = 512

# A KLL sketch of this size retains about 25,000 values; its normalized rank error is about 0.015%.
QUANTILE_SKETCH_SIZE = 8_192

# 2**14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

DAILY_SKETCHES_SCHEMA = "pickup_date date, subject string, n long, sketch binary"


def approx_measure_quantiles(
    trips: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    measures: Sequence[str] = CORE_MEASURES,
) -> DataFrame:
    """Estimate monthly quantiles of each measure's finite values in one pass, without sorting."""
    values = trips.select("month", _merge_group(), *finite_measures(measures).values())
    partial_sketches = values.groupBy("month", "merge_group").agg(
        *(
            kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
            for name in measures
        )
    )
    sketches = (
        partial_sketches.unpivot("month", list(measures), "column_name", "sketch")
        .groupBy("month", "column_name")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percents])
    )
    quantile_map = when(col("n") > 0, map_from_arrays(lit(list(percents)), quantiles))
    return sketches.select(
        "*", explode(quantile_map).alias("percent", "estimate")
    ).select("month", "column_name", "percent", "n", "estimate")


def store_daily_sketches(trips: DataFrame, folder: str) -> None:
    """Write daily HyperLogLog sketches of pickup times, amounts and routes.

    Requires ``pulocationid`` and ``dolocationid``. Overwrites any existing data in ``folder``.
    """
    origin, dest = (col(zone).cast("long") for zone in ("pulocationid", "dolocationid"))
    hashes = {
        "pickup_time": when(
            col("pickup_datetime").isNotNull(), xxhash64("pickup_datetime")
        ),
        "total_amount": when(is_finite("total_amount"), xxhash64("total_amount")),
        "route": when(origin.isNotNull() & dest.isNotNull(), xxhash64(origin, dest)),
    }
    agg_exprs = (
        struct(
            count(name).alias("n"),
            hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias("sketch"),
        ).alias(name)
        for name in hashes
    )
    hashed = trips.select(
        pickup_date(), *(value.alias(name) for name, value in hashes.items())
    )
    daily = hashed.groupBy("pickup_date").agg(*agg_exprs)
    unpivoted = daily.unpivot("pickup_date", list(hashes), "subject", "summary")
    sketches = unpivoted.select("pickup_date", "subject", "summary.*").where(
        col("n") > 0
    )
    sketches.write.mode("overwrite").parquet(folder)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts per month and overall (null month), using only stored sketches."""
    sketches = read_dataset(spark, folder, DAILY_SKETCHES_SCHEMA).dropna(
        subset="pickup_date"
    )
    return (
        sketches.withColumn("month", month("pickup_date"))
        .groupingSets([["subject", "month"], ["subject"]], "subject", "month")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_amounts(
    trips: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find finite amounts that occur in at least ``min_share`` of trips, such as flat fares.

    Uses a fixed-size frequent-items sketch in one pass. The count error is under ``tolerance / 2``
    of all trips, so no amount with a share below ``min_share - tolerance`` is reported.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must lie between 0 and min_share")
    # A sketch tracking m items has a maximum error of 3.5 / m times the row count.
    tracked_items = math.ceil(8 / tolerance)
    max_results = math.ceil(1 / (min_share - tolerance))
    # Add zero to normalize -0.0 to 0.0; the sketch would otherwise treat them as distinct.
    amount = finite_or_null("total_amount") + 0.0
    sketch_size = lit(max(tracked_items, max_results))
    amounts = trips.where(amount.isNotNull()).select(
        amount.alias("amount"), _merge_group()
    )
    partial_sketches = amounts.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", "amount", sketch_size).alias("sketch"),
        count("*").alias("n"),
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", sketch_size)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(max_results))
    # Group by a constant because Spark fails to combine sketches over empty input.
    summary = partial_sketches.groupBy(lit(True)).agg(
        top_k.alias("top"), F.sum("n").alias("n")
    )
    counts = summary.select(inline("top").alias("total_amount", "trips_estimate"), "n")
    return counts.where(col("trips_estimate") >= (min_share - tolerance / 2) * col("n"))


def sampled_hourly_avg_passengers(
    trips: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the hourly mean passenger count and its standard error from a Bernoulli sample."""
    valid = trips.where(
        col("pickup_datetime").isNotNull() & is_finite("passenger_count")
    )
    sample = valid.select("pickup_datetime", "passenger_count").sample(
        fraction=fraction, seed=seed
    )
    return sample.groupBy(pickup_hour()).agg(
        count("*").alias("sampled_trips"),
        avg("passenger_count").alias("avg_passenger_count"),
        (stddev_samp("passenger_count") / sqrt(count("*"))).alias("standard_error"),
    )


def _merge_group() -> Column:
    """Derive a row's merge group from its partition ID, which is stable across task retries."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
