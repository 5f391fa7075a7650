"""Trip-level data quality checks: duplicates, reversals and invalid amounts."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    xxhash64,
)

from meterlake.functions.numeric import finite_or_null, is_finite
from meterlake.functions.trips import rejection_reason
from meterlake.operators import ordered
from meterlake.operators.bags import estimate_shuffle_partitions, partial_counts
from meterlake.operators.conform import with_partition_columns
from meterlake.operators.lookup import Lookup, apply_bloom_filter
from meterlake.period import Period
from meterlake.schema import CHARGE_COLUMNS, PARTITION_COLUMNS, TRIP_VALUE_COLUMNS

# Differences within these tolerances, in dollars, are treated as rounding error.
TOTAL_TOLERANCE = 0.005
FENCE_TOLERANCE = 0.001


def repeated_trips(trips: DataFrame) -> DataFrame:
    """Find duplicate trips and count the deliveries that each appears in.

    Scans the input once and derives the shuffle partition count from its file size. Duplicates are
    pre-aggregated before the shuffle, so a heavily duplicated trip does not cause skew.
    """
    num_partitions = estimate_shuffle_partitions(trips)
    row_hash = xxhash64(*TRIP_VALUE_COLUMNS)
    counts = partial_counts(
        trips.select(*TRIP_VALUE_COLUMNS, "delivery_id"), num_partitions
    )
    # A trip with a unique hash has no duplicates. Compare the few remaining candidates by value.
    candidates = (
        counts.repartition(num_partitions, row_hash)
        .withColumn("hash", row_hash)
        .withColumn("hashed_alike", F.sum("count").over(Window.partitionBy("hash")))
        .where(col("hashed_alike") > 1)
    )
    groups = candidates.groupBy("hash", *TRIP_VALUE_COLUMNS).agg(
        F.sum("count").alias("copies"),
        count_distinct("delivery_id").alias("files"),
        F.min("delivery_id").alias("lowest_delivery_id"),
    )
    return groups.where(col("copies") > 1).drop("hash")


def reversal_matching(trips: DataFrame) -> DataFrame:
    """Match negative amounts to charges with the same vendor, timestamps and absolute amount.

    Each charge matches at most one reversal. Both are counted per group to avoid a pairwise join.
    Reversals are rare, so a Bloom filter on their keys drops most trips before the shuffle.
    """
    amount = col("total_amount")
    charges = col("charges")
    reversals = col("reversals")
    keys = ["vendorid", "pickup_datetime", "dropoff_datetime", "amount"]
    payments = trips.where(is_finite(amount) & (amount != 0)).withColumn(
        "amount", F.abs(amount)
    )
    return (
        apply_bloom_filter(payments, payments.where(amount < 0), keys)
        .groupBy(*keys)
        .agg(
            count_if(amount > 0).alias("charges"),
            count_if(amount < 0).alias("reversals"),
        )
        .where(reversals > 0)
        .withColumn("unmatched_reversals", greatest(reversals - charges, lit(0)))
    )


def total_amount_check(trips: DataFrame) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per delivery and vendor.

    Null charges count as 0. Trips with a null total or any non-finite value are not checked.
    """
    total = col("total_amount")
    charges = [coalesce(name, lit(0.0)) for name in CHARGE_COLUMNS]
    all_finite = reduce(operator.and_, map(is_finite, [total, *charges]))
    abs_diff = F.abs(total - reduce(operator.add, charges))
    diffs = trips.withColumn("gap", when(all_finite, abs_diff))
    mismatch = when(col("gap") > TOTAL_TOLERANCE, col("gap"))
    return diffs.groupBy("delivery_id", "vendorid").agg(
        count("*").alias("trips"),
        count("gap").alias("checked_trips"),
        count(mismatch).alias("mismatched_trips"),
        coalesce(F.sum(mismatch), lit(0.0)).alias("total_gap"),
    )


def amount_outliers(trips: DataFrame, fence_width: float = 3.0) -> DataFrame:
    """Find trips with amounts over ``fence_width`` IQRs outside their pickup zone's quartiles."""
    zone = "pulocationid"
    amount = col("total_amount")
    valid_trips = trips.where(is_finite(amount)).select(
        "delivery_id", col(zone).cast("long"), "pickup_datetime", amount
    )
    counts = ordered.value_counts(
        valid_trips.select(zone, amount.alias("value")), [zone]
    )
    quartiles = (
        ordered.add_running_totals(counts, [zone])
        .groupBy(zone)
        .agg(ordered.percentile(0.25).alias("q1"), ordered.percentile(0.75).alias("q3"))
    )
    q1, q3 = col("q1"), col("q3")
    margin = fence_width * (q3 - q1) + FENCE_TOLERANCE
    with_quartiles = Lookup.of(quartiles).attach(valid_trips, [zone])
    return with_quartiles.where((amount < q1 - margin) | (amount > q3 + margin))


def cleaned_monthly_avg_amount(trips: DataFrame, period: Period) -> DataFrame:
    """Compute the mean finite amount per month, with and without duplicate and invalid trips."""
    amount = finite_or_null("total_amount")
    is_valid = col("is_sound")
    deduplicated = (
        trips.where(period.covers_pickup())
        .groupBy(*TRIP_VALUE_COLUMNS)
        .agg(count("*").alias("copies"))
        .transform(with_partition_columns)
        .withColumn("is_sound", rejection_reason(period).isNull())
    )
    copies = col("copies")
    raw_mean = try_divide(
        F.sum(amount * copies), F.sum(when(amount.isNotNull(), copies))
    )
    return deduplicated.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(copies).alias("trips"),
        raw_mean.alias("avg_total_amount"),
        count_if(is_valid).alias("clean_trips"),
        avg(when(is_valid, amount)).alias("clean_avg_total_amount"),
    )
