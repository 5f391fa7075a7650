"""Exact statistics, histograms and correlations of the trip measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, try_divide

from meterlake.functions.numeric import bin_index, finite_or_null, is_finite
from meterlake.functions.trips import (
    CORE_MEASURES,
    duration_minutes,
    duration_seconds,
    finite_measures,
    pickup_hour,
)
from meterlake.operators import ordered
from meterlake.operators.correlation import pearson_pairs, with_ranks
from meterlake.operators.lookup import with_share
from meterlake.period import Period
from meterlake.sources.scratch import create_local_dataframe

BIN_WIDTHS = {"passenger_count": 1, "total_amount": 5, "duration_seconds": 300}


def describe_measures(
    trips: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Compute descriptive statistics of finite values, one row per measure even if it has none."""
    counts = ordered.count_measure_values(trips, finite_measures(measures)).dropna(
        subset="value"
    )
    measure_names = create_local_dataframe(
        trips.sparkSession, zip(measures), "column_name string"
    )
    statistics = ordered.describe(counts, ["column_name"])
    return measure_names.join(statistics, "column_name", "left").fillna({"n": 0})


def describe_amount_by_zone(trips: DataFrame) -> DataFrame:
    """Compute descriptive statistics of finite amounts for each ``pulocationid``."""
    zone = col("pulocationid").cast("long")
    amounts = trips.select(zone, finite_or_null("total_amount").alias("value"))
    return ordered.describe(
        ordered.value_counts(amounts, ["pulocationid"]), ["pulocationid"]
    )


def duration_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and p99 trip duration in minutes, by pickup hour."""
    valid_trips = trips.where(col("dropoff_datetime") >= col("pickup_datetime"))
    durations = valid_trips.select(pickup_hour(), duration_minutes().alias("value"))
    counts = ordered.value_counts(durations, ["pickup_hour"])
    return (
        ordered.add_running_totals(counts, ["pickup_hour"])
        .groupBy("pickup_hour")
        .agg(
            F.sum("count").alias("trips"),
            ordered.weighted_mean().alias("avg_minutes"),
            *(ordered.percentile(p / 100).alias(f"p{p}_minutes") for p in (50, 90, 99)),
        )
    )


def measure_histogram(
    trips: DataFrame, widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Count trips per measure and fixed-width bin. Values that can't be binned get a null bin."""
    measures = finite_measures(widths)
    bins = {name: bin_index(measures[name], width) for name, width in widths.items()}
    return ordered.count_measure_values(trips, bins).toDF("column_name", "bin", "n")


def amount_duration_density(
    trips: DataFrame, widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Build a 2D histogram of duration and amount, with trip shares within each duration bin."""
    valid_trips = trips.where(
        duration_seconds().isNotNull() & is_finite("total_amount")
    )
    bin_counts = valid_trips.groupBy(
        bin_index(duration_seconds(), widths["duration_seconds"]).alias("duration_bin"),
        bin_index("total_amount", widths["total_amount"]).alias("amount_bin"),
    ).agg(F.count("*").alias("trips"))
    return with_share(bin_counts, ["duration_bin"], "trips", "share_of_duration_bin")


def correlation_matrix(
    trips: DataFrame, measures: Sequence[str] = (*CORE_MEASURES, "pickup_hour")
) -> DataFrame:
    """Compute the Pearson correlation of each measure pair, over trips where both are finite."""
    return pearson_pairs(trips.select(*finite_measures(measures).values()))


def rank_correlation_matrix(
    trips: DataFrame, measures: Sequence[str] = (*CORE_MEASURES, "trip_distance")
) -> DataFrame:
    """Compute pairwise Spearman correlations, over trips where all measures are finite.

    Ranking reveals relationships that a few extreme meter readings mask in Pearson correlation.
    """
    complete_rows = trips.select(*finite_measures(measures).values()).dropna()
    return pearson_pairs(with_ranks(complete_rows)).withColumnRenamed(
        "corr", "rank_corr"
    )


def monthly_distribution_shift(
    trips: DataFrame, period: Period, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov distance between consecutive months.

    A spike suggests a fare change or a change in the source feed.
    """
    keys = ["month", "column_name"]
    month = col("month")
    count = col("count")
    zero = lit(0).cast("long")
    # Emit each count twice: for its own month, and as the baseline for the next month.
    stacked_counts = stack(lit(2), month, count, zero, month + 1, zero, count)
    comparison_months = range(period.first_month + 1, period.last_month + 1)
    paired_counts = (
        ordered.count_measure_values(trips, finite_measures(measures), ["month"])
        .dropna(subset="value")
        .select("column_name", "value", stacked_counts.alias("month", "now", "before"))
        .where(month.isin(list(comparison_months)))
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    diff = try_divide("running_now", "total_now") - try_divide(
        "running_before", "total_before"
    )
    distances = (
        ordered.add_running_totals(paired_counts, keys, ["now", "before"])
        .groupBy(*keys)
        .agg(
            F.sum("now").alias("n"),
            F.sum("before").alias("n_previous"),
            F.max(F.abs(diff)).alias("distance"),
        )
    )
    comparisons = product(comparison_months, measures)
    grid = create_local_dataframe(
        trips.sparkSession, comparisons, "month int, column_name string"
    )
    return grid.join(distances, keys, "left").fillna({"n": 0, "n_previous": 0})
