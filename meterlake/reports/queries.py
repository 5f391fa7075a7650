"""Built-in queries that run the reports on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.period import ANALYSIS_PERIOD
from meterlake.reports import (
    amounts,
    distributions,
    estimates,
    passengers,
    previews,
    routes,
)
from meterlake.sources import feed
from meterlake.sources.scratch import create_scratch_folder


def monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per trip for each month of the analysis period."""
    return amounts.monthly_avg_amount(feed.period_trips(spark, data_dir)).drop("trips")


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and vendor for the analysis period, with subtotals."""
    return amounts.monthly_revenue_rollup(feed.period_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis period's daily revenue, with a rolling mean and week-over-week ratio."""
    return amounts.daily_revenue_trend(
        feed.period_trips(spark, data_dir), ANALYSIS_PERIOD
    )


def amount_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip share and mean amount by month and passenger count for the analysis period."""
    return amounts.amount_by_passenger_count(feed.period_trips(spark, data_dir))


def hourly_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger count per pickup hour, across all dates."""
    return passengers.hourly_avg_passengers(feed.trips(spark, data_dir)).drop("trips")


def daily_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger count per date, including dates outside the analysis period."""
    return passengers.daily_avg_passengers(feed.trips(spark, data_dir))


def day_hour_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passenger count by date and hour, alongside the hour's monthly mean."""
    return passengers.day_hour_avg_passengers(feed.trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis period's trip metrics for every combination of weekday and hour."""
    return passengers.weekday_hour_profile(
        feed.period_trips(spark, data_dir), ANALYSIS_PERIOD
    )


def passengers_on_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and their passengers at 15-minute intervals over the analysis period."""
    return passengers.passengers_on_board(feed.trips(spark, data_dir), ANALYSIS_PERIOD)


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period's demand, return traffic, mean amount and median duration per route."""
    return routes.zone_pair_flows(
        feed.period_trips(spark, data_dir, keep=routes.ROUTE_COLUMNS)
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics and exact quartiles of passenger count, amount and duration."""
    return distributions.describe_measures(feed.trips(spark, data_dir))


def describe_amount_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics and exact quartiles of the amount for each pickup zone."""
    return distributions.describe_amount_by_zone(
        feed.trips(spark, data_dir, keep=["pulocationid"])
    )


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip duration statistics by pickup hour."""
    return distributions.duration_by_hour(feed.trips(spark, data_dir))


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of passenger count, amount and duration."""
    return distributions.measure_histogram(feed.trips(spark, data_dir))


def amount_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of duration and amount."""
    return distributions.amount_duration_density(feed.trips(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson correlations of passenger count, amount, duration and pickup hour."""
    return distributions.correlation_matrix(feed.trips(spark, data_dir))


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Spearman correlations of passenger count, amount, duration and distance."""
    trips = feed.trips(spark, data_dir, keep=["trip_distance"])
    return distributions.rank_correlation_matrix(trips)


def monthly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's month-over-month distribution shift within the analysis period."""
    trips = feed.period_trips(spark, data_dir)
    return distributions.monthly_distribution_shift(trips, ANALYSIS_PERIOD)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each measure for the analysis period."""
    return estimates.approx_measure_quantiles(feed.period_trips(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of pickup times, amounts and routes from stored daily sketches."""
    sketch_dir = create_scratch_folder(spark, "sketches")
    trips = feed.period_trips(spark, data_dir, keep=["pulocationid", "dolocationid"])
    estimates.store_daily_sketches(trips, sketch_dir)
    return estimates.approx_distinct_values(spark, sketch_dir)


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that occur in at least 0.5% of trips, with estimated counts."""
    return estimates.approx_frequent_amounts(feed.trips(spark, data_dir))


def sampled_hourly_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly mean passenger count from a 10% sample, with standard errors."""
    return estimates.sampled_hourly_avg_passengers(feed.trips(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten trips of the analysis period."""
    return previews.ordered_preview(feed.period_trips(spark, data_dir))


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 trips from each month of the analysis period."""
    return previews.chart_sample(feed.period_trips(spark, data_dir))
