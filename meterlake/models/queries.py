"""Entry points that fit and apply each model on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, demand, party_size, prices, segments
from meterlake.period import ANALYSIS_PERIOD
from meterlake.schema import PARTITION_COLUMNS
from meterlake.sources import feed

RIDE_COLUMNS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount")


def clipped_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period's monthly mean amounts after sigma clipping until no outliers remain."""
    return prices.clipped_monthly_avg_amount(feed.period_trips(spark, data_dir))


def robust_amount_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective price per trip, mile and minute for each month of the period."""
    return prices.robust_amount_fit(
        feed.period_trips(spark, data_dir, keep=["trip_distance"])
    )


def mix_adjusted_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period's monthly mean amounts, adjusted for zones and hour of day."""
    trips = feed.period_trips(spark, data_dir, keep=["pulocationid", "dolocationid"])
    return prices.mix_adjusted_monthly_amount(trips)


def amount_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amount of each ride in the period's last month, trained on earlier months."""
    trips = feed.trips(spark, data_dir, keep=prices.PREDICTION_INPUTS)
    predictions = prices.amount_prediction(trips, ANALYSIS_PERIOD)
    return predictions.select(*RIDE_COLUMNS, "predicted_amount")


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the passenger count of each trip in the period."""
    trips = feed.period_trips(spark, data_dir, keep=["pulocationid"])
    return party_size.passenger_count_imputation(trips).select(
        "pickup_datetime",
        "pulocationid",
        "passenger_count",
        "role",
        "expected_passengers",
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts for each hour of the period's last month."""
    return demand.hourly_demand_forecast(feed.trips(spark, data_dir), ANALYSIS_PERIOD)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each plausible ride in the period to one of five segments."""
    trips = feed.period_trips(spark, data_dir, keep=["trip_distance"])
    return segments.trip_segments(trips).select(*RIDE_COLUMNS, "segment")


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip in the initial load by its deviation from its peer groups."""
    trips = feed.trips(spark, data_dir, keep=["delivery_id", *anomalies.ANOMALY_INPUTS])
    return anomalies.trip_anomaly_scores(trips.drop(*PARTITION_COLUMNS))
