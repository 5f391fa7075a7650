"""Passenger count reports by hour, day and weekday."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    element_at,
    lit,
    trunc,
    try_divide,
)

from meterlake.functions.numeric import finite_or_null
from meterlake.functions.trips import pickup_date, pickup_hour, weekday
from meterlake.functions.wallclock import DAY, MINUTE, from_micros, steps_since
from meterlake.operators.intervals import sum_weights_per_slot
from meterlake.period import Period


def hourly_avg_passengers(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean passenger count per pickup hour, sorted by hour, nulls first."""
    return (
        trips.groupBy(pickup_hour())
        .agg(
            count("*").alias("trips"),
            avg("passenger_count").alias("avg_passenger_count"),
        )
        .orderBy("pickup_hour")
    )


def daily_avg_passengers(trips: DataFrame) -> DataFrame:
    """Compute the mean passenger count for each date that has trips."""
    return trips.groupBy(pickup_date()).agg(
        avg("passenger_count").alias("avg_passenger_count")
    )


def day_hour_avg_passengers(trips: DataFrame) -> DataFrame:
    """Compute mean passenger count by date and hour, alongside the hour's monthly per-trip mean."""
    hourly_totals = (
        trips.where(col("pickup_datetime").isNotNull())
        .groupBy(pickup_date(), pickup_hour())
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            count("passenger_count").alias("counted"),
        )
    )
    window = Window.partitionBy(trunc("pickup_date", "month"), "pickup_hour")
    month_hour_avg = try_divide(
        F.sum("passengers").over(window), F.sum("counted").over(window)
    )
    return hourly_totals.select(
        "pickup_date",
        "pickup_hour",
        "trips",
        try_divide("passengers", "counted").alias("avg_passenger_count"),
        month_hour_avg.alias("month_hour_avg"),
    )


def weekday_hour_profile(trips: DataFrame, period: Period) -> DataFrame:
    """Compute demand and mean finite passenger count and amount for all 168 hours of the week."""
    grid = trips.sparkSession.range(7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("pickup_hour"),
    )
    hourly_stats = trips.groupBy(weekday(), pickup_hour()).agg(
        count("*").alias("trips"),
        avg(finite_or_null("passenger_count")).alias("avg_passenger_count"),
        avg(finite_or_null("total_amount")).alias("avg_total_amount"),
    )
    weekday_counts = Counter(day.weekday() for day in period.days)
    num_days = element_at(lit([weekday_counts[n] for n in range(7)]), col("weekday"))
    trip_count = coalesce("trips", lit(0))
    return grid.join(hourly_stats, ["weekday", "pickup_hour"], "left").select(
        "weekday",
        "pickup_hour",
        trip_count.alias("trips"),
        (trip_count / num_days).alias("trips_per_day"),
        "avg_passenger_count",
        "avg_total_amount",
    )


def passengers_on_board(
    trips: DataFrame, period: Period, step_minutes: int = 15
) -> DataFrame:
    """Count active trips and their passengers at evenly spaced timestamps in the period.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Pass unfiltered trips, since
    those that start before the period may overlap it.
    """
    step = step_minutes * MINUTE
    intervals = trips.where(col("dropoff_datetime") > col("pickup_datetime")).select(
        steps_since("pickup_datetime", step, period.start, up=True).alias("start"),
        steps_since("dropoff_datetime", step, period.start, up=True).alias("stop"),
        lit(1).alias("trips_under_way"),
        finite_or_null("passenger_count").alias("passengers"),
    )
    num_slots = len(range(0, len(period.days) * DAY, step))
    slot_totals = sum_weights_per_slot(
        intervals, num_slots, ["trips_under_way", "passengers"]
    )
    slot_timestamp = from_micros(col("slot") * step, period.start).alias("instant")
    return slot_totals.select(slot_timestamp, "trips_under_way", "passengers")
