"""Completeness checks that detect trips missing from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    percentile,
    sqrt,
    try_divide,
    weekday,
)

from meterlake.functions.trips import pickup_date
from meterlake.functions.wallclock import SECOND, elapsed_between, steps_since
from meterlake.period import Period

# Number of weeks before and after each day to include in its same-weekday baseline.
NEIGHBOURING_WEEKS = 4

# To filter out random noise, a count must also deviate by this many Poisson standard deviations.
POISSON_STDDEV_THRESHOLD = 4.0


def vendor_feed_gaps(trips: DataFrame, longer_than_seconds: int = 3_600) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups that exceed ``longer_than_seconds``.

    Such a gap cannot fit within a time bucket as wide as the threshold, so only each bucket's first
    and last pickup are needed. Each vendor's window partition therefore has one row per bucket,
    regardless of trip volume.
    """
    bucket = steps_since("pickup_datetime", longer_than_seconds * SECOND).alias("slot")
    bucket_bounds = (
        trips.dropna(subset=["vendorid", "pickup_datetime"])
        .groupBy("vendorid", bucket)
        .agg(
            F.min("pickup_datetime").alias("gap_end"),
            F.max("pickup_datetime").alias("last"),
        )
    )
    previous_pickup = lag("last").over(Window.partitionBy("vendorid").orderBy("slot"))
    return (
        bucket_bounds.select("vendorid", previous_pickup.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", elapsed_between("gap_start", "gap_end"))
        .where(col("gap_seconds") > longer_than_seconds)
    )


def unusual_days(trips: DataFrame, period: Period, tolerance: float = 0.2) -> DataFrame:
    """Find days whose trip count deviates from the weekday baseline by more than ``tolerance``.

    Detects partial outages and duplicate loads, which leave no gap, as well as storms and holidays.
    ``usual_trips`` is a rolling median over neighbouring weeks, so the baseline tracks the trend.
    """
    daily_counts = trips.groupBy(pickup_date()).agg(count("*").alias("trips"))
    weekday_window = Window.partitionBy(weekday("pickup_date")).orderBy("pickup_date")
    rolling_window = weekday_window.rowsBetween(-NEIGHBOURING_WEEKS, NEIGHBOURING_WEEKS)
    trip_count = col("trips")
    baseline = col("usual_trips")
    threshold = greatest(
        tolerance * baseline, POISSON_STDDEV_THRESHOLD * sqrt(baseline + 1)
    )
    return (
        period.calendar(trips.sparkSession)
        .join(daily_counts, "pickup_date", "left")
        .fillna({"trips": 0})
        .withColumn("usual_trips", percentile(trip_count, 0.5).over(rolling_window))
        .where(F.abs(trip_count - baseline) > threshold)
        .withColumn("ratio", try_divide(trip_count, baseline))
    )
