"""Trip amount reports: monthly averages, revenue and revenue trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    get,
    grouping_id,
    lag,
    lit,
    month,
    size,
    try_divide,
    when,
    year,
)

from meterlake.functions.numeric import finite_or_null
from meterlake.functions.trips import pickup_date
from meterlake.operators.lookup import with_share
from meterlake.period import Period
from meterlake.schema import PARTITION_COLUMNS

HALF_A_CENT = 0.005


def monthly_avg_amount(trips: DataFrame) -> DataFrame:
    """Compute the trip count and mean total amount per month, sorted chronologically."""
    return (
        trips.groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias("trips"), avg("total_amount").alias("avg_total_amount"))
        .orderBy(*PARTITION_COLUMNS)
    )


def monthly_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate revenue from finite amounts by month and vendor, with subtotals and a grand total.

    ``level`` distinguishes subtotal rows from groups with a null vendor.
    """
    amount = finite_or_null("total_amount")
    base_totals = trips.groupBy(col("month").alias("cell_month"), "vendorid").agg(
        count("*").alias("trips"),
        F.sum(amount).alias("revenue"),
        count(amount).alias("paid"),
    )
    levels = lit(["month_vendor", "month", "vendor", "total"])
    revenue = F.sum("revenue")
    rollup = (
        base_totals.withColumn("month", col("cell_month"))
        .cube("month", "vendorid")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("trips").alias("trips"),
            revenue.alias("revenue"),
            try_divide(revenue, F.sum("paid")).alias("avg_total_amount"),
            (revenue / size(collect_set("cell_month"))).alias("revenue_per_month"),
        )
    )
    return rollup.select("level", *rollup.drop("level").columns)


def daily_revenue_trend(trips: DataFrame, period: Period) -> DataFrame:
    """Compute trips and revenue for every day of the period, with weekly and month-to-date metrics.

    ``revenue_7d_avg`` is a rolling mean of the current and six preceding days. ``week_ratio``
    divides revenue by that of seven days earlier, and is null if the earlier day had no revenue.
    """
    daily = trips.groupBy(pickup_date()).agg(
        count("*").alias("trips"),
        F.sum(finite_or_null("total_amount")).alias("revenue"),
    )
    # A period falls within one year, so each window partition has at most 366 rows.
    year_window = Window.partitionBy(year("pickup_date")).orderBy("pickup_date")
    month_window = Window.partitionBy(year("pickup_date"), month("pickup_date"))
    revenue_lag_7d = lag("revenue", 7).over(year_window)
    has_prior_revenue = F.abs(revenue_lag_7d) > HALF_A_CENT
    return (
        period.calendar(trips.sparkSession)
        .join(daily, "pickup_date", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in ("trips", "revenue")})
        .withColumns(
            {
                "revenue_7d_avg": avg("revenue").over(year_window.rowsBetween(-6, 0)),
                "week_ratio": when(has_prior_revenue, col("revenue") / revenue_lag_7d),
                "month_to_date": F.sum("revenue").over(
                    month_window.orderBy("pickup_date")
                ),
            }
        )
    )


def amount_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Compute monthly trip share and mean finite amount per trip and passenger, by party size."""
    stats = trips.groupBy(
        "month", finite_or_null("passenger_count").alias("passenger_count")
    ).agg(
        count("*").alias("trips"),
        avg(finite_or_null("total_amount")).alias("avg_total_amount"),
    )
    passengers = col("passenger_count")
    amount = col("avg_total_amount")
    per_passenger = when(passengers > 0, amount / passengers).alias(
        "avg_amount_per_passenger"
    )
    shares = with_share(stats, ["month"], "trips", "share")
    return shares.select("month", passengers, "trips", "share", amount, per_passenger)
