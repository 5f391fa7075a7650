"""Origin-destination reports by pickup and dropoff zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from meterlake.functions.trips import duration_minutes
from meterlake.operators import ordered
from meterlake.operators.lookup import with_share

ROUTE_COLUMNS = ("pulocationid", "dolocationid")


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Build the origin-destination matrix for trips with non-null pickup and dropoff zones.

    Each route has its ``trips``, their share of all trips from its origin, the ``return_trips`` in
    the opposite direction, the mean amount, and the exact median of positive durations in minutes.
    The input is scanned once and pre-aggregated by route and duration before the shuffle.
    """
    minutes = when(col("dropoff_datetime") > col("pickup_datetime"), duration_minutes())
    zones = (col(zone).cast("long").alias(zone) for zone in ROUTE_COLUMNS)
    by_duration = (
        trips.dropna(subset=list(ROUTE_COLUMNS))
        .groupBy(*zones, minutes.alias("value"))
        .agg(
            count("*").alias("trips"),
            count(minutes).alias("count"),
            F.sum("total_amount").alias("revenue"),
            count("total_amount").alias("paid"),
        )
    )
    routes = (
        ordered.add_running_totals(by_duration, ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("trips").alias("trips"),
            try_divide(F.sum("revenue"), F.sum("paid")).alias("avg_total_amount"),
            ordered.percentile(0.5).alias("median_minutes"),
        )
    )
    routes = with_share(routes, ROUTE_COLUMNS[:1], "trips", "origin_share")
    returns = routes.select(*reversed(ROUTE_COLUMNS), "trips").toDF(
        *ROUTE_COLUMNS, "return_trips"
    )
    with_returns = routes.join(returns, list(ROUTE_COLUMNS), "left").fillna(
        {"return_trips": 0}
    )
    return with_returns.select(
        *ROUTE_COLUMNS,
        "trips",
        "origin_share",
        "return_trips",
        "avg_total_amount",
        "median_minutes",
    )
