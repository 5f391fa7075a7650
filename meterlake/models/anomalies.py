"""Anomaly scoring for trips, based on deviation from peer groups.

A $70 fare, a 0.4 mile ride and an airport pickup each pass static rules but are anomalous in
combination. Each measure is therefore compared with trips that share its explanatory variables:
distance by route, duration by distance and hour, and amount by all meter inputs. Medians and
quartiles keep the anomalies themselves from skewing the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    floor,
    greatest,
    grouping_id,
    lit,
    log1p,
    posexplode,
    rint,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from meterlake.functions.numeric import finite_or_null
from meterlake.functions.trips import duration_minutes, pickup_hour
from meterlake.operators import ordered
from meterlake.operators.lookup import Lookup

ANOMALY_INPUTS = ("pulocationid", "dolocationid", "ratecodeid", "trip_distance")

# Measures are compared on a logarithmic scale, where 0.01 is about one percent.
HISTOGRAM_BIN_WIDTH = 0.02
BAND_WIDTH = 0.25
MIN_SPREAD = 0.1

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Grouping keys for each peer group level, from the most specific to all trips.
PEER_GROUP_LEVELS = (("measure", "wide", "close"), ("measure", "wide"), ("measure",))

# Smaller groups fall back to the next level, which is less specific and so gets a wider spread.
MIN_PEERS = 10
SPREAD_FACTOR_PER_LEVEL = 2.0


def trip_anomaly_scores(trips: DataFrame) -> DataFrame:
    """Add per-measure peer deviations, an ``anomaly_score`` and its top contributor to each trip.

    Each deviation is a signed robust z-score, or null if the measure is not finite. The score is
    their Euclidean norm: 1 to 2 for a typical trip, and rarely above 5 by chance.
    """
    comparisons = _peer_comparison_columns()
    scored = trips.withColumns(comparisons)
    peer_stats = _resolve_peer_stats(
        _compute_peer_stats(trips, list(comparisons.values()))
    )
    deviation = (col("value") - col("centre")) / col("spread")
    for index, name in enumerate(comparisons):
        stats = peer_stats.part(
            col("measure") == index, "wide", "close", "centre", "spread"
        )
        joined = stats.attach(
            scored.select("*", f"{name}.*"), ["wide", "close"], "left"
        )
        scored = joined.select(*scored.columns, deviation.alias(f"{name}_deviation"))

    abs_devs = {name: F.abs(f"{name}_deviation") for name in comparisons}
    score = sqrt(sum(coalesce(dev * dev, lit(0.0)) for dev in abs_devs.values()))
    max_dev = greatest(*abs_devs.values())
    cause = coalesce(*(when(dev == max_dev, name) for name, dev in abs_devs.items()))
    return scored.withColumns({"anomaly_score": score, "oddest_measure": cause}).drop(
        *comparisons
    )


def _peer_comparison_columns() -> dict[str, Column]:
    """Return a struct per measure with its ``value`` and peer group keys ``wide`` and ``close``."""

    def build_struct(value: Column, coarse_key: Column, fine_key: Column) -> Column:
        keys = coarse_key.cast("long").alias("wide"), fine_key.cast("long").alias(
            "close"
        )
        return struct(value.alias("value"), *keys)

    distance = _log_scale(col("trip_distance"))
    minutes = _log_scale(duration_minutes())
    distance_band, minutes_band = (
        floor(value / BAND_WIDTH) for value in (distance, minutes)
    )
    origin = col("pulocationid")
    destination = col("dolocationid")
    # Intra-zone rides share a key: they resemble each other more than rides that leave their zone.
    origin_key = when(origin == destination, -1).when(origin != destination, origin)
    rate_time_key = xxhash64(col("ratecodeid").cast("double"), minutes_band)
    return {
        "distance": build_struct(distance, origin_key, destination),
        "duration": build_struct(minutes, distance_band, pickup_hour()),
        "amount": build_struct(
            _log_scale(col("total_amount")), distance_band, rate_time_key
        ),
    }


def _log_scale(value: Column) -> Column:
    """Apply a signed log1p transform, which is defined for zero and negative values."""
    return signum(value) * log1p(F.abs(finite_or_null(value)))


def _compute_peer_stats(trips: DataFrame, comparisons: list[Column]) -> Lookup:
    """Compute ``peers``, ``centre`` and ``spread`` per peer group, identifying measures by index.

    Quartiles are computed from histograms. Every finite double falls within 36,000 bins of zero,
    which bounds the size of each window partition regardless of the number of trips.
    """
    stacked = trips.select(posexplode(array(*comparisons)).alias("measure", "own"))
    bucket = (rint(col("own.value") / HISTOGRAM_BIN_WIDTH) * HISTOGRAM_BIN_WIDTH).alias(
        "value"
    )
    counts = stacked.groupBy("measure", "own.wide", "own.close", bucket).count()
    valid_counts = counts.dropna(subset="value")
    grouping_sets = [(*keys, "value") for keys in PEER_GROUP_LEVELS]
    histograms = valid_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        bit_count(grouping_id()).alias("circle"), F.sum("count").alias("count")
    )

    group_window = Window.partitionBy("circle", *PEER_GROUP_LEVELS[0])
    window_counts = {
        "running_count": F.sum("count").over(group_window.orderBy("value")),
        "total_count": F.sum("count").over(group_window),
    }
    q1, median, q3 = map(ordered.percentile, ordered.QUARTILES.values())
    spread = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))
    return Lookup.of(
        histograms.withColumns(window_counts)
        .groupBy("circle", *PEER_GROUP_LEVELS[0])
        .agg(
            F.sum("count").alias("peers"),
            median.alias("centre"),
            (spread * SPREAD_FACTOR_PER_LEVEL ** col("circle")).alias("spread"),
        )
    )


def _resolve_peer_stats(stats: Lookup) -> Lookup:
    """For each finest-level group, return the statistics of the first level with enough peers."""
    fields = ("peers", "centre", "spread")
    has_min_peers = col("peers") >= MIN_PEERS
    updates = {
        c: when(has_min_peers, col(c)).otherwise(col("wider")[c]) for c in fields
    }
    resolved = stats.table.where(col("circle") == 0).drop("circle")
    for level, keys in enumerate(PEER_GROUP_LEVELS[1:], start=1):
        fallback = stats.part(
            col("circle") == level, *keys, struct(*fields).alias("wider")
        )
        resolved = fallback.attach(resolved, keys).withColumns(updates).drop("wider")
    return Lookup.of(resolved)
