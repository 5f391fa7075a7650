"""Small, deterministic subsets of trips for previews and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from meterlake.operators.sampling import sample_per_stratum
from meterlake.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA

PREVIEW_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendorid",
    "passenger_count",
    "total_amount",
)


def ordered_preview(trips: DataFrame, size: int = 10) -> DataFrame:
    """Return the earliest trips in deterministic order, numbered from 1.

    Each task keeps only ``size`` rows.
    """
    earliest = trips.orderBy(*PREVIEW_ORDER).limit(size)
    sorted_trips = sort_array(collect_list(struct(*PREVIEW_ORDER, *PARTITION_COLUMNS)))
    indexed = earliest.select(posexplode(sorted_trips).alias("index", "trip"))
    return indexed.select(
        (col("index") + 1).alias("position"),
        *(f"trip.{name}" for name in PROCESSED_SCHEMA.names),
    )


def chart_sample(trips: DataFrame, size: int = 1_000, seed: int = 0) -> DataFrame:
    """Sample ``size`` trips uniformly from each month. Deterministic for a given input and seed."""
    return sample_per_stratum(trips, PARTITION_COLUMNS, size, seed)
