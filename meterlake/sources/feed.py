"""Readers for the standard tables in a data folder, used by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.period import ANALYSIS_PERIOD
from meterlake.sources.files import read_parquet
from meterlake.sources.landing import LandingZone, open_landing_zone
from meterlake.sources.raw import read_raw_trips

JANUARY = "tripdata_jan.parquet"
MAIN = "tripdata_main.parquet"
LATER = "tripdata_later.parquet"
TEXT = "tripdata_text.parquet"
LOG = "deliveries.parquet"

FIRST_LOAD = (JANUARY, MAIN)
TYPED = (JANUARY, MAIN, LATER)
ALL_TRIPS = (JANUARY, MAIN, LATER, TEXT)


def trips(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = FIRST_LOAD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the named tables as processed trips, prepending the raw columns in ``keep``."""
    return read_raw_trips(spark, data_dir, names, keep)


def period_trips(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the trips from the initial load that were picked up in the analysis period."""
    return trips(spark, data_dir, keep=keep).where(ANALYSIS_PERIOD.covers_pickup())


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table without transforming it."""
    return read_parquet(spark, f"{data_dir}/{name}")


def landing(spark: SparkSession, data_dir: str, names: Sequence[str]) -> LandingZone:
    """Open the named tables as a landing zone backed by the delivery log."""
    return open_landing_zone(spark, data_dir, f"{data_dir}/{LOG}", names)
