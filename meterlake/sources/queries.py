"""Built-in queries that run each raw-to-processed step on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions import parsing
from meterlake.functions.trips import pickup_hour
from meterlake.operators import conform
from meterlake.schema import RAW_COLUMNS
from meterlake.sources import feed, raw


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column count, row count and pickup range of each trip table, using its own schema."""
    return raw.describe_raw_files(spark, data_dir, feed.ALL_TRIPS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed tables by column name, keeping all columns and widening mismatched types."""
    return raw.read_raw_zone(spark, data_dir, feed.TYPED).select(*RAW_COLUMNS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five published columns from the initial load, leaving their values unchanged."""
    raw_dfs = raw.scan_layouts(spark, data_dir, feed.FIRST_LOAD)
    return conform.union_by_name([conform.project_columns(df) for df in raw_dfs])


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five published columns of the initial load to their published types."""
    return conform.conform_types(project_columns(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup timestamp, year, month and hour of each trip in the initial load."""
    return feed.trips(spark, data_dir).select(
        "pickup_datetime", "year", "month", pickup_hour()
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed timestamps from the text exports. Unparseable values become null."""
    pickup = col("tpep_pickup_datetime")
    dropoff = col("tpep_dropoff_datetime")
    parsed_df = feed.table(spark, data_dir, feed.TEXT).select(
        "delivery_id",
        pickup.alias("pickup_text"),
        dropoff.alias("dropoff_text"),
        parsing.parse_timestamp(pickup).alias("pickup_datetime"),
        parsing.parse_timestamp(dropoff).alias("dropoff_datetime"),
    )
    return conform.with_partition_columns(parsed_df).select("*", pickup_hour())


def coerce_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text exports' vendor ids as raw strings and as 64-bit integers (null if invalid)."""
    vendor_id_text = col("vendorid")
    return feed.table(spark, data_dir, feed.TEXT).select(
        "delivery_id",
        vendor_id_text.alias("vendorid_text"),
        parsing.coerce_long(vendor_id_text).alias("vendorid"),
    )
