"""Read and write the processed dataset, a plain Parquet folder partitioned by year and month.

Existing rows are only replaced through Spark's overwrite modes. Every write sets the mode
explicitly, so the session default never affects which partitions are overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract
from pyspark.sql.types import StructType

from meterlake.functions.wallclock import MINUTE, from_micros, steps_since
from meterlake.operators.conform import with_partition_columns
from meterlake.operators.lookup import Lookup
from meterlake.period import Period
from meterlake.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA
from meterlake.session import run_concurrently
from meterlake.sources.files import FileSystem, escape_glob, read_parquet
from meterlake.sources.scratch import empty_table

# A (year, month) partition key; both are None for trips with a null pickup time.
Month = tuple[int | None, int | None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Months are hashed into this many shuffle partitions, which AQE splits or coalesces by size.
# Above 2,000 shuffle partitions Spark reports average sizes, so AQE would misestimate every month.
MONTH_BUCKETS = 199

STATIC_OVERWRITE = {"partitionOverwriteMode": "static"}

# Schema history: one file is written each time columns are added, named by the new column count.
COLUMNS_FOLDER = "_ledger/columns"


def get_published_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the processed schema, including any columns added since the dataset was created."""
    fs = FileSystem(spark, folder)
    versions = fs.entries(f"{folder}/{COLUMNS_FOLDER}")
    return (
        StructType.fromJson(json.loads(fs.read(versions[-1].uri)))
        if versions
        else PROCESSED_SCHEMA
    )


def read_dataset(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a dataset by path, using its published schema by default.

    An explicit schema preserves column types for an empty dataset and fills added columns with
    nulls when reading older files.
    """
    return read_parquet(
        spark, folder, schema=schema or get_published_schema(spark, folder)
    )


def read_period(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    """Read the trips in a period, using partition pruning to skip other months."""
    return read_dataset(spark, folder).where(period.covers_partition())


def read_if_present(
    spark: SparkSession, folder: str, schema: StructType | str = PROCESSED_SCHEMA
) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if it does not exist yet."""
    if FileSystem(spark, folder).exists(folder):
        return read_dataset(spark, folder, schema)
    return empty_table(spark, schema)


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether any partition has been written to the folder."""
    return any(
        not entry.is_hidden for entry in FileSystem(spark, folder).entries(folder)
    )


def get_stored_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return the columns of the first data file under a folder, or an empty list if it has none."""
    for entry in FileSystem(spark, folder).entries(folder):
        if entry.is_hidden:
            continue
        if not entry.is_folder:
            return read_parquet(spark, entry.uri).columns
        if columns := get_stored_columns(spark, entry.uri):
            return columns
    return []


def read_possible_matches(folder: str, incoming_df: DataFrame) -> DataFrame:
    """Read candidate duplicates: existing trips with the same pickup minute as an incoming trip.

    This avoids shuffling a whole month of existing data for a few out-of-period rows in a delivery.
    """
    spark = incoming_df.sparkSession
    if not has_partitions(spark, folder):
        return empty_table(spark, PROCESSED_SCHEMA)
    minute = steps_since("pickup_datetime", MINUTE)
    minute_lookup = Lookup.of(incoming_df.select(minute.alias("minute")).distinct())
    pickups_df = minute_lookup.table.select(
        from_micros(col("minute") * MINUTE).alias("pickup_datetime")
    )
    existing_df = read_dataset(spark, folder).where(
        in_months(collect_months(with_partition_columns(pickups_df)))
    )
    return minute_lookup.attach(
        existing_df.withColumn("minute", minute), ["minute"]
    ).drop("minute")


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance for writing, so a small month gets one file and a large one spans many tasks."""
    return rows.hint("rebalance", MONTH_BUCKETS, *PARTITION_COLUMNS)


def write_dataset(rows: DataFrame, folder: str) -> None:
    """Overwrite the entire folder with the given rows, partitioned by year and month."""
    _build_overwrite_writer(rebalance_by_month(rows), "static").parquet(folder)


def write_unpartitioned(rows: DataFrame, folder: str) -> None:
    """Overwrite the entire folder with the given rows, in evenly sized files."""
    rows.hint("rebalance").write.mode("overwrite").parquet(folder)


def overwrite_partitions(df: DataFrame, folder: str) -> None:
    """Overwrite only the partitions in ``df``, without rebalancing. Each task writes its own files."""
    _build_overwrite_writer(df, "dynamic").parquet(folder)


def month_folder(month: Month) -> str:
    """Return a partition's path relative to the dataset root."""
    values = (NULL_PARTITION if value is None else int(value) for value in month)
    return "year={}/month={}".format(*values)


def clear_months(spark: SparkSession, folder: str, months: Collection[Month]) -> None:
    """Delete partitions and their folders with an empty overwrite, which is only possible in SQL."""
    fs = FileSystem(spark, folder)
    months_by_year = defaultdict(list)
    for path in map(month_folder, months):
        if not all(entry.is_hidden for entry in fs.entries(f"{folder}/{path}")):
            year_folder, _, month = path.partition("/month=")
            months_by_year[year_folder].append(month)

    def clear_partitions(year_folder: str, months: list[str]) -> None:
        view = f"months_{uuid.uuid4().hex}"
        schema = "unused int, month string"
        for month in months:
            year_df = read_parquet(
                spark, f"{folder}/{year_folder}", schema=schema, **STATIC_OVERWRITE
            )
            year_df.createTempView(view)
            try:
                spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION (month = '{month}') SELECT 0 LIMIT 0"
                )
            finally:
                spark.catalog.dropTempView(view)

    run_concurrently(
        spark, (partial(clear_partitions, *item) for item in months_by_year.items())
    )


def collect_months(rows: DataFrame) -> set[Month]:
    """Collect the distinct partition keys. The result is small, with one key per calendar month."""
    return {tuple(row) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()}


def in_months(months: Collection[Month]) -> Column:
    """Build a partition filter for the given months. It is never null, so it is safe to negate."""
    month_keys = [0 if year is None else year * 100 + month for year, month in months]
    return coalesce(col("year") * 100 + col("month"), lit(0)).isin(month_keys)


def get_partition_sizes(
    spark: SparkSession, folder: str, below_bytes: int | None = None
) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per month, using only the listing.

    If ``below_bytes`` is set, only files smaller than that are counted.
    """
    files_df = spark.read.format("binaryFile").load(escape_glob(folder))
    if below_bytes is not None:
        files_df = files_df.where(col("length") < below_bytes)
    values = (
        regexp_extract("path", r"/year=([^/]+)/month=([^/]+)/[^/]+\z", n)
        for n in (1, 2)
    )
    partition_cols = [
        value.try_cast("int").alias(name)
        for value, name in zip(values, PARTITION_COLUMNS)
    ]
    return files_df.groupBy(*partition_cols).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _build_overwrite_writer(rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    return writer.partitionBy(*PARTITION_COLUMNS)
