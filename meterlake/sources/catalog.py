"""Catalog operations for the external table that exposes the processed dataset to SQL users."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, regexp_extract
from pyspark.sql.types import StructType

from meterlake.operators.lookup import join_null_safe
from meterlake.schema import PARTITION_COLUMNS
from meterlake.sources.dataset import get_published_schema
from meterlake.sources.files import FileSystem
from meterlake.sources.scratch import create_scratch_folder

DEFAULT_TABLE = "yellow_taxi"


def declare_table(spark: SparkSession, folder: str, table: str = DEFAULT_TABLE) -> None:
    """Create the external table for a processed dataset if missing, and register its partitions.

    Uses the dataset's published schema and adds any columns missing from the table. Dropping the
    table leaves the files in place. Raises ``ValueError`` if the table already exists at another
    location, since its readers would never see the published rows.
    """
    location = FileSystem(spark, folder).qualify(folder)
    schema = get_published_schema(spark, folder)
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) "
        f"USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION :location",
        {"name": table, "location": location},
    )
    if (existing_location := get_table_location(spark, table)) != location:
        raise ValueError(
            f"table {table} exists over {existing_location}, not over {location}"
        )
    existing_columns = spark.table(table).columns
    if missing := StructType(
        [field for field in schema if field.name not in existing_columns]
    ):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({missing.toDDL()})",
            {"name": table},
        )
    recover_partitions(spark, table)


def sync_table_partitions(spark: SparkSession, folder: str, table: str | None) -> None:
    """Finalize a load by syncing its table, if any, with the month partitions that contain data.

    Loads call this even with no new data, since the previous run may have failed at this step.
    If no data has ever been loaded, this leaves an empty dataset.
    """
    FileSystem(spark, folder).make_folder(folder)
    if table:
        declare_table(spark, folder, table)


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's fully qualified location, or None if it does not exist or is a view."""
    if not spark.catalog.tableExists(table):
        return None
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    location = next(
        (row.data_type for row in details if row.col_name == "Location"), None
    )
    return location and FileSystem(spark, location).qualify(location)


def recover_partitions(spark: SparkSession, table: str = DEFAULT_TABLE) -> None:
    """Sync the catalog with the current partition directories, without modifying any files."""
    spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": table})


def list_registered_partitions(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> DataFrame:
    """List the partitions registered in the catalog, with each one's row count as ``trips``."""
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": table})
    cols = (
        regexp_extract("partition", f"{name}=([^/]+)", 1) for name in PARTITION_COLUMNS
    )
    months = partitions.select(*(col.try_cast("int") for col in cols)).toDF(
        *PARTITION_COLUMNS
    )
    counts = (
        spark.table(table).groupBy(*PARTITION_COLUMNS).agg(count("*").alias("trips"))
    )
    return join_null_safe(months, counts, PARTITION_COLUMNS, "left").fillna(
        {"trips": 0}
    )


@contextmanager
def scratch_table_name(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> Iterator[str]:
    """Yield a table name in a temporary database that isolates the run and is dropped on exit."""
    database = f"meterlake_{uuid.uuid4().hex}"
    location = create_scratch_folder(spark, "database")
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", {"location": location})
    try:
        yield f"{database}.{table}"
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
