"""Helpers for the delivery log, which has one row per attempted transfer to the landing zone.

A file name appears more than once when a transfer is retried or the file is reissued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, regexp_extract, struct, when

FILE_MONTH_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])"


def unusable_reason() -> Column:
    """Return a delivery's rejection reason, or null for a complete, top-level ``.parquet`` file."""
    file_name = col("file_name")
    return (
        when(~col("is_complete"), "incomplete")
        .when(~file_name.endswith(".parquet"), "not_parquet")
        .when(file_name.contains("/"), "in_subfolder")
    )


def get_file_versions(log_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` usable delivery for each file name.

    Deliveries are ordered by ``landed_at``, with ``delivery_id`` as the tiebreaker.
    """
    delivery = struct("landed_at", "delivery_id")
    grouped = log_df.where(unusable_reason().isNull()).groupBy("file_name")
    return grouped.agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))


def get_first_versions(log_df: DataFrame) -> DataFrame:
    """Return the earliest usable delivery per file, for loads that ingest each file only once."""
    return get_file_versions(log_df).select(
        "file_name", "first.delivery_id", "first.landed_at"
    )


def get_latest_versions(log_df: DataFrame) -> DataFrame:
    """Return the latest usable delivery per file, which supersedes older versions even if empty."""
    return get_file_versions(log_df).select(
        "file_name", "last.delivery_id", "last.landed_at"
    )


def claimed_month() -> Column:
    """Parse the first ``yyyy-MM`` in ``file_name`` as a month start date, or null if none matches."""
    year, month = (
        regexp_extract("file_name", FILE_MONTH_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    return make_date(year, month, lit(1)).alias("claimed_month")
