"""Incrementally maintain a monthly summary, reading only new and reissued files.

Sums and counts are stored per delivery part and month. The summary is always recomputed from the
totals of the selected deliveries, so no subtraction is needed and no delivery is double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_distinct, try_divide, xxhash64

from meterlake.schema import PARTITION_COLUMNS
from meterlake.sources.dataset import (
    Month,
    clear_months,
    in_months,
    overwrite_partitions,
    read_dataset,
    read_if_present,
)
from meterlake.sources.landing import PART_SCHEMA, LandingZone
from meterlake.sources.scratch import materialize
from meterlake.sources.staging import staged_append

MEASURES = ("total_amount", "passenger_count")

TOTALS_FOLDER = "_ledger/totals"
TOTALS_SCHEMA = (
    "source_file string, delivery_id long, year int, month int, trips long, "
    "sum_total_amount double, count_total_amount long, "
    "sum_passenger_count double, count_passenger_count long"
)
SUMMARY_SCHEMA = (
    "trips long, files long, avg_total_amount double, avg_passenger_count double, "
    "fingerprint long, year int, month int"
)


def update_monthly_summary(
    landing: LandingZone, summary_path: str, deliveries: DataFrame | None = None
) -> None:
    """Update the summary to cover exactly the given deliveries (default: latest file versions).

    Partitions whose delivery parts changed are overwritten, those left empty are deleted, and the
    rest are unchanged.
    """
    spark = landing.spark
    landing = landing.for_job(summary_path)
    existing_totals = _read_totals(spark, summary_path)
    deliveries = (
        landing.current_deliveries(existing_totals)
        if deliveries is None
        else deliveries
    )
    new_parts = landing.select(deliveries, existing_totals)
    if new_parts:
        with staged_append(spark, summary_path) as staging_dir:
            _aggregate_part_totals(new_parts.trips()).write.parquet(
                f"{staging_dir}/{TOTALS_FOLDER}"
            )

    selected_totals = _read_totals(spark, summary_path).join(
        deliveries, "delivery_id", "semi"
    )
    summary = materialize(_summarise_by_month(selected_totals))
    old_hashes = _collect_fingerprints(
        read_dataset(spark, summary_path, SUMMARY_SCHEMA)
    )
    new_hashes = _collect_fingerprints(summary)
    changed_months = {
        month for month in new_hashes if new_hashes[month] != old_hashes.get(month)
    }
    if changed_months:
        overwrite_partitions(summary.where(in_months(changed_months)), summary_path)
    clear_months(spark, summary_path, old_hashes.keys() - new_hashes.keys())


def read_monthly_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """Read each month's trip count, delivery count, average amount and average passenger count."""
    avg_columns = (f"avg_{name}" for name in MEASURES)
    return read_dataset(spark, summary_path, SUMMARY_SCHEMA).select(
        *PARTITION_COLUMNS, "trips", "files", *avg_columns
    )


def _read_totals(spark: SparkSession, summary_path: str) -> DataFrame:
    return read_if_present(spark, f"{summary_path}/{TOTALS_FOLDER}", TOTALS_SCHEMA)


def _aggregate_part_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*PART_SCHEMA.names, *PARTITION_COLUMNS).agg(
        count("*").alias("trips"),
        *(F.sum(name).alias(f"sum_{name}") for name in MEASURES),
        *(count(name).alias(f"count_{name}") for name in MEASURES),
    )


def _summarise_by_month(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("trips").alias("trips"),
        count_distinct("delivery_id").alias("files"),
        *(
            try_divide(F.sum(f"sum_{n}"), F.sum(f"count_{n}")).alias(f"avg_{n}")
            for n in MEASURES
        ),
        bit_xor(xxhash64(*PART_SCHEMA.names)).alias("fingerprint"),
    )


def _collect_fingerprints(summary: DataFrame) -> dict[Month, int]:
    """Map each month to a hash of the set of delivery parts aggregated into its summary row."""
    return {(row.year, row.month): row.fingerprint for row in summary.collect()}
