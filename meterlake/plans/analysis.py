"""Reporting jobs: exploratory analysis and the end-to-end pipeline from the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from meterlake.period import Period
from meterlake.plans.etl import run_etl
from meterlake.plans.ingest import ingest_once
from meterlake.reports.amounts import monthly_avg_amount
from meterlake.reports.passengers import hourly_avg_passengers
from meterlake.schema import PARTITION_COLUMNS
from meterlake.sources.catalog import declare_table
from meterlake.sources.dataset import read_dataset
from meterlake.sources.files import require_outside


def explore(spark: SparkSession, processed: str, period: Period) -> DataFrame:
    """Print the dataset's schema and ten rows, then return the sorted union of both main reports.

    Monthly amounts are limited to ``period``, while hourly passenger counts cover all dates. The
    reports read different columns, so no data is scanned twice.
    """
    trips = read_dataset(spark, processed)
    trips.printSchema()
    trips.show(10, truncate=False)

    def label_report(df: DataFrame, name: str, avg_col: str) -> DataFrame:
        return df.withColumnRenamed(avg_col, "average").withColumn("report", lit(name))

    monthly_df = monthly_avg_amount(trips.where(period.covers_partition()))
    combined_df = label_report(
        monthly_df, "monthly_avg_amount", "avg_total_amount"
    ).unionByName(
        label_report(
            hourly_avg_passengers(trips), "hourly_avg_passengers", "avg_passenger_count"
        ),
        allowMissingColumns=True,
    )
    keys = ["report", *PARTITION_COLUMNS, "pickup_hour"]
    return combined_df.select(*keys, "trips", "average").orderBy(*keys)


def landing_to_report(
    spark: SparkSession,
    landing_folder: str,
    raw_zone: str,
    processed: str,
    table: str,
    period: Period,
    delivery_log: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest, transform and publish landed files, then return monthly averages from the table.

    Errors from any stage propagate to the caller. A rerun ingests only the missing data.
    """
    require_outside(
        spark, processed, *filter(None, (landing_folder, raw_zone, delivery_log))
    )
    ingest_once(spark, landing_folder, raw_zone, delivery_log, names)
    run_etl(spark, raw_zone, processed)
    declare_table(spark, processed, table)
    return (
        spark.table(table)
        .where(period.covers_partition())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("trips"),
            avg("total_amount").alias("avg_total_amount"),
            avg("passenger_count").alias("avg_passenger_count"),
        )
        .orderBy(*PARTITION_COLUMNS)
    )
