"""Reports updated incrementally by streams, with late rows correcting earlier results.

There is deliberately no watermark, because every row is included however late it arrives. The only
state is the stored sums and counts: one row per month or window, so it grows with the time range
rather than the number of trips. Each batch merges its sums into the month partitions it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, month, sequence, try_divide, year

from meterlake.functions.wallclock import from_micros, steps_since
from meterlake.period import Period
from meterlake.schema import PARTITION_COLUMNS
from meterlake.sources.dataset import (
    in_months,
    collect_months,
    read_if_present,
    write_dataset,
)
from meterlake.sources.scratch import materialize
from meterlake.sources.staging import staged_change
from meterlake.streaming.runner import MicroBatch, run_available

SUM_COLUMNS = ("trips", "total", "counted")
MONTHLY_AMOUNTS_SCHEMA = "trips long, total double, counted long, year int, month int"
SLIDING_PASSENGERS_SCHEMA = (
    f"window_start timestamp_ntz, window_end timestamp_ntz, {MONTHLY_AMOUNTS_SCHEMA}"
)


def update_monthly_amounts(
    files: DataFrame, folder: str, checkpoint: str, period: Period
) -> None:
    """Incrementally update the trip count and average amount for each month in the period."""

    def merge_batch(batch: MicroBatch) -> None:
        by_month = (
            batch.trips().where(period.covers_pickup()).groupBy(*PARTITION_COLUMNS)
        )
        _merge_sums_idempotently(
            batch, by_month.agg(*_sum_aggs("total_amount")), folder, PARTITION_COLUMNS
        )

    run_available(files, checkpoint, merge_batch)


def read_monthly_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report maintained by ``update_monthly_amounts``."""
    report = read_if_present(spark, folder, MONTHLY_AMOUNTS_SCHEMA)
    return report.select(*PARTITION_COLUMNS, "trips", _mean("avg_total_amount"))


def update_sliding_passengers(
    files: DataFrame,
    folder: str,
    checkpoint: str,
    window_duration: timedelta = timedelta(hours=1),
    slide_duration: timedelta = timedelta(minutes=15),
) -> None:
    """Incrementally update the trip count and average passengers per sliding pickup-time window.

    Trips are pre-aggregated per slide interval, so only the aggregates are exploded across
    overlapping windows.
    """
    if (
        not timedelta(0) < slide_duration <= window_duration
        or window_duration % slide_duration
    ):
        raise ValueError("a window must last a whole number of steps")
    step_micros = slide_duration // timedelta(microseconds=1)
    num_steps = window_duration // slide_duration
    window_bounds = {
        "window_start": from_micros(col("first_step") * step_micros),
        "window_end": from_micros((col("first_step") + num_steps) * step_micros),
    }
    partition_exprs = {"year": year("window_start"), "month": month("window_start")}

    def merge_batch(batch: MicroBatch) -> None:
        dated_trips = batch.trips().dropna(subset="pickup_datetime")
        windows = (
            dated_trips.groupBy(
                steps_since("pickup_datetime", step_micros).alias("step")
            )
            .agg(*_sum_aggs("passenger_count"))
            .withColumn(
                "first_step", explode(sequence(col("step") - num_steps + 1, "step"))
            )
            .withColumns(window_bounds)
            .withColumns(partition_exprs)
        )
        _merge_sums_idempotently(
            batch, windows, folder, [*window_bounds, *partition_exprs]
        )

    run_available(files, checkpoint, merge_batch)


def read_sliding_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report maintained by ``update_sliding_passengers``."""
    windows = read_if_present(spark, folder, SLIDING_PASSENGERS_SCHEMA)
    return windows.select(
        "window_start", "window_end", "trips", _mean("avg_passenger_count")
    )


def _merge_sums_idempotently(
    batch: MicroBatch, sums: DataFrame, folder: str, keys: Sequence[str]
) -> None:
    """Merge a batch's sums into the stored sums and write its commit marker in the same commit."""
    if batch.has_reached(folder):
        return
    sums = materialize(sums.select(*keys, *SUM_COLUMNS))
    months = collect_months(sums)
    existing = read_if_present(batch.spark, folder, sums.schema).where(
        in_months(months)
    )
    merged = (
        sums.unionByName(existing)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in SUM_COLUMNS))
    )
    with staged_change(batch.spark, folder, months) as stage:
        write_dataset(merged, stage)
        batch.sign(stage)


def _sum_aggs(measure: str) -> list[Column]:
    aggs = (count("*"), F.sum(measure), count(measure))
    return [agg.alias(name) for agg, name in zip(aggs, SUM_COLUMNS)]


def _mean(name: str) -> Column:
    return try_divide("total", "counted").alias(name)
