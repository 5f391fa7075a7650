"""Publish final hourly aggregates exactly once, after a bounded wait for late rows.

Spark's built-in watermark is unsuitable for three reasons. It tracks the latest pickup seen, so one
meter with its clock set to 2041 would permanently close every hour. It advances with every batch,
so lateness would depend on batch size. And it drops late rows without reporting their hours.

Here, micro-batches only record hourly aggregates. Once a run has ingested all available files, a
custom watermark advances one delivery at a time based on trip volume, and late rows are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, try_divide, when

from meterlake.functions.wallclock import HOUR, from_micros, steps_since
from meterlake.operators.conform import to_processed
from meterlake.operators.lookup import join_null_safe
from meterlake.schema import PUBLISHED_FIELDS
from meterlake.sources.dataset import read_if_present
from meterlake.sources.files import FileSystem
from meterlake.sources.scratch import create_local_dataframe
from meterlake.sources.staging import commit_pending_changes, staged_append
from meterlake.streaming.runner import MicroBatch, run_available

# A day's volume is the trip count reached by at least this many of its hours. Duplicates of one
# trip all fall in a single hour, so they cannot inflate it however many there are.
SUSTAINED_HOURS = 6

# Minimum fraction of the peak daily volume so far for a day to count as busy. Days produced by
# incorrect meter clocks stay below this threshold.
BUSY_DAY_SHARE = 0.05

FINAL_FOLDER = "final"
FINAL_SCHEMA = "hour_start timestamp_ntz, trips long, avg_passenger_count double"

# Aggregates per batch, delivery and hour, where ``hour`` is the number of hours since the epoch.
ARRIVALS_FOLDER = "_ledger/arrivals"
ARRIVALS_SCHEMA = "batch string, delivery_id long, hour long, trips long, passengers double, counted long"

# The watermark (first open hour) when these arrivals were processed; null if no hour was closed.
DELIVERY_WATERMARKS_FOLDER = "_ledger/turns"
DELIVERY_WATERMARKS_SCHEMA = "batch string, delivery_id long, open_from long"
ARRIVAL_KEYS = ["batch", "delivery_id"]

# Holds one empty marker file per watermark advance, named after the first open hour.
WATERMARK_FOLDER = "_ledger/first-open-hour"


def publish_closed_hours(
    files: DataFrame, folder: str, checkpoint: str, wait_hours: int = 24
) -> None:
    """Append to ``folder/final`` the hours that ended ``wait_hours`` before the feed's event time.

    Published hours are immutable. Pending deliveries are processed in order of median pickup time,
    regardless of how they are split across files and batches. Rows without a ``delivery_id`` are
    treated as a single delivery.
    """
    if wait_hours < 0:
        raise ValueError("the wait can't be negative")

    def record_arrivals(batch: MicroBatch) -> None:
        batch.append_once(folder, partial(_stage_arrivals, batch))

    run_available(files, checkpoint, record_arrivals)
    _close_hours(files.sparkSession, folder, wait_hours)


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hour with trips; ``trips`` and ``late_trips`` sum to all ingested rows.

    ``status`` is 'final' for a closed hour, which reports its published values, 'open' for an hour
    that still accepts rows, and 'undated' for the row that aggregates trips with no pickup time.
    """
    hour = col("hour")
    is_closed = _is_before(lit(_read_first_open_hour(spark, folder)))
    status = when(hour.isNull(), "undated").when(is_closed, "final").otherwise("open")
    hourly_arrivals = (
        _read_ledger(spark, folder)[0]
        .groupBy(_hour_start(), status.alias("status"))
        .agg(F.sum("trips").alias("arrived"), _mean_passengers().alias("waiting_mean"))
    )
    published = read_if_present(spark, f"{folder}/{FINAL_FOLDER}", FINAL_SCHEMA)
    is_final = col("status") == "final"
    trip_count = when(is_final, coalesce("trips", lit(0))).otherwise(col("arrived"))
    avg_passengers = when(is_final, col("avg_passenger_count")).otherwise(
        col("waiting_mean")
    )
    return join_null_safe(hourly_arrivals, published, ["hour_start"], "left").select(
        "hour_start",
        "status",
        trip_count.alias("trips"),
        avg_passengers.alias("avg_passenger_count"),
        (col("arrived") - trip_count).alias("late_trips"),
    )


class EventTimeClock:
    """Estimates event time from hourly trip counts. State is bounded by the number of days seen."""

    def __init__(self) -> None:
        self._hours_by_day: dict[int, np.ndarray] = defaultdict(
            partial(np.zeros, 24, np.int64)
        )

    def count(self, arrivals: Iterable[Row]) -> None:
        for arrival in arrivals:
            self._hours_by_day[arrival.hour // 24][arrival.hour % 24] += arrival.trips

    def now(self) -> int | None:
        """Return the last hour with trips on the latest busy day that directly follows another."""
        days = np.array(list(self._hours_by_day), int)
        hourly_counts = np.array(list(self._hours_by_day.values())).reshape(-1, 24)
        volumes = np.sort(hourly_counts)[:, -SUSTAINED_HOURS]
        busy_days = days[
            (volumes > 0) & (volumes >= BUSY_DAY_SHARE * volumes.max(initial=0))
        ]
        day = max(np.intersect1d(busy_days, busy_days + 1).tolist(), default=None)
        return (
            None
            if day is None
            else 24 * day + int(np.flatnonzero(self._hours_by_day[day])[-1])
        )


def _stage_arrivals(batch: MicroBatch, stage: str) -> None:
    raw_dfs = (
        layout.scan(batch.spark, list(PUBLISHED_FIELDS)) for layout in batch.layouts()
    )
    dfs_with_ids = [
        raw if "delivery_id" in raw.columns else raw.withColumn("delivery_id", lit(0))
        for raw in raw_dfs
    ]
    delivery_id = coalesce(col("delivery_id").cast("long"), lit(0)).alias("delivery_id")
    hour = steps_since("pickup_datetime", HOUR).alias("hour")
    hourly_totals = (
        to_processed(dfs_with_ids, ["delivery_id"])
        .groupBy(delivery_id, hour)
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.count("passenger_count").alias("counted"),
        )
    )
    hourly_totals.withColumn("batch", lit(batch.key)).write.parquet(
        f"{stage}/{ARRIVALS_FOLDER}"
    )


def _close_hours(spark: SparkSession, folder: str, wait_hours: int) -> None:
    """Advance the watermark over the pending deliveries and publish the newly closed hours."""
    commit_pending_changes(spark, folder)
    arrivals, history = _read_ledger(spark, folder)
    dated = arrivals.dropna(subset="hour")
    pending = dated.join(history, ARRIVAL_KEYS, "anti")
    median_hour = percentile("hour", 0.5, col("trips")).alias("median")
    with_median = pending.join(
        pending.groupBy("delivery_id").agg(median_hour), "delivery_id"
    )
    sorted_arrivals = with_median.orderBy("median", "delivery_id").toLocalIterator()

    clock, new_history_rows = EventTimeClock(), []
    prior_counts = (
        dated.join(history, ARRIVAL_KEYS, "semi")
        .groupBy("hour")
        .agg(F.sum("trips").alias("trips"))
    )
    clock.count(prior_counts.toLocalIterator())
    prior_watermark = watermark = _read_first_open_hour(spark, folder)
    for delivery_id, group in groupby(sorted_arrivals, lambda row: row.delivery_id):
        clock.count(rows := list(group))
        new_history_rows += [
            (batch, delivery_id, watermark) for batch in {row.batch for row in rows}
        ]
        if (now := clock.now()) is not None and (
            watermark is None or now - wait_hours > watermark
        ):
            watermark = now - wait_hours
    if not new_history_rows:
        return

    new_history = create_local_dataframe(
        spark, new_history_rows, DELIVERY_WATERMARKS_SCHEMA
    ).coalesce(1)
    with staged_append(spark, folder) as stage:
        new_history.write.parquet(f"{stage}/{DELIVERY_WATERMARKS_FOLDER}")
        if watermark != prior_watermark:
            on_time = dated.join(history.union(new_history), ARRIVAL_KEYS).where(
                ~_is_before(col("open_from"))
            )
            is_closed, was_closed = (
                _is_before(lit(hour)) for hour in (watermark, prior_watermark)
            )
            newly_closed = on_time.where(is_closed & ~was_closed)
            final_hours = newly_closed.groupBy(_hour_start()).agg(
                F.sum("trips").alias("trips"),
                _mean_passengers().alias("avg_passenger_count"),
            )
            final_hours.write.parquet(f"{stage}/{FINAL_FOLDER}")
            FileSystem(spark, stage).touch(f"{stage}/{WATERMARK_FOLDER}/{watermark}")


def _read_ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    arrivals = read_if_present(spark, f"{folder}/{ARRIVALS_FOLDER}", ARRIVALS_SCHEMA)
    return arrivals, read_if_present(
        spark, f"{folder}/{DELIVERY_WATERMARKS_FOLDER}", DELIVERY_WATERMARKS_SCHEMA
    )


def _read_first_open_hour(spark: SparkSession, folder: str) -> int | None:
    markers = FileSystem(spark, folder).entries(f"{folder}/{WATERMARK_FOLDER}")
    return max((int(marker.name) for marker in markers), default=None)


def _is_before(first_open_hour: Column) -> Column:
    return coalesce(col("hour") < first_open_hour, lit(False))


def _hour_start() -> Column:
    return from_micros(col("hour") * HOUR).alias("hour_start")


def _mean_passengers() -> Column:
    return try_divide(F.sum("passengers"), F.sum("counted"))
