"""Data quality checks that compare trips against the delivery log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    month,
    stack,
    try_divide,
    when,
    year,
)

from meterlake.functions.numeric import finite_or_null
from meterlake.operators.bags import count_both_sides
from meterlake.operators.conform import with_partition_columns
from meterlake.operators.lookup import Lookup
from meterlake.schema import PARTITION_COLUMNS, TRIP_VALUE_COLUMNS
from meterlake.sources.deliveries import (
    claimed_month,
    get_latest_versions,
    get_file_versions,
    unusable_reason,
)


def delivery_outcomes(df: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Report the outcome and row count of every delivery, so none is dropped silently.

    A usable delivery is the 'only_edition', 'first_edition', 'middle_edition' or 'last_edition' of
    its file. The others are 'incomplete', 'not_parquet', 'in_subfolder' or, if the ID appears in
    ``df`` but not in the log, 'not_logged'.
    """
    row_counts = df.groupBy("delivery_id").agg(count("*").alias("row_count"))
    is_first, is_last = (
        col("delivery_id") == col(c)["delivery_id"] for c in ("first", "last")
    )
    version_label = (
        when(col("file_name").isNull(), "not_logged")
        .when(is_first & is_last, "only_edition")
        .when(is_first, "first_edition")
        .when(is_last, "last_edition")
        .otherwise("middle_edition")
    )
    joined = delivery_log.join(
        get_file_versions(delivery_log), "file_name", "left"
    ).join(row_counts, "delivery_id", "full")
    return joined.select(
        "delivery_id",
        "file_name",
        "landed_at",
        coalesce(unusable_reason(), version_label).alias("outcome"),
        coalesce("row_count", lit(0)).alias("row_count"),
    )


def stray_trips_by_file(trips: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Count trips per delivery and month, with the offset from the delivery's declared month."""
    counts = trips.groupBy("delivery_id", *PARTITION_COLUMNS).agg(
        count("*").alias("trips")
    )
    files = delivery_log.select("delivery_id", "file_name", claimed_month())
    year_offset = col("year") - year("claimed_month")
    delivery_window = Window.partitionBy("delivery_id")
    return counts.join(files, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        *PARTITION_COLUMNS,
        (year_offset * 12 + col("month") - month("claimed_month")).alias(
            "month_offset"
        ),
        "trips",
        (col("trips") / F.sum("trips").over(delivery_window)).alias("share"),
    )


def reissue_diff(trips: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return trips whose occurrence count differs between a file's first and latest versions."""
    version_lookup = Lookup.of(
        _first_and_last_versions(
            get_file_versions(delivery_log).where(col("first") != col("last"))
        )
    )
    is_new = col("is_new")
    return (
        version_lookup.attach(
            version_lookup.narrow(trips, "delivery_id"), ["delivery_id"]
        )
        .groupBy("file_name", *TRIP_VALUE_COLUMNS)
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .where(col("old_copies") != col("new_copies"))
    )


def restated_monthly_avg_amount(trips: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Compare monthly trip counts and average amounts between first and latest file versions.

    Averages exclude non-finite amounts. Each file is ingested only once, so ``change`` indicates
    whether its reissues justify a reload.
    """
    amount = finite_or_null("total_amount")
    is_new = col("is_new")
    totals = trips.groupBy("delivery_id", *PARTITION_COLUMNS).agg(
        count("*").alias("trips"),
        F.sum(amount).alias("revenue"),
        count(amount).alias("paid"),
    )

    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        trip_count, revenue, amount_count = (
            F.sum(when(condition, col(name)).otherwise(0))
            for name in ("trips", "revenue", "paid")
        )
        avg_amount = try_divide(revenue, amount_count)
        return [trip_count.alias(f"{prefix}_trips"), avg_amount.alias(f"{prefix}_avg")]

    return (
        totals.join(
            _first_and_last_versions(get_file_versions(delivery_log)), "delivery_id"
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(*build_aggs("first", ~is_new), *build_aggs("current", is_new))
        .withColumn("change", col("current_avg") - col("first_avg"))
    )


def reconcile(
    published: DataFrame, delivered: DataFrame, delivery_log: DataFrame
) -> DataFrame:
    """Reconcile published trips against the current deliveries at row level.

    A month with ``missing_trips`` or ``surplus_trips`` needs a backfill.
    """
    current_ids = Lookup.of(get_latest_versions(delivery_log).select("delivery_id"))
    expected = current_ids.attach(
        current_ids.narrow(delivered, "delivery_id"), ["delivery_id"]
    )
    row_counts = count_both_sides(published, expected, TRIP_VALUE_COLUMNS)
    published_count = col("left_copies")
    expected_count = col("right_copies")
    matched_count = least(published_count, expected_count)
    return (
        with_partition_columns(row_counts)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum(published_count).alias("published_trips"),
            F.sum(expected_count).alias("expected_trips"),
            F.sum(expected_count - matched_count).alias("missing_trips"),
            F.sum(published_count - matched_count).alias("surplus_trips"),
        )
    )


def _first_and_last_versions(file_versions: DataFrame) -> DataFrame:
    """Unpivot each file into two rows: its first delivery and its latest, flagged ``is_new``."""
    stack_expr = stack(
        lit(2), "first.delivery_id", lit(False), "last.delivery_id", lit(True)
    )
    return file_versions.select("file_name", stack_expr.alias("delivery_id", "is_new"))
