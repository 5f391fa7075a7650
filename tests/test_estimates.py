"""Test that sketch and sample estimates stay within their documented error bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from meterlake.functions.wallclock import midnight
from meterlake.reports import estimates, queries
from meterlake.schema import PROCESSED_SCHEMA
from tests.compare import select


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_pdf = select(
        data_dir, "FROM measures WHERE year = 2023 AND month <= 5 AND value IS NOT NULL"
    )
    groups = dict(list(exact_pdf.groupby(["month", "column_name"]).value))
    rows = queries.approx_measure_quantiles(spark, data_dir).collect()

    assert len(rows) == 5 * len(groups)
    for row in rows:
        values = groups[row.month, row.column_name]
        quantile = row.percent / 100
        assert row.n == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (quantile + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    subject_exprs = {
        "pickup_time": "pickup_datetime",
        "total_amount": "if(isfinite(total_amount), total_amount, NULL)",
        "route": "if(pulocationid = dolocationid IS NULL, NULL, [pulocationid, dolocationid])",
    }
    query = " UNION ALL ".join(
        f"SELECT '{name}', coalesce(month, 0), count({expr}) AS n, count(DISTINCT {expr}) "
        "FROM period_trips GROUP BY ROLLUP (month) HAVING n > 0"
        for name, expr in subject_exprs.items()
    )
    exact_counts = {
        row[:2]: row[2:] for row in select(data_dir, query).itertuples(index=False)
    }
    rows = queries.approx_distinct_values(spark, data_dir).collect()

    assert len(rows) == len(exact_counts)
    for row in rows:
        n, n_distinct = exact_counts[row.subject, row.month or 0]
        assert row.n == n and abs(row.distinct_estimate - n_distinct) <= max(
            2, 0.05 * n_distinct
        )


def test_all_frequent_amounts_are_found_with_bounded_count_error(spark, data_dir):
    amounts = select(data_dir, "FROM trips WHERE isfinite(total_amount)").total_amount
    exact_counts, n = Counter(amounts), len(amounts)
    rows = queries.approx_frequent_amounts(spark, data_dir).collect()

    frequent_amounts = {
        amount for amount in exact_counts if exact_counts[amount] >= 0.005 * n
    }
    assert frequent_amounts and frequent_amounts <= {row.total_amount for row in rows}
    for row in rows:
        assert row.n == n and exact_counts[row.total_amount] >= 0.004 * n
        assert abs(row.trips_estimate - exact_counts[row.total_amount]) <= 0.001 * n


def test_sketch_error_bounds_hold_after_overflow_and_merge(spark, tmp_path):
    n, row_id = 400_000, col("id")
    repeated_amount = when(row_id % 1_000 < 5, -1.0).when(
        row_id % 10_000 >= 9_961, -2.0
    )
    trips_df = spark.range(n, numPartitions=40).select(
        coalesce(repeated_amount, row_id.cast("double")).alias("total_amount"),
        midnight(date(2023, 1, 1)).alias("pickup_datetime"),
        lit(1).alias("month"),
        (row_id % 700).alias("pulocationid"),
        (row_id % 701).alias("dolocationid"),
    )
    amounts = trips_df.toArrow()["total_amount"].to_numpy()

    (frequent_row,) = estimates.approx_frequent_amounts(trips_df).collect()
    assert tuple(frequent_row) == (-1.0, pytest.approx(0.005 * n, abs=0.001 * n), n)
    for row in estimates.approx_measure_quantiles(
        trips_df, measures=["total_amount"]
    ).collect():
        assert (amounts <= row.estimate).mean() == pytest.approx(
            row.percent / 100, abs=0.001
        )
    estimates.store_daily_sketches(trips_df, str(tmp_path))
    exact_counts = {"pickup_time": 1, "total_amount": len(set(amounts)), "route": n}
    for row in estimates.approx_distinct_values(spark, str(tmp_path)).collect():
        assert row.distinct_estimate == pytest.approx(
            exact_counts[row.subject], rel=0.05
        )


def test_sample_means_are_within_error_bounds(spark, data_dir):
    valid_pdf = select(data_dir, "FROM trips WHERE isfinite(passenger_count)")
    rows = queries.sampled_hourly_avg_passengers(spark, data_dir).collect()
    rows_by_hour = {row.pickup_hour: row for row in rows}

    for hour, counts in valid_pdf.groupby("pickup_hour").passenger_count:
        sample_size = rows_by_hour[hour].sampled_trips if hour in rows_by_hour else 0
        assert abs(sample_size - len(counts) / 10) <= 3 + 2 * len(counts) ** 0.5
        if sample_size >= 200:
            std_error = counts.std() / sample_size**0.5
            assert (
                abs(rows_by_hour[hour].avg_passenger_count - counts.mean())
                <= 6 * std_error
            )
            assert std_error / 2 <= rows_by_hour[hour].standard_error <= 2 * std_error


def test_chart_sample_matches_monthly_distributions(spark, data_dir):
    trips_pdf = select(data_dir, "FROM period_trips")[PROCESSED_SCHEMA.names]
    sample_pdf = queries.chart_sample(spark, data_dir).toArrow().to_pandas()

    for month, population_pdf in trips_pdf.groupby("month"):
        month_sample_pdf = sample_pdf[sample_pdf.month == month]
        assert len(month_sample_pdf) == min(1_000, len(population_pdf))
        for name in ("pickup_datetime", "total_amount"):
            points = population_pdf[name].dropna()
            ecdfs = [
                np.searchsorted(np.sort(rows[name].dropna()), points, "right")
                / len(rows)
                for rows in (month_sample_pdf, population_pdf)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.09
