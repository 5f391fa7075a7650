"""Pairwise column correlations. All input values must be finite doubles or null."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, struct, var_pop, when

from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import (
    count_measure_values,
    mid_rank,
    add_running_totals,
)
from meterlake.sources.scratch import create_local_dataframe, materialize

# Outside this range of magnitudes, sums of squares may overflow or underflow.
SAFE_MAGNITUDES = (1e-100, 1e100)


def pearson_pairs(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``n`` and ``corr``, which is null if either column is
    constant. All pairs are computed in one scan. A second scan over rescaled values runs only if a
    column has an extreme magnitude.
    """
    name_pairs = list(combinations(sorted(df.columns), 2))
    pairs = [(col(a), col(b)) for a, b in name_pairs]
    moments = _moments(df, pairs)
    scales = [
        (_scale_factor(m.min_a, m.max_a), _scale_factor(m.min_b, m.max_b))
        for m in moments
    ]
    if any(scale != (1.0, 1.0) for scale in scales):
        moments = _moments(
            df, [(a / s, b / t) for (a, b), (s, t) in zip(pairs, scales)]
        )
    rows = [(a, b, m.n, _correlation(m)) for (a, b), m in zip(name_pairs, moments)]
    return create_local_dataframe(
        df.sparkSession, rows, "column_a string, column_b string, n long, corr double"
    )


def with_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its exact rank within its column. Ties get the average rank."""
    names = df.columns
    counts = materialize(count_measure_values(df, {name: col(name) for name in names}))
    running_counts = add_running_totals(counts.dropna(subset="value"), ["column_name"])
    ranks = Lookup.of(
        running_counts.select("column_name", "value", mid_rank().alias("rank"))
    )
    for name in names:
        col_filter = col("column_name") == name
        value = col("value").alias(name)
        col_counts = counts.where(col_filter).select(value, "count")
        ranked_df = ranks.part(col_filter, value, "rank").attach(
            df, [name], "left", col_counts
        )
        df = ranked_df.withColumn(name, col("rank")).drop("rank")
    return df


def _moments(df: DataFrame, pairs: Sequence[tuple[Column, Column]]) -> list[Row]:
    def aggregate_pair(left: Column, right: Column) -> Column:
        a = when(right.isNotNull(), left)
        b = when(left.isNotNull(), right)
        return struct(
            count(a).alias("n"),
            covar_pop(a, b).alias("covariance"),
            *(
                agg_func(value).alias(f"{label}_{side}")
                for side, value in (("a", a), ("b", b))
                for label, agg_func in (
                    ("variance", var_pop),
                    ("min", F.min),
                    ("max", F.max),
                )
            ),
        )

    agg_exprs = (
        aggregate_pair(*pair).alias(f"pair_{index}") for index, pair in enumerate(pairs)
    )
    return list(df.agg(*agg_exprs).first())


def _scale_factor(min_value: float | None, max_value: float | None) -> float:
    magnitude = max(abs(min_value or 0.0), abs(max_value or 0.0))
    is_safe = magnitude == 0 or SAFE_MAGNITUDES[0] < magnitude < SAFE_MAGNITUDES[1]
    return 1.0 if is_safe else magnitude


def _correlation(m: Row) -> float | None:
    # Detect constant columns by min == max, since rounding can leave a tiny nonzero variance.
    if m.min_a == m.max_a or m.min_b == m.max_b or not (m.variance_a and m.variance_b):
        return None
    return max(
        -1.0, min(1.0, m.covariance / math.sqrt(m.variance_a) / math.sqrt(m.variance_b))
    )
