"""Compute exact profile statistics for every raw column.

Values are pre-aggregated before the shuffle and then partitioned by value, which avoids skew from
large deliveries or frequent values. Columns in the same type category share a scan, which keeps the
grouping keys narrow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, posexplode, when
from pyspark.sql.types import DataType, IntegralType, NumericType, TimestampNTZType

from meterlake.functions.numeric import finite_or_null
from meterlake.operators.conform import lowercase_names, quoted_column, union_by_name


def column_profile(raw_dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and finite min/max per column and ``delivery_id``.

    Numbers are compared by value regardless of stored type. Only numeric columns have a min/max.
    """
    raw_dfs = [lowercase_names(raw_df) for raw_df in raw_dfs]
    names = sorted(
        {name for raw_df in raw_dfs for name in raw_df.columns} - {"delivery_id"}
    )
    value = col("value")
    count = col("count")
    is_null = col("is_null")

    numeric_counts, non_numeric_counts = [], []
    for category, values in _unpivot_by_type_category(raw_dfs, names).items():
        counts = (
            values.groupBy(*values.columns)
            .count()
            .withColumn("is_null", value.isNull())
        )
        if category == "long":
            # Keep the exact bigint when a double would round it, so nearby values stay distinct.
            loses_precision = (value == 2**63 - 1) | (
                value.cast("double").try_cast("long") != value
            )
            counts = counts.withColumn("digits", when(loses_precision, value))
        if category in ("long", "double"):
            numeric_counts.append(
                counts.withColumn("number", value.cast("double")).drop("value")
            )
        else:
            non_numeric_counts.append(
                counts.withColumn("number", lit(None).cast("double")).drop("value")
            )
    if len(numeric_counts) > 1:
        combined = union_by_name(numeric_counts)
        numeric_counts = [
            combined.groupBy(*combined.drop("count").columns).agg(
                F.sum(count).alias("count")
            )
        ]

    profile = (
        union_by_name(numeric_counts + non_numeric_counts)
        .groupBy("delivery_id", col("column").alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count).otherwise(0)).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )
    return profile.withColumn("column_name", get(lit(names), col("column_name")))


def _unpivot_by_type_category(
    raw_dfs: Sequence[DataFrame], names: list[str]
) -> dict[str, DataFrame]:
    """Unpivot into one DataFrame per type category, identifying columns by index in ``names``."""
    dfs_by_category = defaultdict(list)
    for raw_df in raw_dfs:
        columns_by_category = defaultdict(list)
        for field in raw_df.drop("delivery_id").schema:
            columns_by_category[_get_type_category(field.dataType)].append(field.name)
        for category, columns in columns_by_category.items():
            values = posexplode(
                array(*(quoted_column(name).cast(category) for name in columns))
            )
            index = get(lit([names.index(name) for name in columns]), col("column"))
            exploded = raw_df.select("delivery_id", values.alias("column", "value"))
            dfs_by_category[category].append(exploded.withColumn("column", index))
    return {category: union_by_name(dfs) for category, dfs in dfs_by_category.items()}


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "long" if isinstance(data_type, IntegralType) else "double"
    return "timestamp_ntz" if isinstance(data_type, TimestampNTZType) else "string"
