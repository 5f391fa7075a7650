"""Audit raw files for schema drift and type conversion failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from meterlake.functions.parsing import try_convert
from meterlake.operators.conform import project_columns, quoted_column, union_by_name
from meterlake.schema import PUBLISHED_FIELDS
from meterlake.sources.raw import Layout
from meterlake.sources.scratch import create_local_dataframe


def detect_schema_drift(
    spark: SparkSession, layouts: Sequence[Layout], expected_schema: StructType
) -> DataFrame:
    """Classify each raw file's columns as 'missing', 'extra', 'retyped' or the 'same' as expected.

    ``filled_values`` counts non-null values to show the impact of each difference. If a file's part
    files have different layouts, its columns are listed once per layout.
    """
    expected_types = _get_type_names(expected_schema)
    types_by_layout = [_get_type_names(layout.schema) for layout in layouts]
    column_types = create_local_dataframe(
        spark,
        (
            (
                layout_index,
                file_name,
                name,
                stored_types.get(name),
                expected_types.get(name),
            )
            for layout_index, stored_types in enumerate(types_by_layout)
            for file_name in {file.name for file in layouts[layout_index].files}
            for name in {**expected_types, **stored_types}
        ),
        "layout int, source_file string, column_name string, "
        "stored_type string, expected_type string",
    )
    layout_counts = (_count_non_null_values(spark, layout) for layout in layouts)
    non_null_counts = union_by_name(
        [df.withColumn("layout", lit(i)) for i, df in enumerate(layout_counts)]
    )
    stored_type = col("stored_type")
    expected_type = col("expected_type")
    status = (
        when(stored_type.isNull(), "missing")
        .when(expected_type.isNull(), "extra")
        .when(stored_type != expected_type, "retyped")
        .otherwise("same")
    )
    return column_types.join(
        non_null_counts, ["layout", "source_file", "column_name"], "left"
    ).select(
        regexp_replace("source_file", r"\.parquet\z", "").alias("table_name"),
        "column_name",
        stored_type,
        expected_type,
        status.alias("status"),
        coalesce("filled_values", lit(0)).alias("filled_values"),
    )


def count_conversion_failures(raw_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count null inputs and successful and failed conversions per delivery and published column.

    ``commonest_lost`` is the most frequent failing value; ties go to the first in code point order.
    """
    outcomes = union_by_name([_check_conversions(raw_df) for raw_df in raw_dfs])
    counts = outcomes.groupBy(*outcomes.columns).count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_null = col("is_null")
    is_failure = col("lost").isNotNull()
    most_common_failure = F.min(when(is_failure, struct(-col("count"), "lost")))
    return counts.groupBy("delivery_id", "column_name").agg(
        count_where(is_null).alias("null_values"),
        count_where(~is_null & ~is_failure).alias("converted_values"),
        count_where(is_failure).alias("lost_values"),
        most_common_failure["lost"].alias("commonest_lost"),
    )


def _get_type_names(schema: StructType) -> Mapping[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _count_non_null_values(spark: SparkSession, layout: Layout) -> DataFrame:
    count_exprs = [
        count(quoted_column(name)).alias(name.lower()) for name in layout.schema.names
    ]
    counts_by_file = (
        layout.scan_with_source(spark).groupBy("source_file").agg(*count_exprs)
    )
    return counts_by_file.unpivot("source_file", None, "column_name", "filled_values")


def _check_conversions(raw_df: DataFrame) -> DataFrame:
    """Unpivot published columns, with an ``is_null`` flag and unconvertible text in ``lost``."""
    projected = project_columns(raw_df, keep=["delivery_id"])

    def build_outcome(name: str, field: StructField) -> Column:
        raw_value = col(name)
        converted = try_convert(
            raw_value, projected.schema[name].dataType, field.dataType
        )
        failed_text = when(converted.isNull(), raw_value.cast("string"))
        return struct(
            raw_value.isNull().alias("is_null"), failed_text.alias("lost")
        ).alias(name)

    outcomes = [build_outcome(name, field) for name, field in PUBLISHED_FIELDS.items()]
    unpivoted = projected.unpivot("delivery_id", outcomes, "column_name", "outcome")
    return unpivoted.select("delivery_id", "column_name", "outcome.*")
