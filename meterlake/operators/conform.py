"""Conform raw data of any source schema to the seven processed columns without dropping rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterlake.functions.parsing import try_convert
from meterlake.schema import PROCESSED_SCHEMA, PUBLISHED_FIELDS

# The widest type for each type family. Any other combination falls back to string.
WIDEST_TYPES = (
    (IntegralType, LongType()),
    (NumericType, DoubleType()),
    ((TimestampType, TimestampNTZType), TimestampNTZType()),
)


class MissingColumnError(ValueError):
    """Raised when raw data is missing a required column."""


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since casing varies between source files."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any missing required columns, ignoring input casing."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source_name} has no column {', '.join(missing)}")


def project_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the five published columns in a fixed order, without casting."""
    names = [*keep, *PUBLISHED_FIELDS]
    require_columns(df.columns, names, "the input")
    return lowercase_names(df).select(*names)


def conform_types(df: DataFrame) -> DataFrame:
    """Cast the five published columns to their target types. Invalid values become null."""
    source_schema = df.schema
    return df.withColumns(
        {
            name: try_convert(col(name), source_schema[name].dataType, field.dataType)
            for name, field in PUBLISHED_FIELDS.items()
            if source_schema[name].dataType != field.dataType
        }
    )


def with_partition_columns(trips: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from the pickup time, regardless of the trip's source file."""
    pickup = col("pickup_datetime")
    return trips.withColumns({"year": year(pickup), "month": month(pickup)})


def to_processed(raw_dfs: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Conform and union raw DataFrames into processed trips, with the ``keep`` columns first.

    Supports both streaming and batch DataFrames.
    """
    conformed_df = union_by_name(
        [conform_types(project_columns(df, keep)) for df in raw_dfs]
    )
    published_names = {name: field.name for name, field in PUBLISHED_FIELDS.items()}
    return with_partition_columns(conformed_df.withColumnsRenamed(published_names))


def added_columns(published_schema: StructType) -> list[str]:
    """Return the raw columns a dataset publishes in addition to the seven processed columns."""
    return [
        name for name in published_schema.names if name not in PROCESSED_SCHEMA.names
    ]


def conform_to_published_schema(
    trips: DataFrame, published_schema: StructType
) -> DataFrame:
    """Select and cast columns to match the published schema. Invalid values become null."""
    schema = trips.schema
    return trips.select(
        *(
            try_convert(
                quoted_column(f.name), schema[f.name].dataType, f.dataType
            ).alias(f.name)
            for f in published_schema
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types that differ between inputs.

    Columns missing from an input are filled with nulls.
    """
    if not dfs:
        raise ValueError("a union needs at least one input")
    dfs = [lowercase_names(df) for df in dfs]
    column_types = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            column_types[field.name].add(field.dataType)
    widened = {
        name: _widest_type(types)
        for name, types in column_types.items()
        if len(types) > 1
    }

    def widen_types(df: DataFrame) -> DataFrame:
        casts = {
            field.name: try_convert(
                quoted_column(field.name), field.dataType, widened[field.name]
            )
            for field in df.schema
            if field.name in widened
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(widen_types, dfs)
    )


def _widest_type(types: set[DataType]) -> DataType:
    for family, widest in WIDEST_TYPES:
        if all(isinstance(data_type, family) for data_type in types):
            return widest
    return StringType()
