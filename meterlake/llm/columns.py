"""Helpers that isolate a caller's columns from an operator's internal columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, transform, xxhash64

# Composite key that identifies documents despite null or duplicate ids, and avoids skew on duplicate texts.
TEXT_KEY = ("doc_id", "text_hash")


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add the ``text_hash`` column required by ``TEXT_KEY``."""
    return docs.withColumn("text_hash", xxhash64("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is read for each array element.

    An intermediate column isn't enough: a filter on the result inlines it and recomputes it per element.
    """
    return get(transform(array(value), func), 0)


class PassthroughColumns:
    """Temporarily rename all columns except ``used_columns`` to avoid name collisions."""

    def __init__(self, table: DataFrame, *used_columns: str) -> None:
        self._names = {
            name if name in used_columns else f"carried_{index}": name
            for index, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``added_columns``."""
        original_columns = (
            col(internal_name).alias(name)
            for internal_name, name in self._names.items()
            if name.lower() not in added_columns
        )
        return df.select(*original_columns, *added_columns)
