"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.queries import with_shared_views
from meterlake.sources import feed


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the standard tables of a data folder registered as views."""
    with duckdb.connect() as connection:
        for name in (*feed.ALL_TRIPS, feed.LOG):
            path = Path(data_dir, name)
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Query the shared views of a data folder."""
    return run_duckdb(data_dir, with_shared_views(query)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicate counts.

    Row order is ignored, and floating-point values are compared with a tolerance.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> list[pa.ChunkedArray]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    indices = pc.sort_indices(
        table, [(field.name, "ascending") for field in sort_fields]
    )
    return table.take(indices).columns
