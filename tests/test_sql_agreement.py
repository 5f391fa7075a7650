"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from meterlake.queries import get_all_queries, load_expected_sql
from tests.compare import assert_same_rows, run_duckdb

QUERIES = get_all_queries()
STATEMENTS = load_expected_sql()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_duckdb(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_duckdb(input_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "ingest_once",
        "merge_unseen_trips",
        "monthly_distribution_shift",
        "reissue_diff",
        "repeated_trips",
        "replace_reissued_files",
        "stream_late_trips",
        "zone_pair_flows",
    ],
)
def test_query_matches_duckdb_without_small_input_optimizations(
    many_tasks, nothing_is_small, odd_dir, name
):
    assert_same_rows(
        QUERIES[name](many_tasks, odd_dir), run_duckdb(odd_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    hours_in_may = 31 * 24
    expected_count = hours_in_may if name == "hourly_demand_forecast" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
