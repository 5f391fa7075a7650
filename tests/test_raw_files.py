"""Tests for reading raw files with different column types, column order and name casing."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.operators.conform import MissingColumnError, union_by_name
from meterlake.schema import PROCESSED_SCHEMA
from meterlake.sources import raw
from tests.builders import count_spark_jobs, make_raw_table, write_raw


def collect_amounts(trips):
    return sorted(row.total_amount for row in trips.collect())


def test_resolves_columns_by_name_across_layouts(spark, tmp_path):
    write_raw(
        tmp_path / "old.parquet",
        [("2023-01-05", 1)],
        old_layout=True,
        VendorID=2**32 + 1,
    )
    write_raw(tmp_path / "new.parquet", [("2023-02-05", 2)] * 2, tip_amount=1.5)
    string_pdf = (
        make_raw_table([("2023-03-12 02:30:00", 3)])
        .to_pandas()
        .astype(str)
        .iloc[:, ::-1]
    )
    pq.write_table(pa.Table.from_pandas(string_pdf), tmp_path / "text.parquet")

    trips = raw.read_raw_trips(spark, str(tmp_path))

    assert trips.schema == PROCESSED_SCHEMA
    rows = (
        trips.orderBy("total_amount")
        .select("vendorid", "passenger_count", "month")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (None, 1.0, 1),
        (2, 1.0, 2),
        (2, 1.0, 2),
        (2, 1.0, 3),
    ]


def test_reads_only_top_level_parquet_files(spark, tmp_path):
    write_raw(tmp_path / "a [1] {x,y} *.parquet", [("2023-01-05", 1)])
    write_raw(tmp_path / "parts.parquet" / "part-0.parquet", [("2023-01-05", 2)])
    for ignored_path in (
        "old/a.parquet",
        "a.parquet.tmp",
        "B.PARQUET",
        ".partial.parquet",
    ):
        write_raw(tmp_path / ignored_path, [("2023-01-05", 99)])
    (tmp_path / "notes.txt").write_text("not data")

    assert collect_amounts(raw.read_raw_trips(spark, str(tmp_path))) == [1, 2]


def test_missing_column_error_includes_file_and_column_names(spark, tmp_path):
    write_raw(tmp_path / "good.parquet", [("2023-01-05", 1)])
    pq.write_table(
        make_raw_table([]).drop_columns("total_amount"), tmp_path / "short.parquet"
    )
    with pytest.raises(
        MissingColumnError, match="short.parquet has no column total_amount"
    ):
        raw.read_raw_trips(spark, str(tmp_path))


@pytest.mark.parametrize("kept_bytes", [0, 300])
@pytest.mark.parametrize("good_files", [1, 33])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, good_files, kept_bytes):
    for i in range(good_files):
        write_raw(tmp_path / f"{i}.parquet", [("2023-01-05", 1)])
    # Simulate an interrupted transfer with a truncated file.
    (tmp_path / "cut.parquet").write_bytes(
        (tmp_path / "0.parquet").read_bytes()[:kept_bytes]
    )
    with pytest.raises(raw.UnreadableFileError, match="cut.parquet"):
        raw.read_raw_trips(spark, str(tmp_path))


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw.read_raw_trips(spark, str(tmp_path / "mistyped"))


def test_groups_files_into_one_scan_per_layout(spark, tmp_path):
    num_files = 40
    for i in range(num_files):
        write_raw(
            tmp_path / f"é {i}+%20.parquet", [("2023-01-05", i)] * (i + 1), i % 2 == 0
        )

    assert [len(layout.files) for layout in raw.find_layouts(spark, str(tmp_path))] == [
        20,
        20,
    ]
    row_counts = raw.describe_raw_files(spark, str(tmp_path)).select(
        "source_file", "row_count"
    )
    assert dict(row_counts.collect()) == {
        f"é {i}+%20.parquet": i + 1 for i in range(num_files)
    }


@pytest.mark.parametrize("piece", ["", "/part-0.parquet"])
@pytest.mark.parametrize("count", [2, 40])
def test_find_layouts_runs_one_job_per_layout(spark, tmp_path, count, piece):
    for i in range(count):
        write_raw(
            tmp_path / f"{i}.parquet{piece}", [("2023-01-05", i)], old_layout=i % 2 == 0
        )
    assert count_spark_jobs(spark, lambda: raw.find_layouts(spark, str(tmp_path))) == 2


def test_describe_raw_files_includes_empty_files(spark, tmp_path):
    assert not raw.describe_raw_files(spark, str(tmp_path)).collect()
    write_raw(tmp_path / "empty.parquet", [])
    (file_stats,) = raw.describe_raw_files(spark, str(tmp_path)).collect()
    assert file_stats == ("empty.parquet", 5, 0, None, None)


def test_union_widens_types_and_fills_missing_columns(spark):
    dfs = [
        spark.sql("SELECT 1 AS a, 2L AS b, 3 AS c"),
        spark.sql("SELECT 'x' AS C, 2.5D AS b, 4294967297L AS a, true AS `d.e`"),
    ]
    for ordered_dfs in (dfs, dfs[::-1]):
        union_df = union_by_name(ordered_dfs)
        assert dict(union_df.dtypes) == {
            "a": "bigint",
            "b": "double",
            "c": "string",
            "d.e": "boolean",
        }
        assert [row.asDict() for row in union_df.orderBy("a").collect()] == [
            {"a": 1, "b": 2.0, "c": "3", "d.e": None},
            {"a": 4294967297, "b": 2.5, "c": "x", "d.e": True},
        ]
