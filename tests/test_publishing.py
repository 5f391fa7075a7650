"""Tests for the full load, its catalog table, and reports on the published dataset."""

import pytest

from meterlake import ANALYSIS_PERIOD
from meterlake.plans import analysis, etl, ingest
from meterlake.schema import PROCESSED_SCHEMA
from meterlake.sources import catalog
from meterlake.sources.dataset import (
    NULL_PARTITION,
    read_dataset,
    read_period,
    write_dataset,
)
from meterlake.sources.raw import UnreadableFileError
from meterlake.sources.staging import append_rows
from tests.builders import (
    SimulatedCrash,
    data_files,
    list_partition_folders,
    processed,
    stopping_at,
    read_stored_amounts,
    write_raw,
)
from tests.compare import assert_same_rows


def test_etl_partitions_by_pickup_month_and_reload_drops_stale_partitions(
    spark, tmp_path
):
    raw, out = tmp_path / "raw", tmp_path / "out [1]"
    write_raw(
        raw / "2023-01.parquet", [("2023-01-05", 1), ("2022-12-31", 2), (None, 3)]
    )
    for _ in range(2):
        etl.run_etl(spark, str(raw), str(out))
        assert read_stored_amounts(spark, out) == [1, 2, 3]
    null_folder = f"year={NULL_PARTITION}/month={NULL_PARTITION}"
    assert list_partition_folders(out) == {
        "year=2023/month=1",
        "year=2022/month=12",
        null_folder,
    }

    write_raw(raw / "2023-01.parquet", [("2023-02-01 02:30", 4)])
    etl.run_etl(spark, str(raw), str(out))
    assert list_partition_folders(out) == {"year=2023/month=2"}


def test_empty_input_produces_empty_dataset_with_schema(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    etl.run_etl(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    trips_df = read_dataset(spark, str(tmp_path / "out"))
    assert trips_df.schema == PROCESSED_SCHEMA and trips_df.isEmpty()


def test_corrupt_file_leaves_published_dataset_unchanged(spark, tmp_path):
    raw, out = tmp_path / "raw", tmp_path / "out"
    write_raw(raw / "a.parquet", [("2023-01-05", 1)])
    etl.run_etl(spark, str(raw), str(out))
    (raw / "b.parquet").touch()
    with pytest.raises(UnreadableFileError):
        etl.run_etl(spark, str(raw), str(out))
    assert read_stored_amounts(spark, out) == [1]


@pytest.mark.parametrize("destination", ["raw", "raw/../raw/", "."])
def test_raw_folder_is_never_overwritten(spark, tmp_path, destination):
    write_raw(tmp_path / "raw" / "a.parquet", [("2023-01-05", 1)])
    with pytest.raises(ValueError, match="would destroy"):
        etl.run_etl(spark, str(tmp_path / "raw"), f"file://{tmp_path}/{destination}")


def test_period_bounds_are_inclusive(spark, tmp_path):
    boundaries = [
        "2022-12-31 23:59:59",
        "2023-01-01",
        "2023-05-31 23:59:59",
        "2023-06-01",
        None,
    ]
    write_dataset(processed(spark, list(zip(boundaries, range(5)))), str(tmp_path))
    period_df = read_period(spark, str(tmp_path), ANALYSIS_PERIOD)
    assert sorted(row.total_amount for row in period_df.collect()) == [1, 2]


def test_validation_overwrites_clean_and_quarantine_outputs(spark, tmp_path):
    raw, clean, rejected = (tmp_path / name for name in ("raw", "clean", "rejected"))
    for valid, invalid in ((1, -1), (2, -2)):
        write_raw(
            raw / "a.parquet", [(f"2023-0{valid}-05", valid), ("2023-01-05", invalid)]
        )
        etl.validate_and_quarantine(
            spark, str(raw), str(clean), str(rejected), ANALYSIS_PERIOD
        )
        assert (
            read_stored_amounts(spark, clean),
            read_stored_amounts(spark, rejected),
        ) == ([valid], [invalid])


def test_external_table_matches_dataset_and_drop_preserves_files(
    spark, tmp_path, table
):
    folder = tmp_path / "fleet's trips"
    write_dataset(processed(spark, [("2023-01-05", 1), (None, 2)]), str(folder))
    for _ in range(2):
        catalog.declare_table(spark, str(folder), table)
        assert_same_rows(spark.table(table), read_dataset(spark, str(folder)))
    spark.sql(f"DROP TABLE {table}")
    assert read_stored_amounts(spark, folder) == [1, 2]


def test_declare_table_rejects_conflicting_location(spark, tmp_path, table):
    write_dataset(processed(spark, []), str(tmp_path / "a"))
    catalog.declare_table(spark, str(tmp_path / "a"), table)
    with pytest.raises(ValueError, match="exists over"):
        catalog.declare_table(spark, str(tmp_path / "b"), table)


def test_new_partitions_are_visible_only_after_recovery(spark, tmp_path, table):
    write_dataset(processed(spark, [("2023-01-05", 1)]), str(tmp_path))
    catalog.declare_table(spark, str(tmp_path), table)
    append_rows(processed(spark, [("2023-02-05", 2)]), str(tmp_path))
    files_before = data_files(tmp_path)

    assert spark.table(table).count() == 1
    catalog.recover_partitions(spark, table)
    assert spark.table(table).count() == 2
    assert data_files(tmp_path) == files_before

    write_dataset(processed(spark, [("2023-03-05", 3)]), str(tmp_path))
    catalog.recover_partitions(spark, table)
    assert spark.sql(f"SHOW PARTITIONS {table}").collect() == [("year=2023/month=3",)]


def test_explore_prints_preview_and_sorts_each_report(spark, tmp_path, capsys):
    trips = [
        ("2023-02-01 09:00", 4),
        ("2023-01-01 09:00", 2),
        ("2022-01-01 03:00", 9),
        (None, 9),
    ]
    write_dataset(processed(spark, trips), str(tmp_path))

    rows = analysis.explore(spark, str(tmp_path), ANALYSIS_PERIOD).collect()

    assert list(map(tuple, rows)) == [
        ("hourly_avg_passengers", None, None, None, 1, 1.0),
        ("hourly_avg_passengers", None, None, 3, 1, 1.0),
        ("hourly_avg_passengers", None, None, 9, 2, 1.0),
        ("monthly_avg_amount", 2023, 1, None, 1, 2.0),
        ("monthly_avg_amount", 2023, 2, None, 1, 4.0),
    ]
    stdout = capsys.readouterr().out
    assert (
        "pickup_datetime: timestamp_ntz" in stdout and "2022-01-01 03:00:00" in stdout
    )


def test_pipeline_runs_on_non_default_hadoop_file_system(spark, tmp_path, table):
    spark.conf.set("fs.viewfs.mounttable.lake.link./fleet", tmp_path.as_uri())
    for index in range(33):
        write_raw(tmp_path / "landing" / f"day {index}.parquet", [("2023-01-05", 2)])
    folders = (f"viewfs://lake/fleet/{name}" for name in ("landing", "raw", "out"))
    report_df = analysis.landing_to_report(spark, *folders, table, ANALYSIS_PERIOD)
    assert report_df.collect() == [(2023, 1, 33, 2.0, 1.0)]


@pytest.mark.parametrize("stage", ["run_etl", "declare_table"])
def test_pipeline_restarts_without_reingesting(spark, tmp_path, table, stage):
    landing, raw_zone, out = (tmp_path / name for name in ("landing", "raw", "out"))
    write_raw(
        landing / "2023-01.parquet",
        [("2023-01-05", 1), ("2023-01-06", 3)],
        old_layout=True,
    )
    write_raw(landing / "2023-02.parquet", [("2023-02-05", 5), ("2041-01-01", 7)])
    args = (spark, str(landing), str(raw_zone), str(out), table, ANALYSIS_PERIOD)

    with stopping_at(analysis, stage, 1), pytest.raises(SimulatedCrash):
        analysis.landing_to_report(*args)
    with stopping_at(ingest, "staged_append", 1):
        report = analysis.landing_to_report(*args).collect()
        assert analysis.landing_to_report(*args).collect() == report
    assert list(map(tuple, report)) == [(2023, 1, 2, 2.0, 1.0), (2023, 2, 1, 5.0, 1.0)]
