"""Tests for incremental jobs: which data they modify and how they recover from crashes."""

import shutil
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from meterlake.operators.conform import MissingColumnError
from meterlake.plans import (
    append,
    compaction,
    etl,
    ingest,
    queries,
    reissue,
    summary,
    widening,
)
from meterlake.quality.raw_files import detect_schema_drift
from meterlake.queries import with_shared_views
from meterlake.sources import catalog, raw, staging
from meterlake.sources.dataset import clear_months, read_dataset, write_dataset
from meterlake.sources.files import CONCURRENT_CALLS, FileSystem
from meterlake.sources.landing import open_landing_zone
from meterlake.streaming.loads import load_trips
from meterlake.streaming.runner import stream_files
from tests.builders import (
    SimulatedCrash,
    corrupt_data_pages,
    data_files,
    list_partition_folders,
    processed,
    make_raw_table,
    stopping_at,
    read_stored_amounts,
    write_raw,
)
from tests.compare import assert_same_rows, run_duckdb
from tests.odd_tables import write_log


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def crash_and_rerun_at_each_point(job, initial_dir):
    """Crash the job at each touch or rename on a fresh copy, rerun it and yield that folder."""
    for operation in ("touch", "rename"):
        for call in count(1):
            folder = shutil.copytree(
                initial_dir, initial_dir.with_name(f"{operation}-{call}")
            )
            try:
                with stopping_at(FileSystem, operation, call):
                    job(folder)
            except SimulatedCrash:
                job(folder)
                yield folder
            else:
                assert call > 1
                break


def crash_during_overwrite():
    """Simulate a crash after old partitions are deleted but before new ones are committed."""

    def clear_then_crash(*args):
        clear_months(*args)
        raise SimulatedCrash

    return mock.patch.object(staging, "clear_months", clear_then_crash)


def collect_ingested_files(spark, raw_zone):
    files = ingest.read_ingested_files(spark, str(raw_zone)).collect()
    return sorted((file.file_name, file.row_count) for file in files)


def test_ingest_copies_each_file_name_once_unchanged(spark, landing, out):
    write_raw(landing / "a.parquet", [("2023-01-05", 1)] * 2, old_layout=True, Note="x")
    ingest.ingest_once(spark, str(landing), str(out))
    (raw_df,) = raw.scan_layouts(spark, str(out))
    assert_same_rows(
        raw_df.drop("delivery_id"),
        make_raw_table([("2023-01-05", 1)] * 2, True, Note="x"),
    )

    write_raw(landing / "a.parquet", [("2023-01-05", 9)])
    write_raw(landing / "b.parquet", [("2023-02-05", 2)])
    write_raw(landing / "c.parquet", [])
    for _ in range(2):
        ingest.ingest_once(spark, str(landing), str(out))
        assert collect_ingested_files(spark, out) == [
            ("a.parquet", 2),
            ("b.parquet", 1),
            ("c.parquet", 0),
        ]


@pytest.mark.parametrize("files", [2, 33])
def test_raw_zone_preserves_delivered_file_names(spark, landing, out, files):
    names = {f"Fahrten é {n} [neu].parquet" for n in range(files)}
    for name in names:
        write_raw(landing / name, [("2023-01-05", 1)])
    ingest.ingest_once(spark, str(landing), str(out))
    assert {entry.name for entry in out.glob("*.parquet")} == names


@pytest.mark.parametrize("name", ["May 2023.parquet", "_12:30.parquet"])
def test_raw_zone_schema_checks_report_delivered_file_name(
    spark, tmp_path, landing, out, name
):
    landing.mkdir()
    raw_table = make_raw_table([("2023-01-05", 1)], delivery_id=1)
    pq.write_table(raw_table.drop_columns("total_amount"), landing / "bulk.parquet")
    log = write_log(tmp_path / "log.parquet", [(1, name, 1, True)])
    ingest.ingest_once(spark, str(landing), str(out), log)

    expected_schema = spark.createDataFrame(raw_table).schema
    drift_df = detect_schema_drift(
        spark, raw.find_layouts(spark, str(out)), expected_schema
    )
    (missing,) = drift_df.where("status = 'missing'").collect()
    assert missing[:2] == (name.removesuffix(".parquet"), "total_amount")
    with pytest.raises(MissingColumnError, match=f"{name} has no column total_amount"):
        etl.run_etl(spark, str(out), str(tmp_path / "processed"))


@pytest.mark.parametrize("job", ["ingest", "append", "replace", "summary"])
def test_delivery_log_prevents_rereading_files(spark, tmp_path, landing, out, job):
    deliveries = [(1, "a.parquet", 1, True), (2, "b.parquet", 2, True)]
    log = write_log(tmp_path / "log.parquet", deliveries)

    def run_and_count_rows():
        landing_zone = open_landing_zone(spark, str(landing), log)
        if job == "ingest":
            ingest.ingest_once(spark, str(landing), str(out), log)
            return sum(row_count for _, row_count in collect_ingested_files(spark, out))
        if job == "summary":
            summary.update_monthly_summary(landing_zone, str(out))
            return summary.read_monthly_summary(spark, str(out)).first().trips
        load = (
            append.append_new_files
            if job == "append"
            else reissue.replace_reissued_files
        )
        load(landing_zone, str(out))
        return len(read_stored_amounts(spark, out))

    write_raw(landing / "a.parquet", [("2023-01-05", 1)], delivery_id=1)
    assert run_and_count_rows() == 1
    corrupt_data_pages(landing / "a.parquet")
    write_raw(landing / "b.parquet", [("2023-01-06", 2)], delivery_id=2)
    assert run_and_count_rows() == run_and_count_rows() == 2


def test_failed_delivery_does_not_block_retry(spark, landing, out):
    write_raw(landing / "bulk.parquet", [("2023-01-05", 1)] * 3, delivery_id=[8, 7, 7])
    attempts = [(8, "a.parquet", 1, False), (7, "a.parquet", 2, True)]
    for num_attempts, expected in ((1, []), (2, [("a.parquet", 2)])):
        log = write_log(landing / "log.parquet", attempts[:num_attempts])
        ingest.ingest_once(spark, str(landing), str(out), log)
        assert collect_ingested_files(spark, out) == expected


def test_delivery_ids_and_log_must_be_provided_together(spark, tmp_path, landing, out):
    write_raw(landing / "a.parquet", [("2023-01-05", 1)])
    log = write_log(tmp_path / "log.parquet", [(1, "a.parquet", 1, True)])
    with pytest.raises(Exception, match="a.parquet has rows without a delivery_id"):
        ingest.ingest_once(spark, str(landing), str(out), log)
    write_raw(landing / "a.parquet", [("2023-01-05", 1)], delivery_id=1)
    with pytest.raises(ValueError, match="no log was given"):
        ingest.ingest_once(spark, str(landing), str(out))


@pytest.mark.parametrize("has_log", [True, False])
def test_part_selection_matches_for_small_and_large_inputs(
    spark, landing, request, has_log
):
    names = [
        "a b+é.parquet",
        "parts.parquet/part-0.parquet",
        "c.parquet",
        "old.parquet",
    ]
    for index, name in enumerate(names):
        ids = {"delivery_id": [index, index + 1]} if has_log else {}
        write_raw(
            landing / name, [("2023-01-05", index)] * 2, name == "old.parquet", **ids
        )
    log = write_log(
        landing / "log.parquet", [(1, "x.parquet", 1, True), (3, "y.parquet", 1, True)]
    )
    top_level_names = [name.split("/")[0] for name in names]
    landing_zone = open_landing_zone(
        spark, str(landing), log if has_log else None, top_level_names
    )
    loaded_parts_df = landing_zone.parts.where(col("source_file") == "c.parquet")

    expected_df = landing_zone.select(landing_zone.log, loaded_parts_df).trips()
    request.getfixturevalue("nothing_is_small")

    assert {row.total_amount for row in expected_df.collect()} == {0, 1, 3}
    assert_same_rows(
        landing_zone.select(landing_zone.log, loaded_parts_df).trips(), expected_df
    )


def test_ingest_recovers_from_crash_at_any_point(spark, landing, out):
    def run_job(folder):
        assert all(
            row_count > 0 for _, row_count in collect_ingested_files(spark, folder)
        )
        ingest.ingest_once(spark, str(landing), str(folder))

    out.mkdir()
    write_raw(landing / "a.parquet", [("2023-01-05", 1)] * 2, old_layout=True)
    write_raw(landing / "b.parquet", [("2023-02-05", 2)])
    for folder in crash_and_rerun_at_each_point(run_job, out):
        assert collect_ingested_files(spark, folder) == [
            ("a.parquet", 2),
            ("b.parquet", 1),
        ]


def test_append_preserves_existing_files_and_updates_table(spark, landing, out):
    with catalog.scratch_table_name(spark) as table:
        write_raw(landing / "jan.parquet", [("2023-01-05", 1)])
        append.append_new_files(open_landing_zone(spark, str(landing)), str(out), table)
        files_before = data_files(out)
        assert spark.table(table).count() == 1

        write_raw(landing / "jan.parquet", [("2023-01-05", 99)])
        write_raw(landing / "feb.parquet", [("2023-02-05", 2), ("2023-01-31", 3)])
        for _ in range(2):
            append.append_new_files(
                open_landing_zone(spark, str(landing)), str(out), table
            )
            assert read_stored_amounts(spark, out) == [1, 2, 3]
            assert spark.table(table).count() == 3
        assert files_before < data_files(out)


def test_append_rejects_dataset_of_unknown_origin(spark, landing, out):
    write_raw(landing / "jan.parquet", [("2023-01-05", 1)])
    write_dataset(processed(spark, [("2023-01-05", 1)]), str(out))
    with pytest.raises(ValueError, match="could double rows"):
        append.append_new_files(open_landing_zone(spark, str(landing)), str(out))


def test_append_recovers_from_crash_at_any_point(spark, landing, out):
    def run_job(folder):
        append.append_new_files(open_landing_zone(spark, str(landing)), str(folder))

    write_raw(landing / "jan.parquet", [("2023-01-05", 1)])
    run_job(out)
    write_raw(landing / "feb.parquet", [("2023-02-05", 2), ("2023-01-31", 3)])
    for folder in crash_and_rerun_at_each_point(run_job, out):
        assert read_stored_amounts(spark, folder) == [1, 2, 3]


def test_merge_preserves_duplicates_within_delivery_and_recovers_from_crash(spark, out):
    write_dataset(processed(spark, [("2023-01-05", 1), (None, 2)]), str(out))
    trips = [("2023-01-05", 1)] * 3 + [(None, 2), ("2023-02-05", 3), ("2023-02-05", 3)]
    source_df = processed(spark, trips, delivery_id=[1, 1, 2, 2, 1, 2])
    for folder in crash_and_rerun_at_each_point(
        lambda f: append.merge_unseen_trips(source_df, str(f)), out
    ):
        assert read_stored_amounts(spark, folder) == [1, 1, 2, 3]
        assert data_files(out) < data_files(folder)


@pytest.fixture
def replace(spark, landing, out):
    """Return the replace job, with two files loaded and a reissue of one of them pending."""

    def run_job(folder):
        reissue.replace_reissued_files(
            open_landing_zone(spark, str(landing)), str(folder)
        )

    write_raw(landing / "jan.parquet", [("2023-01-05", 1), ("2022-12-31", 2)])
    write_raw(
        landing / "feb.parquet", [("2023-01-31", 3), ("2041-05-09", 4), (None, 5)]
    )
    run_job(out)
    write_raw(landing / "feb.parquet", [("2023-02-05", 6), ("2023-01-30", 7)])
    return run_job


def test_reissue_replaces_old_rows_in_every_partition(spark, out, replace):
    december_files = {file for file in data_files(out) if "month=12" in file}
    replace(out)
    assert read_stored_amounts(spark, out) == [1, 2, 6, 7]
    assert list_partition_folders(out) == {
        "year=2022/month=12",
        "year=2023/month=1",
        "year=2023/month=2",
    }
    files_before_rerun = data_files(out)
    replace(out)
    assert december_files < files_before_rerun == data_files(out)


def test_unreadable_reissue_leaves_dataset_unchanged(spark, landing, out, replace):
    # Simulate a file truncated by an interrupted transfer.
    (landing / "feb.parquet").write_bytes(b"PAR1")
    with pytest.raises(raw.UnreadableFileError):
        replace(out)
    assert read_stored_amounts(spark, out) == [1, 2, 3, 4, 5]


def test_reissue_with_corrupt_page_leaves_dataset_unchanged(
    spark, landing, out, replace
):
    files_before = data_files(out)
    corrupt_data_pages(landing / "feb.parquet")
    with pytest.raises(Exception, match="feb.parquet"):
        replace(out)
    assert data_files(out) == files_before and read_stored_amounts(spark, out) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_replace_does_not_scan_unaffected_partitions(spark, out, replace):
    (december_file,) = out.glob("year=2022/month=12/*.parquet")
    corrupt_data_pages(december_file)
    replace(out)
    rows = read_dataset(spark, str(out)).where("year = 2023").collect()
    assert sorted(row.total_amount for row in rows) == [1, 6, 7]


def test_replace_preserves_rows_of_file_removed_from_landing_zone(
    spark, landing, out, replace
):
    without_january = open_landing_zone(spark, str(landing), names=["feb.parquet"])
    reissue.replace_reissued_files(without_january, str(out))
    assert read_stored_amounts(spark, out) == [1, 2, 6, 7]


def test_replace_rejects_dataset_without_lineage(spark, out, replace):
    write_dataset(processed(spark, [("2023-01-05", 1)]), str(out))
    with pytest.raises(ValueError, match="don't name their deliveries"):
        replace(out)


def test_replace_recovers_from_crash_at_any_point(spark, out, replace):
    for folder in crash_and_rerun_at_each_point(replace, out):
        assert read_stored_amounts(spark, folder) == [1, 2, 6, 7]
    with crash_during_overwrite(), pytest.raises(SimulatedCrash):
        replace(out)
    assert 1 not in read_stored_amounts(spark, out)
    replace(out)
    assert read_stored_amounts(spark, out) == [1, 2, 6, 7]


def test_backfill_overwrites_only_target_partition_even_without_source_rows(
    spark, landing, out
):
    write_dataset(processed(spark, [(f"2023-0{n}-05", n) for n in (1, 2, 3)]), str(out))
    january_files = {file for file in data_files(out) if "month=1/" in file}
    write_raw(
        landing / "jan.parquet",
        [("2023-01-05", 10), ("2023-02-01", 20)],
        old_layout=True,
    )
    write_raw(landing / "feb.parquet", [("2023-02-28 23:59:59", 21)])

    for month, expected in ((2, [1, 3, 20, 21]), (3, [1, 20, 21]), (3, [1, 20, 21])):
        reissue.backfill_month(
            open_landing_zone(spark, str(landing)), str(out), 2023, month
        )
        assert read_stored_amounts(spark, out) == expected
    assert january_files < data_files(out)
    assert "year=2023/month=3" not in list_partition_folders(out)


def test_backfill_rejects_dataset_with_lineage(spark, landing, out, replace):
    with pytest.raises(ValueError, match="follows its deliveries"):
        reissue.backfill_month(
            open_landing_zone(spark, str(landing)), str(out), 2023, 1
        )


def test_summary_applies_reissues_without_reading_unchanged_files(spark, landing, out):
    def run_job(folder):
        summary.update_monthly_summary(
            open_landing_zone(spark, str(landing)), str(folder)
        )

    write_raw(landing / "a.parquet", [("2023-01-05", 1), ("2023-02-05", 2)])
    write_raw(landing / "b.parquet", [("2023-02-05", float("nan")), ("2023-03-05", 3)])
    run_job(out)
    january_files = {file for file in data_files(out) if "month=1/" in file}
    write_raw(landing / "b.parquet", [("2023-02-05", 6), ("2023-04-05", 4)])
    # Corrupt the file but restore its modification time so it appears unchanged.
    shutil.copy2(landing / "a.parquet", landing / "a.original")
    (landing / "a.parquet").write_text("unreadable")
    shutil.copystat(landing / "a.original", landing / "a.parquet")

    for folder in crash_and_rerun_at_each_point(run_job, out):
        rows = (
            summary.read_monthly_summary(spark, str(folder)).orderBy("month").collect()
        )
        assert [row[1:5] for row in rows] == [
            (1, 1, 1, 1.0),
            (2, 2, 2, 4.0),
            (4, 1, 1, 4.0),
        ]
        assert january_files < data_files(folder)


def test_compaction_preserves_rows_and_columns_after_crash(spark, out):
    for amount in (1, 2, 3):
        trips_df = processed(
            spark, [("2023-01-05", amount), (None, amount)], note=f"n{amount}"
        )
        staging.append_rows(trips_df, str(out))
    staging.append_rows(processed(spark, [("2023-02-05", 4)], note="n4"), str(out))
    expected = spark.read.parquet(str(out)).toArrow()
    february_files = {file for file in data_files(out) if "month=2/" in file}

    with crash_during_overwrite(), pytest.raises(SimulatedCrash):
        compaction.compact_partitions(spark, str(out))
    compaction.compact_partitions(spark, str(out))

    assert_same_rows(spark.read.parquet(str(out)), expected)
    assert len(data_files(out)) == 3 and february_files < data_files(out)


def test_compaction_merges_small_files_and_skips_large_file(spark, out):
    write_dataset(
        processed(spark, [("2023-01-05", n**0.5) for n in range(20_000)]), str(out)
    )
    (large_file,) = data_files(out)
    for amount in (-1, -2, -3):
        staging.append_rows(processed(spark, [("2023-01-05", amount)]), str(out))
    target_bytes = (out / large_file).stat().st_size // 8
    amounts = read_stored_amounts(spark, out)

    def run_job(folder):
        compaction.compact_partitions(spark, str(folder), target_bytes)

    for folder in crash_and_rerun_at_each_point(run_job, out):
        assert len(data_files(folder)) == 2 and large_file in data_files(folder)
        assert read_stored_amounts(spark, folder) == amounts


def test_compaction_fails_on_corrupt_file(spark, out):
    for amount in (1, 2, 3):
        staging.append_rows(processed(spark, [("2023-01-05", amount)]), str(out))
    # Simulate a corrupt data file.
    (out / "year=2023" / "month=1" / "part-damaged.parquet").write_text(
        "not Parquet at all"
    )
    files_before = data_files(out)
    with pytest.raises(Exception, match="part-damaged.parquet"):
        compaction.compact_partitions(spark, str(out))
    assert data_files(out) == files_before


def test_compaction_distributes_duplicate_rows_evenly(spark, out):
    duplicates_df = processed(spark, [("2023-01-05", 1)] * 12_000)
    duplicates_df.repartition(12).write.partitionBy("year", "month").parquet(str(out))
    total_bytes = sum((out / file).stat().st_size for file in data_files(out))

    compaction.compact_partitions(spark, str(out), target_bytes=total_bytes // 3 + 1)

    counts = (
        spark.read.parquet(str(out))
        .groupBy(col("_metadata.file_name"))
        .count()
        .collect()
    )
    assert [row["count"] for row in counts] == pytest.approx([4_000] * 3, rel=0.3)
    assert sum(row["count"] for row in counts) == 12_000


def test_compaction_of_standard_tables_matches_duckdb(spark, data_dir):
    partition_stats = queries.compact_partitions(spark, data_dir).toArrow()
    expected_sql = """
        SELECT year, month, count(*) AS trips, min(pickup_datetime) AS first_pickup,
            max(pickup_datetime) AS last_pickup, count(DISTINCT delivery_id) AS files_before,
            1::BIGINT AS files_after
        FROM delivered_trips GROUP BY ALL
    """
    assert_same_rows(
        partition_stats, run_duckdb(data_dir, with_shared_views(expected_sql))
    )


def test_append_of_many_files_recovers_from_partial_commit(spark, out):
    write_dataset(processed(spark, [("2023-01-05", 0)]), str(out))
    num_files = 2 * CONCURRENT_CALLS
    df = processed(spark, [("2023-01-05", amount) for amount in range(1, num_files)])
    with stopping_at(FileSystem, "rename", CONCURRENT_CALLS), pytest.raises(
        SimulatedCrash
    ):
        with staging.staged_append(spark, str(out)) as stage_dir:
            df.write.option("maxRecordsPerFile", 1).partitionBy(
                "year", "month"
            ).parquet(stage_dir)
    staging.commit_pending_changes(spark, str(out))
    assert read_stored_amounts(spark, out) == list(range(num_files))


def test_failure_during_staging_leaves_no_data_files(spark, out):
    with pytest.raises(RuntimeError), staging.staged_append(
        spark, str(out)
    ) as stage_dir:
        write_dataset(processed(spark, [("2023-01-05", 1)]), stage_dir)
        raise RuntimeError
    assert not list(out.rglob("*.parquet"))


def test_partition_overwrite_commits_staged_file_without_rewriting(spark, out):
    write_dataset(processed(spark, [("2023-01-05", 1), ("2023-02-05", 2)]), str(out))
    with staging.staged_change(spark, str(out), [(2023, 1), (2023, 2)]) as stage_dir:
        write_dataset(read_dataset(spark, str(out)).where("month = 1"), stage_dir)
        (staged_file,) = out.glob("_staging/*/files/*/*/*.parquet")
    assert data_files(out) == {f"year=2023/month=1/{staged_file.name}"}


# Month partitions expected after each job, once a February file supersedes a January/March file.
EXPECTED_MONTHS_BY_JOB = dict(
    etl=[2], replace=[2], backfill=[3], merge=[1, 2, 3], stream=[1, 2, 3]
)


@pytest.mark.parametrize("kind", EXPECTED_MONTHS_BY_JOB)
def test_every_load_syncs_catalog_table_after_crash(spark, landing, out, table, kind):
    write_raw(landing / "a.parquet", [("2023-01-05", 1), ("2023-03-05", 3)])
    if kind == "replace":
        reissue.load_with_lineage(
            open_landing_zone(spark, str(landing)), str(out), table
        )
    else:
        etl.run_etl(spark, str(landing), str(out), table=table)
    write_raw(landing / "a.parquet", [("2023-02-05", 2)])
    landing_zone = open_landing_zone(spark, str(landing))
    stream = stream_files(spark, [str(landing)])
    load = {
        "etl": lambda: etl.run_etl(spark, str(landing), str(out), table=table),
        "replace": lambda: reissue.replace_reissued_files(
            landing_zone, str(out), table
        ),
        "backfill": lambda: reissue.backfill_month(
            landing_zone, str(out), 2023, 1, table
        ),
        "merge": lambda: append.merge_unseen_trips(
            landing_zone.select().trips(), str(out), table
        ),
        "stream": lambda: load_trips(stream, str(out), f"{out}-checkpoint", table),
    }[kind]

    with stopping_at(catalog, "declare_table", 1), pytest.raises(SimulatedCrash):
        load()
    load()

    partitions = sorted(catalog.list_registered_partitions(spark, table).collect())
    assert partitions == [(2023, month, 1) for month in EXPECTED_MONTHS_BY_JOB[kind]]
    assert_same_rows(spark.table(table), read_dataset(spark, str(out)))


@pytest.fixture
def widen(spark, landing, out):
    """Return a job that adds the tip column, with one file loaded without it and one pending."""

    def run_job(folder, table=None):
        landing_zone = open_landing_zone(spark, str(landing))
        widening.add_published_columns(
            landing_zone, str(folder), ["Tip", "total_amount"], table
        )

    write_raw(landing / "jan.parquet", [("2023-01-05", 1)], tip=9)
    append.append_new_files(open_landing_zone(spark, str(landing)), str(out))
    write_raw(landing / "feb.parquet", [("2023-01-31", 2), ("2023-02-05", 3)], tip=0.5)
    return run_job


def collect_amounts_and_tips(df):
    return sorted(map(tuple, df.select("total_amount", "tip").collect()))


def test_added_column_is_readable_and_populated_by_later_loads(
    spark, landing, out, table, widen
):
    catalog.declare_table(spark, str(out), table)
    files_before = data_files(out)
    for _ in range(2):
        widen(out, table)
        for df in (spark.table(table), spark.read.parquet(str(out))):
            assert_same_rows(df, read_dataset(spark, str(out)))
        assert collect_amounts_and_tips(spark.table(table)) == [
            (1, None),
            (2, 0.5),
            (3, 0.5),
        ]
        assert files_before < data_files(out)

    write_raw(landing / "mar.parquet", [("2023-03-05", 4)], TIP=" 1.5")
    append.append_new_files(open_landing_zone(spark, str(landing)), str(out))
    reissue.backfill_month(open_landing_zone(spark, str(landing)), str(out), 2023, 2)
    compaction.compact_partitions(spark, str(out), table=table)
    assert collect_amounts_and_tips(spark.table(table)) == [
        (1, None),
        (2, 0.5),
        (3, 0.5),
        (4, 1.5),
    ]


def test_add_column_recovers_from_crash_at_any_point(spark, out, widen):
    for folder in crash_and_rerun_at_each_point(widen, out):
        assert collect_amounts_and_tips(read_dataset(spark, str(folder))) == [
            (1, None),
            (2, 0.5),
            (3, 0.5),
        ]


def test_add_column_rejects_column_missing_from_all_files(spark, landing, out, widen):
    with pytest.raises(MissingColumnError, match="no column toll"):
        widening.add_published_columns(
            open_landing_zone(spark, str(landing)), str(out), ["toll"]
        )
    assert len(read_dataset(spark, str(out)).columns) == 7
