"""Tests that check physical plans for scalability: pruning, pushdown, scans and shuffles."""

import re
from types import SimpleNamespace

import pytest

from meterlake import ANALYSIS_PERIOD
from meterlake.operators.correlation import with_ranks
from meterlake.quality import queries as quality
from meterlake.quality import trips as trip_checks
from meterlake.reports import queries as reports
from meterlake.sources import feed, scratch
from meterlake.sources import queries as sources
from meterlake.sources.dataset import (
    in_months,
    read_dataset,
    read_period,
    write_dataset,
)
from meterlake.sources.files import FileSystem
from tests.builders import data_files, count_spark_jobs


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_monthly_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.monthly_avg_amount(spark, sample_dir))
    read_schema = "struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double>"
    assert re.findall(r"ReadSchema: (.*)", plan) == [read_schema] * 2
    assert (
        len(re.findall(r"PushedFilters: .*LessThan\(tpep_pickup_datetime", plan)) == 2
    )


def test_month_filters_prune_partitions(spark, sample_dir, tmp_path, plan_of):
    write_dataset(feed.trips(spark, sample_dir), str(tmp_path))
    filtered_df = read_dataset(spark, str(tmp_path)).where(
        in_months({(2023, 2), (None, None)})
    )
    for df in (filtered_df, read_period(spark, str(tmp_path), ANALYSIS_PERIOD)):
        assert re.search(r"PartitionFilters: .*year.*month", plan_of(df))
        assert ") Filter" not in plan_of(df)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sources.union_by_name, 0),
        (sources.parse_timestamps, 0),
        (sources.coerce_long, 0),
        (reports.ordered_preview, 0),
        (reports.daily_avg_passengers, 1),
        (reports.measure_histogram, 1),
        (reports.approx_measure_quantiles, 2),
        (reports.approx_frequent_amounts, 2),
        (quality.reversal_matching, 2),
        (quality.repeated_trips, 2),
        (quality.total_amount_check, 1),
        (quality.reissue_diff, 1),
        (quality.amount_outliers, 0),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffles(
    spark, sample_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_repeated_trips_is_lazy_and_scans_each_layout_once(spark, sample_dir, plan_of):
    trips_df = feed.trips(spark, sample_dir, keep=["delivery_id"])
    assert count_spark_jobs(spark, lambda: trip_checks.repeated_trips(trips_df)) == 0
    assert (
        len(re.findall(r"\(\d+\) Scan", plan_of(trip_checks.repeated_trips(trips_df))))
        == 2
    )


def test_large_lookup_joins_do_not_materialise_input(
    spark, nothing_is_small, sample_dir, plan_of
):
    measures_df = feed.trips(spark, sample_dir).select(
        "passenger_count", "total_amount"
    )
    assert (
        len(re.findall(r"\(\d+\) Scan parquet", plan_of(with_ranks(measures_df)))) == 2
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1m")
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "2023 AS year", "if(id % 1000 = 0, 1, 2) AS month"
    )
    try:
        write_dataset(skewed_df, str(tmp_path))
    finally:
        spark.conf.set(conf_key, original_value)
    months = [file.split("/")[1] for file in data_files(tmp_path)]
    assert months.count("month=1") == 1 and months.count("month=2") >= 4


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert scratch.get_shared_folder(spark) in scratch.create_scratch_folder(
        spark, "trial"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    with scratch.ScratchTables() as tables:
        temp_df = tables.store(spark.range(2))
        retained_df = tables.keep(tables.store(spark.range(3)))
    (uri, *_), row_count = temp_df.inputFiles(), retained_df.count()
    assert row_count == 3 and not FileSystem(spark, uri).exists(uri)
