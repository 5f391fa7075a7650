"""Tests that duplicate detection is exact and task size stays bounded as the input grows."""

import math
import re
import struct

from pyspark.sql.functions import lit, spark_partition_id

from meterlake.operators import bags
from meterlake.quality.trips import repeated_trips
from meterlake.sources import files
from meterlake.sources.raw import read_raw_trips
from tests.builders import processed, write_raw


def test_task_size_stays_bounded_as_input_grows(many_tasks, tmp_path, monkeypatch):
    baseline_count = 400 * many_tasks.sparkContext.defaultParallelism
    monkeypatch.setattr(bags, "FILE_BYTES_PER_TASK", 4096)

    def get_max_rows_per_task(distinct_count):
        input_dir = tmp_path / str(distinct_count)
        trips = [("2023-02-01", amount) for amount in range(distinct_count)]
        for delivery_id in (1, 2):
            write_raw(
                input_dir / f"{delivery_id}.parquet", trips, delivery_id=delivery_id
            )
        duplicates = repeated_trips(
            read_raw_trips(many_tasks, str(input_dir), keep=["delivery_id"])
        )
        pdf = duplicates.withColumn("task", spark_partition_id()).toPandas()
        assert sorted(pdf.total_amount) == list(range(distinct_count))
        assert set(zip(pdf.copies, pdf.files, pdf.lowest_delivery_id)) == {(2, 2, 1)}
        return pdf.task.value_counts().max()

    assert get_max_rows_per_task(8 * baseline_count) < 1.5 * get_max_rows_per_task(
        baseline_count
    )


def test_repartitions_by_input_size_before_aggregating(
    spark, tmp_path, monkeypatch, capsys
):
    path = tmp_path / "trips.parquet"
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    write_raw(path, [("2023-02-01", 1.0)], delivery_id=1)
    monkeypatch.setattr(
        bags, "FILE_BYTES_PER_TASK", path.stat().st_size / (num_partitions - 0.5)
    )
    repeated_trips(read_raw_trips(spark, str(tmp_path), keep=["delivery_id"])).explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        == [str(num_partitions)] * 2
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[-1]


def test_partial_counts_spreads_skewed_key_across_tasks(spark):
    skewed_df = spark.range(32_000, numPartitions=32).select(lit(1).alias("key"))
    counts = (
        bags.partial_counts(skewed_df, 8)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert list(counts["count"]) == [1000] * 32
    assert counts.groupby("task")["count"].sum().max() < 32_000 / 3


def test_duplicates_match_by_value_not_hash_or_bit_pattern(spark):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
    # Spark's hash functions skip nulls, so the last two trips have a hash collision.
    amounts = [0.0, -0.0, 0.0, math.nan, noncanonical_nan, None, None, 3.0, None]
    trips = processed(
        spark,
        [(None, amount) for amount in amounts],
        passenger_count=[None] * 8 + [3.0],
        delivery_id=[5, 5, 4, 6, None, None, None, 1, 1],
    )
    duplicates = repeated_trips(trips.repartition(9)).collect()
    assert sorted((str(row.total_amount), *row[5:]) for row in duplicates) == [
        ("0.0", 3, 2, 4),
        ("None", 2, 0, None),
        ("nan", 2, 1, 6),
    ]


def test_empty_directory_has_no_duplicates(spark, tmp_path):
    assert repeated_trips(
        read_raw_trips(spark, str(tmp_path), keep=["delivery_id"])
    ).isEmpty()


def test_get_input_bytes_handles_special_characters_in_file_names(spark, tmp_path):
    for name in ("a b", "100%", "a%20b", "a+b", "[1]*", "q?#", "März"):
        write_raw(tmp_path / f"{name}.parquet", [("2023-02-01", 1.0)])
    expected_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    assert files.get_input_bytes(read_raw_trips(spark, str(tmp_path))) == expected_bytes
    assert files.get_input_bytes(spark.range(3)) == 0
