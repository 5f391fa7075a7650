"""Helpers for building small raw test files. Each trip is identified by its amount."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.operators.conform import to_processed
from meterlake.sources.dataset import read_dataset

Trip = tuple[str | None, float]


def make_raw_table(
    trips: list[Trip], old_layout: bool = False, **extra_columns
) -> pa.Table:
    """Build a raw table from (pickup, amount) pairs. Extra columns are scalars or per-row lists."""
    pickups = [pickup and datetime.fromisoformat(pickup) for pickup, _ in trips]
    dropoffs = [pickup and pickup + timedelta(minutes=10) for pickup in pickups]
    columns = {
        "VendorID": pa.array(
            [2] * len(trips), pa.int64() if old_layout else pa.int32()
        ),
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array(dropoffs, pa.timestamp("us")),
        "passenger_count": pa.array(
            [1] * len(trips), pa.float64() if old_layout else pa.int64()
        ),
        "total_amount": pa.array([amount for _, amount in trips], pa.float64()),
    }
    extra_values = {
        name: v if isinstance(v, list) else [v] * len(trips)
        for name, v in extra_columns.items()
    }
    return pa.table(columns | extra_values)


def write_raw(
    path: Path, trips: list[Trip], old_layout: bool = False, **extra_columns
) -> None:
    """Write a raw file, advancing the modification time when overwriting an existing one."""
    path.parent.mkdir(parents=True, exist_ok=True)
    previous_mtime = path.stat().st_mtime if path.exists() else None
    pq.write_table(make_raw_table(trips, old_layout, **extra_columns), path)
    if previous_mtime:
        os.utime(path, (previous_mtime + 60, previous_mtime + 60))


def corrupt_data_pages(path: Path) -> None:
    """Simulate corrupt data pages, preserving the file's footer, size and modification time."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as ``timestamp_ntz``."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def processed(spark: SparkSession, trips: list[Trip], **extra_columns) -> DataFrame:
    """Build processed trips, passing through extra columns that are not already published."""
    passthrough_columns = [
        name for name in extra_columns if name not in make_raw_table([]).column_names
    ]
    return to_processed(
        [from_arrow(spark, make_raw_table(trips, **extra_columns))], passthrough_columns
    )


def read_stored_amounts(spark: SparkSession, folder: Path) -> list[float]:
    """Return the sorted amounts of a dataset's trips."""
    return sorted(
        row.total_amount for row in read_dataset(spark, str(folder)).collect()
    )


def data_files(folder: Path) -> set[str]:
    """Return the relative paths of a dataset's data files."""
    return {
        str(file.relative_to(folder))
        for file in folder.glob("year=*/month=*/*.parquet")
    }


def list_partition_folders(folder: Path) -> set[str]:
    """Return the relative paths of a dataset's partitions, including empty ones."""
    return {
        str(partition.relative_to(folder))
        for partition in folder.glob("year=*/month=*")
    }


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing any cleanup in ``except Exception`` handlers."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int, error: type[BaseException] = SimulatedCrash
):
    """Patch a function to raise ``error`` instead of running on call number ``call`` (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise error
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield
