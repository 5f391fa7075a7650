"""Store intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources.files import ManagedFolder, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setting_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "meterlake")
        temp_folder.remove_at_exit()
        folder = temp_folder.uri
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one.
        return rows.select("*").checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, for state carried between loop iterations.

    A checkpoint retains its plan's size estimate, which repeated joins multiply until it overflows.
    """
    return ScratchTables().store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ScratchTables:
    """Context manager for a job's intermediate Parquet tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to a temporary Parquet table and read it back."""
        spark = rows.sparkSession
        folder = ManagedFolder(spark, get_shared_folder(spark), "table")
        folder.remove_at_exit()
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(f"{folder.uri}/rows")
        table = read_parquet(spark, f"{folder.uri}/rows", schema=rows.schema)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table until the application exits, for results that still depend on it."""
        del self._folders[table]
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that no downstream step needs."""
        for table in tables:
            self._folders.pop(table).remove()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = _to_struct_type(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    if not records:
        return empty_table(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files as soon as its result is materialized.

    They would otherwise fill the executors' disks until the next garbage collection. When steps
    run concurrently, only the first one sets and restores the setting.
    """
    if not _setting_lock.acquire(blocking=False):
        yield
        return
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    try:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
        _setting_lock.release()


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
