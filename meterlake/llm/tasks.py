"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.columns import PassthroughColumns
from meterlake.sources.files import FileSystem
from meterlake.sources.scratch import create_scratch_folder

# Bytes of text per batch, small enough for NumPy's temporary arrays to stay in the CPU cache.
BATCH_BYTES = 2**20

Columns = Sequence[np.ndarray | pa.Array | list]
Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_shipped_to: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_to:
            return
        root = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        uri = f"{create_scratch_folder(spark, 'code')}/{root.name}-tasks.zip"
        FileSystem(spark, uri).write(uri, buffer.getvalue())
        spark.sparkContext.addPyFile(uri)
        _shipped_to.add(spark.sparkContext)


def repartition_to_cores(docs: DataFrame) -> DataFrame:
    """Repartition stored documents for CPU-heavy work if they have fewer partitions than cores.

    Each partition preserves the stored order, regardless of shuffle block arrival order. This keeps
    a data mixture interleaved and ensures that a retried task packs identical sequences.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() >= n_cores:
        return docs
    passthrough = PassthroughColumns(docs, "doc_id")
    indexed = passthrough.rows.withColumn("place", monotonically_increasing_id())
    return passthrough.restore(
        indexed.repartition(n_cores, "doc_id").sortWithinPartitions("place")
    )


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply ``task`` to each partition's non-empty batches. It must yield sequences of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of about ``limit`` bytes, even if lengths are skewed."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``BATCH_BYTES`` of a string or binary column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts_by_bytes(batch[column])
    )


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = group_offsets(batch, keys)[-2]
        if last_group_start and sum(map(len, pending)) + last_group_start >= min_rows:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending, batch = [], batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    columns = (batch[key].to_numpy() for key in keys)
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]


def group_slices(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[slice]:
    """Return a slice for each run of equal keys."""
    return (slice(start, end) for start, end in pairwise(group_offsets(batch, keys)))
