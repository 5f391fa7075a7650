"""Stream raw trip files and process each micro-batch with exactly-once semantics.

A stream carries the paths of new files. Each micro-batch reads them the same way as the batch jobs,
using each layout's own stored schema. A stream can therefore start on an empty folder and handle
new layouts. If a file is missing a column, the stream fails with an error that names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.files import (
    STRICT_READ_OPTIONS,
    FileEntry,
    FileSystem,
    escape_glob,
)
from meterlake.sources.raw import Layout, RawFile, group_by_layout, read_trip_files
from meterlake.sources.staging import commit_pending_changes, staged_append

# Approximate micro-batch size when processing a backlog. Results do not depend on it.
BATCH_BYTES = 256 * 2**30

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class MicroBatch:
    """The files in a micro-batch, with an idempotency key that is stable across replays."""

    spark: SparkSession
    files: list[RawFile]
    key: str

    def layouts(self) -> list[Layout]:
        return group_by_layout(self.spark, self.files)

    def trips(self, keep: Sequence[str] = ()) -> DataFrame:
        """Read the batch as processed trips, with the raw columns named in ``keep`` first."""
        return read_trip_files(self.spark, self.files, keep)

    def has_reached(self, folder: str) -> bool:
        """Commit pending changes, then return whether ``folder`` has this batch's commit marker."""
        commit_pending_changes(self.spark, folder)
        return FileSystem(self.spark, folder).exists(self._receipt(folder))

    def sign(self, stage: str) -> None:
        """Add this batch's commit marker to a staged change."""
        FileSystem(self.spark, stage).touch(self._receipt(stage))

    def append_once(self, folder: str, write_fn: Callable[[str], None]) -> None:
        """Idempotently append to ``folder`` the files that ``write_fn`` writes to a staging path.

        Spark's file sink is also exactly-once, but it needs exclusive ownership of its folder: no
        other stream could append to it, and no batch job could backfill or compact it.
        """
        if not self.has_reached(folder):
            with staged_append(self.spark, folder) as stage:
                write_fn(stage)
                self.sign(stage)

    def _receipt(self, folder: str) -> str:
        return f"{folder}/_ledger/batches/{self.key}"


def stream_files(
    spark: SparkSession, locations: Sequence[str], batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the metadata of ``.parquet`` files without opening them.

    Each location may be a folder, a glob pattern or a single file. A checkpoint is tied to the
    list of locations and to its order.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader.options(
        maxBytesPerTrigger=batch_bytes,
        pathGlobFilter="*.parquet",
        **STRICT_READ_OPTIONS,
    )
    files = reduce(
        DataFrame.union,
        (reader.load(_to_glob_pattern(spark, location)) for location in locations),
    )
    return files.selectExpr("path", "unix_millis(modificationTime) AS millis", "length")


def run_available(
    files: DataFrame, checkpoint: str, handler: Callable[[MicroBatch], None]
) -> None:
    """Call ``handler`` on each micro-batch of files added since the checkpoint, then stop."""
    spark = files.sparkSession
    stream_id = _get_or_create_stream_id(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate because Spark repeats a batch's paths if one contains a glob character.
        entries = [
            FileEntry(uri, False, *metadata)
            for uri, *metadata in sorted(set(batch_df.collect()))
        ]
        if entries:
            handler(
                MicroBatch(
                    spark, list(map(RawFile.of, entries)), f"{stream_id}-{batch_id}"
                )
            )

    writer = files.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _to_glob_pattern(spark: SparkSession, location: str) -> str:
    fs = FileSystem(spark, location)
    if not fs.exists(location):
        return location
    parent, name = escape_glob(fs.qualify(location)).rsplit("/", 1)
    if fs.describe(location).is_folder:
        return f"{parent}/{name}/*.parquet"
    # The file stream source rejects a plain file path but accepts a glob that matches one file.
    return f"{parent}/{{{name}}}"


def _get_or_create_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return a stable ID unique to the checkpoint, since a new one restarts batch IDs at 0."""
    fs = FileSystem(spark, checkpoint)
    folder = f"{checkpoint}/stream-id"
    if not fs.entries(folder):
        fs.touch(f"{folder}/{uuid.uuid4().hex}")
    return fs.entries(folder)[0].name
