"""Crash-safe dataset writes that never lose or duplicate rows.

A change is written in full under the dataset's ``_staging`` folder, which readers ignore, and then
marked as ready. Only then is it committed, and the commit is idempotent. If a job fails before the
ready marker is written, the dataset is unchanged. If it fails afterwards, the next job completes
the commit by calling ``commit_pending_changes`` before reading the dataset.

Only one application may write to a dataset at a time.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.dataset import Month, clear_months, month_folder, write_dataset
from meterlake.sources.files import FileSystem, ManagedFolder, map_in_parallel

log = logging.getLogger(__name__)

# Marker files that track the state of a change, in transition order.
READY = "ready"
CLEARED = "cleared"
APPLIED = "applied"

# Manifest stored next to the staged files, listing the month partitions they replace.
REPLACE_MANIFEST_FILE = "replaces.json"

_locks: dict[str, threading.RLock] = {}


def staged_append(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Yield a staging path whose contents are appended to ``folder`` in a single commit.

    This keeps rows consistent with their lineage metadata.
    """
    return staged_change(spark, folder, ())


@contextmanager
def staged_change(
    spark: SparkSession,
    folder: str,
    replaced: Collection[Month],
    kept_bytes: int | None = None,
) -> Iterator[str]:
    """Like ``staged_append``, but overwrite the ``replaced`` month partitions in the same commit.

    Existing files of at least ``kept_bytes`` are retained. New files are written once, in their
    final form. They may be derived from the rows they replace, because nothing is deleted until
    all of them are complete.
    """
    change = ManagedFolder(spark, f"{folder}/_staging", "change")
    try:
        yield f"{change.uri}/files"
    except Exception:
        change.remove()
        raise
    if replaced:
        manifest = {"months": list(replaced), "kept_bytes": kept_bytes}
        change.write(
            f"{change.uri}/{REPLACE_MANIFEST_FILE}", json.dumps(manifest).encode()
        )
    with _get_lock(change.qualify(folder)):
        commit_pending_changes(spark, folder)
        change.touch(f"{change.uri}/{READY}")
        commit_pending_changes(spark, folder)
        change.remove()


def append_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to their month partitions without modifying existing files."""
    with staged_append(rows.sparkSession, folder) as stage:
        write_dataset(rows, stage)


def commit_pending_changes(spark: SparkSession, folder: str) -> None:
    """Commit all fully staged changes, including those left by an interrupted job.

    Creates the dataset folder if it does not exist.
    """
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    with _get_lock(fs.qualify(folder)):
        for change in (entry.uri for entry in fs.entries(f"{folder}/_staging")):
            if fs.exists(f"{change}/{READY}"):
                log.info("applying %s", change)
                if fs.exists(f"{change}/{REPLACE_MANIFEST_FILE}"):
                    _clear_replaced_partitions(spark, fs, change, folder)
                fs.rename(f"{change}/{READY}", f"{change}/{CLEARED}")
            if fs.exists(f"{change}/{CLEARED}"):
                fs.move_contents(f"{change}/files", folder)
                fs.rename(f"{change}/{CLEARED}", f"{change}/{APPLIED}")


def _clear_replaced_partitions(
    spark: SparkSession, fs: FileSystem, change: str, folder: str
) -> None:
    """Clear the replaced partitions, moving retained files to staging for the commit to restore."""
    manifest = json.loads(fs.read(f"{change}/{REPLACE_MANIFEST_FILE}"))
    months = [tuple(month) for month in manifest["months"]]
    kept_bytes = manifest["kept_bytes"]
    retained_paths = [
        f"{partition}/{file.name}"
        for partition in map(month_folder, months if kept_bytes else ())
        for file in fs.entries(f"{folder}/{partition}")
        if file.size >= kept_bytes and not file.is_hidden
    ]
    for partition in {path.rsplit("/", 1)[0] for path in retained_paths}:
        fs.make_folder(f"{change}/files/{partition}")
    map_in_parallel(
        lambda path: fs.rename(f"{folder}/{path}", f"{change}/files/{path}"),
        retained_paths,
    )
    clear_months(spark, folder, months)


def _get_lock(folder: str) -> threading.RLock:
    """Return the lock that serializes a dataset's commits. Threads may still stage concurrently."""
    return _locks.setdefault(folder, threading.RLock())
