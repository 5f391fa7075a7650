"""Read individual deliveries from the landing zone.

Files arrive in one of two ways:

* With a delivery log. Every row has a ``delivery_id``. A file may contain several deliveries, and
  a delivery may span several files.
* Without a log. Each file is one complete delivery, with its modification time as the arrival
  time. Overwriting a file creates a new version.

A *part* is the set of rows for one (file, delivery) pair. Incremental jobs track which parts each
file contains and which are already loaded, so they only open new files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, xxhash64
from pyspark.sql.types import StructType

from meterlake.functions.wallclock import from_micros
from meterlake.operators.conform import to_processed
from meterlake.operators.lookup import Lookup
from meterlake.schema import PROCESSED_SCHEMA, PUBLISHED_FIELDS
from meterlake.sources.dataset import read_dataset
from meterlake.sources.deliveries import get_latest_versions
from meterlake.sources.files import FileSystem, read_parquet
from meterlake.sources.raw import Layout, RawFile, group_by_layout, list_raw_files
from meterlake.sources.scratch import empty_table, create_local_dataframe, materialize
from meterlake.sources.staging import commit_pending_changes, staged_append

PART_SCHEMA = StructType().add("source_file", "string").add("delivery_id", "long")

# Processed trips with lineage columns that identify their source part.
TRIPS_WITH_LINEAGE_SCHEMA = StructType([*PART_SCHEMA, *PROCESSED_SCHEMA])

# A file with the same name, size and modification time is assumed to be unchanged.
INDEX_FOLDER = "_ledger/landed"
INDEX_SCHEMA = "source_file string, size long, millis long, delivery_ids array<long>"


@dataclass(frozen=True)
class PartSelection:
    """The selected ``parts`` and their raw rows, tagged with ``source_file`` and ``delivery_id``."""

    parts: DataFrame
    raw_tables: list[DataFrame]

    def __bool__(self) -> bool:
        return bool(self.raw_tables)

    def trips(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the rows as processed trips, with lineage columns and the raw columns in ``keep``."""
        if not self:
            null_cols = (lit(None).alias(name) for name in keep)
            return empty_table(
                self.parts.sparkSession, TRIPS_WITH_LINEAGE_SCHEMA
            ).select("*", *null_cols)
        return to_processed(self.raw_tables, [*PART_SCHEMA.names, *keep])


@dataclass(frozen=True)
class LandingZone:
    """A landing zone's files, its delivery log and the parts that map files to deliveries."""

    spark: SparkSession
    folder: str
    files: list[RawFile]
    log: DataFrame
    has_log: bool
    ignores_ids: bool = False
    index_in: str | None = None

    def for_job(self, destination: str) -> LandingZone:
        """Return this landing zone configured for a job that stores its state in ``destination``.

        Any changes left staged there by a previous run are committed first.
        """
        commit_pending_changes(self.spark, destination)
        return (
            self
            if self.index_in == destination
            else replace(self, index_in=destination)
        )

    @cached_property
    def parts(self) -> DataFrame:
        """The ``source_file`` and ``delivery_id`` of every part."""
        if not self.has_log:
            return self.log.select(col("file_name").alias("source_file"), "delivery_id")
        if self.index_in is None:
            return materialize(_scan_parts(self.spark, self.files))
        return _get_or_index_parts(self.spark, self.files, self.index_in)

    def current_deliveries(self, loaded: DataFrame) -> DataFrame:
        """Return the ``delivery_id`` of each file's current version, given the ``loaded`` parts.

        Without a log, a loaded file remains current after it is removed from the landing zone.
        """
        current_df = get_latest_versions(self.log).select("delivery_id")
        if self.has_log:
            return current_df
        removed_df = loaded.join(self.parts, "source_file", "anti")
        return current_df.union(removed_df.select("delivery_id")).distinct()

    def select(
        self,
        deliveries: DataFrame | None = None,
        loaded: DataFrame | None = None,
        needed: Sequence[str] = tuple(PUBLISHED_FIELDS),
    ) -> PartSelection:
        """Select the parts of the given deliveries (default: all) that are not already ``loaded``.

        The result has one raw DataFrame per layout. Raises if a file containing a selected part is
        corrupt or is missing a column in ``needed``.
        """
        parts_df = self.parts
        if deliveries is not None:
            parts_df = parts_df.join(deliveries, "delivery_id", "semi")
        if loaded is not None:
            parts_df = parts_df.join(loaded, PART_SCHEMA.names, "anti")
        parts_arrow = parts_df.select(PART_SCHEMA.names).toArrow()
        part_lookup = Lookup.of_collected(self.spark, parts_arrow)
        names = set(parts_arrow[0].to_pylist())
        layouts = group_by_layout(
            self.spark, [file for file in self.files if file.name in names]
        )
        return PartSelection(
            part_lookup.table,
            [self._rows(part_lookup, layout, needed) for layout in layouts],
        )

    def _rows(
        self, part_lookup: Lookup, layout: Layout, needed: Sequence[str]
    ) -> DataFrame:
        raw_df = layout.scan_with_source(self.spark, needed)
        if self.has_log:
            return part_lookup.attach(
                part_lookup.narrow(raw_df, "delivery_id"), PART_SCHEMA.names
            )
        if "delivery_id" in layout.schema.names and not self.ignores_ids:
            raise ValueError(
                f"{layout.files[0]} has delivery ids, but no log was given"
            )
        return part_lookup.attach(raw_df.drop("delivery_id"), ["source_file"])


def open_landing_zone(
    spark: SparkSession,
    folder: str,
    log_path: str | None = None,
    names: Sequence[str] | None = None,
) -> LandingZone:
    """Open a landing zone, optionally limited to ``names``. ``log_path`` locates its delivery log."""
    files = list_raw_files(spark, folder, names)
    if log_path is None:
        return LandingZone(
            spark, folder, files, _build_log_from_listing(spark, files), has_log=False
        )
    log_uri = FileSystem(spark, log_path).qualify(log_path)
    files = [file for file in files if file.uri != log_uri]
    return LandingZone(
        spark, folder, files, read_parquet(spark, log_path), has_log=True
    )


def hand_over(
    spark: SparkSession, folder: str, names: Sequence[str] | Mapping[str, str]
) -> LandingZone:
    """Open the named files as one delivery each, ignoring any delivery ids in their rows.

    ``names`` may map stored file names to logical names, so that a corrected file can be loaded as
    a new version of another.
    """
    files = list_raw_files(spark, folder, list(names))
    if isinstance(names, Mapping):
        files = [replace(file, name=names[file.stored_name]) for file in files]
    if len({file.name for file in files}) < len(files):
        raise ValueError("two files can't count under the same name")
    return LandingZone(
        spark,
        folder,
        files,
        _build_log_from_listing(spark, files),
        False,
        ignores_ids=True,
    )


def read_part_columns(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    """Return each row's source file and delivery id, reading only the id column from any layout."""
    if not files:
        return empty_table(spark, PART_SCHEMA)
    return Layout(
        StructType([PART_SCHEMA["delivery_id"]]), tuple(files)
    ).scan_with_source(spark)


def _scan_parts(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    missing_id_error = raise_error(
        concat("source_file", lit(" has rows without a delivery_id"))
    )
    parts_df = read_part_columns(spark, files).distinct()
    return parts_df.withColumn("delivery_id", coalesce("delivery_id", missing_id_error))


def _get_or_index_parts(
    spark: SparkSession, files: Sequence[RawFile], destination: str
) -> DataFrame:
    """Look up the files' parts in the persisted index, first indexing any new or changed files."""
    folder, index = f"{destination}/{INDEX_FOLDER}", {}
    if FileSystem(spark, folder).exists(folder):
        index = {
            row[:3]: row.delivery_ids
            for row in read_dataset(spark, folder, INDEX_SCHEMA).collect()
        }
    keys = {file.name: (file.name, file.size, file.modified_millis) for file in files}
    if unindexed_files := [file for file in files if keys[file.name] not in index]:
        new_entries = {keys[file.name]: [] for file in unindexed_files}
        for part in _scan_parts(spark, unindexed_files).collect():
            new_entries[keys[part.source_file]].append(part.delivery_id)
        entries_df = create_local_dataframe(
            spark, ((*key, ids) for key, ids in new_entries.items()), INDEX_SCHEMA
        )
        with staged_append(spark, destination) as staging_folder:
            entries_df.coalesce(1).write.parquet(f"{staging_folder}/{INDEX_FOLDER}")
        index |= new_entries
    parts = (
        (name, delivery_id) for name, key in keys.items() for delivery_id in index[key]
    )
    return create_local_dataframe(spark, parts, PART_SCHEMA)


def _build_log_from_listing(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    listing = [(file.name, file.stored_name, file.modified_millis) for file in files]
    return create_local_dataframe(
        spark, listing, "file_name string, stored_name string, millis long"
    ).select(
        xxhash64("stored_name", "millis").alias("delivery_id"),
        "file_name",
        from_micros(col("millis") * 1000).alias("landed_at"),
        lit(True).alias("is_complete"),
    )
