"""Read a folder of raw Parquet files with schema drift.

A single scan can't read a column stored as an integer in one file and a double or string in
another. Files are therefore grouped by physical schema (a *layout*) and each group is scanned once,
so the query plan grows with the number of layouts rather than the number of files.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from meterlake.operators.conform import require_columns, to_processed, union_by_name
from meterlake.schema import PROCESSED_SCHEMA, PUBLISHED_FIELDS
from meterlake.session import run_concurrently
from meterlake.sources.files import FileEntry, FileSystem, map_in_parallel, read_parquet
from meterlake.sources.scratch import empty_table, create_local_dataframe

# Request this column to get each row's source file name.
SOURCE_FILE = "source_file"

# Spark puts the same UUID in the name of every part file from one write; these share a schema.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# Names that are hidden to Spark or invalid in a path are hashed; a sidecar file keeps the original.
VALID_NAME_PATTERN = re.compile(r"(?![._])[^\x00-\x1f:]*")
MAX_NAME_BYTES = 240
STAND_IN_PREFIX = "renamed-"
NAME_NOTE = "_delivered_as"


class UnreadableFileError(OSError):
    """Raised when a raw file is not valid Parquet."""


@dataclass(frozen=True)
class RawFile:
    """A logical file under its delivered name: one Parquet file or a folder of part files."""

    name: str
    uri: str
    pieces: tuple[FileEntry, ...]

    @classmethod
    def of(cls, file: FileEntry) -> RawFile:
        return cls(file.name, file.uri, (file,))

    @property
    def modified_millis(self) -> int:
        return max(part_file.modified_millis for part_file in self.pieces)

    @property
    def size(self) -> int:
        return sum(part_file.size for part_file in self.pieces)

    @property
    def stored_name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    def __str__(self) -> str:
        return self.uri + (
            "" if self.name == self.stored_name else f", delivered as {self.name}"
        )

    def writes(self) -> list[RawFile]:
        """Group the part files by write id and return one ``RawFile`` per write."""
        by_write_id = defaultdict(list)
        for part_file in self.pieces:
            by_write_id[tuple(WRITE_ID_PATTERN.findall(part_file.name))].append(
                part_file
            )
        return [
            replace(self, pieces=tuple(part_files))
            for part_files in by_write_id.values()
        ]


@dataclass(frozen=True)
class Layout:
    """A group of files with the same physical schema."""

    schema: StructType
    files: tuple[RawFile, ...]

    def scan(self, spark: SparkSession, needed: Sequence[str] = ()) -> DataFrame:
        """Read all raw rows. A missing ``needed`` column raises an error naming the file and column."""
        require_columns(self.schema.names, needed, str(self.files[0]))
        uris = (part_file.uri for file in self.files for part_file in file.pieces)
        return read_parquet(spark, *uris, schema=self.schema)

    def scan_with_source(
        self, spark: SparkSession, needed: Sequence[str] = ()
    ) -> DataFrame:
        """Read all raw rows and add ``source_file``. All files must be in the same folder."""
        return self.scan(spark, needed).withColumn(SOURCE_FILE, self._source_name())

    def _source_name(self) -> Column:
        if len(self.files) == 1:
            return lit(self.files[0].name)
        # The path is URL-encoded, and has extra segments after the name for a folder of part files.
        depth = self.files[0].uri.count("/") + 1
        name = substring_index(
            substring_index("_metadata.file_path", "/", depth), "/", -1
        )
        decoded = url_decode(F.replace(name, lit("+"), lit("%2B")))
        name = when(col("_metadata.file_path").contains("%"), decoded).otherwise(name)
        name_mapping = {
            f.stored_name: f.name for f in self.files if f.stored_name != f.name
        }
        if not name_mapping:
            return name
        return coalesce(create_map(*map(lit, chain(*name_mapping.items())))[name], name)


def list_raw_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[RawFile]:
    """List the named files in a folder, or all top-level ``.parquet`` files by default.

    A folder named ``x.parquet`` is treated as a single file.
    """
    fs = FileSystem(spark, folder)
    if names is not None:
        entries = [fs.describe(f"{folder}/{name}") for name in dict.fromkeys(names)]
    elif fs.describe(folder).is_folder:
        entries = [
            e
            for e in fs.entries(folder)
            if e.name.endswith(".parquet") and not e.is_hidden
        ]
    else:
        raise NotADirectoryError(folder)

    def folder_to_raw_file(entry: FileEntry) -> RawFile:
        sidecar_uri = f"{entry.uri}/{NAME_NOTE}"
        part_files = tuple(fs.data_files(entry))
        if not part_files:
            raise UnreadableFileError(f"{entry.uri} holds no Parquet file")
        is_renamed = entry.name.startswith(STAND_IN_PREFIX) and fs.exists(sidecar_uri)
        return RawFile(
            fs.read(sidecar_uri).decode() if is_renamed else entry.name,
            entry.uri,
            part_files,
        )

    files = [RawFile.of(entry) for entry in entries if not entry.is_folder]
    return files + map_in_parallel(
        folder_to_raw_file, [entry for entry in entries if entry.is_folder]
    )


def place_raw_file(
    fs: FileSystem, source_folder: str, raw_folder: str, name: str
) -> None:
    """Move the part files in ``source_folder`` into the logical file ``name`` in ``raw_folder``."""
    stored_name = name
    if not VALID_NAME_PATTERN.fullmatch(name) or len(name.encode()) > MAX_NAME_BYTES:
        stored_name = (
            f"{STAND_IN_PREFIX}{hashlib.sha256(name.encode()).hexdigest()[:32]}.parquet"
        )
        fs.write(f"{raw_folder}/{stored_name}/{NAME_NOTE}", name.encode())
    fs.make_folder(f"{raw_folder}/{stored_name}")
    fs.move_contents(source_folder, f"{raw_folder}/{stored_name}")


def group_by_layout(spark: SparkSession, files: Sequence[RawFile]) -> list[Layout]:
    """Group files by their Parquet footer schema. A corrupt file raises an error naming it.

    One footer per write is read through the session's file systems. Spark then infers the schema
    of each distinct footer, so it runs only one job per layout.
    """
    writes = [write for file in files for write in file.writes()]
    uri_by_store = {urlsplit(write.uri)[:2]: write.uri for write in writes}
    fs_by_store = {store: FileSystem(spark, uri) for store, uri in uri_by_store.items()}

    def read_footer_schema(write: RawFile) -> str:
        try:
            return fs_by_store[urlsplit(write.uri)[:2]].parquet_columns(
                write.pieces[0].uri
            )
        except (Py4JJavaError, PySparkException) as error:
            raise UnreadableFileError(
                f"{write} is not a readable Parquet file"
            ) from error

    def infer_schema(write: RawFile) -> StructType:
        return read_parquet(spark, write.pieces[0].uri).schema

    by_footer = defaultdict(list)
    by_schema = defaultdict(list)
    for write, footer_schema in zip(
        writes, map_in_parallel(read_footer_schema, writes)
    ):
        by_footer[footer_schema].append(write)
    schemas = run_concurrently(
        spark, (partial(infer_schema, group[0]) for group in by_footer.values())
    )
    for schema, group in zip(schemas, by_footer.values()):
        by_schema[schema].extend(group)
    return [Layout(schema, tuple(group)) for schema, group in by_schema.items()]


def find_layouts(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[Layout]:
    """List a folder's raw files and group them by layout."""
    return group_by_layout(spark, list_raw_files(spark, folder, names))


def scan_layouts(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[DataFrame]:
    """Read a folder's raw rows into one DataFrame per layout. Raises if there are no files."""
    layouts = find_layouts(spark, folder, names)
    if not layouts:
        raise FileNotFoundError(f"{folder} holds no .parquet file")
    return [layout.scan(spark) for layout in layouts]


def read_raw_trips(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read a raw folder as processed trips, prepending the raw columns in ``keep``.

    ``keep`` may also include ``source_file``. Returns an empty DataFrame if there are no files.
    """
    return read_trip_files(spark, list_raw_files(spark, folder, names), keep)


def read_trip_files(
    spark: SparkSession, files: Sequence[RawFile], keep: Sequence[str] = ()
) -> DataFrame:
    """Read the given raw files as processed trips, regardless of their layouts."""
    if not files:
        null_cols = (
            lit(None).cast("string" if n == SOURCE_FILE else "void").alias(n)
            for n in keep
        )
        return empty_table(spark, PROCESSED_SCHEMA).select(*null_cols, "*")
    required_cols = [name for name in (*keep, *PUBLISHED_FIELDS) if name != SOURCE_FILE]
    scan = Layout.scan_with_source if SOURCE_FILE in keep else Layout.scan
    return to_processed(
        [
            scan(layout, spark, required_cols)
            for layout in group_by_layout(spark, files)
        ],
        keep,
    )


def read_raw_zone(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw folder into one DataFrame with all columns, each cast to its widest stored type."""
    return union_by_name(scan_layouts(spark, folder, names))


def describe_raw_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the column count, row count and pickup time range of each raw file."""
    layouts = find_layouts(spark, folder, names)
    column_counts = {
        file.name: len(layout.schema)
        for layout in sorted(layouts, key=lambda layout: len(layout.schema))
        for file in layout.files
    }
    raw_dfs = [
        layout.scan_with_source(spark, list(PUBLISHED_FIELDS)) for layout in layouts
    ]
    keep = [SOURCE_FILE]
    trips_df = (
        to_processed(raw_dfs, keep) if raw_dfs else read_trip_files(spark, [], keep)
    )
    stats_df = trips_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    files_df = create_local_dataframe(
        spark, column_counts.items(), "source_file string, column_count int"
    )
    return files_df.join(stats_df, SOURCE_FILE, "left").fillna({"row_count": 0})
