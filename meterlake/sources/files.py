"""File utilities that work on any file system Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fail on corrupt or missing files, regardless of the session configuration.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# File system calls mostly wait on network I/O, so many are run concurrently.
CONCURRENT_CALLS = 32

# Parquet footer metadata key under which Spark stores its schema.
SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder in a file system listing."""

    uri: str
    is_folder: bool
    modified_millis: int
    size: int

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry."""
        return self.name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``, using the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(uri).getFileSystem(self._settings)

    def _path(self, uri: str) -> JavaObject:
        return self._path_class(str(uri))

    def qualify(self, uri: str) -> str:
        """Return the absolute, normalised path, including its scheme."""
        return self._fs.makeQualified(self._path(uri)).toString()

    def exists(self, uri: str) -> bool:
        return self._fs.exists(self._path(uri))

    def describe(self, uri: str) -> FileEntry:
        if not self.exists(uri):
            raise FileNotFoundError(uri)
        return _to_file_entry(self._fs.getFileStatus(self._path(uri)))

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. A missing folder gives an empty list."""
        if not self.exists(folder):
            return []
        return sorted(
            map(_to_file_entry, self._fs.listStatus(self._path(folder))),
            key=lambda e: e.name,
        )

    def data_files(self, entry: FileEntry) -> list[FileEntry]:
        """Recursively list a folder's non-hidden files, or just the entry if it is a file."""
        if not entry.is_folder:
            return [entry]
        visible = (child for child in self.entries(entry.uri) if not child.is_hidden)
        return [file for child in visible for file in self.data_files(child)]

    def read(self, uri: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(uri))) as stream:
            return bytes(stream.readAllBytes())

    def parquet_columns(self, uri: str) -> str:
        """Return the schema in a Parquet footer as a string that can be compared for equality."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._settings, self._path(uri)).getFileMetaData()
        spark_schema = footer.getKeyValueMetaData().get(SPARK_SCHEMA_KEY)
        return f"{footer.getSchema().toString()} {spark_schema}"

    def make_folder(self, uri: str) -> None:
        if not self._fs.mkdirs(self._path(uri)):
            raise OSError(f"could not create {uri}")

    def touch(self, uri: str) -> None:
        """Create an empty file and its parent folders, unless the file already exists."""
        self._fs.createNewFile(self._path(uri))

    def write(self, uri: str, content: bytes) -> None:
        """Write a small file, creating parent folders as needed."""
        with closing(self._fs.create(self._path(uri))) as stream:
            stream.write(content)

    def rename(self, uri: str, new_uri: str) -> None:
        if not self._fs.rename(self._path(uri), self._path(new_uri)):
            raise OSError(f"could not move {uri} to {new_uri}")

    def move_contents(self, source: str, target: str) -> None:
        """Merge one folder into another without overwriting, moving data before hidden metadata."""

        def move_entry(entry: FileEntry) -> None:
            new_uri = f"{target}/{entry.name}"
            if not self.exists(new_uri):
                self.rename(entry.uri, new_uri)
            elif entry.is_folder:
                self.move_contents(entry.uri, new_uri)

        entries = self.entries(source)
        data_entries = [entry for entry in entries if not entry.is_hidden]
        sequential_entries = [entry for entry in entries if entry.is_hidden]
        if len(data_entries) > CONCURRENT_CALLS:
            map_in_parallel(move_entry, data_entries)
        else:
            sequential_entries = data_entries + sequential_entries
        for entry in sequential_entries:
            move_entry(entry)


class ManagedFolder(FileSystem):
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent)
        self.uri = self.qualify(f"{parent}/{label}-{uuid.uuid4().hex}")
        self.make_folder(self.uri)

    def remove(self) -> None:
        self._fs.delete(self._path(self.uri), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.uri))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files (0 if none) without running a Spark job."""
    uris = df.inputFiles()
    uri_by_store = {urlsplit(uri)[:2]: unquote(uri) for uri in uris}
    fs_by_store = {
        store: FileSystem(df.sparkSession, uri) for store, uri in uri_by_store.items()
    }

    def get_file_size(uri: str) -> int:
        return fs_by_store[urlsplit(uri)[:2]].describe(unquote(uri)).size

    return sum(map_in_parallel(get_file_size, uris))


def map_in_parallel(
    func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a file system call for each item in a thread pool and return the results in order."""
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def require_outside(spark: SparkSession, target: str, *protected_uris: str) -> None:
    """Raise ``ValueError`` if the overwrite target equals or contains a protected path."""
    prefix = FileSystem(spark, target).qualify(target).rstrip("/") + "/"
    for uri in protected_uris:
        if (FileSystem(spark, uri).qualify(uri) + "/").startswith(prefix):
            raise ValueError(f"replacing {target} would destroy {uri}")


def escape_glob(uri: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in uri)


def read_parquet(
    spark: SparkSession,
    *uris: str,
    schema: StructType | str | None = None,
    **options: bool | str,
) -> DataFrame:
    """Read Parquet paths without glob expansion, failing on corrupt or missing files."""
    reader = spark.read.options(**STRICT_READ_OPTIONS, **options)
    return (reader.schema(schema) if schema else reader).parquet(
        *map(escape_glob, uris)
    )


def _to_file_entry(status: JavaObject) -> FileEntry:
    uri = status.getPath().toString()
    return FileEntry(
        uri, status.isDirectory(), status.getModificationTime(), status.getLen()
    )
