"""Schema evolution: publish additional raw columns without reloading historical data."""

from __future__ import annotations

import io
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from meterlake.operators.conform import require_columns, union_by_name
from meterlake.plans.append import append_new_files, read_loaded_parts
from meterlake.schema import PARTITION_COLUMNS, PUBLISHED_FIELDS
from meterlake.sources.dataset import COLUMNS_FOLDER, get_published_schema
from meterlake.sources.files import FileSystem
from meterlake.sources.landing import PART_SCHEMA, LandingZone
from meterlake.sources.raw import group_by_layout
from meterlake.sources.staging import staged_append

# Parquet readers infer a directory's schema from this file, falling back to an arbitrary data file.
SUMMARY_FILE = "_common_metadata"


def add_published_columns(
    landing: LandingZone,
    destination: str,
    columns: Sequence[str],
    table: str | None = None,
) -> None:
    """Add raw columns to an append-loaded dataset, then append new files with the evolved schema.

    Existing files are not rewritten; their rows return null for the new columns, whether read by
    path or through the table. Each column uses the widest type found in the landed files, and is
    populated by later appends, backfills and plain streaming loads. Reruns are idempotent. A full
    reload resets the schema to the seven processed columns.
    """
    spark = landing.spark
    landing = landing.for_job(destination)
    read_loaded_parts(spark, destination)
    published_schema = get_published_schema(spark, destination)
    data_fields = [
        field for field in published_schema if field.name not in PARTITION_COLUMNS
    ]
    existing_columns = {*published_schema.names, *PUBLISHED_FIELDS}
    if new_columns := [
        name
        for name in dict.fromkeys(map(str.lower, columns))
        if name not in existing_columns
    ]:
        data_fields += _raw_fields(landing, new_columns)
        evolved_schema = StructType(
            data_fields + [published_schema[name] for name in PARTITION_COLUMNS]
        )
        with staged_append(spark, destination) as staging_dir:
            schema_path = (
                f"{staging_dir}/{COLUMNS_FOLDER}/{len(evolved_schema):04d}.json"
            )
            FileSystem(spark, staging_dir).write(
                schema_path, evolved_schema.json().encode()
            )

    metadata_buffer = io.BytesIO()
    pq.write_table(
        to_arrow_schema(StructType(data_fields)).empty_table(), metadata_buffer
    )
    FileSystem(spark, destination).write(
        f"{destination}/{SUMMARY_FILE}", metadata_buffer.getvalue()
    )
    append_new_files(landing, destination, table)


def _raw_fields(landing: LandingZone, names: Sequence[str]) -> list[StructField]:
    if reserved := set(names) & set(PART_SCHEMA.names):
        raise ValueError(
            f"{reserved.pop()} describes a delivery, and can't be published"
        )
    scans = [
        layout.scan(landing.spark)
        for layout in group_by_layout(landing.spark, landing.files)
    ]
    merged_schema = union_by_name(scans).schema if scans else StructType()
    require_columns(merged_schema.names, names, landing.folder)
    return [StructField(name, merged_schema[name].dataType) for name in names]
