"""Update published monthly partitions after source files are reissued."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.operators.conform import added_columns, conform_to_published_schema
from meterlake.operators.lookup import Lookup
from meterlake.period import Period
from meterlake.schema import PARTITION_COLUMNS, PROCESSED_SCHEMA, PUBLISHED_FIELDS
from meterlake.sources.catalog import sync_table_partitions
from meterlake.sources.dataset import (
    in_months,
    collect_months,
    get_published_schema,
    read_dataset,
    get_stored_columns,
    write_dataset,
)
from meterlake.sources.deliveries import get_latest_versions
from meterlake.sources.files import FileSystem, require_outside
from meterlake.sources.landing import (
    PART_SCHEMA,
    TRIPS_WITH_LINEAGE_SCHEMA,
    LandingZone,
)
from meterlake.sources.scratch import empty_table
from meterlake.sources.staging import staged_append, staged_change

log = logging.getLogger(__name__)

# Maps delivery parts to partitions. Each change writes a full snapshot to a numbered directory.
INVENTORY_FOLDER = "_ledger/inventory"
INVENTORY_SCHEMA = StructType(
    [*PART_SCHEMA, *(PROCESSED_SCHEMA[name] for name in PARTITION_COLUMNS)]
)


def load_with_lineage(
    landing: LandingZone, destination: str, table: str | None = None
) -> None:
    """Overwrite a dataset with all landed trips, including their source file and delivery ID."""
    require_outside(landing.spark, destination, landing.folder)
    write_dataset(landing.select().trips(), destination)
    sync_table_partitions(landing.spark, destination, table)


def replace_reissued_files(
    landing: LandingZone, destination: str, table: str | None = None
) -> None:
    """Update a dataset with delivery lineage to contain exactly the latest file versions.

    Only partitions with superseded rows are read and rewritten; the others are appended to or left
    unchanged. Retained and new rows are staged as a single change, so nothing is replaced if a new
    version cannot be read in full.
    """
    spark = landing.spark
    landing = landing.for_job(destination)
    inventory, version = _get_or_create_inventory(spark, destination)
    current_deliveries = Lookup.of(landing.current_deliveries(inventory))
    new_parts = landing.select(current_deliveries.table, loaded=inventory)
    stale_months = collect_months(
        inventory.join(current_deliveries.side, "delivery_id", "anti")
    )
    if new_parts or stale_months:
        log.info(
            "rewriting or dropping %d months of %s", len(stale_months), destination
        )
        existing = read_dataset(spark, destination, TRIPS_WITH_LINEAGE_SCHEMA).where(
            in_months(stale_months)
        )
        with staged_change(spark, destination, stale_months) as staging_dir:
            write_dataset(
                current_deliveries.attach(existing, ["delivery_id"]).unionByName(
                    new_parts.trips()
                ),
                staging_dir,
            )
            _write_inventory(
                staging_dir,
                version + 1,
                staging_dir,
                inventory.where(~in_months(stale_months)),
            )
    sync_table_partitions(spark, destination, table)


def backfill_month(
    landing: LandingZone,
    destination: str,
    year: int,
    month: int,
    table: str | None = None,
) -> None:
    """Rebuild one month from the latest version of every file, since any may contain its trips.

    The partition is dropped if no trips are found. Other partitions are unchanged.
    """
    spark = landing.spark
    landing = landing.for_job(destination)
    if set(PART_SCHEMA.names) & set(get_stored_columns(spark, destination)):
        raise ValueError(
            f"{destination} follows its deliveries; reload it or replace files"
        )
    published_schema = get_published_schema(spark, destination)
    extra_columns = added_columns(published_schema)
    current_parts = landing.select(
        get_latest_versions(landing.log), needed=[*PUBLISHED_FIELDS, *extra_columns]
    )
    trips = current_parts.trips(extra_columns).where(
        Period(year, month, month).covers_pickup()
    )
    with staged_change(spark, destination, [(year, month)]) as staging_dir:
        write_dataset(conform_to_published_schema(trips, published_schema), staging_dir)
    sync_table_partitions(spark, destination, table)


def _get_or_create_inventory(
    spark: SparkSession, destination: str
) -> tuple[DataFrame, int]:
    """Return the latest inventory and its version, building it with a one-time scan if missing."""
    versions = FileSystem(spark, destination).entries(
        f"{destination}/{INVENTORY_FOLDER}"
    )
    latest_version = max((int(version.name) for version in versions), default=0)
    if not versions:
        columns = get_stored_columns(spark, destination)
        if columns and "delivery_id" not in columns:
            raise ValueError(f"the rows of {destination} don't name their deliveries")
        with staged_append(spark, destination) as staging_dir:
            _write_inventory(
                staging_dir,
                latest_version,
                destination,
                empty_table(spark, INVENTORY_SCHEMA),
            )
    return (
        read_dataset(
            spark,
            f"{destination}/{INVENTORY_FOLDER}/{latest_version}",
            INVENTORY_SCHEMA,
        ),
        latest_version,
    )


def _write_inventory(
    staging_dir: str, version: int, scan_path: str, existing_entries: DataFrame
) -> None:
    """Stage an inventory snapshot combining ``existing_entries`` with those in ``scan_path``."""
    scanned_entries = read_dataset(
        existing_entries.sparkSession, scan_path, INVENTORY_SCHEMA
    )
    existing_entries.unionByName(scanned_entries).distinct().write.parquet(
        f"{staging_dir}/{INVENTORY_FOLDER}/{version}"
    )
