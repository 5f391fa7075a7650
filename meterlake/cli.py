"""Ingest, publish, validate and analyse taxi trip records. Paths may be any URI Spark can access."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, demand, party_size, prices, segments
from meterlake.period import ANALYSIS_PERIOD, Period
from meterlake.plans import (
    analysis,
    append,
    compaction,
    etl,
    ingest,
    reissue,
    summary,
    widening,
)
from meterlake.quality import completeness, profile, raw_files
from meterlake.quality import deliveries as delivery_checks
from meterlake.quality import trips as trip_checks
from meterlake.reports import (
    amounts,
    distributions,
    estimates,
    passengers,
    previews,
    routes,
)
from meterlake.schema import CHARGE_COLUMNS
from meterlake.session import build_session
from meterlake.sources import catalog, raw
from meterlake.sources.dataset import read_dataset, read_period
from meterlake.sources.files import FileSystem, require_outside
from meterlake.sources.landing import open_landing_zone
from meterlake.streaming import closed_hours, live_reports, loads
from meterlake.streaming.runner import stream_files

ZONES = ("pulocationid", "dolocationid")

# Reports over one period and over all dates, each mapped to the unpublished columns it requires.
PERIOD_REPORTS = {
    amounts.monthly_avg_amount: (),
    amounts.monthly_revenue_rollup: (),
    amounts.daily_revenue_trend: (),
    amounts.amount_by_passenger_count: (),
    passengers.weekday_hour_profile: (),
    distributions.monthly_distribution_shift: (),
    estimates.approx_measure_quantiles: (),
    previews.ordered_preview: (),
    previews.chart_sample: (),
    routes.zone_pair_flows: ZONES,
    completeness.vendor_feed_gaps: (),
    completeness.unusual_days: (),
    trip_checks.cleaned_monthly_avg_amount: (),
    prices.clipped_monthly_avg_amount: (),
    prices.robust_amount_fit: ("trip_distance",),
    prices.mix_adjusted_monthly_amount: ZONES,
    prices.amount_prediction: prices.PREDICTION_INPUTS,
    party_size.passenger_count_imputation: ("pulocationid",),
    demand.hourly_demand_forecast: (),
    segments.trip_segments: ("trip_distance",),
}
ALL_DATES_REPORTS = {
    passengers.hourly_avg_passengers: (),
    passengers.daily_avg_passengers: (),
    passengers.day_hour_avg_passengers: (),
    passengers.passengers_on_board: (),
    distributions.describe_measures: (),
    distributions.describe_amount_by_zone: ("pulocationid",),
    distributions.duration_by_hour: (),
    distributions.measure_histogram: (),
    distributions.amount_duration_density: (),
    distributions.correlation_matrix: (),
    distributions.rank_correlation_matrix: ("trip_distance",),
    estimates.approx_frequent_amounts: (),
    estimates.sampled_hourly_avg_passengers: (),
    trip_checks.repeated_trips: ("delivery_id",),
    trip_checks.reversal_matching: (),
    trip_checks.total_amount_check: ("delivery_id", *CHARGE_COLUMNS),
    trip_checks.amount_outliers: ("delivery_id", "pulocationid"),
    anomalies.trip_anomaly_scores: anomalies.ANOMALY_INPUTS,
}
REPORTS = {report.__name__: report for report in (*PERIOD_REPORTS, *ALL_DATES_REPORTS)}

# Shared argparse definitions, looked up by the parameter names of each command handler.
ARGUMENTS = {
    "landing": {"help": "the folder that files land in"},
    "raw_zone": {"help": "a folder of raw .parquet files"},
    "processed": {"help": "the dataset partitioned by year and month"},
    "quarantine": {"help": "the folder for rejected rows"},
    "late": {"help": "the folder for late trips"},
    "folder": {"help": "the folder that holds the stored result"},
    "checkpoint": {"help": "the folder in which this stream remembers its progress"},
    "sources": {"nargs": "+", "help": "folders, patterns or files, of any layouts"},
    "columns": {"nargs": "+", "help": "the raw columns to publish from now on"},
    "delivery_log": {"help": "the delivery log"},
    "like": {"help": "a file with the expected schema"},
    "year": {"type": int},
    "month": {"type": int},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "trips": {
        "help": "the processed dataset, or with --from-raw a folder of raw files"
    },
    "--from-raw": {
        "action": "store_true",
        "help": "read raw files, which have all columns",
    },
    "--log": {"help": "the delivery log; without it each file is one delivery"},
    "--table": {"help": f"the external table; default: {catalog.DEFAULT_TABLE}"},
    "--with-source": {
        "action": "store_true",
        "help": "also publish each trip's file name",
    },
    "--period": {
        "type": Period.parse,
        "default": ANALYSIS_PERIOD,
        "help": "default: %(default)s",
    },
    "--target-mb": {"type": int, "default": 128, "help": "default: %(default)s"},
    "--wait-hours": {"type": int, "default": 24, "help": "default: %(default)s"},
}

Command = Callable[..., DataFrame | None]
COMMANDS: dict[str, Command] = {}


def command(name: str) -> Callable[[Command], Command]:
    """Register a subcommand handler that takes a Spark session and parameters from ``ARGUMENTS``."""
    return lambda handler: COMMANDS.setdefault(name, handler)


@command("run")
def _run(spark, landing, raw_zone, processed, table, period, log):
    """Ingest, transform and publish trips, then report the monthly averages."""
    table = table or catalog.DEFAULT_TABLE
    return analysis.landing_to_report(
        spark, landing, raw_zone, processed, table, period, log
    )


@command("ingest")
def _ingest(spark, landing, raw_zone, log):
    """Ingest each landed file into the raw zone exactly once."""
    ingest.ingest_once(spark, landing, raw_zone, log)


@command("history")
def _history(spark, raw_zone):
    """List the files ingested into a raw zone, with their row counts."""
    return ingest.read_ingested_files(spark, raw_zone)


@command("etl")
def _etl(spark, raw_zone, processed, table, with_source):
    """Overwrite the processed dataset with the rows from the raw files."""
    etl.run_etl(spark, raw_zone, processed, table=table, with_source=with_source)


@command("validate")
def _validate(spark, raw_zone, processed, quarantine, period, table):
    """Like etl, but quarantine invalid trips."""
    etl.validate_and_quarantine(
        spark, raw_zone, processed, quarantine, period, table=table
    )


@command("table")
def _table(spark, processed, table):
    """Create the external table if it doesn't exist, and register its partitions."""
    catalog.declare_table(spark, processed, table or catalog.DEFAULT_TABLE)


@command("explore")
def _explore(spark, processed, period):
    """Show the schema, ten rows, and the monthly and hourly reports."""
    return analysis.explore(spark, processed, period)


@command("append")
def _append(spark, landing, processed, table, log):
    """Append files that have not been loaded yet."""
    append.append_new_files(open_landing_zone(spark, landing, log), processed, table)


@command("add-columns")
def _add_columns(spark, landing, processed, columns, table, log):
    """Like append, but publish more raw columns from now on."""
    widening.add_published_columns(
        open_landing_zone(spark, landing, log), processed, columns, table
    )


@command("replace")
def _replace(spark, landing, processed, table, log):
    """Append new files and replace reissued ones."""
    reissue.replace_reissued_files(
        open_landing_zone(spark, landing, log), processed, table
    )


@command("backfill")
def _backfill(spark, landing, processed, year, month, table, log):
    """Rebuild one monthly partition from the current files."""
    reissue.backfill_month(
        open_landing_zone(spark, landing, log), processed, year, month, table
    )


@command("merge")
def _merge(spark, landing, processed, table, log):
    """Merge overlapping deliveries, inserting only trips missing from the dataset."""
    append.merge_unseen_trips(
        open_landing_zone(spark, landing, log).select().trips(), processed, table
    )


@command("summary")
def _summary(spark, landing, folder, log):
    """Update the stored monthly summary from new and reissued files."""
    summary.update_monthly_summary(open_landing_zone(spark, landing, log), folder)
    return summary.read_monthly_summary(spark, folder)


@command("compact")
def _compact(spark, processed, target_mb, table):
    """Compact the small files in each monthly partition."""
    compaction.compact_partitions(spark, processed, target_mb * 2**20, table)


@command("report")
def _report(spark, name, trips, from_raw, period):
    """Run a report, check or model on stored trips."""
    report = REPORTS[name]
    extra_columns = {**PERIOD_REPORTS, **ALL_DATES_REPORTS}[report]
    if from_raw:
        df = raw.read_raw_trips(spark, trips, keep=extra_columns)
        df = df.where(period.covers_pickup()) if report in PERIOD_REPORTS else df
    elif extra_columns:
        raise SystemExit(
            f"{name} needs {', '.join(extra_columns)}: pass the raw zone and --from-raw"
        )
    elif report in PERIOD_REPORTS:
        df = read_period(spark, trips, period)
    else:
        df = read_dataset(spark, trips)
    return report(df, period) if "period" in _parameters(report) else report(df)


@command("distinct-values")
def _distinct_values(spark, raw_zone, folder, period):
    """Store daily sketches, and estimate distinct pickup times, amounts and routes."""
    require_outside(spark, folder, raw_zone)
    trips = raw.read_raw_trips(spark, raw_zone, keep=ZONES).where(
        period.covers_pickup()
    )
    estimates.store_daily_sketches(trips, folder)
    return estimates.approx_distinct_values(spark, folder)


@command("check-schemas")
def _check_schemas(spark, raw_zone, like):
    """Check every raw file for schema drift against a reference file."""
    expected_schema = spark.read.parquet(like).schema
    return raw_files.detect_schema_drift(
        spark, raw.find_layouts(spark, raw_zone), expected_schema
    )


@command("check-columns")
def _check_columns(spark, raw_zone):
    """Profile every column of every delivery in a raw zone."""
    return profile.column_profile(raw.scan_layouts(spark, raw_zone))


@command("check-conversion")
def _check_conversion(spark, raw_zone):
    """Count the values in a raw zone that type conversion turns into null."""
    return raw_files.count_conversion_failures(raw.scan_layouts(spark, raw_zone))


@command("check-deliveries")
def _check_deliveries(spark, landing, log):
    """Show the version of each delivery, or why it is never loaded."""
    landing_zone = open_landing_zone(spark, landing, log)
    return delivery_checks.delivery_outcomes(
        landing_zone.select().trips(), landing_zone.log
    )


@command("check-strays")
def _check_strays(spark, landing, log):
    """Show the months that each landed file's trips belong to."""
    landing_zone = open_landing_zone(spark, landing, log)
    return delivery_checks.stray_trips_by_file(
        landing_zone.select().trips(), landing_zone.log
    )


@command("check-reissues")
def _check_reissues(spark, landing, log):
    """Show the trips that reissued files changed."""
    landing_zone = open_landing_zone(spark, landing, log)
    return delivery_checks.reissue_diff(landing_zone.select().trips(), landing_zone.log)


@command("check-restatement")
def _check_restatement(spark, landing, log):
    """Show how reissued files change the monthly average amounts."""
    landing_zone = open_landing_zone(spark, landing, log)
    return delivery_checks.restated_monthly_avg_amount(
        landing_zone.select().trips(), landing_zone.log
    )


@command("check-published")
def _check_published(spark, landing, processed, log):
    """Reconcile the published dataset with the current files, and list the months that differ."""
    landing_zone = open_landing_zone(spark, landing, log)
    published = read_dataset(spark, processed)
    return delivery_checks.reconcile(
        published, landing_zone.select().trips(), landing_zone.log
    )


@command("stream-trips")
def _stream_trips(spark, processed, checkpoint, sources, table):
    """Append trips from newly landed files."""
    loads.load_trips(stream_files(spark, sources), processed, checkpoint, table)


@command("stream-distinct")
def _stream_distinct(spark, processed, checkpoint, sources, table):
    """Append new trips, deduplicated against all previously seen trips."""
    loads.load_distinct_trips(
        stream_files(spark, sources), processed, checkpoint, table
    )


@command("stream-late")
def _stream_late(spark, delivery_log, processed, late, checkpoint, sources, table):
    """Append new trips, routing those that predate their file's month to the late folder."""
    files = stream_files(spark, sources)
    log = spark.read.parquet(delivery_log)
    loads.route_late_trips(files, log, processed, late, checkpoint, table)


@command("stream-text")
def _stream_text(spark, processed, quarantine, checkpoint, sources, table):
    """Append new text exports, and quarantine malformed rows."""
    files = stream_files(spark, sources)
    loads.load_with_quarantine(files, processed, quarantine, checkpoint, table)


@command("stream-monthly")
def _stream_monthly(spark, folder, checkpoint, sources, period):
    """Update the monthly average amounts."""
    live_reports.update_monthly_amounts(
        stream_files(spark, sources), folder, checkpoint, period
    )
    return live_reports.read_monthly_amounts(spark, folder)


@command("stream-sliding")
def _stream_sliding(spark, folder, checkpoint, sources):
    """Update trip and passenger metrics over a one-hour window that slides every 15 minutes."""
    live_reports.update_sliding_passengers(
        stream_files(spark, sources), folder, checkpoint
    )
    return live_reports.read_sliding_passengers(spark, folder)


@command("stream-hours")
def _stream_hours(spark, folder, checkpoint, sources, wait_hours):
    """Publish the hourly windows whose allowed lateness has expired."""
    closed_hours.publish_closed_hours(
        stream_files(spark, sources), folder, checkpoint, wait_hours
    )
    return closed_hours.read_hours(spark, folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="or print this many of its rows"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in _parameters(handler):
            argument = (
                parameter
                if parameter in ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and write or print its result if it has one."""
    handler = COMMANDS[args.command]
    if "table" in args and args.table is None:
        args.table = _default_table_over(spark, args.processed)
    result = handler(spark, *(getattr(args, name) for name in _parameters(handler)))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    with build_session(args.master, args.hive) as spark:
        run_command(spark, args)


def _default_table_over(spark: SparkSession, folder: str) -> str | None:
    """Return the default table if located at ``folder``, so loads update it without ``--table``."""
    location = catalog.get_table_location(spark, catalog.DEFAULT_TABLE)
    return (
        catalog.DEFAULT_TABLE
        if location == FileSystem(spark, folder).qualify(folder)
        else None
    )


def _parameters(func: Callable) -> list[str]:
    """Return a function's parameter names, excluding the first."""
    return list(inspect.signature(func).parameters)[1:]
