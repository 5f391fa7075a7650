"""End-to-end tests for every CLI command."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake import cli
from meterlake.reports import queries
from meterlake.sources import catalog, feed
from tests.compare import assert_same_rows

# {new} is a fresh directory for each command; the other placeholders come from the `lake` fixture.
COMMAND_LINES = [
    "ingest {landing} {new}",
    "history {raw}",
    "etl {raw} {new}",
    "validate {raw} {new}/clean {new}/rejected --period 2023:2",
    "table {processed} --table {table}",
    "explore {processed}",
    "append {landing} {new} --table {table}_appended",
    "add-columns {landing} {new} trip_distance tip_amount",
    "replace {landing} {new}",
    "backfill {landing} {new} 2023 2",
    "merge {landing} {new}",
    "summary {landing} {new}",
    "compact {processed} --target-mb 64",
    "report robust_amount_fit {raw} --from-raw",
    "distinct-values {raw} {new}",
    "check-schemas {landing} {landing}/main.parquet",
    "check-columns {raw}",
    "check-conversion {raw}",
    "check-deliveries {landing}",
    "check-restatement {odd} --log {odd}/deliveries.parquet",
    "check-strays {landing}",
    "check-reissues {odd} --log {odd}/deliveries.parquet",
    "check-published {landing} {processed}",
    "stream-trips {new}/out {new}/checkpoint {landing}/old.parquet {landing}/main.parquet",
    "stream-trips {new}/out {new}/checkpoint {raw}",
    "stream-distinct {new}/out {new}/checkpoint {landing}/main.parquet",
    "stream-late {odd}/deliveries.parquet {new}/a {new}/b {new}/c {odd}/tripdata_later.parquet",
    "stream-text {new}/out {new}/rejected {new}/checkpoint {odd}/tripdata_text.parquet",
    "stream-monthly {new}/out {new}/checkpoint {landing}/main.parquet",
    "stream-sliding {new}/out {new}/checkpoint {landing}/main.parquet",
    "stream-hours {new}/out {new}/checkpoint {landing}/main.parquet --wait-hours 2",
]


def run(spark, line):
    cli.run_command(spark, cli.build_parser().parse_args(line.split()))


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory):
    """Run the full pipeline on Parquet files that have no delivery IDs or delivery log."""
    dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("landing", "raw", "processed")
    }
    for name, table in (("old", feed.JANUARY), ("main", feed.MAIN)):
        arrow_table = pq.read_table(Path(odd_dir, table)).drop_columns("delivery_id")
        pq.write_table(arrow_table, dirs["landing"] / f"{name}.parquet")
    with catalog.scratch_table_name(spark) as table:
        run(
            spark,
            "run {landing} {raw} {processed} --table {table}".format(
                **dirs, table=table
            ),
        )
        yield {**dirs, "table": table, "odd": odd_dir}


def test_all_commands_are_covered():
    assert {"run", *(line.split()[0] for line in COMMAND_LINES)} == cli.COMMANDS.keys()


@pytest.mark.parametrize("line", COMMAND_LINES, ids=lambda line: line.split()[0])
def test_command_produces_output(spark, lake, tmp_path, capsys, line):
    run(spark, line.format(**lake, new=tmp_path))
    if "{new}" in line:
        assert list(tmp_path.rglob("part-*.parquet"))
    elif not line.startswith(("table", "compact")):
        assert capsys.readouterr().out.count("\n|") > 1


def test_report_on_published_dataset_matches_report_on_raw_tables(
    spark, lake, tmp_path
):
    for name in ("monthly_avg_amount", "hourly_avg_passengers", "daily_revenue_trend"):
        run(spark, f"--output {tmp_path / name} report {name} {lake['processed']}")
        expected_df = getattr(queries, name)(spark, lake["odd"])
        actual_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_load_refreshes_default_table_when_location_matches(spark, lake, tmp_path):
    run(spark, f"table {tmp_path}")
    try:
        run(spark, f"merge {lake['landing']} {tmp_path}")
        assert_same_rows(
            spark.table(catalog.DEFAULT_TABLE), spark.read.parquet(str(tmp_path))
        )
    finally:
        spark.sql(f"DROP TABLE {catalog.DEFAULT_TABLE}")


def test_report_error_names_missing_raw_column(spark, lake):
    with pytest.raises(SystemExit, match="trip_distance"):
        run(spark, f"report trip_segments {lake['processed']}")
