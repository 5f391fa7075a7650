"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from meterlake import build_session
from meterlake.sources import catalog
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with non-default settings to catch jobs that rely on Spark's defaults."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.files.ignoreCorruptFiles": "true",
        "spark.sql.caseSensitive": "true",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", settings=settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Yield an unused table name and drop the table after the test."""
    with catalog.scratch_table_name(spark) as name:
        yield name


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so small tables exercise the large-table code paths."""
    monkeypatch.setattr("meterlake.operators.lookup.BROADCAST_BYTES", 0)
    monkeypatch.setattr("meterlake.operators.lookup.FILTER_KEYS", 0)
    monkeypatch.setattr("meterlake.operators.lookup.HOT_KEYS", 10)
    monkeypatch.setattr("meterlake.operators.bags.COPIES_PER_CHUNK", 3)
