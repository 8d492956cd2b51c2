"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.scaling.joins import BROADCAST_LIMIT
from shelfcast.scaling.ordered_groups import MIN_SEGMENT_ROWS_KEY
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.warehouse import Warehouse
from tests import awkward
from tests.support import settings, write_tables


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Use a time zone with DST to verify that results don't depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest retail sample dataset."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a sample large enough that sketch results are approximate."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write an empty version of every table and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), ())
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample_sales(spark, sample_dir):
    return read_sales(spark, sample_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def as_if_huge(spark):
    """Force small tables through the code paths for skewed keys and data too large to broadcast."""
    with settings(spark, {MIN_SEGMENT_ROWS_KEY: 1, BROADCAST_LIMIT: -1}):
        yield
