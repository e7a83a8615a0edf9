"""Shared fixtures for the Spark session and test data directories."""

import logging
import os

import pytest

from flatgauge.session import build_session
from tests.odd_data import write_edge_case_dataset

# The C1 compiler and serial garbage collector are faster for the hundreds of tiny queries in this suite.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset large enough for models to reach their usual accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return the path to a copy of the small dataset with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "flatgauge")
    return caplog
