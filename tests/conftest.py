"""Session-scoped fixtures for the SparkSession, sample data and edge-case tables."""

import os
from pathlib import Path

import pytest

from shelfwatch.session import local_session
from tests.odd_tables import edge_case_tables
from tests.support import write_tables

SPARK_SETTINGS = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[4,2]",
    # A time zone far from UTC exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())
