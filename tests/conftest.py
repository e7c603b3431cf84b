"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from shelfcast.session import build_session
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))
