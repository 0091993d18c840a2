"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from curbline.session import build_session
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone other than UTC or New York, since results must not depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "curbline-tests",
        master=f"local[{os.environ.get('TEST_CPUS', '*')}]",
        settings={
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small edge-case tables."""
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a directory of empty tables."""
    return odd_data.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_data.SCHEMAS}
    )
