"""Shared fixtures for the Spark session and source folders."""

import os
from itertools import count
from pathlib import Path

import pytest

from sanimart.session import create_session
from tests.datasets import write_source
from tests.messy import MessyDataGenerator


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so run the tests outside UTC.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given rows to a new source folder."""
    counter = count()
    return lambda **rows_by_table: write_source(
        tmp_path / f"source {next(counter)}", **rows_by_table
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "ware house")
