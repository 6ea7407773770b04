"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import world
from tests.rows import add_rows
from tests.support import LARGE_SCALE_CONF, local_session, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic, moderately sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def world_rows() -> dict[str, list[dict]]:
    return world.build_tables()


@pytest.fixture(scope="session")
def world_dir(spark, world_rows, tmp_path_factory) -> str:
    """Write each edge-case table from :mod:`tests.world` as two files and return the directory."""
    data_dir = tmp_path_factory.mktemp("world")
    for file_index in (0, 1):
        add_rows(
            data_dir, **{name: rows[file_index::2] for name, rows in world_rows.items()}
        )
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
