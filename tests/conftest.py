"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import duck_connection


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="riskcdc-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskcdc-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy with NULLs, repeated rows and repeated keys, beside the sf folders."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the sf folders")
    return path


@pytest.fixture(scope="session")
def small_duck(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="riskcdc-test-")
