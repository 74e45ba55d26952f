from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("airfield-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airfield-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="airfield-test-")
