"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from streamkit.session import RECOMMENDED_CONF


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="streamkit-test-")
    builder = (SparkSession.builder.master("local[4]").appName("streamkit-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="streamkit-run-")
