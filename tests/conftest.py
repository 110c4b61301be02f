"""Shared fixtures: one local Spark session and DuckDB connections over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from kassabok.session import DEFAULT_CONF


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("kassabok-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def mid_root() -> str:
    return f"{data_dir()}/sf0.01"
