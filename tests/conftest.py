"""Shared fixtures: one local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders; TEST_SF picks one of them (default sf0.001).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="dwellstat-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("dwellstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch_dir}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch_dir}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return f"{data_root}/{os.environ.get('TEST_SF', 'sf0.001')}"
