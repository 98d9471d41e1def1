"""Shared fixtures: a local Spark session and the folders of the generated tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLE_NAMES = ("market_orders", "order_items", "customers", "products", "sellers")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("martlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="martlens-test-")
