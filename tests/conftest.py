"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

FEEDS = ("calendar", "suppliers", "inventory", "production", "purchase_orders",
         "sales_forecast", "logistics")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockwise-tests-")
    builder = (SparkSession.builder.master("local[4]")
               .appName("stockwise-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):  # can only be set at the start
        session.stop()
        session = builder.config("spark.checkpoint.dir",
                                 os.path.join(scratch, "checkpoints")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.stockwise.output.dir", os.path.join(scratch, "output"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
