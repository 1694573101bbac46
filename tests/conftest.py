"""Shared fixtures: one local Spark session and helpers to build small raw logs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from failure_analytics.plans.inputs import OUTPUT_DIR_CONF
from failure_analytics.sources.logs import LOG_COLUMNS, RAW_SCHEMA

# The folder that holds the sf0.001, sf0.01, sf0.1 and odd table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("failure-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(OUTPUT_DIR_CONF, os.path.join(scratch, "output"))
    yield session


GOOD_ROW = {
    "Timestamp": "2025-01-06 10:00:00",
    "Device_ID": "DEV_001_0001",
    "Batch_ID": "Batch_01",
    "Test_Name": "Timing_Margin",
    "Voltage": "1.05",
    "Temperature": "65.0",
    "Frequency": "2.4",
    "Result": "PASS",
    "Error_Code": None,
    "Execution_Time": "150.0",
}


def raw_rows(spark, rows):
    """A raw log built from dicts; unspecified columns take the values of a valid row."""
    full = [tuple({**GOOD_ROW, **r}[c] for c in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def clean_rows(spark, rows):
    """A clean log built from dicts with typed values."""
    from failure_analytics.operators.cleaning import CLEAN_SCHEMA
    import datetime as dt

    base = {
        "Timestamp": dt.datetime(2025, 1, 6, 10, 0, 0),
        "Device_ID": "DEV_001_0001",
        "Batch_ID": "Batch_01",
        "Test_Name": "Timing_Margin",
        "Voltage": 1.05,
        "Temperature": 65.0,
        "Frequency": 2.4,
        "Result": "PASS",
        "Error_Code": "",
        "Execution_Time": 150.0,
    }
    full = [tuple({**base, **r}[c] for c in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)
