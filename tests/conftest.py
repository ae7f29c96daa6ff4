"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the small odd-row copy."""
    if scale == "odd":
        return os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd") if not os.path.isdir(os.path.join(DATA_ROOT, "odd")) else os.path.join(DATA_ROOT, "odd")
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


