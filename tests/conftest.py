"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from scorebox.session import start_session
from scorebox.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """A session that simulates cluster scale with low AQE thresholds and auto-broadcast off."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to about 100,000 realistic deliveries and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset ten times the size of `sample`, for accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates and malformed documents."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), parts=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def broadcasts(monkeypatch) -> Mock:
    """A spy that records every call to `F.broadcast`."""
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    return broadcast
