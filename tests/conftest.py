"""Pytest fixtures for a shared local Spark session and isolated per-test storage."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from gridclime.operators.joins import BROADCAST_BYTES, PAIRS_PER_TASK
from gridclime.operators.nearest import POINTS_PER_TILE
from gridclime.session import build_session
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse
from tests.builders import session_settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Each Hypothesis example runs Spark jobs, so limit the number of examples and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Force small inputs through the large-scale code paths: no broadcast joins, many hot keys and many tiles."""
    limits = {
        BROADCAST_BYTES: -1,
        PAIRS_PER_TASK: 20,
        POINTS_PER_TILE: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_path(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
