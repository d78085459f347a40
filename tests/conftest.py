"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from followgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", app_name="followgraph-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
