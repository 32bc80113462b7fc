"""Shared fixtures: one local Spark session and the folder of delivered test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from zestline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="zestline-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "6g",
    })
    yield session
    session.stop()


@pytest.fixture()
def lake_dir() -> str:
    return tempfile.mkdtemp(prefix="zestline-lake-")
