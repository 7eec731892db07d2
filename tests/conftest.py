"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from emberwatch.session import build_session
from emberwatch.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emberwatch-test-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """The small data set, and its copy holding nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="emberwatch-run-")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
