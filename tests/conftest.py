"""Shared fixtures: one local Spark session and DuckDB connections over the test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from tessera.session import build_session
from tessera.sources.tables import SERVICE_TABLES
from tests import tables as T


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tessera-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SERVICE_TABLES:
        file = os.path.join(path, f"{table}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file}')")
    return con
