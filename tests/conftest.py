"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from offerscope.session import build_session
from offerscope.sources.tables import TABLE_COLUMNS, table_path


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "offerscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_COLUMNS:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
