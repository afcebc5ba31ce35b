"""Shared fixtures: one local Spark session, the test data folder, a DuckDB oracle."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from crashlens.schema import SCHEMAS
from crashlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(master="local[*]", shuffle_partitions=8, checkpoint_dir=str(shared))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every crash table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, root: str, ordered: bool = False) -> None:
    """The DataFrame holds the same rows as ``sql`` over ``root`` (as a multiset, or in order)."""
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = rows_of(df)
    assert df.columns == names
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
