"""Shared fixtures: one local Spark session, test tables, a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from segwise.session import build_session

TABLES = ["customer_transactions", "transaction_csv_lines", "segment_csv_lines",
          "segment_actions", "orders", "lineitem", "part", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="segwise-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="segwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison with a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a_sorted = sorted((tuple(r) for r in actual), key=_key)
    e_sorted = sorted((tuple(r) for r in expected), key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                if hasattr(y, "__float__") and not isinstance(y, (int, bool)) and x is not None:
                    assert float(x) == float(y), (a, e)
                else:
                    assert x == y, (a, e)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
