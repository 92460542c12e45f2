"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from fleetscope.session import build_session
from fleetscope.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "fleetscope-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Run reference SQL in DuckDB with every telemetry table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Multiset equality with a relative tolerance for floats."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=lambda r: tuple(repr(x) if not isinstance(x, float) else "%.6e" % x for x in r))
    e = sorted(expected, key=lambda r: tuple(repr(x) if not isinstance(x, float) else "%.6e" % x for x in r))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            x, y = _norm(x), _norm(y)
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)
