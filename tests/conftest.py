"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from decimal import Decimal

import duckdb
import pytest

from tessera.session import local_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tessera-tests")
    folder = tempfile.mkdtemp(prefix="tessera-test-ckpt-")
    if not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tessera-test-")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with each Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if x[0] == "f":
            return (1, f"{x[1]:.6g}")
        return (1, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
    if a[0] == "f" or b[0] == "f":
        x = a[1] if a[0] in ("f", "v") else None
        y = b[1] if b[0] in ("f", "v") else None
        return x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q), f"row {i} col {j}: {x} != {y}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """The Spark result equals the DuckDB result of ``sql``, ignoring row order."""
    assert_rows_equal([tuple(r) for r in df.collect()], duck_rows(sql, data_dir))
