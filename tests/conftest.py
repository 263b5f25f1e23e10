"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetstream.session import build_session, ensure_work_root


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="fleetstream-tests-")
    s = build_session("local[4]", app_name="fleetstream-tests", shuffle_partitions=8,
                      extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_work_root(s, os.path.join(scratch, "work"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")


def _norm(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1e6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (False, "float", float(f"{x:.6g}"))
    if isinstance(x, tuple):
        return (x is None, "tuple", tuple(_sort_key(y) for y in x))
    return (x is None, str(type(x)), x if x is not None else 0)


def rows_of(records) -> list[tuple]:
    """Rows normalised for comparison (instants as epoch microseconds) and
    sorted; floats compare with a relative tolerance, see :func:`same`."""
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def same(a, b) -> bool:
    """Equality of normalised values with floats within 1e-9 relative."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert same(g, w), (g, w)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(sql: str, tables_dir: str, names: list[str]) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return rows_of(con.sql(sql).fetchall())
