"""Shared fixtures: one local Spark session and the folder of test data sets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from tidemark.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    extra = {"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "8g"}
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=4, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir(tmp_path):
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result equals the DuckDB result of ``sql`` over ``folder``, as a multiset."""
    expected = duck(folder).execute(sql).fetchall()
    actual = [tuple(r) for r in spark_df.collect()]
    got, want = normalized(actual), normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
