"""Shared fixtures: one local Spark session and the folder of the scale-factor tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from feedpulse.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedpulse-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    return value


def rows_of(df, digits: int = 6) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples with rounded doubles."""
    out = [tuple(_norm(v, digits) for v in row) for row in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(sql: str, root: str, digits: int = 6) -> list[tuple]:
    """Rows of a DuckDB query over views named after the Parquet tables in ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    res = con.execute(sql).fetchall()
    out = [tuple(_norm(v, digits) for v in row) for row in res]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, root: str, digits: int = 6) -> None:
    got = rows_of(spark_df, digits)
    want = duckdb_rows(sql, root, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
