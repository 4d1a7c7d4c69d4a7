from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from crashlens import schema


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the crash tables of ``base`` registered as views under their names."""
    con = duckdb.connect()
    for t in (*schema.TABLE_NAMES, "reviewed_units", "reviewed_persons"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def plain(value):
    """Rows, structs and lists as tuples, and fractions to ten digits, since sums depend on the order of rows."""
    if isinstance(value, dict):
        value = value.values()
    elif isinstance(value, float):
        return float(f"{value:.10g}")
    elif not isinstance(value, (tuple, list)):
        return value
    return tuple(plain(v) for v in value)


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(plain, rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = sorted_rows(df.collect())
    expected = sorted_rows(con.execute(sql).fetchall())
    assert got == expected


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
