"""Shared fixtures: a local Spark session, the table folders and a DuckDB reference engine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("schedule_rules", "rule_changes", "rule_intake", "effective_dates", "trade_dates")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = (SparkSession.builder.master("local[4]").appName("recurio-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.recurio.output.dir", os.path.join(scratch, "out"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small tables with NULLs, repeated rows and repeated keys, kept beside the scale folders."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no odd tables in {data_root()}")
    return path


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as plain tuples in a stable order (NULLs sort first), timestamps without zone."""
    tuples = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(tuples, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0)
                                              for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    got = normalised(spark_df.collect())
    expected = normalised(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from the reference SQL"
    if got != expected:
        only_spark = set(got) - set(expected)
        only_sql = set(expected) - set(got)
        raise AssertionError(f"rows differ; only Spark: {list(only_spark)[:5]}; only SQL: {list(only_sql)[:5]}")
