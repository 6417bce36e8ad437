"""Shared fixtures: one local Spark session, table folders and a DuckDB comparison helper."""

from __future__ import annotations

import os
import sys

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("log_lines", "prose_lines", "log_batches", "shipped_lines", "events", "documents")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .config("spark.executorEnv.PYTHONPATH", ROOT)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        if v.is_integer():
            return str(int(v))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return str(v)


def rows_of(pdf) -> list[tuple]:
    """Rows as sorted tuples of strings, so Spark and DuckDB results compare as multisets."""
    rows = [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple("\0" if x is None else x for x in r))


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
        if tables_dir not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
            cache[tables_dir] = con
        return cache[tables_dir]

    return connect


@pytest.fixture(scope="session")
def same_as_sql(duck):
    """Assert a DataFrame holds exactly the rows (as a multiset) and columns of a statement."""

    def check(df, sql: str, tables_dir: str) -> None:
        got = df.toPandas()
        want = duck(tables_dir).execute(sql).df()
        assert list(got.columns) == list(want.columns)
        g, w = rows_of(got), rows_of(want)
        assert len(g) == len(w)
        assert g == w

    return check
