"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pitchgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchgraph-test-ckpt-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _cell(v):
    if getattr(v, "ndim", 0):
        v = v.tolist()
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if v.is_integer():
            return int(v)
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def as_bag(frame: pd.DataFrame, columns: list[str] | None = None) -> Counter:
    cols = columns or list(frame.columns)
    return Counter(tuple(_cell(x) for x in row) for row in frame[cols].itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, b = as_bag(got, cols), as_bag(expected, cols)
    if a != b:
        only_a, only_b = a - b, b - a
        pytest.fail(f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
                    f"{sum(only_b.values())} only in reference, e.g. {list(only_b)[:3]}")

