"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from lakestar.sources.schemas import SOURCE_TABLES

SOURCE_AND_EXTRACT_TABLES = (*SOURCE_TABLES, "sales_extract_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakestar-test-"))
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``scale`` as views."""
    con = duckdb.connect()
    folder = data_dir(scale)
    for table in SOURCE_AND_EXTRACT_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    """The DataFrame and the SQL return the same columns and the same multiset of rows."""
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    expected = rel.fetchall()
    actual = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == expected_cols
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        a, e = normalized(actual), normalized(expected)
        assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
        assert a == e
