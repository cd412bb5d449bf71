"""Reading source tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.sources.schemas import SOURCE_TABLES, bronze_schema, extract_lines_schema


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table and cast it to its declared bronze schema.

    Columns are selected by name and cast, so a file written with narrower
    or wider numeric types still yields the declared types.
    """
    df = spark.read.parquet(table_path(source_dir, table))
    schema = bronze_schema(table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six source tables of a folder, keyed by table name."""
    return {t: read_table(spark, source_dir, t) for t in SOURCE_TABLES}


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of raw extract lines (one row per delivered file line)."""
    df = spark.read.parquet(table_path(source_dir, "sales_extract_lines"))
    schema = extract_lines_schema()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
