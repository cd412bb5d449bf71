"""Clean a document corpus for training: five stages from quality rules to the final mix.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
which are written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.decontamination import drop_contaminated
from lakestar.llm.near_duplicates import keep_first_copies
from lakestar.llm.quality_rules import keep_good
from lakestar.llm.queries import DOMAIN_SHARES, domain_labels
from lakestar.llm.secret_scan import redact_secrets
from lakestar.llm.source_mixing import sample_mixed
from lakestar.session import new_run_folder
from lakestar.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs, spark.read.parquet(table_path(source_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents to the target shares of good, poor and toxic text."""
    return sample_mixed(docs, domain_labels(spark.read.parquet(table_path(source_dir, "labels"))), DOMAIN_SHARES)


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_copies),
    ("decontamination", benchmark_passages),
    ("secret_scan", secrets),
    ("source_mixing", mixture),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
