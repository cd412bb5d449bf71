"""Comma-separated source files with a header row.

Files are read with their declared schema, never inferred.  Fields bind by
position; an empty field is NULL; spaces are kept; quotes are plain text.
A row whose field count is wrong or whose field does not fit its type is a
reject.  Rejects are counted while the rows are written, with an
``Observation``, so the file is parsed once at full width.  Spark's reader
passes over blank lines, which have a wrong field count too;
:func:`count_blank_lines` counts them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COLUMN = "_rejected_line"

# Most rows of a written file.
ROWS_PER_FILE = 1_000_000


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan CSV file(s) at ``path`` from their second line into typed columns.

    The result keeps a ``_rejected_line`` column holding the raw text of
    rejected rows (NULL for good rows); :func:`split_rejects` separates them.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    return (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .option("enforceSchema", True)
        .csv(path)
    )


def count_blank_lines(spark: SparkSession, path: str) -> int:
    """Lines of the file(s) at ``path`` without any visible character."""
    return spark.read.text(path).filter(~F.col("value").rlike(r"[^\x00-\x20]")).count()


@dataclass
class RejectCounter:
    """Counts good and rejected rows of a source scan during its write."""

    observation: Observation

    @property
    def rows_loaded(self) -> int:
        return int(self.observation.get["rows_loaded"])

    @property
    def rows_rejected(self) -> int:
        return int(self.observation.get["rows_rejected"])


def split_rejects(df: DataFrame, name: str) -> tuple[DataFrame, RejectCounter]:
    """Good rows of a :func:`read_source` scan, plus a counter filled by the write."""
    obs = Observation(f"rejects_{name}")
    rejected = F.col(CORRUPT_COLUMN).isNotNull()
    observed = df.observe(
        obs,
        F.count_if(~rejected).alias("rows_loaded"),
        F.count_if(rejected).alias("rows_rejected"),
    )
    good = observed.filter(~rejected).drop(CORRUPT_COLUMN)
    return good, RejectCounter(obs)


def write_source_csv(df: DataFrame, path: str) -> None:
    """Write a table in the source file format: header, no quoting, NULL as empty.

    Files are compressed.  One task reads a whole compressed file, so each holds a limited number of rows.
    """
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
        .csv(path)
    )
