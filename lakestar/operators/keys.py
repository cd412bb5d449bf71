"""Dense surrogate keys assigned in a global order, without a single-partition sort.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Instead the rows are range-partitioned on the sort order (Spark
samples the keys to choose the cut points), sorted within each range, and
numbered locally with ``monotonically_increasing_id`` - whose upper bits are
the partition index and lower 33 bits the position within the partition.
The numbered rows are checkpointed, which freezes both the ranges and the
positions; a tiny per-range count then gives each range its offset.

The work is two passes over the data plus a table with one row per range,
which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestar.session import shared_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def sort_spec(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Ascending, NULL-first sort on ``order``, then on every other column.

    The trailing columns make the numbering deterministic: rows equal on the
    whole spec are identical and interchangeable.
    """
    rest = [c for c in df.columns if c not in order]
    return [F.col(c).asc_nulls_first() for c in [*order, *rest]]


def with_surrogate_key(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Prepend ``name``: 1 to N without gaps, ascending by ``order`` (NULL first)."""
    spark = df.sparkSession
    shared_root(spark)
    spec = sort_spec(df, order)
    numbered = (
        df.repartitionByRange(*spec)
        .sortWithinPartitions(*spec)
        .withColumn("_position", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_position"), _POSITION_BITS)
    sizes = numbered.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = numbered.withColumn("_range", part).join(F.broadcast(offsets), "_range")
    local = F.col("_position").bitwiseAND(F.lit(_POSITION_MASK))
    key = (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name)
    return keyed.select(key, *df.columns)
