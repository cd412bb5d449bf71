"""Attaching the version of a slowly changing record that was valid on a date.

Spark has no as-of join.  The versions, the small side, are first turned into
date ranges that do not overlap: a key's ranges begin where one of its versions
begins or has ended, and each holds the version that wins there.  Lines then
join on the key and the range, so each matches one row at most and is neither
exploded nor regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.operators.joins import broadcast_if_small


def attach_valid_version(
    lines: DataFrame,
    versions: DataFrame,
    line_key: Column,
    line_date: Column,
    version_key: Column,
    start: str,
    end: str,
    tiebreak: str,
    payload: Sequence[str],
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Add ``payload`` columns of the version valid on ``line_date`` (NULL when none is).

    A version is valid when ``start <= date <= end`` (a NULL end is open).
    If several are valid the greatest (start, tiebreak) wins.  Lines with a
    NULL key or date get NULL payload.
    """
    keyed = versions.select(
        version_key.alias("_vkey"),
        F.col(start).cast("date").alias("_start"),
        F.col(end).cast("date").alias("_end"),
        F.struct(F.col(start), F.col(tiebreak), *[F.col(p).alias(f"_v_{p}") for p in payload]).alias("_version"),
    ).filter(F.col("_vkey").isNotNull() & F.col("_start").isNotNull())
    edges = F.explode(F.array("_start", F.date_add("_end", 1))).alias("_from")
    begins = keyed.select("_vkey", edges).filter("_from is not null").distinct()
    valid = (F.col("_start") <= F.col("_from")) & (F.col("_end").isNull() | (F.col("_from") <= F.col("_end")))
    winners = begins.join(keyed, "_vkey").groupBy("_vkey", "_from").agg(F.max(F.when(valid, F.col("_version"))).alias("_best"))
    until = F.lead("_from").over(Window.partitionBy("_vkey").orderBy("_from"))
    ranges = winners.withColumn("_until", until).filter("_best is not null")
    ranges = broadcast_if_small(ranges, broadcast_rows)
    within = (
        (F.col("_line_key") == F.col("_vkey"))
        & (F.col("_from") <= F.col("_line_date"))
        & (F.col("_until").isNull() | (F.col("_line_date") < F.col("_until")))
    )
    joined = lines.withColumn("_line_key", line_key).withColumn("_line_date", line_date).join(ranges, within, "left")
    return joined.select(*lines.columns, *[F.col(f"_best._v_{p}").alias(p) for p in payload])
