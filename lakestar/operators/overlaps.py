"""Pairs of records whose validity periods overlap.

Of two periods that overlap, the later one begins within the other.  So the
join looks for periods that hold another's first day.  Each period is cut into
the fewest blocks of a binary calendar (blocks of 1, 2, 4, ... days that begin
at multiples of their length), and each first day lies in one block of every
length.  Joining on the block finds each overlapping pair exactly once and no
other pair, so the work follows the number of overlaps, and a key with very
many versions spreads over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block lengths are 2**0 to 2**21 days, which span all dates Spark knows.
_LEVELS = 22
_FIRST = "0000-01-01"
_BEYOND = 1 << _LEVELS


def _blocks_of_period(first: Column, after: Column) -> Column:
    """The blocks (level, number) that together make up the days from ``first`` up to but not including ``after``."""
    found = []
    for level in range(_LEVELS):
        size = 1 << level
        low, high = F.floor((first + (size - 1)) / size), F.floor(after / size)
        found.append(F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("number"))))
        found.append(F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("number"))))
    return F.array_compact(F.array(*found))


def _blocks_of_day(day: Column) -> Column:
    """The block of every length that holds the day."""
    return F.array(*[F.struct(F.lit(level).alias("level"), F.floor(day / (1 << level)).alias("number")) for level in range(_LEVELS)])


def overlapping_periods(records: DataFrame, key: str, record_id: str, start: str, end: str) -> DataFrame:
    """One row per pair of records with the same key that are valid on a common day.

    Columns: the key, first_id and second_id (lower and higher ``record_id``, which
    must be unique), overlap_start and overlap_end.  Both ends belong to a period; a
    NULL end is open.  Records without key or start, or that end before they start,
    are valid on no day.
    """
    days = F.date_diff(F.col("start"), F.lit(_FIRST).cast("date"))
    after = F.coalesce(F.date_diff(F.col("end"), F.lit(_FIRST).cast("date")) + 1, F.lit(_BEYOND))
    periods = (
        records.select(F.col(key).alias("key"), F.col(record_id).alias("id"), F.col(start).cast("date").alias("start"), F.col(end).cast("date").alias("end"))
        .filter("key is not null and start is not null and (end is null or end >= start)")
        .withColumns({"first": days, "after": after})
    )
    holds = periods.select("key", F.struct("id", "start", "end").alias("a"), F.explode(_blocks_of_period(F.col("first"), F.col("after"))).alias("block"))
    begins = periods.select("key", F.struct("id", "start", "end").alias("b"), F.explode(_blocks_of_day(F.col("first"))).alias("block"))
    # Of two periods that begin on one day, each holds the other's first day.
    once = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.id") < F.col("b.id")))
    return holds.join(begins, ["key", "block"]).filter(once).select(
        F.col("key").alias(key),
        F.least("a.id", "b.id").alias("first_id"),
        F.greatest("a.id", "b.id").alias("second_id"),
        F.col("b.start").alias("overlap_start"),
        F.least("a.end", "b.end").alias("overlap_end"),
    )
