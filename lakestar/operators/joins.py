"""Joins between large facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The row count is an action, so call this on materialized or cheap
    relations (a published dimension, a lookup table).  Larger relations are
    returned unhinted and Spark shuffles both sides, or adaptive execution
    converts the join at runtime if the side turns out small.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
