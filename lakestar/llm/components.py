"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.session import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return links.join(lowest, "a").select(ends, F.col("low").alias("b")).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each linked node other than its root, the smallest node it reaches.

    ``links`` has columns a and b of one orderable type; nulls, loops and repeated
    links add nothing.  Links are re-pointed at ever smaller nodes until they form
    stars (the alternating large-star and small-star steps), so rounds grow with
    the logarithm of the longest path.  Each round's links are checkpointed.
    """
    shared_root(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
