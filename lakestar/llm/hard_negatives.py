"""Hard negatives: rows of another label that score almost as high as an anchor's best matches.

Scores are inner products of integer vectors.  Anchors are a query set compared with
all rows, in blocks: each task takes one block of anchors and one of rows, and hands
on only the few best rows of each anchor, which are then merged.

Within a block most products are never computed.  Each vector is cut into segments, and
of each segment the mean and the deviation are kept.  The product of two segments of
length L lies between L * (means' product - deviations' product) and
L * (means' product + deviations' product).  Pairs whose bounds rule them out are
dropped, those left are bounded again over shorter segments, and only what remains
is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 3

#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95

#: Rows and anchors that meet in one task, and anchors worked on at once.
ROW_BLOCK = 8192
ANCHOR_BLOCK = 4096
CHUNK = 128

#: Segments of a vector, level by level.
LEVELS = (4, 16)

_TOP = "anchor long, slot int, row long, score long"


def _summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length."""
    bounds = np.linspace(0, vectors.shape[1], segments + 1).astype(int)[:-1]
    bounds = np.unique(bounds)
    sizes = np.diff(np.append(bounds, vectors.shape[1]))
    sums = np.add.reduceat(vectors, bounds, axis=1)
    squares = np.add.reduceat(vectors * vectors, bounds, axis=1)
    mean = sums / np.sqrt(sizes)
    return np.stack([mean, np.sqrt(np.maximum(squares - mean * mean, 0))])


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row; minus infinity if there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def best_in_windows(
    anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its windows of scores, the allowed rows with the ``k`` best scores in it.

    ``allowed`` has a row for each anchor; ``low`` and ``high`` have a column for
    each window.  Yields (anchor, window, rows, scores); rows that tie with the k-th are all included.
    """
    left = allowed
    for segments in LEVELS:
        if segments >= anchors.shape[1]:
            break
        (mean_a, spread_a), (mean_r, spread_r) = _summaries(anchors, segments), _summaries(rows, segments)
        middle, reach = mean_a @ mean_r.T, spread_a @ spread_r.T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        lower, upper = np.where(left, middle - reach, -np.inf), np.where(left, middle + reach, -np.inf)
        wanted = np.zeros_like(left)
        for window in range(low.shape[1]):
            lo, hi = low[:, window, None], high[:, window, None]
            # Scores that are sure to lie in the window; the k-th of them is the least that counts.
            floor = _kth_largest(np.where((lower >= lo) & (upper <= hi), lower, -np.inf), k)
            wanted |= (upper >= np.maximum(lo, floor[:, None])) & (lower <= hi)
        left = left & wanted
    for a in np.flatnonzero(left.any(axis=1)):
        at = np.flatnonzero(left[a])
        scores = rows[at] @ anchors[a]
        for window in range(low.shape[1]):
            inside = np.flatnonzero((scores >= low[a, window]) & (scores <= high[a, window]))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[len(inside) - k]]
            if len(inside):
                yield int(a), window, at[inside], scores[inside]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width)


def _best_of_blocks(k: int, same_label: bool):
    """A function of a block of anchors and one of rows that returns each anchor's best rows."""

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        ids = rows["vec_id"].to_numpy()
        width = len(anchors["vector"][0]) if len(anchors) else 0
        if width and len(ids):
            vectors, labels = _matrix(rows["vector"], width), rows["label"].to_numpy()
            for lo in range(0, len(anchors), CHUNK):
                part = anchors.slice(lo, CHUNK)
                own, label = part["vec_id"].to_numpy(), part["label"].to_numpy()
                allowed = (label[:, None] == labels) == same_label
                allowed &= own[:, None] != ids
                low, high = (np.array(part[name].to_pylist(), np.float64) for name in ("low", "high"))
                for a, window, at, scores in best_in_windows(_matrix(part["vector"], width), vectors, allowed, low, high, k):
                    # Of tied rows, those with the smallest ids.
                    order = np.lexsort((ids[at], -scores))[:k]
                    out.append((np.full(len(order), own[a]), np.full(len(order), window), ids[at[order]], scores[order].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "slot", "row", "score"])

    return best


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _best_rows(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each anchor and window (low, high) of scores: anchor, slot, row, score, rank."""
    row_blocks, anchor_blocks = n_rows // ROW_BLOCK + 1, n_anchors // ANCHOR_BLOCK + 1

    def placed(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own)
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return side.select("*", block, everywhere)

    left = placed(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    right = placed(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    return _ranked(left.cogroup(right).applyInArrow(_best_of_blocks(k, same_label), _TOP), k)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives of each anchor's positives.

    ``rows`` has vec_id, label and vector (integers, see ``columns.scaled_vector``);
    ``is_anchor`` says which rows are anchors.  An anchor's positives are its
    ``POSITIVES`` best-scoring other rows of the same label.  For each, the
    ``NEGATIVES`` best rows of other labels are returned whose score lies within
    ``LOWEST`` to ``HIGHEST`` percent of the positive's; ties go to the smaller vec_id.

    Rows with a null id, label or vector take no part, nor do vectors of another
    length than the longest.  Of rows that share a vec_id, one counts (the smallest
    by label and vector).  An anchor without positives or negatives gives no rows.
    """
    usable = rows.filter("vec_id is not null and label is not null and size(vector) > 0").select("vec_id", F.col("label").cast("long").alias("label"), "vector")
    single = usable.groupBy("vec_id").agg(F.min(F.struct(-F.size("vector"), "label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    single = single.checkpoint()
    width, n_rows, n_anchors = single.agg(F.max(F.size("vector")), F.count("*"), F.count_if(is_anchor)).first()
    single = single.filter(F.size("vector") == F.lit(width))
    # New columns, as Spark can't tell those of a table from its own in one plan.
    anchors = single.filter(is_anchor).select(*[F.col(c).alias(c) for c in single.columns])

    anywhere = [F.array(F.lit(value).cast("double")).alias(name) for name, value in (("low", "-inf"), ("high", "inf"))]
    positives = _best_rows(anchors.select("*", *anywhere), single, n_anchors, n_rows, POSITIVES, True).checkpoint()

    # Scores are whole numbers, so the window's ends are rounded inwards.
    low, high = F.ceil(F.col("score") * LOWEST / 100), F.floor(F.col("score") * HIGHEST / 100)
    windows = positives.groupBy(F.col("anchor").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("windows"))
    # Anchors with fewer positives get windows that hold no score.
    low = F.array(*[F.coalesce(F.get("windows", F.lit(i))["low"].cast("double"), F.lit(float("inf"))) for i in range(POSITIVES)])
    high = F.array(*[F.coalesce(F.get("windows", F.lit(i))["high"].cast("double"), F.lit(float("-inf"))) for i in range(POSITIVES)])
    searched = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", low.alias("low"), high.alias("high"))
    negatives = _best_rows(searched, single, n_anchors, n_rows, NEGATIVES, False)

    found = negatives.select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("row").alias("negative_id"), F.col("score").alias("negative_score"))
    known = positives.select("anchor", F.col("rank").alias("place"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
