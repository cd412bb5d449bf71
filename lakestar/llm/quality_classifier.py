"""A quality score learned from labelled documents.

Statistics of a whole text (length, shares of symbols, capitals, repeated words
and so on) are mapped to random Fourier features, whose inner products
approximate a Gaussian kernel.  A ridge regression on these features has a
closed form: every partition adds up its own normal equations, the sums are
added up per matrix row, and only the final small system is solved on the
driver.  Isotonic regression on labelled documents that the fit has not seen
then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakestar.llm.text_statistics import FIELDS, text_statistics
from lakestar.session import shared_root

FEATURES = 128
BANDWIDTH = 2.0
RIDGE = 1e-3

#: Raw scores are grouped into this many steps before calibration.
CALIBRATION_STEPS = 1000


def document_features(stats: np.ndarray) -> np.ndarray:
    """Bounded numbers that describe a text whatever its length, from rows of ``FIELDS``."""
    of = {name: stats[:, i].astype(float) for i, name in enumerate(FIELDS)}
    chars, words, lines = (np.maximum(of[k], 1) for k in ("word_chars", "n_words", "n_lines"))
    shares = [of[k] / chars for k in ("n_symbols", "n_upper", "n_digits", "n_marks")]
    shares += [of["n_repeat_words"] / words, of["n_echoes"] / words, of["n_dup_lines"] / lines]
    return np.stack([np.log1p(of["n_words"]) / 4, np.log(chars / words), *(np.sqrt(np.minimum(s, 1)) * 3 for s in shares)], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Random projection, ridge weights and the calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(fourier(stats, self.frequencies, self.phases) @ self.weights, self.raw, self.calibrated)


def fourier(stats: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Random Fourier features of each text, and a constant."""
    waves = np.cos(document_features(stats) @ frequencies + phases) * np.sqrt(2 / len(phases))
    return np.hstack([waves, np.ones((len(waves), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence closest to ``values``, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(v * w + u * x) / (w + x), w + x, n + m])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _table(batch: pa.RecordBatch) -> np.ndarray:
    """The statistics columns of a batch as rows."""
    return np.stack([batch[name].to_numpy(zero_copy_only=False) for name in FIELDS], axis=1)


def fit_quality(stats: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from rows of text statistics with ``label`` 0 or 1 and ``calibrate``, true for rows kept for calibration.

    Without labels of both kinds every text scores the mean label, or 0.5.
    """
    rng = np.random.default_rng(seed)
    n_inputs = document_features(np.zeros((1, len(FIELDS)))).shape[1]
    frequencies = rng.normal(0, 1 / BANDWIDTH, (n_inputs, FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    size = FEATURES + 1

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = fourier(_table(batch), frequencies, phases)
            total += z.T @ np.hstack([z, batch["label"].to_numpy(zero_copy_only=False)[:, None]])
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(total.tolist())], ["i", "sums"])

    def add_up(rows: pa.Table) -> pa.Table:
        total = np.sum(rows["sums"].to_pylist(), axis=0)
        return pa.table({"i": rows["i"][:1], "sums": pa.array([total.tolist()])})

    schema = "i int, sums array<double>"
    parts = stats.filter("not calibrate").mapInArrow(normal_equations, schema).groupBy("i").applyInArrow(add_up, schema)
    sums = np.zeros((size, size + 1))
    for row in parts.collect():
        sums[row.i] = row.sums
    gram, target = sums[:, :size], sums[:, size]
    weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(size), target)

    @F.arrow_udf(DoubleType())
    def raw_score(*columns: pa.Array) -> pa.Array:
        table = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        return pa.array(fourier(table, frequencies, phases) @ weights)

    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw_score(*FIELDS))) * CALIBRATION_STEPS)
    curve = stats.filter("calibrate").groupBy(step.alias("step")).agg(F.avg("label").alias("mean"), F.count("*").alias("n")).collect()
    curve = sorted((r.step / CALIBRATION_STEPS, r["mean"], r.n) for r in curve)
    if not curve:
        curve = [(0.5, float(target[-1] / gram[-1, -1]) if gram[-1, -1] else 0.5, 1)]
    raw, means, counts = (np.array(c, float) for c in zip(*curve, strict=True))
    return QualityModel(frequencies, phases, weights, raw, isotonic(means, counts))


def quality_scores(docs: DataFrame, labels: DataFrame, excluded: Column) -> DataFrame:
    """Score every document: doc_id, excluded, score.

    ``labels`` (doc_id, quality) teaches the model, except for documents for
    which ``excluded`` is true.  Of the others, a quarter calibrates it.  A
    document with several labels counts as good only if all say so.  A null or
    empty text is scored as a text without words.
    """
    shared_root(docs.sparkSession)
    stats = docs.select("doc_id", excluded.alias("excluded"), text_statistics(F.col("text")).alias("stats"))
    stats = stats.select("doc_id", "excluded", "stats.*").checkpoint()
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    calibrate = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_quality(stats.filter("not excluded").join(marks, "doc_id").withColumn("calibrate", calibrate))

    @F.arrow_udf(DoubleType())
    def score(*columns: pa.Array) -> pa.Array:
        table = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        return pa.array(np.clip(model.score(table), 0.0, 1.0))

    return stats.select("doc_id", "excluded", score(*FIELDS).alias("score"))
