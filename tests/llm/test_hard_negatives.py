"""Hard negatives, against scoring every pair, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar.llm import hard_negatives
from lakestar.llm.columns import scaled_vector

SCHEMA = "vec_id long, label int, vector array<bigint>, score string"


def _brute_force(rows, is_anchor):
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for i, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-dot(vector, v), j, other == label) for j, other, v in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [(-n, j) for n, j, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, positive, rank, j, -p, n) for rank, (n, j) in enumerate(fitting[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize(("width", "spread"), [(64, 60), (5, 3), (1, 2)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width)) * spread
    labels = rng.integers(0, 4, 300).tolist()
    vectors = [np.round(centres[x] * rng.choice([1, 1, 0.6]) + rng.normal(size=width) * spread / 2).astype(int).tolist() for x in labels]
    rows = [(i, (x + (i % 7 == 0)) % 4, v) for i, (x, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(900, None, vectors[0]), (910, 1, None), (None, 1, vectors[0]), (920, 1, []), (930, 1, [1] * (width - 1))]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[0]]], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-50, 50, (2, 40, 13)).astype(float)
    for segments in (1, 4, 13):
        (mean_a, spread_a), (mean_b, spread_b) = hard_negatives._summaries(a, segments), hard_negatives._summaries(b, segments)
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= spread_a @ spread_b.T + 1e-6).all()


def test_unusable_vectors_become_null(spark):
    rows = [([0.5, -0.3],), ([0.5, None],), ([0.5, float("nan")],), ([float("inf"), 0.0],), ([1e30, 0.0],), (None,), ([],)]
    table = spark.createDataFrame(rows, "embedding array<float>")
    assert [r[0] for r in table.select(scaled_vector(F.col("embedding"), 10)).collect()] == [[5, -4], None, None, None, None, None, []]
