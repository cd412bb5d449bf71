"""Exact whitening, against numpy and against polynomials multiplied out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from lakestar.llm import whitening
from lakestar.llm.queries import whitened_vectors

SCHEMA = "vec_id long, vector array<bigint>, n string"


def test_polynomial_of_known_roots(spark):
    roots = [0, 0, 3, 7, 7, 7, 1000]
    turn = np.array([[int(i == j) + int(j == i + 1) * 5 for j in range(7)] for i in range(7)], object)
    back = np.array(np.round(np.linalg.inv(turn.astype(float))), int).astype(object)
    expected = [1]
    for root in roots:
        expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0], strict=True)]
    found = whitening.characteristic_polynomial(spark, turn.dot(np.diag(roots).astype(object)).dot(back))
    assert found == expected
    assert [(r / 2**whitening.ROOT_BITS, size) for r, size in whitening.largest_roots(found, 8)] == [(1000, 1), (7, 3), (3, 1)]


@pytest.mark.parametrize("spread", [3, 900])
def test_whitening_equals_numpy(spark, spread):
    rng = np.random.default_rng(spread)
    rows = (rng.normal(size=(400, 12)) * np.linspace(1, spread, 12)).astype(np.int64) + 100_000
    odd = [(900, None, ""), (901, [], ""), (902, [1, 2], ""), (None, rows[0].tolist(), "")]
    vectors = spark.createDataFrame([*((i, r.tolist(), "") for i, r in enumerate(rows)), *odd], SCHEMA)
    found = whitened_vectors(vectors).toPandas()
    rows = np.vstack([rows, rows[:1]])
    centred = rows - rows.mean(axis=0)
    values, sides = np.linalg.eigh(centred.T @ centred / len(rows))
    white = centred @ sides[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.assign(vec_id=found.vec_id.fillna(1e9)).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    exact = (((len(rows) * rows - rows.sum(axis=0)).astype(object)) ** 2).sum(axis=1)
    assert sorted(found[found.component == 1].deviation) == sorted(exact)
    assert found.identity_error.max() < 1e-9 and set(found.n) == {401}


def test_equal_variances_get_perpendicular_components(spark):
    rows = [[10 * (i == j) * side + 5 for j in range(4)] for i in range(4) for side in (1, -1)]
    fitted = whitening.fit_whitening(spark.createDataFrame([(i, r, "") for i, r in enumerate(rows)], SCHEMA))
    np.testing.assert_allclose(fitted.components @ fitted.components.T, np.eye(4), atol=1e-12)
    assert fitted.explained == pytest.approx([0.25] * 4)


def test_vectors_without_variance_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], SCHEMA)
    for some in (vectors, vectors.limit(1), vectors.limit(0)):
        assert whitened_vectors(some).count() == 0


def test_sums_stay_exact_for_large_numbers():
    rows = np.array([[2**39 - 1, -(2**39)], [7, 2**21 + 1]] * 3, np.int64)
    plain = rows.astype(object)
    assert (whitening._products(rows) == plain.T.dot(plain)).all()
