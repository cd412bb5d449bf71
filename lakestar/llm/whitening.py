"""Whitening of integer vectors along their exact principal components.

The scatter matrix of the vectors is summed in whole numbers, so nothing is lost to
rounding however far the vectors lie from zero.  Its characteristic polynomial is
worked out exactly: modulo many primes, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem.  All its roots are real, so the sign
changes of its coefficients, moved to any point, count the roots beyond that point.
Halving intervals by that count separates the eigenvalues.  Each component is then
the null space of the matrix less its eigenvalue, found by inverse iteration in fixed-point numbers.

Only sums over all vectors reach the driver, whose size depends on the dimension
alone.  The primes and the components are spread over the cluster.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.text_arrays import owners

COMPONENTS = 8

#: Fractional bits of eigenvalues, and of the numbers that components are solved with.
ROOT_BITS = 64
SOLVE_BITS = 256

#: Numbers are multiplied in halves of so many bits, and so many vectors at once, which doubles hold exactly.
HALF = 20
ROWS = 8192

_LONG = np.iinfo(np.int64)


# Sums over all vectors


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """The sum of the outer products of up to ``ROWS`` vectors, exact."""
    high, low = (rows >> HALF).astype(np.float64), (rows & (1 << HALF) - 1).astype(np.float64)
    whole = lambda a, b: (a.T @ b).astype(np.int64).astype(object)
    mixed = whole(high, low)
    return (whole(high, high) << 2 * HALF) + ((mixed + mixed.T) << HALF) + whole(low, low)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of (vector, 1) and its products over a partition: row, column, value."""
    total: np.ndarray | int = 0
    for batch in batches:
        rows = _matrix(batch["vector"])
        rows = np.hstack([rows, np.ones((len(rows), 1), np.int64)])
        for lo in range(0, len(rows), ROWS):
            total = total + _products(rows[lo : lo + ROWS])
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(str, total[i, j]), pa.string())], ["i", "j", "value"])


def exact_scatter(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """The number n of vectors, their sums S, and n times the sum of products less the product of sums."""
    sums = vectors.select("vector").mapInArrow(_partial_sums, "i int, j int, value string")
    cells = sums.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    size = max((c.i for c in cells), default=0) + 1
    total = np.zeros((size, size), object)
    for c in cells:
        total[c.i, c.j] = total[c.j, c.i] = int(c.value)
    n, sums = int(total[-1, -1]), total[-1, :-1]
    return n, sums.tolist(), n * total[:-1, :-1] - np.outer(sums, sums)


# The characteristic polynomial


def _is_prime(n: int) -> bool:
    """Whether an odd ``n`` below 2**31 is prime (these bases are proven for that range)."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << t, n) == n - 1 for t in range(twos)) for b in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        pivot = k + 1 + filled[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[d]


def _spread(spark: SparkSession, items: list[str], work: Callable[[str], list[str]]) -> list[list[str]]:
    """Results of ``work`` for each item, found by tasks of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["place"], pa.array([work(x) for x in batch["item"].to_pylist()], pa.list_(pa.string()))], ["place", "found"])

    tasks = spark.createDataFrame(list(enumerate(items)), "place int, item string").repartition(min(len(items), 64))
    return [row.found for row in sorted(tasks.mapInArrow(run, "place int, found array<string>").collect())]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of the characteristic polynomial of a matrix of whole numbers without negative eigenvalues, constant first."""
    d = len(matrix)
    # The absolute coefficients add up to the product of 1 + eigenvalue, which is largest if all are equal.
    primes = primes_beyond(2 * (int(np.trace(matrix)) // d + 2) ** d)
    found = _spread(spark, [str(p) for p in primes], lambda p: [str(c) for c in polynomial_modulo(matrix, int(p))])
    modulus = prod(primes)
    shares = [modulus // p * pow(modulus // p, -1, p) for p in primes]
    whole = [sum(int(c) * share for c, share in zip(column, shares, strict=True)) % modulus for column in zip(*found, strict=True)]
    return [c - modulus if c > modulus // 2 else c for c in whole]


# Eigenvalues and components


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real ones are larger than ``point``."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial: list[int], k: int) -> list[tuple[int, int]]:
    """The ``k`` largest roots above zero with the number of roots at each, as multiples of 2**-ROOT_BITS, falling.

    The polynomial has leading coefficient 1 and no negative roots.
    """
    d = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (d - i) for i, c in enumerate(polynomial)]
    value = lambda x: sum_up(scaled, x)
    found: list[tuple[int, int]] = []
    top, known = (abs(polynomial[-2]) + 1) << ROOT_BITS, 0
    total = roots_beyond(scaled, 0)
    while known < min(k, total):
        low, high, below, above = 0, top, total, known
        while below - above > 1 and high - low > 1:
            middle = (low + high) // 2
            count = roots_beyond(scaled, middle)
            if count > known:
                low, below = middle, count
            else:
                high, above = middle, count
        # One root is left: the sign tells on which side of it a point lies.
        while high - low > 1:
            middle = (low + high) // 2
            at = value(middle)
            if at and (at < 0) == (below % 2 == 1):
                low = middle
            else:
                high = middle
        found.append((high, below - above))
        known, top = below, low + 1
    return found


def sum_up(polynomial: list[int], x: int) -> int:
    """The value of a polynomial (constant first) at ``x``."""
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def null_vectors(matrix: np.ndarray, root: int, size: int) -> list[np.ndarray]:
    """``size`` perpendicular unit eigenvectors for an eigenvalue in multiples of 2**-ROOT_BITS."""
    d = len(matrix)
    a = (matrix << ROOT_BITS) - root * np.eye(d, dtype=int).astype(object)
    largest = max(int(np.abs(a).max()).bit_length(), 1)
    a = (a << SOLVE_BITS) >> largest
    steps = []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> SOLVE_BITS
        steps.append((pivot, factor))
    found: list[np.ndarray] = []
    start = random.Random(d)
    for _ in range(size):
        v = np.array([start.randrange(1, 1 << SOLVE_BITS) for _ in range(d)], object)
        for _ in range(3):
            for k, (pivot, factor) in enumerate(steps):
                v[[k, pivot]] = v[[pivot, k]]
                v[k + 1 :] -= (factor * v[k]) >> SOLVE_BITS
            for k in range(d - 1, -1, -1):
                v[k] = ((v[k] << SOLVE_BITS) - int((a[k, k + 1 :] * v[k + 1 :]).sum())) // a[k, k]
            for other in found:
                v = v - (other * int((v * other).sum()) >> 2 * SOLVE_BITS)
            v = (v << SOLVE_BITS) // max(isqrt(int((v * v).sum())), 1)
        found.append(v)
    return found


# The fitted model


def _one_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return vectors.filter((F.size("vector") == width) & (F.size("vector") > 0)), max(width, 0)


@dataclass(frozen=True)
class Whitening:
    """What is needed to project a vector: the number of vectors, their sums, and unit components with variances."""

    n: int = 0
    sums: list[int] = field(default_factory=list)
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Each component's share of the whole variance.
    explained: list[float] = field(default_factory=list)

    def _centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less the whole part of the mean, and what is left of n times the mean."""
        sums = np.array(self.sums, object)
        return rows - (sums // self.n).astype(np.int64), (sums % self.n).astype(np.int64)

    def _whitened(self, rows: np.ndarray) -> np.ndarray:
        near, rest = self._centred(rows)
        return (near - rest / self.n) @ self.components.T / np.sqrt(self.variances)

    def _deviations(self, rows: np.ndarray) -> list[int | None]:
        near, rest = self._centred(rows)
        constant = sum(int(r) ** 2 for r in rest)
        squares, mixed = (near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist()
        exact = (self.n * self.n * s - 2 * self.n * m + constant for s, m in zip(squares, mixed, strict=True))
        return [x if x <= _LONG.max else None for x in exact]

    def project(self, vector: Column) -> Column:
        """A vector's exact ``deviation`` and its coordinates, ``whitened`` to variance one.

        ``deviation`` is the sum of squares of n * x - S, null beyond the range of a
        bigint.  The result is null for a null vector and one of another length.
        """
        width = len(self.sums)
        if not width:
            return F.lit(None).cast("struct<deviation:bigint,whitened:array<double>>")

        @F.arrow_udf("deviation bigint, whitened array<double>")
        def projected(vectors: pa.Array) -> pa.Array:
            rows = _matrix(vectors)
            flat = self._whitened(rows).ravel()
            ends = np.arange(len(rows) + 1, dtype=np.int32) * len(self.components)
            parts = [pa.array(self._deviations(rows), pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            return pa.StructArray.from_arrays(parts, ["deviation", "whitened"])

        # A vector of the right length stands in where there is none, so that all have one shape.
        fits = F.size(vector) == width
        stand_in = F.array_repeat(F.lit(0).cast("bigint"), width)
        return F.when(fits, projected(F.when(fits, vector).otherwise(stand_in)))

    def identity_error(self, vectors: DataFrame) -> float:
        """The largest difference between the covariance of the whitened vectors and the identity."""
        k = len(self.components)
        if not k:
            return 0.0

        def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k + 1, k))
            for batch in batches:
                white = self._whitened(_matrix(batch["vector"]))
                total += np.vstack([white.T @ white, white.sum(axis=0)])
            yield pa.record_batch([pa.array(owners(np.arange(k + 2) * k), pa.int32()), pa.array(np.tile(np.arange(k), k + 1), pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

        used = vectors.filter(F.size("vector") == len(self.sums)).select("vector")
        cells = used.mapInArrow(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
        total = np.zeros((k + 1, k))
        for c in cells:
            total[c.i, c.j] = c.value / self.n
        return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, k: int = COMPONENTS) -> Whitening:
    """The up to ``k`` main components of all vectors (column vector, an array of bigint below 2**40).

    Null vectors and those of another length than the longest take no part.
    Components along which nothing varies are left out, so equal vectors, a single one or none give no components.
    """
    vectors, width = _one_length(vectors)
    if not width:
        return Whitening()
    n, sums, scatter = exact_scatter(vectors)
    whole = int(np.trace(scatter))
    spark = vectors.sparkSession
    roots = largest_roots(characteristic_polynomial(spark, scatter), k) if whole else []

    def solve(item: str) -> list[str]:
        root, size = map(int, item.split())
        return [" ".join(map(str, v)) for v in null_vectors(scatter, root, size)]

    solved = _spread(spark, [f"{root} {size}" for root, size in roots], solve) if roots else []
    components = [[int(x) / (1 << SOLVE_BITS) for x in v.split()] for vectors in solved for v in vectors][:k]
    values = [root for root, size in roots for _ in range(size)][:k]
    return Whitening(
        n=n,
        sums=sums,
        components=np.array(components).reshape(-1, width),
        variances=np.array([root / (n * n << ROOT_BITS) for root in values]),
        explained=[root / (whole << ROOT_BITS) for root in values],
    )
