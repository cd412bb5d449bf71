"""SimHash fingerprints of texts, and the search for all fingerprints within a Hamming radius.

The terms of a text are its runs of five words, and for the first four words the
shorter runs that end there, so that short texts have several terms too.  Each term
is hashed to 64 bits and votes on every bit of the fingerprint, for a one where its
hash has a one and against it otherwise.  A term's weight is how often it occurs.
The likeness of two fingerprints is the share of their bits that are equal: near 1
for near copies, about 0.5 for unrelated texts.

Votes are counted by plain sums, two bits to a 64-bit number, so that a task adds
up most of a text's terms before anything is shuffled.

The search cuts fingerprints into blocks.  Two that differ in at most ``radius`` bits
differ in at most so many blocks, and agree in all others.  There is one table for
each choice of blocks that may be those others; its key is those blocks alone.  So
every fingerprint within the radius shares a key with the one sought in some table.

All of it is built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
SHINGLE = 5

#: Differing bits up to which the search finds a fingerprint, and the blocks it cuts them into.
RADIUS = 3
BLOCKS = 5

#: Bits 0 and 32: where the two counters of a sum begin.
_PAIR = (1 << 32) + 1


def _signed(value: int) -> int:
    """The same 64 bits as a signed number."""
    return value - (1 << 64) if value >> 63 else value


def _term_hashes(words: Column) -> Column:
    """For each of some word hashes, a hash of the run of up to ``SHINGLE`` that ends there."""
    return F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at - i) for i in range(1, SHINGLE))))


def fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fingerprint of each text: the ``keys`` and ``fingerprint``, a bigint.

    ``texts`` has a column text and the key columns, which tell texts apart: rows
    that are equal in all of them give one row.  A null text, or one without words,
    has fingerprint 0.
    """
    words = F.transform(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.when(w != "", F.xxhash64(w)))
    hashed = texts.select(*keys, F.array_compact(words).alias("words"))
    terms = hashed.select(*keys, F.explode_outer(_term_hashes(F.col("words"))).alias("term"))
    counts = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(_PAIR))).alias(f"ones_{i}") for i in range(BITS // 2)]
    votes = terms.groupBy(*keys).agg(F.count("term").alias("terms"), *counts)

    def bit(i: int) -> Column:
        pair = F.col(f"ones_{i % 32}")
        ones = F.shiftrightunsigned(pair, 32) if i >= 32 else pair.bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(ones * 2 > F.col("terms"), F.lit(_signed(1 << i))).otherwise(F.lit(0))

    return votes.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).cast("bigint").alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def block_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """For each table, the bits that make up its key."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("a search needs more blocks than differing bits")
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]


def within_radius(sought: DataFrame, known: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All fingerprints of ``known`` within ``radius`` bits of those ``sought``.

    Both have a column fingerprint; repeated values count once and nulls match
    nothing.  Returns one row (sought, found, distance) for each pair.  More blocks
    give longer keys, which fewer unrelated fingerprints share, but more tables.
    """
    masks = block_masks(radius, blocks)

    def tables(side: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(n).alias("table"), F.col(name).bitwiseAND(F.lit(mask)).alias("key")) for n, mask in enumerate(masks)])
        values = side.filter("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return values.select(name, F.inline(keys))

    differing = F.col("sought").bitwiseXOR(F.col("found"))
    # A pair may share several keys; the first table with one reports it.
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(mask)) == 0, n) for n, mask in enumerate(masks)])
    pairs = tables(sought, "sought").join(tables(known, "found"), ["table", "key"])
    near = pairs.filter((F.bit_count(differing) <= radius) & (first == F.col("table")))
    return near.select("sought", "found", F.bit_count(differing).alias("distance"))
