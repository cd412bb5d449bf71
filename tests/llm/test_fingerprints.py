"""Fingerprints and their search, against plain Python on small made-up texts."""

from __future__ import annotations

import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from lakestar.llm import fingerprints
from lakestar.llm.queries import document_fingerprints

TEXTS = ["one two three four five six seven eight", "a", "", None, " \n\t", "a a a a a a a b", "é ü\x0bö " * 40, "word " * 70_000 + "end"]


def _hash(value: bytes | int, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(value if isinstance(value, bytes) else struct.pack("<Q", value), seed)


def _plain_fingerprint(text: str | None) -> int:
    words = [_hash(w.encode()) for w in (text or "").replace("\x0b", " ").split()]
    votes = [0] * 64
    for at in range(len(words)):
        term = 42
        for word in reversed(words[max(0, at - 4) : at + 1]):
            term = _hash(word, term)
        for bit in range(64):
            votes[bit] += 1 if term >> bit & 1 else -1
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def test_fingerprints_equal_plain_votes(spark):
    texts = spark.createDataFrame([*enumerate(TEXTS), (1, "a"), (None, "a")], "doc_id long, text string")
    found = fingerprints.fingerprints(texts, ["doc_id"]).select("doc_id", fingerprints.as_hex(F.col("fingerprint")).alias("hex"))
    expected = {i: f"{_plain_fingerprint(t):016x}" for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.hex for r in found.collect()} == expected | {None: expected[1]}
    assert fingerprints.fingerprints(texts.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize(("radius", "blocks"), [(3, 5), (6, 8), (0, 1)])
def test_search_finds_all_within_the_radius(spark, radius, blocks):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(5)]
    near = [b ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9))) for b in base * 40]
    signed = [x - (1 << 64) if x >> 63 else x for x in [*base, *near]]
    known = spark.createDataFrame([(x,) for x in [*signed, None, signed[0]]], "fingerprint long")
    sought = known.limit(20)
    found = sorted(tuple(r) for r in fingerprints.within_radius(sought, known, radius, blocks).collect())
    count = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == sorted((a, b, count(a, b)) for a in set(signed[:20]) for b in set(signed) if count(a, b) <= radius)


def test_documents_are_compared_with_their_edits_and_neighbours(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(4)]
    texts[3] = texts[1]
    rows = [(i, t, t[:300] + texts[(i + 1) % 4][:50], (i + 1) % 4, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long, own string")
    found = {r.doc_id: r for r in document_fingerprints(docs, F.col("doc_id") == 1).collect()}
    assert found[1].fingerprint == found[3].fingerprint != found[0].fingerprint
    assert all(r.near_edited > r.near_next for r in found.values())
    assert {i: r.n_near for i, r in found.items()} == {0: None, 1: 1, 2: None, 3: None}
    assert document_fingerprints(docs.limit(0), F.lit(True)).count() == 0
