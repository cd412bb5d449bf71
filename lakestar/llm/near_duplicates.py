"""Near-duplicate documents by order-aware sketches and alignment.

Texts are compared as sequences of five-word shingles.  For the sketches, each is
labelled with how often it occurred before in the same text, so that all of a
text's shingles differ.  A sketch component takes the two labelled shingles with the smallest
hashes *in text order*; two texts agree on it when they share both and keep
their order, so the chance follows edit similarity rather than mere overlap.
Two components make a bucket key, and 16 keys find a pair of similarity 0.8
with a chance above 0.999.

Texts that share buckets with many others are close to what a group of copies
descends from.  Each bucket first compares its members with a few of the best
connected ones, and links join up through connected components, so that most
copies of a large group meet without comparing all pairs.  Then all pairs of a
bucket whose texts are still in different components are compared too, except
those that are sure to share too few shingles.  What a text can't share with another
is bounded by a bitmap: a shingle whose bit the other text lacks is not in it.

A candidate pair counts as linked when the longest common subsequence of their
shingles, without labels, makes up at least 0.8 of the shingles of both texts
together.  Any two equal shingles may match there, so an edit inside a repeated
line costs no more than elsewhere.  The alignment keeps to a band around the diagonal, as wide
as the shingles that two similar texts may leave unmatched.

Equal texts are one node of the graph from the start.  A text without words is
a duplicate of none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakestar.llm.columns import free_name
from lakestar.llm.components import connected_components
from lakestar.llm.text_arrays import Words, chunks, constants, mix, occurrence, owners
from lakestar.session import shared_root

SHINGLE = 5
SIMILARITY = 0.8
KEYS = 16
COMPONENTS_PER_KEY = 2

#: Places of a text that are aligned at once.
ALIGNED_BITS = 4096

#: 64-bit numbers that make up a text's bitmap of shingles.
BITMAP = 32

#: Texts of a bucket that all its members are compared with first: the best connected of
#: each of so many random parts.
HUBS = 6

_LABEL = np.uint64(0xC2B2AE3D27D4EB4F)


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes that also tell the first, second, ... occurrence in a text apart."""
    shingles, first = words.shingles(SHINGLE)
    return mix(shingles + occurrence(shingles, first).astype(np.uint64) * _LABEL), first


def _ordered_minima(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text, a hash of its two smallest values in text order.  Destroys ``values``."""
    low = np.minimum.reduceat(values, first)
    at = np.flatnonzero(values == np.repeat(low, sizes))
    values[at] = np.iinfo(np.uint64).max
    second = np.minimum.reduceat(values, first)
    at_second = np.maximum.reduceat(np.where(values == np.repeat(second, sizes), np.arange(len(values)), 0), first)
    swap = at_second < at
    return mix(np.where(swap, second, low) * _LABEL + np.where(swap, low, second))


def sketch_keys(words: Words) -> np.ndarray:
    """``KEYS`` bucket keys per text; rows of texts without words are zero."""
    shingles, first = labelled_shingles(words)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    keys = np.zeros((len(words), KEYS), np.uint64)
    if len(filled):
        starts, sizes = first[:-1][filled], sizes[filled]
        for i, c in enumerate(constants(KEYS * COMPONENTS_PER_KEY, 5)):
            value = shingles * c
            value ^= value >> np.uint64(32)
            key = i // COMPONENTS_PER_KEY
            keys[filled, key] = mix(keys[filled, key] * _LABEL + _ordered_minima(value, starts, sizes) + np.uint64(key))
    return keys


@F.arrow_udf(ArrayType(LongType()))
def _sketch(texts: pa.Array) -> pa.Array:
    rows = [sketch_keys(words) for words in chunks(texts)]
    flat = np.concatenate(rows).view(np.int64).ravel() if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, KEYS, dtype=np.int32), pa.array(flat))


@F.arrow_udf(ArrayType(LongType()))
def _bitmap(texts: pa.Array) -> pa.Array:
    """For each text, which of ``BITMAP`` * 64 classes of labelled shingles occur in it."""
    rows = []
    for words in chunks(texts):
        shingles, first = labelled_shingles(words)
        bits = np.zeros((len(words), BITMAP * 64), bool)
        bits[owners(first), (shingles % np.uint64(BITMAP * 64)).astype(np.int64)] = True
        rows.append(np.packbits(bits, axis=1).view(np.int64))
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BITMAP, dtype=np.int32), pa.array(flat))


def common_length(x: np.ndarray, y: np.ndarray, reach: int | None = None) -> int:
    """Length of the longest common subsequence.

    With ``reach``, matches farther than that from the diagonal need not be found.

    Works on a whole block of ``y`` at once: one bit for each of its places, which is
    cleared when the subsequence grows there.  ``carry`` takes what a block hands on
    to the next one at each place of ``x``.
    """
    values, carry, length = x.tolist(), [0] * len(x), 0
    for lo in range(0, len(y), ALIGNED_BITS):
        block = y[lo : lo + ALIGNED_BITS].tolist()
        places: dict[int, int] = {}
        for j, value in enumerate(block):
            places[value] = places.get(value, 0) | 1 << j
        size = len(block)
        full = bits = (1 << size) - 1
        # Before the band a block only hands ``carry`` on as it is; after it there is none yet.
        start, stop = (0, len(values)) if reach is None else (max(lo - reach, 0), min(lo + size + reach, len(values)))
        for i in range(start, stop):
            match = bits & places.get(values[i], 0)
            if match or carry[i]:
                total = bits + match + carry[i]
                carry[i] = total >> size
                bits = total & full | bits ^ match
        length += size - bits.bit_count()
    return length


def _common_start(x: np.ndarray, y: np.ndarray) -> int:
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def aligned_similarity(x: np.ndarray, y: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of two texts' shingles that one alignment matches; 0 if below ``least``."""
    total = len(x) + len(y)
    if min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    start = _common_start(x, y)
    x, y = x[start:], y[start:]
    end = _common_start(x[::-1], y[::-1])
    x, y = x[: len(x) - end], y[: len(y) - end]
    x, y = x[np.isin(x, y)], y[np.isin(y, x)]
    matched = start + end + min(len(x), len(y))
    if matched >= least * (total - matched):
        # Similar texts leave no more than this unmatched, so matches stray no farther from the diagonal.
        unmatched = int(total * (1 - least) / (1 + least) + 1e-9) + 1
        matched = start + end + common_length(x, y, unmatched)
    similarity = matched / max(total - matched, 1)
    return similarity if similarity >= least else 0.0


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b, text_a, text_b), those similar enough."""
    for batch in batches:
        texts = pa.chunked_array([batch["text_a"], batch["text_b"]]).combine_chunks().dictionary_encode()
        sequences: list[np.ndarray] = []
        for words in chunks(texts.dictionary):
            shingles, first = words.shingles(SHINGLE)
            sequences += [shingles[lo:hi] for lo, hi in zip(first[:-1], first[1:], strict=True)]
        a, b = np.split(texts.indices.to_numpy(), 2)
        linked = [aligned_similarity(sequences[x], sequences[y]) > 0 for x, y in zip(a, b, strict=True)]
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _crowded(nodes: DataFrame) -> DataFrame:
    """Members (key, node, votes) of the buckets that hold more than one."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    shared = keyed.join(crowded, "key")
    votes = shared.groupBy("node").agg(F.sum("members").alias("votes"))
    return shared.select("key", "node").join(votes, "node")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket in which one is among the best connected."""
    part = F.pmod(F.xxhash64("node", "key"), F.lit(HUBS))
    best = F.struct("votes", "node")
    hubs = members.groupBy("key").agg(F.array_compact(F.array(*[F.max(F.when(part == i, best)) for i in range(HUBS)])).alias("hubs"))
    pairs = members.select("key", "node").join(hubs, "key").select("node", F.explode("hubs.node").alias("hub"))
    return pairs.filter("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (id, home, shingle) for each labelled shingle of texts (id, home, text)."""
    for batch in batches:
        done = 0
        for words in chunks(batch["text"]):
            shingles, first = labelled_shingles(words)
            owner = pa.array(owners(first) + done)
            done += len(words)
            yield pa.record_batch([batch["id"].take(owner), batch["home"].take(owner), pa.array(shingles.view(np.int64))], ["id", "home", "shingle"])


def _pairs_apart(members: DataFrame, nodes: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of nodes that share a bucket, are in different components and may be similar enough.

    Texts of two components can only match in shingles that more than one component
    holds.  Pairs in which these are too few for the least similarity are left out.
    """
    placed = members.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("key")
    apart = placed.join(mixed, "key").checkpoint()

    source = apart.select("node", "root").distinct().join(texts, "node")
    rows = source.select(F.xxhash64("node").alias("id"), F.xxhash64("root").alias("home"), "text").mapInArrow(_shingle_rows, "id long, home long, shingle long")
    common = rows.groupBy("shingle").agg((F.min("home") != F.max("home")).cast("int").alias("common"))
    sizes = rows.join(common, "shingle").groupBy("id").agg(F.count("*").alias("size"), F.sum("common").alias("common"))

    known = apart.select("node").distinct().withColumn("id", F.xxhash64("node")).join(sizes, "id").join(nodes.select("node", "keys"), "node")
    # A text whose common shingles are too few for a text of their number has no partner.
    known = known.filter(F.col("common") >= SIMILARITY * F.col("size") - 1e-6).drop("id")
    known = known.join(texts, "node").withColumn("bitmap", _bitmap("text")).drop("text")
    sides = apart.join(known, "node").checkpoint()
    x, y = sides.alias("x"), sides.alias("y")

    def shared(own: str, other: str) -> Column:
        """The most shingles of one text that the other may hold."""
        lacking = [F.bit_count(F.get(f"{own}.bitmap", F.lit(i)).bitwiseAND(F.bitwise_not(F.get(f"{other}.bitmap", F.lit(i))))) for i in range(BITMAP)]
        return F.least(f"{own}.common", F.col(f"{own}.size") - reduce(Column.__add__, lacking))

    enough = F.least(shared("x", "y"), shared("y", "x")) * (1 + SIMILARITY) >= SIMILARITY * (F.col("x.size") + F.col("y.size")) - 1e-6
    once = F.get(F.array_intersect("x.keys", "y.keys"), F.lit(0)) == F.col("x.key")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") < F.col("y.root")) & enough & once)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    text_a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(text_a, "a").join(text_b, "b").select("a", "b", "text_a", "text_b")
    return compared.mapInArrow(_linked, "a binary, b binary")


def _has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.unhex(F.md5("text")).alias("node"), "text")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text): doc_id, class_id, node, is_first.

    ``class_id`` is the smallest doc_id of the class; documents without any near
    copy are alone in theirs.  ``node`` is the digest of the text (null for a null
    text) and ``is_first`` marks the one text that stands for the class.
    """
    shared_root(docs.sparkSession)
    prints = (
        _with_digest(docs)
        .select("doc_id", "node", F.when(_has_words(F.col("text")), _sketch("text")).alias("keys"))
        .checkpoint()
    )
    nodes = prints.filter("keys is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")).checkpoint()
    crowded = _crowded(nodes).checkpoint()
    pairs = _hub_pairs(crowded).checkpoint()

    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "first_id"), "node")
    source = _with_digest(docs).withColumnRenamed("node", "digest")
    texts = (
        source.join(involved, (source["digest"] == involved["node"]) & source["doc_id"].eqNullSafe(involved["first_id"]))
        .select("node", "text")
        .dropDuplicates(["node"])
        .checkpoint()
    )
    roots = connected_components(_links(pairs, texts))
    rest = _pairs_apart(crowded, nodes, roots, texts).join(pairs, ["a", "b"], "left_anti").checkpoint()
    roots = connected_components(_links(rest, texts).unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    members = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = members.groupBy("root").agg(F.min(F.struct("first_id", "node")).alias("first"))
    classes = members.join(first, "root").select(
        "node", F.col("first.first_id").alias("class_id"), (F.col("first.node") == F.col("node")).alias("is_first")
    )
    return prints.select("doc_id", F.when(F.col("keys").isNotNull(), F.col("node")).alias("node")).join(classes, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "node", F.coalesce("is_first", F.lit(True)).alias("is_first")
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, with the columns it came with.

    Rows without words are all kept; of rows that repeat both doc_id and text, one is.
    """
    digest, place = free_name(docs, "digest"), free_name(docs, "place")
    classes = duplicate_classes(docs)
    first = classes.filter("is_first and doc_id <=> class_id and node is not null").select("doc_id", F.col("node").alias(digest)).distinct()
    worded = docs.filter(_has_words(docs["text"])).withColumn(digest, F.unhex(F.md5("text")))
    same = worded["doc_id"].eqNullSafe(first["doc_id"]) & (worded[digest] == first[digest])
    copies = Window.partitionBy("doc_id", digest).orderBy(digest)
    kept = worded.join(first, same, "left_semi").withColumn(place, F.row_number().over(copies)).filter(F.col(place) == 1)
    return kept.drop(digest, place).unionByName(docs.filter(~_has_words(docs["text"])))
