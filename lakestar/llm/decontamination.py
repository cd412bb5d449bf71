"""Finding benchmark passages inside documents.

Texts are compared by their runs of five words (shingles).  A passage counts as a
copy of a benchmark item when its weighted shingle similarity with the whole item is
at least 0.8, where a shingle weighs as often as it occurs.

Such a copy lacks at most a fifth of the item's shingles.  So of any choice of more
than a fifth of them it holds at least one.  The rarest ones are chosen and looked up
in the documents, which finds every copy and few other places.

Around each hit, all regions long enough and short enough to be that similar are
considered, and the best one is reported.

Case and ASCII punctuation are ignored.  Items of fewer than five words have no
shingle and match nothing.  The benchmark is the stated query set: it is shipped
to the tasks in blocks of bounded size, and documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lakestar.llm.columns import free_name
from lakestar.llm.text_arrays import SPACE, Words, chunks, owners

SHINGLE = 5
SIMILARITY = 0.8

#: Characters of benchmark text shipped to the tasks at once.
BLOCK_CHARS = 20_000_000

_SEPARATORS = SPACE.copy()
_SEPARATORS[[c for c in range(128) if not chr(c).isalnum()]] = True


def folded(texts: pa.Array) -> Iterator[Words]:
    """Words without case and ASCII punctuation."""
    return chunks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), _SEPARATORS)


class Item:
    """The shingles of a benchmark item, each with how often it occurs."""

    def __init__(self, shingles: np.ndarray):
        self.size = len(shingles)
        self.values, self.counts = np.unique(shingles, return_counts=True)
        #: Shingles of the longest region that can be similar enough.
        self.longest = int(self.size / SIMILARITY + 1e-9)

    def telling(self, spread: np.ndarray) -> np.ndarray:
        """The shingles with the least ``spread``, so many that each similar region holds one."""
        order = np.argsort(spread, kind="stable")
        lacking = int((1 - SIMILARITY) * self.size + 1e-9)
        return self.values[order[: np.searchsorted(np.cumsum(self.counts[order]), lacking, "right") + 1]]

    def best_region(self, shingles: np.ndarray) -> tuple[float, int, int]:
        """Similarity, first shingle and number of shingles of the most similar region; zeros if none is similar enough.

        The best region begins and ends with a shingle of the item.
        """
        value = np.minimum(np.searchsorted(self.values, shingles), len(self.values) - 1)
        at = np.flatnonzero(self.values[value] == shingles)
        value = value[at]
        # A shingle adds nothing to a region that already holds it as often as the
        # item does, which is so when the region begins at or before ``full``.
        order = np.argsort(value, kind="stable")
        earlier = np.arange(len(at)) - self.counts[value[order]]
        known = earlier >= np.searchsorted(value[order], value[order])
        full = np.full(len(at), -1)
        full[order[known]] = at[order[earlier[known]]]
        ends = np.searchsorted(at, at + self.longest)
        reach = np.minimum(ends - np.arange(len(at)), self.size) / max(self.size, 1)
        best = (0.0, 0, 0)
        for i in np.flatnonzero(reach >= SIMILARITY):
            if reach[i] <= best[0]:
                continue
            shared = np.cumsum(full[i : ends[i]] < at[i])
            sizes = at[i : ends[i]] - at[i] + 1
            similarity = shared / (sizes + self.size - shared)
            k = int(np.argmax(similarity))
            if similarity[k] >= SIMILARITY and similarity[k] > best[0]:
                best = (float(similarity[k]), int(at[i]), int(sizes[k]))
        return best


class BenchmarkIndex:
    """Some benchmark items and the shingles by which copies of them are found."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        self.item_ids = item_ids
        self.items: list[Item] = []
        for words in folded(pa.array(texts, pa.string())):
            hashes = words.hashes()
            self.items += [Item(_shingles(hashes[lo:hi])) for lo, hi in zip(words.first[:-1], words.first[1:], strict=True)]
        values, spread = np.unique(np.concatenate([i.values for i in self.items]), return_counts=True)
        chosen = [i.telling(spread[np.searchsorted(values, i.values)]) for i in self.items]
        found = np.concatenate(chosen)
        order = np.argsort(found, kind="stable")
        self.found, self.owner = found[order], np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])[order]

    def hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of looked-up shingles and the items they tell of."""
        left = np.searchsorted(self.found, shingles)
        at = np.flatnonzero(self.found[np.minimum(left, len(self.found) - 1)] == shingles) if len(self.found) else left[:0]
        left = left[at]
        sizes = np.searchsorted(self.found, shingles[at], "right") - left
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(at, sizes), self.owner[np.repeat(left, sizes) + step]

    def search(self, words: Words) -> dict[int, list[dict]]:
        """For each text with matches, the best match of every item found in it."""
        hashes, text = words.hashes(), owners(words.first)
        place, items = self.hits(_shingles(hashes))
        inside = text[place] == text[place + SHINGLE - 1]
        spans: dict[tuple[int, int], tuple[int, int]] = {}
        for at, doc, item in zip(place[inside].tolist(), text[place[inside]].tolist(), items[inside].tolist(), strict=True):
            first, _ = spans.get((doc, item), (at, at))
            spans[doc, item] = first, at
        out = defaultdict(list)
        for (doc, item), (first, last) in sorted(spans.items()):
            longest = self.items[item].longest + SHINGLE
            lo, hi = max(first - longest, int(words.first[doc])), min(last + longest, int(words.first[doc + 1]))
            similarity, begin, size = self.items[item].best_region(_shingles(hashes[lo:hi]))
            if similarity:
                place = {"first_word": lo + begin - int(words.first[doc]), "n_words": size + SHINGLE - 1}
                out[doc].append({"item_id": self.item_ids[item], "similarity": similarity, **place})
        return out


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five among some word hashes."""
    if len(hashes) < SHINGLE:
        return hashes[:0]
    return Words.joined(hashes, SHINGLE)


_MATCHES = ArrayType(
    StructType(
        [
            StructField("item_id", LongType()),
            StructField("similarity", DoubleType()),
            StructField("first_word", LongType()),
            StructField("n_words", LongType()),
        ]
    )
)


def _matches(text: Column, index: BenchmarkIndex) -> Column:
    @F.arrow_udf(_MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for words in folded(texts):
            found = index.search(words)
            rows += [found.get(i, []) for i in range(len(words))]
        fields = [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return search.asNondeterministic()(text)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over the items (item_id, text), each of bounded size."""
    ids, texts, chars = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        chars += len(row.text or "")
        if chars > BLOCK_CHARS:
            yield BenchmarkIndex(ids, texts)
            ids, texts, chars = [], [], 0
    if ids:
        yield BenchmarkIndex(ids, texts)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, similarity, first_word, n_words.

    ``first_word`` and ``n_words`` give the best matching passage in words, counted from 0.
    Null and empty texts, and an empty benchmark, give no rows; rows repeated in
    ``docs`` give repeated rows.
    """
    found = docs.select("doc_id", F.lit(None).cast(_MATCHES).alias("found"))
    for n, index in enumerate(benchmark_blocks(benchmark)):
        block = docs.select("doc_id", _matches(F.col("text"), index).alias("found"))
        found = block if n == 0 else found.unionByName(block)
    return found.select("doc_id", F.inline("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with."""
    name = free_name(docs, "found")
    for index in benchmark_blocks(benchmark):
        docs = docs.withColumn(name, _matches(docs["text"], index)).filter(F.size(name) == 0).drop(name)
    return docs
