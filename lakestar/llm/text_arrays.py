"""Words, lines and shingles of many texts as flat numpy arrays.

The helpers here run inside Arrow batches.  They work on the UTF-8 bytes that
Arrow already holds, so no Python string is made per text or word.  A word is a
run of bytes other than space and the controls tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit constants: multiplying by one is a bijection modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

# Bytes worked on at once.  The arrays of a chunk then stay in the CPU's cache,
# and memory does not depend on the size of an Arrow batch.
CHUNK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_tables: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["up"][:n], _tables["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, space: np.ndarray = SPACE) -> Iterator["Words"]:
    """The texts in order, several short ones or a single long one at a time."""
    if not len(texts):
        return
    data, bounds = text_bytes(texts)
    lo = 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + CHUNK_BYTES, "right")) - 1)
        yield Words(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo], space)
        lo = hi


def per_chunk(texts: pa.Array, work: Callable[["Words"], np.ndarray], width: int, dtype=np.int64) -> np.ndarray:
    """Rows of ``work`` for every text; ``work`` returns one row per text of its chunk."""
    parts = [work(words) for words in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, width), dtype)


class Words:
    """The words of some texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i are
    those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE):
        self.data, self.bounds = data, bounds
        inside = ~space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self._sums: np.ndarray | None = None
        self._hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, equal for equal bytes."""
        up, down = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * up[:-1], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self.span_hashes(self.starts, self.ends)
        return self._hashes

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words, and where each text's begin.

        A text of one to k-1 words has one shingle, made of all its words.
        """
        words, counts = self.hashes(), self.counts
        last = np.repeat(self.first[1:], counts)
        at = np.arange(len(words))
        total = np.zeros(len(words), np.uint64)
        padded = np.concatenate([words, np.zeros(k, np.uint64)])
        for j, c in enumerate(constants(k, 11)):
            total += np.where(at + j < last, padded[j : j + len(words)], np.uint64(0)) * c
        keep = (at + k <= last) | (at == np.repeat(self.first[:-1], counts))
        sizes = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
        return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])

    @staticmethod
    def joined(hashes: np.ndarray, k: int) -> np.ndarray:
        """Hashes of all full runs of ``k`` among word hashes of one text."""
        n = len(hashes) - k + 1
        return mix(sum(hashes[j : j + n] * c for j, c in enumerate(constants(k, 11))))

    def total(self, values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sums of ``values`` per text; by default one value stands for each byte."""
        bounds = self.bounds if bounds is None else bounds
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the number of the text that holds it."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def occurrence(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value in the same text."""
    keys = mix(values ^ (owners(first).astype(np.uint64) * np.uint64(_BASE)))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    at = np.arange(len(keys))
    out = np.zeros(len(keys), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return out
