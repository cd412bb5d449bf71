"""Counts over a whole text that quality rules and quality scores build on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakestar.llm.text_arrays import SPACE, Words, mix, owners, per_chunk

#: Words of the windows in which repetition is looked for.
WINDOW = 8

FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_echoes",
)


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS = _bytes_of("#*$%&|<>")
_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes_of("0123456789")
_MARKS = _bytes_of("!?|")
_CHAR = (np.arange(256) & 0xC0) != 0x80
_WORD_CHAR = _CHAR & ~SPACE
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more, the first time included."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that stand in a window found twice or more."""
    windows, first = words.shingles(WINDOW)
    text = owners(first)
    found = np.flatnonzero(_repeats(mix(windows ^ (text.astype(np.uint64) * _PRIME))))
    begins = words.first[text[found]] + found - first[text[found]]
    edges = np.zeros(len(words.starts) + WINDOW + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + WINDOW, -1)
    return words.total(np.cumsum(edges)[: len(words.starts)] > 0, words.first)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that hold a word, and those of them equal to an earlier line."""
    data, n = words.data, len(words)
    starts = np.unique(np.concatenate([words.bounds[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(words.bounds, starts, "right") - 1
    keys = mix(words.span_hashes(starts, ends) ^ (text.astype(np.uint64) * _PRIME))
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(text, minlength=n), np.bincount(text[again], minlength=n)


def _count(words: Words) -> np.ndarray:
    data = words.data
    hashes = words.hashes()
    text = owners(words.first)
    echoes = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])])[: len(hashes)]
    lines, dup_lines = _lines(words)
    columns = [
        words.counts,
        words.total(_WORD_CHAR[data]),
        words.total(_SYMBOLS[data]),
        lines,
        dup_lines,
        _repeated_words(words),
        words.total(_UPPER[data]),
        words.total(_DIGITS[data]),
        words.total(_MARKS[data]),
        words.total(echoes, words.first),
    ]
    return np.stack(columns, axis=1)


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``FIELDS`` per text; a null or empty text has zeros."""
    return per_chunk(texts, _count, len(FIELDS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FIELDS]))
def _statistics(texts: pa.Array) -> pa.Array:
    table = count_texts(texts)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in table.T], list(FIELDS))


# Spark then evaluates the function once where both a filter and a projection use it.
_statistics = _statistics.asNondeterministic()


def text_statistics(text: Column) -> Column:
    """A struct of ``FIELDS`` for each text."""
    return _statistics(text)
