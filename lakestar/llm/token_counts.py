"""Token counts that follow edits without encoding a whole text again.

A text is cut into segments at places where the tokenizer's pre-tokens part in
any case: at a single space between two other characters.  Token counts of the
segments therefore add up to that of the text.  A tree of sums over the segments
finds the one at a character position and takes in a changed count, both in
logarithmic time.  An edit re-encodes the segments that it touches, and the
neighbour on either side where the edit removed the space that parted them.

Only the leaves are stored, as two arrays (characters and tokens per segment);
the sums above them are quick to restore.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Characters after which a segment ends at the next fitting space.
SEGMENT_CHARS = 512

#: How pre-tokens are split for byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _parts_at(text: str, at: int) -> bool:
    """Whether pre-tokens part before position ``at`` whatever stands further away."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def segments(text: str) -> list[str]:
    """The text in pieces whose token counts add up."""
    out, start = [], 0
    while len(text) - start > SEGMENT_CHARS:
        cut = text.find(" ", start + SEGMENT_CHARS)
        while cut >= 0 and not _parts_at(text, cut):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]] if start < len(text) else out


class SumTree:
    """Sums over a row of (characters, tokens) pairs."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.size = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = [(0, 0)] * self.size + leaves + [(0, 0)] * (self.size - len(leaves))
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self.sums[2 * i], self.sums[2 * i + 1]
        self.sums[i] = (a + c, b + d)

    @property
    def total(self) -> tuple[int, int]:
        return self.sums[1]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins; the last one with text for the end."""
        char = min(char, self.sums[1][0] - 1)
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if char >= begin + self.sums[i][0]:
                begin += self.sums[i][0]
                i += 1
        return i - self.size, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        i = leaf + self.size
        self.sums[i] = (chars, tokens)
        while i > 1:
            i //= 2
            self._add_up(i)


def apply_edits(text: str, leaves: list[tuple[int, int]], edits: list[tuple[int, int, str]], count) -> tuple[str, SumTree, int]:
    """The edited text, its tree, and how many characters were encoded for it.

    ``edits`` are (start, end, replacement) in characters of the given text and do
    not overlap.  They are applied from the last to the first, so that positions hold.
    """
    tree, encoded = SumTree(leaves or [(0, 0)]), 0
    for start, end, new in sorted(edits, reverse=True):
        start, end = max(0, min(start, len(text))), max(0, min(end, len(text)))
        if not text:
            text = new
            tree.put(0, len(text), count(text))
            encoded += len(text)
            continue
        first, lo = tree.leaf_at(start)
        last, last_lo = tree.leaf_at(max(start, end - 1))
        hi = last_lo + tree.sums[last + tree.size][0]
        text = text[:start] + new + text[end:]
        hi += len(new) - (end - start)
        while lo > 0 and not _parts_at(text, lo):
            first, lo = tree.leaf_at(lo - 1)
        # Leaves after the edit still hold their old lengths, so the right side is followed by its own width.
        after = last + 1
        while hi < len(text) and not _parts_at(text, hi):
            hi += tree.sums[after + tree.size][0]
            after += 1
        pieces = segments(text[lo:hi])
        encoded += hi - lo
        room = after - first
        if len(pieces) > room:
            pieces = [*pieces[: room - 1], "".join(pieces[room - 1 :])]
        for i in range(room):
            piece = pieces[i] if i < len(pieces) else ""
            tree.put(first + i, len(piece), count(piece) if piece else 0)
    return text, tree, encoded


_TREE = StructType(
    [
        StructField("n_tokens", LongType()),
        StructField("segment_chars", ArrayType(IntegerType())),
        StructField("segment_tokens", ArrayType(IntegerType())),
    ]
)


def token_tree(text: Column, ranks: bytes) -> Column:
    """Token count of each text with its segments' sizes; a null text counts as empty."""

    @F.arrow_udf(_TREE)
    def build(texts: pa.Array) -> pa.Array:
        count = _encoder(ranks).encode_ordinary
        totals, chars, tokens = [], [], []
        for text in texts.to_pylist():
            parts = segments(text or "")
            tokens.append([len(count(part)) for part in parts])
            chars.append([len(part) for part in parts])
            totals.append(sum(tokens[-1]))
        arrays = [pa.array(totals, pa.int64()), pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(arrays, _TREE.names)

    return build(text)


_RECOUNT = StructType([*_TREE.fields, StructField("encoded_chars", LongType())])


def recount(text: Column, tree: Column, edits: Column, ranks: bytes) -> Column:
    """The tree of each text after ``edits``, an array of (start, end, replacement), encoding only what they touch.

    ``tree`` is what ``token_tree`` or ``recount`` gave for the text before the edits.
    """

    @F.arrow_udf(_RECOUNT)
    def update(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encode = _encoder(ranks).encode_ordinary
        rows = []
        for text, tree, edits in zip(texts.to_pylist(), trees.to_pylist(), changes.to_pylist(), strict=True):
            leaves = list(zip(tree["segment_chars"], tree["segment_tokens"], strict=True))
            if edits:
                spans = [(e["start"], e["end"], e["replacement"] or "") for e in edits]
                _, sums, encoded = apply_edits(text or "", leaves, spans, lambda part: len(encode(part)))
                leaves = [leaf for leaf in sums.sums[sums.size :] if leaf[0]]
            else:
                encoded = 0
            rows.append(
                {
                    "n_tokens": sum(n for _, n in leaves),
                    "segment_chars": [c for c, _ in leaves],
                    "segment_tokens": [n for _, n in leaves],
                    "encoded_chars": encoded,
                }
            )
        fields = [("n_tokens", pa.int64()), ("segment_chars", pa.list_(pa.int32())), ("segment_tokens", pa.list_(pa.int32()))]
        return pa.array(rows, pa.struct([*fields, ("encoded_chars", pa.int64())]))

    return update(text, tree, edits)
