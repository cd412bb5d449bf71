"""Language of each word, and of the whole text, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes (one to three
bytes at either end), its three-byte n-grams and the word itself (the lexicon),
all hashed into one table.  Learned transitions between neighbouring words say
how likely a switch of language is, so that a short ambiguous word follows its
surroundings.  The forward-backward algorithm gives each word's chances, over
one chain from a text's first word to its last.

The field is trained on a bounded sample of labelled texts.  Pieces of
different texts are strung together, which is what teaches it to switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from lakestar.llm.text_arrays import SPACE, Words, chunks, owners

UNKNOWN = "und"

#: Texts per language that training looks at, each of them whole.
SAMPLE_TEXTS = 120

#: Chains are worked on in blocks of so many words side by side.  The size changes no result.
BLOCK = 64

#: Pieces of different texts that make up one chain in training.
STRUNG = 16

BUCKETS = 1 << 16
AFFIXES = (1, 2, 3)
ROUNDS = 30

_SEPARATORS = SPACE.copy()
_SEPARATORS[[c for c in range(128) if not chr(c).isalpha()]] = True


def _letters(texts: pa.Array) -> Iterator[Words]:
    return chunks(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), _SEPARATORS)


def _word_features(words: Words) -> list[np.ndarray]:
    """Buckets of the whole word and its affixes, one array for each kind."""
    starts, ends = words.starts, words.ends
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + n, ends)) for n in AFFIXES]
    spans += [(np.maximum(ends - n, starts), ends) for n in AFFIXES]
    return [((words.span_hashes(*span) >> np.uint64(20 + i)) % np.uint64(BUCKETS)).astype(np.int64) for i, span in enumerate(spans)]


def _ngram_features(words: Words) -> np.ndarray:
    """The bucket of the three bytes that begin at each byte; separators count as one mark."""
    data = np.where(_SEPARATORS[words.data], 0, words.data).astype(np.uint32)
    data = np.concatenate([data, np.zeros(2, np.uint32)])
    mixed = (data[:-2] * np.uint32(40503) + data[1:-1]) * np.uint32(40503) + data[2:]
    return ((mixed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Weights by language and feature bucket, and transition scores between languages."""

    languages: list[str]
    word_weights: np.ndarray
    ngram_weights: np.ndarray
    transitions: np.ndarray


def _evidence(words: Words, model: LanguageModel, features: list[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    out = np.zeros((len(words.starts), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        sums = np.concatenate([[0.0], np.cumsum(model.ngram_weights[k][ngrams], dtype=np.float64)])
        out[:, k] = sums[words.ends] - sums[words.starts]
        for bucket in features:
            out[:, k] += model.word_weights[k][bucket]
    return out


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its block and its place in it, and where each text's blocks begin."""
    counts = np.diff(first)
    bounds = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))])
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(bounds[:-1], counts) + place // BLOCK, place % BLOCK, bounds


def _shares(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((values.shape[-1], 1), values.dtype))


def _messages(through: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before each block, and those after it, say about its border.

    ``through`` has for each block the weights from the language before it to that of its last word.
    """
    before = np.full(through.shape[:2], 1 / through.shape[1], np.float32)
    after = before.copy()
    lengths = np.diff(bounds)
    for step in range(1, int(lengths.max(initial=0))):
        longer = lengths > step
        at, back = bounds[:-1][longer] + step, bounds[1:][longer] - step
        before[at] = _shares(np.einsum("ni,nij->nj", before[at - 1], through[at - 1]))
        after[back - 1] = _shares(np.einsum("nij,nj->ni", through[back], after[back]))
    return before, after


def forward_backward(evidence: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each language for each word, and expected transitions over all words.

    The words of text i are those from ``first[i]`` up to ``first[i + 1]``.
    """
    k = evidence.shape[1]
    block, place, bounds = _blocks(first)
    n = int(bounds[-1])
    moves = np.exp(transitions - transitions.max()).astype(np.float32)
    there = np.zeros((BLOCK, n, 1), bool)
    there[place, block] = True
    emit = np.ones((BLOCK, n, k), np.float32)
    emit[place, block] = np.exp(evidence - evidence.max(1, keepdims=True, initial=-1e30)) + 1e-20
    opens = np.zeros((n, 1), bool)
    opens[bounds[:-1][np.diff(bounds) > 0]] = True

    through = np.where(opens[:, :, None], np.float32(1), moves) * emit[0][:, None, :]
    for t in range(1, BLOCK):
        step = (through.reshape(-1, k) @ moves).reshape(n, k, k) * emit[t][:, None, :]
        through = np.where(there[t][:, :, None], _shares(step.reshape(n, k * k)).reshape(n, k, k), through)
    before, back = _messages(through, bounds)

    ahead = np.empty_like(emit)
    ahead[0] = _shares(np.where(opens, np.float32(1), before @ moves) * emit[0])
    for t in range(1, BLOCK):
        ahead[t] = _shares((ahead[t - 1] @ moves) * emit[t])
    chances = np.empty_like(emit)
    expected = np.zeros((k, k))
    for t in range(BLOCK - 1, -1, -1):
        chances[t] = _shares(ahead[t] * back)
        earlier, linked = (ahead[t - 1], there[t]) if t else (before, ~opens)
        coming = emit[t] * back
        norm = np.where(linked, 1 / np.einsum("ni,ni->n", earlier @ moves, coming)[:, None], 0)
        expected += (earlier * norm).T @ coming * moves
        back = np.where(there[t], _shares(coming @ moves.T), back)
    return chances[place, block], expected


def train(texts: list[str], languages: list[str], seed: int = 3) -> LanguageModel:
    """Fit weights and transitions to labelled texts by gradient ascent on the likelihood."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages, strict=True):
        words = text.split()
        while words:
            n = int(rng.integers(4, 40))
            pieces.append((" ".join(words[:n]), names.index(language)))
            words = words[n:]
    order = rng.permutation(len(pieces))
    data, truth, bounds = [], [], [0]
    for i in order:
        piece = pieces[i][0] + " "
        data.append(piece)
        truth.append(pieces[i][1])
        bounds.append(bounds[-1] + len(piece.lower().encode()))
    raw = np.frombuffer("".join(data).lower().encode(), np.uint8)
    words = Words(raw, np.array(bounds), _SEPARATORS)
    labels = np.repeat(truth, words.counts)
    strung = np.append(words.first[:-1:STRUNG], len(words.starts))
    features, ngrams = _word_features(words), _ngram_features(words)
    inside = np.repeat(np.arange(len(words.starts)), words.ends - words.starts)
    ngrams_inside = ngrams[np.flatnonzero(~_SEPARATORS[raw])]

    k = len(names)
    shapes = [(k, BUCKETS), (k, BUCKETS), (k, k)]
    weights = [np.zeros(s) for s in shapes]
    speed, power = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    target = np.eye(k)[labels]
    joined = np.diff(owners(strung)) == 0
    moves = np.zeros((k, k))
    np.add.at(moves, (labels[:-1][joined], labels[1:][joined]), 1)
    for turn in range(1, ROUNDS + 1):
        model = LanguageModel(names, *weights)
        chances, expected = forward_backward(_evidence(words, model, features, ngrams), strung, weights[2])
        missing = target - chances
        slopes = [np.zeros(s) for s in shapes[:2]] + [moves - expected]
        for i in range(k):
            for bucket in features:
                slopes[0][i] += np.bincount(bucket, missing[:, i], BUCKETS)
            slopes[1][i] = np.bincount(ngrams_inside, missing[inside, i], BUCKETS)
        for w, slope, v, p in zip(weights, slopes, speed, power, strict=True):
            slope = slope / len(labels) - 1e-6 * w
            v += 0.1 * (slope - v)
            p += 0.01 * (slope**2 - p)
            w += 0.1 * (v / (1 - 0.9**turn)) / (np.sqrt(p / (1 - 0.99**turn)) + 1e-8)
    return LanguageModel(names, weights[0].astype(np.float32), weights[1].astype(np.float32), weights[2])


def fit_languages(docs: DataFrame, excluded: Column) -> LanguageModel | None:
    """Train on a sample of the documents (doc_id, text, lang) with a language for which ``excluded`` is false.

    About ``SAMPLE_TEXTS`` documents of each language are looked at.  Without any
    labelled text there is no model.
    """
    usable = docs.filter(~excluded & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    pairs = [F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    rows = usable.filter(draw < F.create_map(*pairs)[F.col("lang")]).select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def word_chances(words: Words, model: LanguageModel) -> np.ndarray:
    """Chances of each language for each word of a chunk."""
    evidence = _evidence(words, model, _word_features(words), _ngram_features(words))
    return forward_backward(evidence, words.first, model.transitions)[0]


_LANGUAGE = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def detect_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the language with most words and its mean chance; ``und`` and 0 for texts without letters."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf(_LANGUAGE)
    def detect(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for words in _letters(texts):
            chances = word_chances(words, model)
            sums = np.stack([words.total(c.astype(np.float64), words.first) for c in chances.T], axis=1)
            best.append(sums.argmax(1))
            score.append(np.clip(sums.max(1) / np.maximum(words.counts, 1), 0, 1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang", "score"])

    has_letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letters, detect(text)).otherwise(unknown)


_RUNS = ArrayType(
    StructType([StructField("lang", StringType()), StructField("first_word", LongType()), StructField("n_words", LongType())])
)


def language_runs(text: Column, model: LanguageModel) -> Column:
    """The stretches of words in one language, in order; words are runs of letters, counted from 0."""

    @F.arrow_udf(_RUNS)
    def runs(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for words in _letters(texts):
            best, text_of = word_chances(words, model).argmax(1), owners(words.first)
            starts = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (text_of[1:] != text_of[:-1])])[: len(best)])
            lengths = np.diff(np.append(starts, len(best)))
            out: list[list[dict]] = [[] for _ in range(len(words))]
            for start, n in zip(starts.tolist(), lengths.tolist(), strict=True):
                owner = int(text_of[start])
                out[owner].append({"lang": model.languages[best[start]], "first_word": start - int(words.first[owner]), "n_words": n})
            rows += out
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))

    return runs(text)
