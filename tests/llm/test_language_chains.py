"""Chances of languages along a chain of words, against every labelling of short texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lakestar.llm import language_id


def _enumerated(evidence, transitions):
    """Chances and expected transitions of one text, summed over all labellings."""
    n, k = evidence.shape
    chances, moves, total = np.zeros((n, k)), np.zeros((k, k)), 0.0
    for labels in itertools.product(range(k), repeat=n):
        pairs = list(itertools.pairwise(labels))
        weight = np.exp(sum(evidence[i, y] for i, y in enumerate(labels)) + sum(transitions[p] for p in pairs))
        total += weight
        for i, y in enumerate(labels):
            chances[i, y] += weight
        for pair in pairs:
            moves[pair] += weight
    return chances / total, moves / total


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_chances_match_all_labellings(monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK", block)
    rng = np.random.default_rng(4)
    lengths = [7, 0, 1, 4, 6, 0]
    first = np.concatenate([[0], np.cumsum(lengths)])
    evidence, transitions = rng.normal(0, 2, (first[-1], 3)), rng.normal(0, 1.5, (3, 3))
    texts = [_enumerated(evidence[a:b], transitions) for a, b in itertools.pairwise(first) if b > a]
    chances, moves = language_id.forward_backward(evidence, first, transitions)
    assert chances == pytest.approx(np.concatenate([c for c, _ in texts]), abs=1e-5)
    assert moves == pytest.approx(sum(m for _, m in texts), abs=1e-4)


def test_texts_without_words_have_no_chances():
    chances, moves = language_id.forward_backward(np.zeros((0, 3)), np.zeros(3, np.int64), np.zeros((3, 3)))
    assert chances.shape == (0, 3) and not moves.any()
