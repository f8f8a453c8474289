"""The fit of the unigram model against one that lists all segmentations of every word."""

import math
import os
from collections import Counter

import pytest

from candela.llm import token_counts


def _segmentations(word, scores):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            for rest in _segmentations(word[end:], scores):
                yield (word[:end], *rest)


def _plain_step(words, scores):
    uses = dict.fromkeys(scores, token_counts.PRIOR)
    for word, n in words.items():
        ways = [(way, math.exp(sum(scores[piece] for piece in way))) for way in _segmentations(word, scores)]
        total = sum(p for _, p in ways)
        for way, p in ways:
            for piece in way:
                uses[piece] += n * p / total
    everything = sum(uses.values())
    return {piece: math.log(n / everything) for piece, n in uses.items()}


def test_steps_match_all_segmentations(spark):
    rows = [(1, "the cat  catches\nthe catcher"), (2, None), (3, ""), (4, "é the 🙂 a"), (5, "the cat  catches\nthe catcher")]
    docs = spark.createDataFrame(rows, "id long, text string")
    # The words by hand, each with the single space before it (of two spaces, the second).
    words = Counter({b"the": 4, b" cat": 2, b" catches": 2, b" catcher": 2, "é".encode(): 1, b" the": 1, " 🙂".encode(): 1, b" a": 1})
    expected = token_counts.piece_scores(os.environ["TOKENIZER_DIR"])
    for steps in (1, 2):
        expected = _plain_step(words, expected)
        found = token_counts.fitted_scores(docs, steps=steps)
        assert found == pytest.approx(expected, rel=1e-9)
    even = token_counts.fitted_scores(docs.limit(0))
    assert max(even.values()) == min(even.values())


def test_long_words_are_fitted_whole(spark):
    docs = spark.createDataFrame([("é" * 1000,)], "text string")
    found = token_counts.fitted_scores(docs, steps=1)
    uses = {piece: math.exp(score) for piece, score in found.items()}
    assert sum(uses.values()) == pytest.approx(1)
    best = max(uses, key=uses.get)
    assert set(best) <= set("é".encode())
