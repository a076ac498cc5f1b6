"""Text probabilities against direct sums, and context-tree weighting against its definition."""

import os
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from rows import documents, odd_texts

from pulsebay.llm import language_model as lm
from pulsebay.llm.queries import text_likelihood


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def baseline(texts, training):
    counts = Counter(t for text in training for t in tokens(text))
    total = sum(counts.values())
    divisor = total + 0.1 * (len(counts) + 1)
    return [(len(tokens(t)), sum(w in counts for w in tokens(t)), total,
             pytest.approx(sum(log10((counts[w] + 0.1) / divisor) for w in tokens(t)))) for t in texts]


@pytest.mark.parametrize("folder, frequent", [("sf0.01", 500), ("odd", 200_000)])
def test_baseline_matches_direct_sums(spark, data_dir, folder, frequent, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    wanted = dict(zip(texts, baseline(texts.values(), [t for i, t in texts.items() if crc32(str(i).encode()) % 10]), strict=True))
    rows = text_likelihood(spark, root).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == wanted
    held = [r for r in rows if r.held_out]
    size = sum(len((texts[r.doc_id] or "").encode()) for r in held)
    assert -sum(r.score for r in held) / log10(2) / size < 2.5  # bits per byte of unseen texts


def ctw(decisions, depth=0):
    """ln probability that context-tree weighting gives decisions with their contexts, from its definition."""
    left, right = (sum(d == side for _, d in decisions) for side in (0, 1))
    own = 0.0
    for n in range(left):
        own += np.log((n + 0.5) / (n + 1))
    for n in range(right):
        own += np.log((n + 0.5) / (left + n + 1))
    if depth == lm.DEPTH:
        return own
    under = [ctw([x for x in decisions if x[0][depth] == s], depth + 1) for s in {c[depth] for c, _ in decisions}]
    return np.logaddexp(own, sum(under)) - np.log(2)


def steps(text):
    """Each byte of a text and its end, with the bytes before it, nearest first."""
    line = [lm.OUTSIDE] * lm.DEPTH + list((text or "").encode()) + [lm.OUTSIDE]
    return [(tuple(line[i - lm.DEPTH:i][::-1]), line[i]) for i in range(lm.DEPTH, len(line))]


def log_probability(text, training):
    """The chance of each decision is the ratio of two whole-sequence probabilities."""
    seen, total = [x for t in training for x in steps(t)], 0.0
    for context, byte in steps(text):
        for level in range(8):
            same = [(c, b >> (7 - level) & 1) for c, b in seen if b >> (8 - level) == byte >> (8 - level)]
            total += (ctw([*same, (context, byte >> (7 - level) & 1)]) - ctw(same)) / np.log(10)
    return total


@pytest.mark.parametrize("frequent", [0, 6, 1_000_000])
def test_scores_follow_the_definition(spark, frequent, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_CONTEXTS", frequent)
    training, texts = ["abcabcabd", "bcabca", "", None, "\u03b1\u03b2\u03b1"], ["abcabd", "", None, "zz", "\u03b1\u03b2", "abcabd"]
    rows = lm.score_texts(documents(spark, texts), documents(spark, training)).collect()
    assert {r.doc_id: r.score for r in rows} == {i: pytest.approx(log_probability(t, training)) for i, t in enumerate(texts)}


def test_every_script_is_learned(spark):
    """A sentence seen often costs little, in whatever bytes it is written."""
    texts = ["The quick brown fox jumps over the lazy dog",
             "\u0397 \u03b3\u03c1\u03ae\u03b3\u03bf\u03c1\u03b7 \u03b1\u03bb\u03b5\u03c0\u03bf\u03cd \u03c0\u03b7\u03b4\u03ac"]
    rows = lm.score_texts(documents(spark, texts), documents(spark, texts * 60)).collect()
    assert all(-r.score / log10(2) / len(texts[r.doc_id].encode()) < 0.3 for r in rows)


def test_odd_rows(spark):
    texts = odd_texts()
    frame = documents(spark, texts, score=["s"] * len(texts), row=["r"] * len(texts), n=["n"] * len(texts))
    rows = {r.doc_id: r for r in lm.score_texts(frame, frame).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for i, r in rows.items()} == dict(
        enumerate(baseline(texts, texts)))
    assert rows[0].score == rows[1].score < 0 and rows[4].score == pytest.approx(rows[5].score)
    assert lm.score_texts(frame.limit(0), frame).collect() == []
    untrained = lm.score_texts(frame, frame.limit(0)).collect()
    assert {r.n_known for r in untrained} == {0}
    assert all(r.score == pytest.approx(-8 * log10(2) * (len((texts[r.doc_id] or "").encode()) + 1)) for r in untrained)
