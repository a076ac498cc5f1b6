"""The quality scorer against labels it never saw, and on odd rows."""

import os

import numpy as np
from rows import documents, odd_texts

from pulsebay.llm import quality
from pulsebay.llm.queries import text_quality


def test_scores_agree_with_unseen_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = text_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.keep for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.25


def test_accuracies_are_recovered_from_votes_alone():
    """Made-up votes of five labellers with known accuracies."""
    draw = np.random.default_rng(2)
    good = draw.random(20_000) < 0.8
    catches = np.array([0.9, 0.7, 0.5, 0.6, 0.8])
    alarms = np.full(5, 0.005)
    said = (draw.random((20_000, 5)) > np.where(good[:, None], alarms, catches)).astype(int)
    said[draw.random((20_000, 5)) < 0.2] = quality.SILENT
    patterns, counts = np.unique(said, axis=0, return_counts=True)
    model = quality.fit_labellers(patterns, counts.astype(float))
    assert abs(model.prior - 0.8) < 0.02
    assert np.abs(model.chances[quality.BAD, :, quality.BAD] - catches).max() < 0.05
    assert ((model.posterior(said) > 0.5) == good).mean() > 0.97


def test_odd_rows(spark):
    texts = odd_texts()
    frame = documents(spark, texts, score=["s"] * len(texts), id=["i"] * len(texts))
    rows = {r.doc_id: (r.score, r.label_score) for r in quality.score_quality(frame).collect()}
    assert len(rows) == len(texts) and all(0 <= x <= 1 for r in rows.values() for x in r)
    assert rows[0] == rows[1] and rows[4] == rows[5]
    assert quality.score_quality(frame.limit(0)).collect() == []
