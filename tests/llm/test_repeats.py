"""Removed bytes against a brute-force version that looks every window up."""

import hashlib
import os

import numpy as np
import pytest
from rows import documents, odd_texts, prose

from pulsebay.llm import repeats
from pulsebay.llm.queries import repeated_text


def brute(texts, window=100):
    first, out = {}, {}
    bodies = {i: (texts[i] or "").encode() for i in sorted(texts)}
    for i, body in bodies.items():
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - window + 1):
            if first.setdefault(body[at:at + window], (i, at)) != (i, at):
                gone[at:at + window] = True
        kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
        out[i] = (len(body), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) > 0).sum()),
                  hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_text_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = repeated_text(spark, root).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute(texts)


def test_odd_rows_passages_and_periodic_text(spark):
    passage = prose(50, 30)
    texts = [*odd_texts(), f"{prose(60, 9)} {passage} {prose(61, 9)}", f"{prose(62, 9)} {passage} {prose(63, 9)}",
             f"{passage[20:140]} {passage[30:150]}", "a" * 350, "xy" * 60, "b" + "a" * 120, passage[:99], passage[:100],
             prose(6, 400), prose(6, 400).replace("river", "rivet", 1), prose(6, 400)[7:]]
    rows = repeats.remove_repeats(documents(spark, texts, id=["i"] * len(texts), kept=["k"] * len(texts))).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert got == brute(dict(enumerate(texts)))


def test_repeated_and_keyless_rows(spark):
    frame = documents(spark, [prose(1, 50), prose(2, 50)])
    both = frame.unionByName(frame).selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    assert {r.n_removed for r in repeats.remove_repeats(both).collect()} == {0}
    assert {r.n_removed for r in repeats.remove_repeats(both.coalesce(1)).collect()} == {0}
    assert repeats.remove_repeats(frame.limit(0)).collect() == []


def test_tasks_hold_few_suffixes_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIXES", 60)
    monkeypatch.setattr(repeats, "ORDERED", 5)
    passage = prose(50, 12)
    texts = [f"{prose(i, 9)} {passage} {prose(i + 20, 9)}" for i in range(12)] + [prose(6, 60), prose(6, 60)[7:], "xy" * 90]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = repeats.remove_repeats(documents(spark, texts).coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert got == brute(dict(enumerate(texts)))
