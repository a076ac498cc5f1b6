"""Benchmark passages against a brute-force search for every window in every document."""

import hashlib
import os
import re

import pytest
from rows import documents, odd_texts, prose

from pulsebay.llm import decontaminate
from pulsebay.llm.queries import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(texts, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        w = words(text)
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out[doc] = (len(w), len(hit), sorted(map(str, found)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_overlap_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    wanted = {d: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
              for d, (n, hit, found) in brute(texts, items).items()}
    rows = benchmark_overlap(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == wanted
    assert len(rows) == len(wanted)


def test_odd_documents_and_items(spark, monkeypatch):
    """Short, repeated, overlapping, null and wordless items, searched in several blocks."""
    monkeypatch.setattr(decontaminate, "SEARCH_BYTES", 120)
    passage = prose(9, 25)
    texts = [*odd_texts(), f"Start, {passage.upper()}. End", " ".join(passage.split()[5:16]), "tiny item here", "tiny  ITEM"]
    items = [(1, passage), (2, " ".join(passage.split()[8:25])), (3, "Tiny item!"), (4, None), (5, "?!"), (6, passage),
             (7, "word"), (None, "漢字")]
    frame = documents(spark, texts, row=["r"] * len(texts), items=["i"] * len(texts))
    got = decontaminate.contamination(frame, spark.createDataFrame(items, "item_id long, text string"))
    wanted = brute(dict(enumerate(texts)), [(i, t) for i, t in items if i is not None])
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
    assert {d: r for d, r in rows.items() if d != 7} == {d: r for d, r in wanted.items() if d != 7}
    none = decontaminate.contamination(frame.limit(0), spark.createDataFrame(items, "item_id long, text string"))
    assert none.collect() == []
    clean = decontaminate.contamination(frame, spark.createDataFrame([], "item_id long, text string"))
    assert {r.n_hit for r in clean.collect()} == {0}


def test_words_out_of_place_are_near_matches(spark):
    item = prose(4, 10).split()
    moved = [*item[:4], "extra", *item[4:]]
    frame = documents(spark, [" ".join(item), " ".join(moved), " ".join([*item[:4], *["x"] * 9, *item[4:]])])
    got = decontaminate.contamination(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.n_near) for r in got.collect()} == {0: (10, 0), 1: (0, 1), 2: (0, 0)}
