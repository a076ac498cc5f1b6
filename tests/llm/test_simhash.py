"""SimHash classes against a brute-force version that compares every pair of fingerprints."""

import numpy as np
import pytest
import xxhash
from rows import documents, odd_texts, prose

from pulsebay.llm import simhash
from pulsebay.llm.queries import similar_documents


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(prints, distance):
    roots = {i: i for i in prints}

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = root(i), root(j)
                roots[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def check(rows, texts, distance=4):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    roots = brute_components(prints, distance)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", roots[i]) for i in prints}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_documents_match_brute_force(spark, data_dir, folder):
    import os
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    check(similar_documents(spark, root).collect(), texts)


def test_odd_rows_and_clashing_columns(spark):
    texts = odd_texts()
    frame = documents(spark, texts, fingerprint=["x"] * len(texts), component_id=["y"] * len(texts), id=["z"] * len(texts))
    check(simhash.near_duplicates(frame).collect(), dict(enumerate(texts)))
    assert simhash.near_duplicates(frame.limit(0)).collect() == []


def test_a_chain_of_near_copies_is_one_class(spark):
    base = prose(5, 400).split()
    texts = [" ".join([*base[:i], *(f"new{i}{k}" for k in range(3)), *base[i + 3:]]) for i in range(0, 120, 3)]
    rows = simhash.near_duplicates(documents(spark, [*texts, prose(77, 300)])).collect()
    check(rows, dict(enumerate([*texts, prose(77, 300)])))


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, distance, monkeypatch):
    """Clusters around a few centres, with a group limit that forces blocks."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 50)
    draw = np.random.default_rng(3)
    values = set()
    for centre in draw.integers(0, 2**63, 6):
        for _ in range(60):
            flips = draw.integers(0, 64, draw.integers(0, 7))
            values.add(int(centre) ^ sum(1 << int(b) for b in set(flips.tolist())))
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_links(frame, distance).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    number = {v: i for i, v in enumerate(values)}
    wanted = brute_components(dict(enumerate(values)), distance)
    roots = list(range(len(values)))
    for _ in values:
        for a, b in links:
            low = min(roots[number[a]], roots[number[b]])
            roots[number[a]] = roots[number[b]] = low
    assert roots == [wanted[i] for i in range(len(values))]


def test_thresholds_cover_the_distance_and_follow_the_cost():
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 2, (500, 64)).astype(float)
    bits[:, :20] = 0  # constant bits tell nothing apart
    pairs = bits.T @ bits
    parts = simhash.correlated_parts(500, pairs, 4)
    assert sorted(b for part in parts for b in part) == list(range(64))
    _, chosen = simhash.allocate(500, pairs, parts, 4)
    assert sum(t + 1 for t in chosen) == 5
