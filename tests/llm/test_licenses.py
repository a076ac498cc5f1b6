"""License notices against a brute-force version that compares every shingle."""

import os
import re

import pytest
from rows import documents, odd_texts, prose

from pulsebay.llm import licenses
from pulsebay.llm.queries import license_notices


def shingles(text):
    words = re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", (text or "").lower()).strip(" ").split(" ")
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def brute(texts, templates=licenses.NOTICES):
    """Of licenses found in the same words, the one with most shingles there counts."""
    out = set()
    templates = [(name, set(shingles(t)), len(shingles(t))) for name, t in templates]
    for i, text in texts.items():
        held = shingles(text)
        found = []
        for name, parts, size in templates:
            for at in (at for at, shingle in enumerate(held) if shingle in parts):
                places = {k for k in range(at, min(at + size + 2, len(held))) if held[k] in parts}
                same = len({held[k] for k in places})
                if same >= 0.8 * len(parts):
                    found.append((name, (same, same / len(parts)), places))
        out |= {(i, name) for name, rank, places in found if not any(
            other != name and more > rank and 2 * len(places & there) >= len(places) for other, more, there in found)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_notices_match_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert {(r.doc_id, r.license) for r in license_notices(spark, root).collect()} == brute(texts)


def test_notices_anywhere_in_odd_texts(spark):
    texts = odd_texts() + [f"{prose(i, i)} {notice.upper()}! {prose(i + 1, 7)}" for i, (_, notice) in enumerate(licenses.NOTICES)]
    frame = documents(spark, texts, license=["x"] * len(texts), id=["i"] * len(texts))
    rows = licenses.find_licenses(frame, licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in rows} == brute(dict(enumerate(texts)))
    assert licenses.find_licenses(frame.limit(0), licenses.notices(spark)).collect() == []
    assert licenses.find_licenses(frame, licenses.notices(spark).limit(0)).collect() == []


def test_no_short_notice_is_missed_among_other_words(spark, monkeypatch):
    monkeypatch.setattr(licenses, "HELD", 30)  # more signatures than tasks hold at a time
    names = [f"name{i} of a short notice" for i in range(40)]
    templates = spark.createDataFrame([(n, n) for n in names], "license string, text string")
    frame = documents(spark, [f"{prose(i, 3 + i % 3)} {n} {prose(i + 9, 8)}" for i, n in enumerate(names)])
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(frame, templates).collect()} == set(enumerate(names))


def test_headers_and_full_texts_name_their_own_license(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
              "any later version.")
    wanted = [("GPL-3.0", header.format("General", 3)), ("GPL-2.0", header.format("General", 2)),
              ("LGPL-2.1", header.format("Lesser General", 2.1)), ("AGPL-3.0", header.format("Affero General", 3)),
              *licenses.full_texts()]
    frame = documents(spark, [f"{prose(i, 9)} {text} {prose(i + 1, 9)}" for i, (_, text) in enumerate(wanted)])
    rows = licenses.find_licenses(frame, licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(i, name) for i, (name, _) in enumerate(wanted)}


def test_bands_agree_as_often_as_windows_and_passages_share_shingles(spark, monkeypatch):
    """One band retrieves a passage about as often as shingles are shared, so twenty miss next to none."""
    size = 300
    names = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(size)]
    templates = spark.createDataFrame([(f"t{i}", n) for i, n in enumerate(names)], "license string, text string")

    def found(kept):
        texts = [" ".join(n.split()[:kept + 4] + [f"v{i}x{k}" for k in range(30)]) for i, n in enumerate(names)]
        frame = documents(spark, texts).selectExpr("doc_id id", "text")
        passages = licenses._passages(templates)
        return licenses.retrieve(frame, passages, licenses._signatures(passages)).select("id", "license").distinct().count()

    assert (found(16), found(13)) == (size, size)
    monkeypatch.setattr(licenses, "BANDS", 1)
    assert found(16) == size
    assert found(8) / size == pytest.approx(8 / 16, abs=0.1)  # no shingle before the text's start is lower
