"""Packed sequences: every token once, limits kept, little padding; texts come back from their tokens."""

import os
from collections import defaultdict

import numpy as np
import pytest
from rows import documents, odd_texts, prose
from tokenizers import Tokenizer

from pulsebay.llm import packing
from pulsebay.llm.queries import packed_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def check(rows, texts, tokenizer, limits, prompts=None):
    """Segments rebuild every example's tokens and keep the limits; returns the padding tokens."""
    examples, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        examples[row.id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(examples) == {i for i, _ in enumerate(texts)}
    for i, text in enumerate(texts):
        head = tokenizer.encode((prompts[i] or "") if prompts else "", add_special_tokens=False).ids
        ids = head + tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts, at = sorted(examples[i], key=lambda r: r.start), 0
        for r in parts:
            assert (r.start, r.length, r.example_tokens) == (at, len(r.ids) // 4, len(ids))
            assert r.loss == r.length - max(0, min(len(head) - at, r.length))
            at += r.length
        assert np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist() == ids
    padding = 0
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits.tokens and len(parts) <= limits.segments and sum(r.loss for r in parts) <= limits.loss_tokens
        assert at & (at - 1) == 0 or at >= limits.tokens - limits.slack
        padding += 0 if at & (at - 1) == 0 else limits.tokens - at
    return padding


def test_odd_texts_and_tight_limits(spark, tokenizer):
    texts = [*odd_texts(), "<|endoftext|> ends  nothing\n\n here", *(prose(i, i) for i in range(60))]
    prompts = [None if i % 4 == 0 else prose(i, i % 50) for i, _ in enumerate(texts)]
    frame = documents(spark, texts, prompt=prompts, length=["x"] * len(texts), ids=["x"] * len(texts))
    for limits in (packing.Limits(), packing.Limits(tokens=256, segments=3, loss_tokens=100)):
        check(packing.pack(frame, VOCABULARY, limits, prompt="prompt").collect(), texts, tokenizer, limits, prompts)
    few, tiny = documents(spark, texts[:6]), packing.Limits(tokens=7, segments=1, loss_tokens=1, slack=0)
    check(packing.pack(few, VOCABULARY, tiny).collect(), texts[:6], tokenizer, tiny)
    rows = packing.pack(frame, VOCABULARY).collect()
    check(rows, texts, tokenizer, packing.Limits())
    assert rows == packing.pack(frame, VOCABULARY).collect()
    assert packing.pack(frame.limit(0), VOCABULARY).collect() == []
    with pytest.raises(ValueError):
        packing.pack(frame, VOCABULARY, packing.Limits(segments=0))


def test_long_texts_are_tokenised_in_parts(spark, tokenizer, monkeypatch):
    text = prose(1, 3_000) + "  \n 12 a_b 'll don't  " + prose(2, 50)
    monkeypatch.setattr(packing, "PART_CHARS", 100)
    parts = list(packing._parts(text))
    assert len(parts) > 100 and "".join(parts) == text
    ids = [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_table_with_little_padding(spark, data_dir, tokenizer):
    root = os.path.join(data_dir, "sf0.01")
    table = spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").collect()
    renumbered = documents(spark, [r.text for r in table])
    rows = packing.pack(renumbered, VOCABULARY).collect()
    assert check(rows, [r.text for r in table], tokenizer, packing.Limits()) < 0.005 * sum(r.length for r in rows)
    whole = sum(r.length == r.example_tokens for r in rows)
    assert whole > 0.75 * sum(r.example_tokens <= 1024 and r.start == 0 for r in rows)  # most stay whole
    assert packed_sequences(spark, root).count() >= len(table)
