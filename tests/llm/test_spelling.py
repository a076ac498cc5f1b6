"""Spelling variants against comparing every two words."""

from collections import Counter

import numpy as np
from rows import documents

from pulsebay.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) == len(a):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    counts = Counter()
    for text in texts:
        word = ""
        for letter in (text or "") + " ":
            if "a" <= letter.lower() <= "z" and letter.isascii() or "À" <= letter <= "ÿ":
                word += letter.translate(LOWER)
            elif word:
                counts[word] += 1
                word = ""
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (counts[w], len(near[w]), forms[w], counts.get(forms[w]), root)
    return out


def found(frame):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(frame).collect()}


def made_up_texts():
    """Words over few letters, so that many are near each other, some very frequent, and chains of forms."""
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("abeéÿ"), draw.integers(4, 9))) for _ in range(400)]
    texts = [" ".join(draw.choice(words, 60, p=np.arange(400, 0, -1) / 80200)) for _ in range(60)]
    chain = ["chained " * 3, "chaineds " * 6, "xchaineds " * 12, "xchainedsx " * 24, "xchainedsxy " * 48]
    ties = ["Lettera letterb\tLETTERC, " * 8, "letter " * 4]
    return [*texts, *chain, *ties, None, "", " 12 ", "÷×÷×÷ " * 3, "a" * 3000 + " " + "a" * 3001 + " ", "a" * 3000, "a" * 3000,
            ("a" * 3001 + " ") * 6]


def test_against_every_pair(spark, monkeypatch):
    texts = made_up_texts()
    frame, wanted = documents(spark, texts, word=["x"] * len(texts), n=["x"] * len(texts)), brute(texts)
    assert wanted["chained"][4] == "xchainedsxy" and wanted["letter"][2] == "lettera" and len(wanted) > 200
    assert found(frame) == wanted
    # A trie in many parts, and small steps within each.
    for name, value in (("PART_WORDS", 2), ("PAIRS", 50), ("LETTERS", 20_000), ("COUNTED", 40), ("STRETCH", 7)):
        monkeypatch.setattr(spelling, name, value)
    assert found(frame) == wanted
    assert found(frame.limit(0)) == {}


def test_letters_are_counted_once_a_word(spark):
    words = spark.createDataFrame([("letter", 4), ("lettera", 8), ("other", 5)], "word string, n long")
    near = spelling.near_words(words)
    assert near._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1
    assert {tuple(r) for r in near.collect()} == {("letter", 1, "lettera", 8), ("lettera", 1, "letter", 4)}
