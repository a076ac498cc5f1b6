"""Spelling variants: words that differ by one letter from a much more frequent word.

Words stand in a trie by how often each group of letters occurs in them, one group a level. One
inserted, deleted or replaced letter adds at most one letter to a group and takes at most
one from another, so a depth-first search of the trie may be one above and one below the word's own
counts on its way down. Words at the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.tables import written

WORD = "[A-Za-zÀ-ÿ]+"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Letters with a level of their own, frequent ones first; the others share ``SHARED`` levels.
OWN_LEVEL, SHARED = "enaoitrhslduc", 4
#: Distinct words that a task counts before it hands them on, and characters that it splits at once.
COUNTED, STRETCH = 200_000, 1 << 20
#: Words in one part of the trie, roughly; sets how many levels choose the part. Length alone makes
#: about eight parts, and each level three of one.
PART_WORDS = 2_000
#: Pairs of a word and a trie node that are followed, and letters compared, at once.
PAIRS, LETTERS = 200_000, 4_000_000


def _words(text: str, pattern: re.Pattern[str]) -> Iterator[list[str]]:
    """The runs that ``pattern`` matches, from a bounded stretch of the text at a time."""
    start, width = 0, STRETCH
    while start < len(text):
        end = min(start + width, len(text))
        found = pattern.findall(text, start, end)
        if end < len(text) and found and text.endswith(found[-1], start, end):
            end -= len(found.pop())  # it may go on behind the stretch
            if end == start:
                width *= 2
                continue
        yield found
        start, width = end, STRETCH


def count_words(documents: DataFrame, text: str = "text", word: str = WORD) -> DataFrame:
    """How often each word occurs in all texts: ``word``, with A-Z in lower case, and ``n``.

    The pattern ``word`` stands for a run of characters of one kind."""
    pattern = re.compile(word)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array([w.translate(_LOWER) for w in counts], pa.string()),
                                    pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for words in (part for value in batch.column(0) for part in _words(value.as_py() or "", pattern)):
                counts.update(words)
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return (documents.select(F.col(text).cast("string")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class CountTrie:
    """Words by their counts of each group of letters. A node is known by its number within its level."""

    def __init__(self, words: list[str]) -> None:
        self.forward, self.backward = _letters(words), _letters([w[::-1] for w in words])
        self.lengths = np.array(list(map(len, words)))
        self.counts = self._group_counts()
        self.base = int(self.counts.max(initial=0)) + 3
        self.levels: list[np.ndarray] = []
        self.order = np.lexsort(self.counts.T[::-1])

    def _group_counts(self) -> np.ndarray:
        own = {ord(letter): level for level, letter in enumerate(OWN_LEVEL)}
        found, group = np.unique(self.forward, return_inverse=True)
        level = np.array([own.get(code, len(OWN_LEVEL) + code % SHARED) for code in found.tolist()])
        depth = len(OWN_LEVEL) + SHARED
        at = np.arange(len(self.forward))[:, None] * (depth + 1) + np.where(self.forward, level[group.reshape(self.forward.shape)], depth)
        return np.bincount(at.ravel(), minlength=len(self.forward) * (depth + 1)).reshape(-1, depth + 1)[:, :depth]

    def insert(self, members: np.ndarray) -> None:
        """Build the trie of the words at ``members``."""
        self.order = members[np.lexsort(self.counts[members].T[::-1])]
        node, self.levels = np.zeros(len(members), np.int64), []
        for counts in self.counts[self.order].T:
            edges, node = np.unique(node * self.base + counts + 1, return_inverse=True)
            self.levels.append(edges)
        self.starts = np.searchsorted(node, np.arange(node.max(initial=-1) + 2))

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word and a word of the trie that are one letter apart."""
        every = np.arange(len(self.counts))
        todo = [(0, every, np.zeros(len(every), np.int64), np.ones(len(every), bool), np.ones(len(every), bool))]
        while todo:
            level, word, node, above, below = todo.pop()
            if len(word) > PAIRS:
                half = len(word) // 2
                todo += [(level, *(part[cut] for part in (word, node, above, below))) for cut in (slice(half), slice(half, None))]
            elif level == len(self.levels):
                yield from self._verified(word, node)
            else:
                edges, wanted = self.levels[level], node * self.base + self.counts[word, level] + 1
                found = []
                for step, may in ((0, slice(None)), (1, np.flatnonzero(above)), (-1, np.flatnonzero(below))):
                    edge = wanted[may] + step
                    at = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
                    hit = edges[at] == edge
                    found.append((word[may][hit], at[hit], above[may][hit] & (step != 1), below[may][hit] & (step != -1)))
                todo.append((level + 1, *map(np.concatenate, zip(*found, strict=True))))

    def _verified(self, word: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = self.starts[leaf + 1] - self.starts[leaf]
        ends, most = np.cumsum(sizes), max(1, LETTERS // self.forward.shape[1])
        for first in range(0, int(sizes.sum()), most):
            pair = np.arange(first, min(first + most, int(ends[-1])))
            at = np.searchsorted(ends, pair, side="right")
            a, b = word[at], self.order[self.starts[leaf[at]] + pair - (ends[at] - sizes[at])]
            same = _common(self.forward[a], self.forward[b]) + _common(self.backward[a], self.backward[b])
            longer = np.maximum(self.lengths[a], self.lengths[b])
            # What both ends have in common leaves out one letter of the longer word.
            hit = (a != b) & (same >= longer - 1) & (np.abs(self.lengths[a] - self.lengths[b]) <= 1)
            yield a[hit], b[hit]


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words, one row each, filled up with zeros."""
    table = np.array(words, dtype=np.str_)
    return table.view(np.uint32).reshape(len(words), -1)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two words share from their start (more than either has, if equal)."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _near_in_part(part: pa.Table) -> pa.Table:
    """Of each word in one part of the trie: how many near words it has there, and the most frequent."""
    words, n = part.column("word").to_pylist(), part.column("n").to_numpy()
    home = part.column("home").to_numpy()
    found = []
    if home.any():
        trie = CountTrie(words)
        trie.insert(np.flatnonzero(home))
        found = [pairs for pairs in trie.near() if len(pairs[0])]
    if not found:
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                         "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    # A word from another part met only this one, so its partners here learn of it too.
    guest = ~home[a]
    a, b = np.concatenate([a, b[guest]]), np.concatenate([b, a[guest]])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    own, first, count = np.unique(a, return_index=True, return_counts=True)
    best = b[first]
    return pa.table({"word": part.column("word").take(pa.array(own)), "n_near": pa.array(count, pa.int64()),
                     "form": part.column("word").take(pa.array(best)), "form_n": pa.array(n[best], pa.int64())})


def _moves(levels: int) -> list[tuple[int, ...]]:
    """How length and the first ``levels`` counts can change with one letter, each pair of opposites once."""
    steps = [counts for counts in product((0, 1, -1), repeat=levels) if counts.count(1) <= 1 and counts.count(-1) <= 1]
    moves = [(length, *counts) for length in (0, 1, -1) for counts in steps
             if not (length == 1 and counts.count(-1)) and not (length == -1 and counts.count(1))]
    return [move for move in moves if move >= (0,) * len(move)]


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: how many, and the most frequent (ties: first in code-point order).

    A word belongs to the part of the trie that its length and first counts choose. It is looked
    up there and in the parts that one letter leads to, each pair of parts once."""
    levels = min(len(np.base_repr(words.count() // (8 * PART_WORDS), 3)), len(OWN_LEVEL))
    key = [F.length("word"), *(F.length("word") - F.length(F.translate("word", letter, "")) for letter in OWN_LEVEL[:levels])]
    moves = F.explode(F.array(*(F.array(*map(F.lit, move)) for move in _moves(levels))))
    # Letters are counted before the explode, once a word and not once a move.
    parts = (words.select("word", "n", F.array(*key).alias("own")).select("*", moves.alias("move"))
             .select("word", "n", F.array(*(F.col("own")[i] + F.col("move")[i] for i in range(len(key)))).alias("part"),
                     (F.col("move") == F.array(*[F.lit(0)] * len(key))).alias("home"))
             .where(F.array_min("part") >= 0))
    found = parts.groupBy("part").applyInArrow(_near_in_part, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")))


def follow_forms(variants: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached from ``word`` over ``form``; the word itself without one.

    Each pass doubles how far every word has come."""
    reached = written(variants.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        onward = reached.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return variants.join(reached, "word")


def spelling_variants(documents: DataFrame, least_count: int = 3, least_length: int = 5, ratio: float = 2,
                      text: str = "text", word: str = WORD) -> DataFrame:
    """Group spelling variants of the words of all texts.

    Result, for each word of at least ``least_length`` letters that occurs at least ``least_count`` times:
    ``word`` (A-Z in lower case), ``n``, ``n_near`` (words one inserted, deleted or replaced letter
    away), ``form`` and ``form_n`` (the most frequent of them, if it is at least ``ratio`` times as frequent;
    ties go to the first in code-point order), and ``root``, the end of the chain of forms.

    Null and empty texts have no words; repeated rows count again; an empty table has no words."""
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants, or chains of forms would not end")
    counted = count_words(documents, text, word).where((F.col("n") >= least_count) & (F.length("word") >= least_length))
    words = written(counted, "words")
    joined = words.join(near_words(words), "word", "left")
    frequent = F.coalesce(F.col("form_n") >= F.col("n") * ratio, F.lit(False))
    variants = written(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "variants")
    return follow_forms(variants)
