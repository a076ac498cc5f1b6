"""Text quality from weak labels: overlapping heuristics, their accuracies, and a linear scorer.

Heuristic labellers look at a text and say good, bad or nothing. No one knows how right each
is; expectation-maximisation estimates that from how they agree over all documents. The
chance that a document is good, given its labels, then trains a linear scorer over hashed
byte n-grams, which also judges texts that no labeller speaks about.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import SPACE, Texts, byte_class, mix, pieces, texts, words

BAD, GOOD, SILENT = 0, 1, 2
#: How often a labeller calls a good text bad, at most.
FALSE_ALARMS = 0.01
#: Buckets of hashed byte n-grams, and the n-gram length.
BUCKETS, LENGTH = 4096, 3
#: Documents that the scorer learns from at most, and tasks that learn side by side.
SAMPLE_ROWS, SAMPLE_TASKS = 12_000, 6

_UPPER = byte_class((0x41, 0x5A))
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_SYMBOL = byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_STOP = byte_class((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))


def votes(source: Texts) -> np.ndarray:
    """One row per text, one column per labeller: ``BAD``, ``GOOD`` or ``SILENT``."""
    found, rows = words(source, ~SPACE), len(source.starts)
    count = np.bincount(found.rows, minlength=rows)

    def inside(marked: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marked[source.data]))
        return sums[found.ends] - sums[found.starts]

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(found.rows, flags, rows) / np.maximum(count, 1)

    def says(value: np.ndarray, good: float, bad: float, least: int = 5) -> np.ndarray:
        """Good up to ``good``, bad from ``bad``, silent between and for under ``least`` words."""
        return np.where(count < least, SILENT, np.where(value <= good, GOOD, np.where(value >= bad, BAD, SILENT)))

    size = found.ends - found.starts
    again = np.zeros((2, len(size)))
    for back in (1, 2):
        again[back - 1, back:] = ((found.hashes[back:] == found.hashes[:-back]) & (found.rows[back:] == found.rows[:-back]))
    # A word counts once in each text: its hash and the text's number make one key.
    _, once = np.unique(found.hashes ^ mix(found.rows.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.bincount(found.rows[once], minlength=rows)
    return np.stack([
        says(share(inside(_SYMBOL) > 0), 0.01, 0.05),
        says(share((inside(_UPPER) == inside(_LETTER)) & (inside(_UPPER) > 1)), 0.05, 0.15),
        says(share(again.max(axis=0)), 0.03, 0.1),
        says(-distinct / np.maximum(count, 1), -0.4, -0.15, 40),
        says(-share(inside(_STOP) > 0), -0.02, -0.002, 60),
        says(share(inside(_STOP) > 1), 0.01, 0.1),
        says(np.abs(share(size) - 6), 4, 7),
    ], axis=1)


class Labellers(NamedTuple):
    """``chances[c, j, v]``: chance that labeller j says v about a text of class c, if it speaks."""

    prior: float
    chances: np.ndarray

    def posterior(self, said: np.ndarray) -> np.ndarray:
        """Chance of being good for each row of votes."""
        logs = np.log(self.chances[:, np.arange(said.shape[1]), said]).sum(axis=2)  # silence tells nothing
        odds = logs[GOOD] - logs[BAD] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_labellers(said: np.ndarray, counts: np.ndarray, steps: int = 100) -> Labellers:
    """Expectation-maximisation over distinct vote patterns and how often each occurs.

    Texts that no labeller calls bad start as good, which fixes which class is which. Each
    labeller knows one fault of many, so a bad text gets good votes from the others; what
    labellers must not do is call good texts bad, and ``FALSE_ALARMS`` bounds how often they may."""
    weight = counts / max(counts.sum(), 1)
    good = np.where((said == BAD).sum(axis=1) > 0, 0.2, 0.9)
    model = Labellers(0.5, np.ones((2, said.shape[1], 3)))
    for _ in range(steps):
        classes = np.stack([weight * (1 - good), weight * good])
        table = np.stack([[[c[said[:, j] == v].sum() for v in range(3)] for j in range(said.shape[1])] for c in classes])
        chances = (table[..., :2] + 1e-4) / (table[..., :2] + 1e-4).sum(axis=2, keepdims=True)
        chances[GOOD, :, BAD] = np.minimum(chances[GOOD, :, BAD], FALSE_ALARMS)
        chances[GOOD, :, GOOD] = 1 - chances[GOOD, :, BAD]
        silent = np.ones((2, said.shape[1], 1))
        model = Labellers(float(np.clip(classes[GOOD].sum(), 1e-3, 1 - 1e-3)), np.concatenate([chances, silent], axis=2))
        good = model.posterior(said)
    return model


def label_accuracies(documents: DataFrame, text: str = "text") -> Labellers:
    """Estimate all labellers from all documents; the driver sees each vote pattern once."""
    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            said = votes(texts(batch.column("text")))
            codes, counts = np.unique(said @ 3 ** np.arange(said.shape[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    patterns = (documents.select(F.col(text).cast("string").alias("text")).mapInArrow(voted, "code long, n long")
                .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").collect())
    width = votes(texts(pa.array([""]))).shape[1]
    codes = np.array([r.code for r in patterns], np.int64)
    return fit_labellers(codes[:, None] // 3 ** np.arange(width) % 3, np.array([r.n for r in patterns], float))


def _grams(source: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text number and bucket of every n-gram that lies within one text."""
    padded = np.append(source.data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(source.data), "<u8", padded, strides=(1,))
    hashes = (eight << np.uint64(64 - 8 * LENGTH)) * np.uint64(0x9E3779B97F4A7C15)
    sizes = source.ends - source.starts
    whole = np.arange(len(source.data)) <= np.repeat(source.ends - LENGTH, sizes)
    return np.repeat(np.arange(len(sizes)), sizes)[whole], (hashes[whole] >> np.uint64(64 - 12)).astype(np.int64)


def train(documents: DataFrame, labellers: Labellers, text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the linear scorer, its bias last, learned from ``sample_rows`` documents at most.

    Each task fits its share of the sample by gradient steps; the weights are averaged."""
    rows = documents.select(F.col(text).cast("string").alias("text"))
    total = rows.count()
    if total > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 20)) < int((1 << 20) * sample_rows / total))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, goals = [], []
        for batch in pieces(batches):
            source = texts(batch.column("text"))
            held, grams = _grams(source)
            counts = np.bincount(held * BUCKETS + grams, minlength=batch.num_rows * BUCKETS)
            sizes = np.maximum(source.ends - source.starts, 1)
            shares.append((counts.reshape(-1, BUCKETS) / sizes[:, None]).astype(np.float32))
            goals.append(labellers.posterior(votes(source)))
        if not shares:
            return
        x, y = np.concatenate(shares), np.concatenate(goals)
        scale = 1 / (np.sqrt((x * x).mean(axis=0)) + 1e-3)  # common n-grams must not drown rare ones
        x *= scale
        weights, bias = np.zeros(BUCKETS), 0.0
        first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        for step in range(1, 151):
            error = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32) + bias, -30, 30))) - y
            slope = np.append(error.astype(np.float32) @ x / len(y) + 1e-4 * weights, error.mean())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
            move = 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            weights, bias = weights - move[:-1], bias - move[-1]
        yield pa.RecordBatch.from_arrays([pa.array([len(y)]), pa.array([np.append(weights * scale, bias)])], ["n", "weights"])

    parts = (rows.limit(sample_rows).repartition(SAMPLE_TASKS, F.xxhash64("text"))
             .mapInArrow(fitted, "n long, weights array<double>").collect())
    if not parts:
        return np.zeros(BUCKETS + 1)
    return np.average([p.weights for p in parts], axis=0, weights=[p.n for p in parts])


def score_quality(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and ``label_score``, the labellers' own verdict.

    Null and empty texts give the labellers nothing to say: they score as the priors do."""
    labellers = label_accuracies(documents, text)
    weights = train(documents, labellers, text, sample_rows)
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            source = texts(batch.column("text"))
            held, grams = _grams(source)
            z = np.bincount(held, weights[grams], batch.num_rows) / np.maximum(source.ends - source.starts, 1) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))),
                 pa.array(labellers.posterior(votes(source)))], ["id", "score", "label_score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double, label_score double").withColumnRenamed("id", key)
