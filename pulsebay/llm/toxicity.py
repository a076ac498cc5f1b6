"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes ratios.

Every n-gram's log-count ratio between toxic and other texts, learned from labelled
documents, scales its presence in a text; a logistic regression over the scaled features
gives the score. N-grams with a weak ratio add almost nothing and are left out, so a
model is two short arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import Texts, pieces, texts
from pulsebay.llm.tables import written

#: N-gram lengths in bytes (8 at most), and the bits of their hash.
LENGTHS = (5, 7)
HASH_BITS = 20
#: Labelled documents that a model learns from at most, and n-grams that it keeps at most.
SAMPLE_ROWS = 20_000
FEATURES = 5_000
#: Tasks that count the sample; each returns one row for each n-gram hash that it meets.
SAMPLE_TASKS = 6


class Model(NamedTuple):
    """``slots`` gives an n-gram hash's feature number or -1; ``weights`` has one for each."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def grams(source: Texts) -> Iterator[np.ndarray]:
    """For each n-gram length, the hash of the n-gram that starts at each byte; -1 past a text's end."""
    size = len(source.data)
    padded = np.append(source.data, np.zeros(8, np.uint8))
    eight = np.ndarray(size, "<u8", padded, strides=(1,))  # the eight bytes from each position
    for n in LENGTHS:
        hashes = (eight << np.uint64(64 - 8 * n)) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        tails = (source.ends[:, None] - np.arange(1, n)).ravel()
        starts = np.repeat(source.starts, n - 1)
        hashes[tails[tails >= starts]] = -1
        yield hashes


def present(source: Texts, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text holds: text numbers and feature numbers, each pair once."""
    pairs = []
    lookup = np.append(slots, np.int32(-1))  # a hash of -1 reads the last entry
    for hashes in grams(source):
        features = lookup[hashes]
        at = np.flatnonzero(features >= 0)
        rows = np.searchsorted(source.ends, at, "right")
        pairs.append(rows * len(slots) + features[at])
    found = np.unique(np.concatenate(pairs))
    return found // len(slots), found % len(slots)


def _sample(labelled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, those whose ids have the smallest hashes, so the same ones each time."""
    total, order = labelled.count(), F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 20))
    if total > rows:
        # A little more than needed, so that only few rows are sorted and the rest passes by.
        labelled = labelled.where(order < int((1 << 20) * 1.1 * rows / total) + 1)
    return labelled.orderBy(order, "id").limit(rows)


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the documents that have a label of 0 or 1, ``sample_rows`` of them at most.

    Without labelled documents of both kinds the model scores every text alike, at the
    smoothed share of label 1."""
    known = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").dropDuplicates(["id"]))
    chosen = _sample(known, sample_rows)
    # Written once: every task reads the documents for it, and the few that learn read only the sample.
    rows = written(documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
                   .join(F.broadcast(chosen), "id").select("label", "text"), "labelled-sample")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        every = np.arange(1 << HASH_BITS, dtype=np.int32)
        for batch in pieces(batches):
            marks = batch.column("label").to_numpy(zero_copy_only=False)
            held, features = present(texts(batch.column("text"), lower=True), every)
            for k in (0, 1):
                counts[k] += np.bincount(features[marks[held] == k], minlength=1 << HASH_BITS)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["gram", "clean", "toxic"])

    sizes = np.zeros(2)
    for row in rows.groupBy("label").count().collect():
        sizes[row.label] = row["count"]
    prior = float(np.log((sizes[1] + 1) / (sizes[0] + 1)))
    # Log-count ratio, and how far it is from what chance would give, in standard errors.
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2))
    strength = F.abs("ratio") / F.sqrt(1 / (F.col("clean") + 1) + 1 / (F.col("toxic") + 1))
    best = (rows.coalesce(SAMPLE_TASKS).mapInArrow(counted, "gram long, clean long, toxic long")
            .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("ratio", ratio).withColumn("strength", strength).where("strength > 3.5")
            .orderBy(F.desc("strength"), "gram").limit(FEATURES).select("gram", "ratio").collect()) if sizes.all() else []
    slots = np.full(1 << HASH_BITS, -1, np.int32)
    if not best:
        return Model(slots, np.zeros(1), prior)
    slots[[r.gram for r in best]] = np.arange(len(best))
    ratios = np.array([r.ratio for r in best])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            held, features = present(texts(batch.column("text"), lower=True), slots)
            sizes = np.bincount(held, minlength=batch.num_rows).astype(np.int32)
            marks = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (marks, sizes, features.astype(np.int32))],
                                             ["labels", "sizes", "features"])

    parts = rows.mapInArrow(listed, "labels binary, sizes binary, features binary").collect()
    marks, counts, features = (np.concatenate([np.frombuffer(p[i], np.int32) for p in parts]) for i in range(3))
    weights, bias = _regress(features, counts, marks.astype(float), ratios, prior)
    return Model(slots, weights, bias)


def _regress(features: np.ndarray, counts: np.ndarray, marks: np.ndarray, ratio: np.ndarray, prior: float,
             steps: int = 300, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression over the scaled features; returns weights of unscaled presence.

    ``features`` lists what each text holds, text by text, and ``counts`` how many each has."""
    rows = np.repeat(np.arange(len(marks)), counts)
    scale = ratio[features]
    beta, bias = np.zeros(len(ratio)), prior
    first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, beta[features] * scale, len(marks)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - marks
        slope = np.append(np.bincount(features, error[rows] * scale, len(ratio)) + penalty * beta, error.sum())
        slope /= len(marks)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        beta, bias = beta - move[:-1], bias - move[-1]
    return beta * ratio, float(bias)


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    slots, weights, bias = model
    held, features = present(texts(column, lower=True), slots)
    z = np.bincount(held, weights[features], len(column)) + bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts hold no n-gram and score as the model's bias says."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = pa.array(_scores(batch.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", key)


def keep_below(documents: DataFrame, model: Model, limit: float, text: str = "text") -> DataFrame:
    """The rows of ``documents`` whose score is below ``limit``, with all their columns."""
    at = documents.columns.index(text)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            yield batch.filter(pa.array(_scores(batch.column(at), shared.value) < limit))

    return documents.mapInArrow(kept, documents.schema)
