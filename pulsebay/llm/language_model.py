"""How likely texts are: context-tree weighting over bytes, and a word baseline.

Each byte is a path of eight binary decisions. For every decision, the counts under the last 0, 1, ...
``DEPTH`` bytes give Krichevsky-Trofimov estimates, and context-tree weighting mixes them over all
depths by how well each would have coded the training texts. The counts of all contexts lie in a
table that grows with the training texts. Tasks hold its most frequent rows; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import SPACE, Texts, pieces, texts, words
from pulsebay.llm.tables import written

#: Bytes of context. A context, its byte and a row number share 64 bits, so 5 is the most.
DEPTH = 5
#: Stands before a text and at its end; UTF-8 has no such byte.
OUTSIDE = 255
#: Binary decisions on the way to a byte: one at the first level, two at the second, and so on.
DECISIONS = 255
#: Most frequent contexts (with their next byte) that every task holds.
FREQUENT_CONTEXTS = 1_000_000
#: Contexts weighed at once, if their two nearest bytes don't have more.
CHUNK = 1 << 20
#: Most frequent words that every task holds with their counts; the others are joined.
FREQUENT_WORDS = 200_000
#: Stands for the end of a text among word hashes.
END = np.uint64(0x5851F42D4C957F2D)

_FACTORIALS = np.array([[lgamma(n + 0.5), lgamma(n + 1.0)] for n in range(1 << 12)]).T


class Shallow(NamedTuple):
    """Chances of going right at depths 0 and 1, and the weights of these depths.

    ``own`` and ``weight`` are ``[nearest byte, decision]``, ``root`` and ``root_weight`` ``[decision]``."""

    own: np.ndarray
    weight: np.ndarray
    root: np.ndarray
    root_weight: np.ndarray


def contexts(source: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end, its text number and its key: the bytes before it, nearest first, and itself."""
    lengths = source.ends - source.starts
    rows = np.repeat(np.arange(len(lengths)), lengths + 1)
    line = np.full(DEPTH + len(rows), OUTSIDE, np.uint64)
    line[DEPTH + np.arange(len(source.data)) + np.repeat(np.arange(len(lengths)), lengths)] = source.data
    keys = line[DEPTH:].copy()
    outside = np.zeros(len(rows), bool)
    for back in range(1, DEPTH + 1):
        near = line[DEPTH - back:len(line) - back]
        outside |= near == OUTSIDE
        keys |= np.where(outside, np.uint64(OUTSIDE), near) << np.uint64(8 * (DEPTH + 1 - back))
    return rows, keys


def _log_gamma(n: np.ndarray, half: bool) -> np.ndarray:
    """ln gamma of n + 1/2 or n + 1 for whole n: from a table, by Stirling's series beyond it."""
    table = _FACTORIALS[0 if half else 1]
    known = table[np.minimum(n, len(table) - 1).astype(np.int64)]
    large = n >= len(table)
    if large.any():
        y = n[large] + (0.5 if half else 1.0)
        known[large] = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return known


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of decisions with these counts."""
    return _log_gamma(left, True) + _log_gamma(right, True) - _log_gamma(left + right, False) - np.log(np.pi)


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the weighted probability of a context, and the weight of its own estimate."""
    total = np.logaddexp(own, deeper) - np.log(2)
    return total, np.exp(own - np.log(2) - total)


def _chance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (right + 0.5) / (left + right + 1)


def _deep(keys: np.ndarray, counts: np.ndarray, level: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """One level's decision for each key: its chance of going right, mixed over depths 2 and more.

    Also the nodes at depth 2: decision and two nearest bytes in one number, counts of both sides,
    and ln weighted probability. All keys with the same two nearest bytes must be given together."""
    symbol = keys & np.uint64(255)
    node = (symbol >> np.uint64(8 - level)) << np.uint64(8 * DEPTH) | keys >> np.uint64(8)
    node, back = np.unique(node, return_inverse=True)
    side = (symbol >> np.uint64(7 - level)) & np.uint64(1)
    right = np.bincount(back, counts * side, len(node))
    left = np.bincount(back, counts, len(node)) - right
    mixed, total, place = _chance(left, right), estimate(left, right), np.arange(len(node))
    for _ in range(DEPTH - 2):  # drop the farthest byte
        node = node >> np.uint64(8)
        new = np.append(True, node[1:] != node[:-1])
        first = np.flatnonzero(new)
        left, right, deeper = (np.add.reduceat(x, first) for x in (left, right, total))
        total, weight = weigh(estimate(left, right), deeper)
        place = (np.cumsum(new) - 1)[place]
        mixed = weight[place] * _chance(left, right)[place] + (1 - weight[place]) * mixed
        node = node[first]
    return mixed[back], (node, left, right, total)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts, from rows sorted by ``pair``; no pair is split."""
    keys, counts, pairs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting, size = [], 0

    def merged(cut: int) -> tuple[np.ndarray, np.ndarray]:
        found, back = np.unique(keys[:cut], return_inverse=True)
        return found.view(np.uint64), np.bincount(back, counts[:cut], len(found))

    for batch in batches:
        waiting.append([batch.column(i).to_numpy() for i in range(3)])
        size += batch.num_rows
        if size >= CHUNK:
            keys, counts, pairs = (np.concatenate(x) for x in zip(*waiting, strict=True))
            cut = int(np.searchsorted(pairs, pairs[-1]))
            if cut:
                yield merged(cut)
            waiting, size = [[keys[cut:], counts[cut:], pairs[cut:]]], 0
    if waiting:
        keys, counts, pairs = (np.concatenate(x) for x in zip(*waiting, strict=True))
        if len(keys):
            yield merged(len(keys))


def _by_pair(counts: DataFrame) -> DataFrame:
    """Keys with the same two nearest bytes side by side in one task."""
    pair = F.shiftright("key", 8 * (DEPTH - 1))
    return counts.select("key", "n", pair.alias("pair")).repartition("pair").sortWithinPartitions("pair")


def count_contexts(training: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (a context and its next byte) and ``n`` for all training texts, ends included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=4 << 20):
            keys = np.sort(contexts(texts(batch.column("text")))[1])
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(np.diff(np.append(first, len(keys))))], ["key", "n"])

    return (training.select(F.col(text).cast("string").alias("text")).mapInArrow(counted, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def weigh_shallow(counts: DataFrame) -> Shallow:
    """Estimates and weights of depths 0 and 1, from at most 256 x 255 sums."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _chunks(batches):
            for level in range(8):
                node, left, right, total = _deep(keys, n, level)[1]
                decision = (1 << level) - 1 + (node >> np.uint64(16)).astype(np.int64)
                near = (node >> np.uint64(8) & np.uint64(255)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (near, decision, left, right, total)],
                                                 ["near", "decision", "left", "right", "total"])

    sums = (_by_pair(counts).mapInArrow(summed, "near long, decision long, left double, right double, total double")
            .groupBy("near", "decision").agg(*(F.sum(x).alias(x) for x in ("left", "right", "total"))).toPandas())
    left, right, deeper = np.zeros((3, 256, DECISIONS))
    for table, column in ((left, "left"), (right, "right"), (deeper, "total")):
        table[sums.near.to_numpy(int), sums.decision.to_numpy(int)] = sums[column].to_numpy(float)
    total, weight = weigh(estimate(left, right), deeper)
    lefts, rights = left.sum(axis=0), right.sum(axis=0)
    return Shallow(_chance(left, right), weight, _chance(lefts, rights), weigh(estimate(lefts, rights), total.sum(axis=0))[1])


def context_scores(counts: DataFrame, shallow: Shallow) -> DataFrame:
    """``key``, ``n`` and ``log``, the log10 chance of the key's byte after its context; ``n`` may be 0."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _chunks(batches):
            near = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
            symbol = (keys & np.uint64(255)).astype(np.int64)
            log = np.zeros(len(keys))
            for level in range(8):
                at = (1 << level) - 1 + (symbol >> (8 - level))
                weight, root = shallow.weight[near, at], shallow.root_weight[at]
                chance = weight * shallow.own[near, at] + (1 - weight) * _deep(keys, n, level)[0]
                chance = root * shallow.root[at] + (1 - root) * chance
                log += np.log10(np.where(symbol >> (7 - level) & 1, chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(log)],
                                             ["key", "n", "log"])

    return _by_pair(counts).mapInArrow(weighed, "key long, n long, log double")


def _most_frequent(counts: DataFrame, limit: int) -> int:
    """The least floor(4 log2 n) whose rows, with all more frequent ones, number at most ``limit``."""
    level = F.floor(F.log2("n") * 4)
    held = 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        held += row.rows
        if held > limit:
            return row.level + 1
    return 0


def count_words(training: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``n`` of every distinct word of the training texts, ends included."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in pieces(batches):
            found = words(texts(batch.column("text"), lower=True), ~SPACE).hashes
            more, n = np.unique(np.append(found, np.repeat(END, batch.num_rows)), return_counts=True)
            known, back = np.unique(np.append(known, more), return_inverse=True)
            sizes = np.bincount(back, np.append(sizes, n), len(known)).astype(np.int64)
            if len(known) > 1 << 19:
                yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(sizes)], ["word", "n"])
                known, sizes = known[:0], sizes[:0]
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(sizes)], ["word", "n"])

    return (training.select(F.col(text).cast("string").alias("text")).mapInArrow(counted, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _sorted_columns(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both columns of a small table, in the order of the first."""
    table = frame.toArrow()
    first, second = (table.column(i).to_numpy() for i in range(2))
    order = np.argsort(first)
    return first[order], second[order]


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted table, and whether it is there."""
    place = np.searchsorted(table, values)
    return place, (place < len(table)) & (np.append(table, table.dtype.type(0))[place] == values)


def _lists(rows: np.ndarray, values: np.ndarray, size: int) -> pa.ListArray:
    """The values of each row as a list column."""
    ends = np.append(0, np.cumsum(np.bincount(rows, minlength=size))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[np.argsort(rows, kind="stable")]))


def score_texts(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each whole text under both models, learned from all ``training`` texts.

    Columns: ``key``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (context-tree
    weighting over bytes). Null texts are empty: only their end counts."""
    vocabulary = written(count_words(training, text), "word-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    divisor = total + 0.1 * (distinct + 1)
    level = F.floor(F.log2("n") * 4)
    least = _most_frequent(vocabulary, FREQUENT_WORDS)
    known, n = _sorted_columns(vocabulary.where(level >= least))
    counts = written(count_contexts(training, text), "context-counts")
    shallow = weigh_shallow(counts)
    near, logs = _sorted_columns(context_scores(counts, shallow).where(level >= _most_frequent(counts, FREQUENT_CONTEXTS))
                                 .select("key", "log"))
    shared = documents.sparkSession.sparkContext.broadcast(
        (near.view(np.uint64), logs, known, np.append(np.log10((n + 0.1) / divisor), 0)))
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, logs, known, chances = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in (piece.slice(at, 1 << 16) for piece in pieces(batches) for at in range(0, piece.num_rows, 1 << 16)):
            size = batch.num_rows
            held, keys = contexts(texts(batch.column("text")))
            keys = np.sort(keys << np.uint64(16) | held.astype(np.uint64))  # the text's number in the last bits
            held, keys = (keys & np.uint64(0xFFFF)).astype(np.int64), keys >> np.uint64(16)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            place, there = _find(near, keys[first])
            times = np.diff(np.append(first, len(keys)))
            score = np.bincount(held, np.repeat(np.where(there, np.append(logs, 0)[place], 0), times), size)
            there = np.repeat(there, times)
            contexts_left = _lists(held[~there], keys[~there].view(np.int64), size)
            found = words(texts(batch.column("text"), lower=True), ~SPACE)
            word = np.append(found.hashes, np.repeat(END, size)).view(np.int64)
            row = np.append(found.rows, np.arange(size))
            slot, hit = _find(known, word)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, number + size)), batch.column("id"), pa.array(np.bincount(row, minlength=size)),
                 pa.array(np.bincount(row[hit], minlength=size)), pa.array(np.bincount(row[hit], chances[slot[hit]], size).astype(float)),
                 _lists(row[~hit], word[~hit], size), pa.array(score), contexts_left],
                ["row", "id", "n_tokens", "n_known", "base", "others", "score", "contexts"])
            number += size

    kind = rows.schema["id"].dataType.simpleString()
    parts = written(rows.mapInArrow(
        scored, f"row long, id {kind}, n_tokens long, n_known long, base double, others array<long>, score double, "
                "contexts array<long>"), "scores")
    rare = (parts.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(vocabulary.where(level < least), "word").groupBy("row")
            .agg(F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10((F.col("n") + 0.1) / divisor)).alias("more")))
    asked = parts.select("row", F.explode("contexts").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    weighed = context_scores(counts.unionByName(asked.select("key", F.lit(0).cast("long").alias("n")).distinct()), shallow)
    deep = asked.join(weighed, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("deep"))
    seen = F.coalesce("seen", F.lit(0))
    return parts.join(rare, "row", "left").join(deep, "row", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + seen).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))
         + (F.size("others") - seen) * F.log10(F.lit(0.1 / divisor))).alias("base_score"),
        (F.col("score") + F.coalesce("deep", F.lit(0.0))).alias("score"))
