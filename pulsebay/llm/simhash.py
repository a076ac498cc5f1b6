"""Near duplicates by SimHash: fingerprints that differ in few bits, found by a generalised pigeonhole.

Two fingerprints at most ``distance`` bits apart, cut into parts with thresholds t whose sum
of (t + 1) is ``distance + 1``, differ by at most t in one part at least. Correlated bits
share a part, and the thresholds are chosen by dynamic programming on the number of
candidates each would bring. Every fingerprint is then indexed under its value of each
part and probes the values within that part's threshold; candidates are verified on all
64 bits. No link is lost, whatever the parts and thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import pieces
from pulsebay.llm.tables import written
from pulsebay.operators.components import connected_components

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Fingerprints compared in one group at most; larger groups are cut into blocks, and
#: every pair of blocks meets.
GROUP_ROWS = 1 << 20
#: Groups up to this size are compared row by row in one sweep over the sorted rows.
SMALL_GROUP = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    grams = (map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
             if len(words) >= shingle else [b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(gram, SEED) for gram in grams], np.uint64)
    # One byte for each bit, eight bytes added at once; 255 rows fit before a byte overflows.
    lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 4, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: ``key`` and its ``fingerprint`` as a signed 64-bit integer."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = [fingerprint(x.as_py() or b"", shingle) for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(hashed, f"id {kind}, fingerprint long")
            .withColumnRenamed("id", key))


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set, over all rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8), bitorder="little")
            bits = bits.reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.mapInArrow(counted, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, pairs: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of nearly equal width, strongly correlated bits together."""
    share = np.diag(pairs) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(pairs / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for width in (BITS // parts + (i < BITS % parts) for i in range(parts)):
        part = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(sorted(free), key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate(rows: int, pairs: np.ndarray, parts: list[list[int]],
             distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose (t + 1) add up to ``distance + 1``, with their cost.

    A threshold costs the values it probes and the pairs expected within it, which follow
    from how often two fingerprints differ in each bit. -1 leaves a part out."""
    share = np.diag(pairs) / max(rows, 1)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        apart = np.ones(1)  # apart[k]: chance that two fingerprints differ in k bits of the part
        for p in share[part]:
            apart = np.convolve(apart, [p * p + (1 - p) * (1 - p), 2 * p * (1 - p)])
        cost = [0.0]
        for t in range(min(distance, len(part)) + 1):
            probes = sum(comb(len(part), k) for k in range(t + 1))
            # A probed row costs about a hundred comparisons.
            cost.append(100.0 * rows * probes + rows * rows * apart[:t + 1].sum())
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for extra, more in enumerate(cost):
                if used + extra <= distance + 1 and so_far + more < step.get(used + extra, (np.inf,))[0]:
                    step[used + extra] = (so_far + more, [*chosen, extra - 1])
        best = step
    return best.get(distance + 1, (np.inf, []))


def _probed(prints: DataFrame, parts: list[list[int]], thresholds: list[int]) -> DataFrame:
    """Each fingerprint under every value of a part within the part's threshold."""
    plan = [(i, sum(1 << b for b in part), [sum(1 << b for b in flips) for k in range(t + 1)
                                            for flips in combinations(part, k)])
            for i, (part, t) in enumerate(zip(parts, thresholds, strict=True)) if t >= 0]

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, mask, flips in plan:
                for flip in flips:
                    at = (values & np.uint64(mask)) ^ np.uint64(flip)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), i, np.int32)), pa.array(at.view(np.int64)),
                         pa.array(values.view(np.int64))], ["part", "value", "fingerprint"])

    return prints.mapInArrow(probes, "part int, value long, fingerprint long")


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the links within ``distance`` connect, fewer than the values.

    A value that is reached leaves the rest, so a dense group takes few comparisons."""
    left, right = [], []
    while len(values):
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            one = reached.pop()
            near = np.bitwise_count(values ^ one) <= distance
            if near.any():
                found = values[near]
                values = values[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found)
    if not left:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def _verified(groups: DataFrame, distance: int) -> DataFrame:
    """Links within ``distance`` inside each group of rows that share all but the last column."""
    def linked(groups: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``groups`` numbers the rows' groups, in order."""
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(starts, len(groups)))
        found = [spanning_links(np.unique(values[s:s + n]), distance)
                 for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True)]
        small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
        groups, values = groups[small], values[small]
        for step in range(1, SMALL_GROUP):
            near = np.flatnonzero((groups[step:] == groups[:-step])
                                  & (np.bitwise_count(values[step:] ^ values[:-step]) <= distance))
            found.append((values[near], values[near + step]))
        left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))],
                                         ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            change = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
            last = int(change[-1]) + 1 if len(change) else 0  # the last group may go on
            joined = kept and all(kept[-1].column(i)[-1].as_py() == batch.column(i)[0].as_py() for i in range(3))
            if kept and not joined:
                yield from flushed(kept)
                kept = []
            if last:
                yield from flushed([*kept, batch.slice(0, last)])
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield from flushed(kept)

    def flushed(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        keys = [table.column(i).to_numpy() for i in range(3)]
        change = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        numbers = np.append(0, np.cumsum(change))
        return linked(numbers, np.ascontiguousarray(table.column(3).to_numpy()).view(np.uint64))

    return groups.mapInArrow(links, "a long, b long")


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``distance``."""
    rows, pairs = bit_pairs(prints)
    plans = []
    for count in range(1, distance + 2):
        parts = correlated_parts(rows, pairs, count)
        cost, thresholds = allocate(rows, pairs, parts, distance)
        plans.append((cost, parts, thresholds))
    _, parts, thresholds = min(plans, key=lambda plan: plan[0])
    probes = _probed(prints, parts, thresholds)
    large = (probes.groupBy("part", "value").count().where(F.col("count") > GROUP_ROWS)
             .select("part", "value", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block)))
    groups = (probes.join(large, ["part", "value"], "left")
              .select("part", "value", F.explode(cells).alias("cell"), "fingerprint")
              .repartition("part", "value", "cell").sortWithinPartitions("part", "value", "cell"))
    return _verified(groups, distance).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked, and ``component_id`` is the
    smallest key that a document reaches over links, its own included. Null and empty
    texts have fingerprint 0 and are linked like any other; repeated rows stay; rows
    without a key get the component of their fingerprint. An empty table gives no rows."""
    hashed = written(fingerprints(documents, shingle, key, text)
                     .select(F.col(key).alias("id"), "fingerprint"), "fingerprints")
    prints = written(hashed.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_links(prints.select("fingerprint"), distance), "a", "b")
    classes = (prints.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "root").select("fingerprint", "component_id")
    return (hashed.join(classes, "fingerprint")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
                    "component_id"))


def keep_first(documents: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The row with the smallest key of each class of near duplicates, with all its columns.

    Of rows that repeat a key one stays; rows without a key all stay."""
    classes = written(near_duplicates(documents, shingle, distance, key, text)
                      .groupBy(key).agg(F.min("component_id").alias("first"), F.count("*").alias("rows")), "classes")
    copies = classes.where(F.col(key) != F.col("first")).select(key)
    repeated = classes.where(F.col(key).isNotNull() & (F.col("rows") > 1)).select(key)
    first = documents.join(copies, key, "left_anti")
    if repeated.isEmpty():
        return first
    return (first.join(repeated, key, "left_anti")
            .unionByName(first.join(repeated, key, "left_semi").dropDuplicates([key])))
