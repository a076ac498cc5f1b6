"""Nearest vectors by cosine, with collision-counting hashing.

Vectors are scaled to length one and projected onto random directions; each projection is kept as
the number of a narrow bucket. A query looks at the directions in which it lies furthest out, as few
vectors but its neighbours lie there too. In each it opens a window of buckets around its own
projection, as wide as its neighbours are far: the hash buckets of that radius, without hashing
again. Vectors that lie in enough of the windows are verified with their exact score. How many
windows are enough follows from the neighbours found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Random directions, those a query uses, and the width of a bucket (projections have a spread of one).
DIRECTIONS, USED, BUCKET = 512, 64, 0.05
#: Half a window, in units of the radius.
WIDTH = 1.5
#: How many standard deviations fewer windows than expected may hold a vector before it is ruled
#: out. A vector as near as the last neighbour is missed about once in a thousand times, a nearer one less often.
DEVIATIONS = 3.0
#: Vectors that give a query its first radius, and how many vectors of most collisions are looked at first.
SAMPLE, FIRST = 256, 64
#: Vectors and queries that meet in one task at most, on average, and queries projected at once.
BLOCK_ROWS, QUERY_ROWS, BATCH = 16_384, 16_384, 1_024

_STEPS = np.linspace(-6, 6, 1201)
_NORMAL = np.array([(1 + erf(x / sqrt(2))) / 2 for x in _STEPS])


def _vectors(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids, in order, and values of usable vectors by their length: not null, not zero, every component finite.

    Equal rows count once."""
    column = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    ids, values = table.column("id").to_numpy(), column.values.to_numpy(zero_copy_only=False)  # null becomes NaN
    out = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)].astype(np.float64)
        usable = np.isfinite(found).all(axis=1) & found.any(axis=1)
        own, found = ids[rows[usable]], found[usable]
        once = {(i, row.tobytes()): at for at, (i, row) in enumerate(zip(own.tolist(), found, strict=True))}
        kept = np.fromiter(once.values(), np.int64, len(once))
        kept = kept[np.argsort(own[kept], kind="stable")]
        if len(kept):
            # An exact power of two keeps squares in range and changes no score.
            scale = np.frexp(np.abs(found[kept]).max(axis=1))[1]
            out[length] = own[kept], np.ldexp(found[kept], -scale[:, None])
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _buckets(projected: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(projected / BUCKET) + 128, 0, 255).astype(np.uint8)


def _least_collisions(centre: np.ndarray, half: float, cosine: float) -> float:
    """In how many windows a vector of at least this cosine lies, but for rare misses."""
    # Such a vector's projection is normal around cosine * centre.
    spread = sqrt(max(1 - cosine * cosine, 1e-6))
    away = centre * (1 - cosine)
    inside = np.interp((away + half) / spread, _STEPS, _NORMAL) - np.interp((away - half) / spread, _STEPS, _NORMAL)
    return inside.sum() - DEVIATIONS * sqrt((inside * (1 - inside)).sum())


class ProjectedBlock:
    """A block of vectors of equal dimension, in the order of their ids, with the buckets of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, _norms(vectors)
        self.units = (vectors / self.norms[:, None]).astype(np.float32)
        self.directions = np.random.default_rng(5).standard_normal((vectors.shape[1], DIRECTIONS), np.float32)
        self.buckets = np.empty((DIRECTIONS, len(ids)), np.uint8)
        # Every query reuses these.
        self._inside, self._collided = np.empty((USED, len(ids)), np.uint8), np.empty((USED, len(ids)), bool)
        for at in range(0, len(ids), BATCH):
            self.buckets[:, at:at + BATCH] = _buckets(self.units[at:at + BATCH] @ self.directions).T

    def nearest(self, asked: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the ``count`` nearest found, nearest first, ties to the
        smaller id; never the query's own id."""
        for at in range(0, len(asked), BATCH):
            own, some = asked[at:at + BATCH], queries[at:at + BATCH]
            norms = _norms(some)
            units = (some / norms[:, None]).astype(np.float32)
            centres, radii = units @ self.directions, self._first_radii(own, units, count)
            for i in range(len(own)):
                near = self.candidates(own[i], units[i], centres[i], radii[i], count)
                scores = (self.vectors[near] * some[i]).sum(axis=1) / (self.norms[near] * norms[i])
                best = np.lexsort((self.ids[near], -scores))[:count]
                yield self.ids[near[best]], scores[best]

    def _first_radii(self, asked: np.ndarray, units: np.ndarray, count: int) -> np.ndarray:
        """How far the ``count`` nearest of a few vectors are from each query; those of the whole block are no further."""
        few = slice(None, None, -(-len(self.ids) // SAMPLE))
        cosines = np.where(asked[:, None] == self.ids[few], -1, units @ self.units[few].T)
        if cosines.shape[1] < count:
            return np.full(len(asked), 2.0)
        # Unit vectors with this cosine are sqrt(2 - 2 cosine) apart.
        return np.sqrt(np.maximum(2 - 2 * np.partition(cosines, -count, axis=1)[:, -count], 0))

    def candidates(self, own: int, unit: np.ndarray, centre: np.ndarray, radius: float, count: int) -> np.ndarray:
        """Rows of vectors that may be among the ``count`` nearest."""
        used = np.argpartition(np.abs(centre), -USED)[-USED:]
        centre, half = centre[used], WIDTH * radius + BUCKET
        low, high = _buckets(centre - half)[:, None], _buckets(centre + half)[:, None]
        inside = np.take(self.buckets, used, axis=0, out=self._inside, mode="clip")
        inside -= low  # buckets below the window wrap around to large numbers
        collided = np.less_equal(inside, high - low, out=self._collided)
        collisions = collided.view(np.uint8).sum(axis=0, dtype=np.uint8)
        at_least = np.bincount(collisions, minlength=USED + 1)[::-1].cumsum()
        level = max(USED - int(np.searchsorted(at_least, max(FIRST, 4 * count))), 0)
        first = np.flatnonzero(collisions >= level)
        first = first[self.ids[first] != own]
        if len(first) >= count:
            cosine = np.partition(self.units[first] @ unit, -count)[-count]
            near = collisions >= _least_collisions(centre, half, float(cosine))
            near[first] = True
        else:
            near = np.ones(len(collisions), bool)
        near[np.searchsorted(self.ids, own):np.searchsorted(self.ids, own, "right")] = False
        rows = np.flatnonzero(near)
        if len(rows) > count:  # single precision rules out all but the last few
            rough = self.units[rows] @ unit
            rows = rows[rough >= np.partition(rough, -count)[-count] - 1e-5]
        return rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's nearest vectors.

    Candidates are all ``vectors`` but those with the query's own key; the score is the cosine
    in double precision. Null and zero vectors, and those with a null or non-finite
    component, take no part, nor do rows without a key; vectors meet only those of their own
    length. A query with fewer candidates than ``count`` gets all of them. Rows that
    repeat key and vector count once. Every block of vectors meets every block of queries."""
    base = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    blocks = max(1, -(-base.count() // BLOCK_ROWS))
    asked_blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Both numbers need one type, or blocks that belong together land in different tasks.
        return frame.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def searched(found: pa.Table, wanted: pa.Table) -> pa.Table:
        asked_vectors = _vectors(wanted)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for length, (ids, values) in _vectors(found).items():
            if length in asked_vectors:
                own, some = asked_vectors[length]
                hits = ProjectedBlock(ids, values).nearest(own, some, count)
                out += [(np.full(len(near), one), near, scores) for one, (near, scores) in zip(own, hits, strict=True)]
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    hits = (dealt(base, "block", blocks, "asked_block", asked_blocks).groupBy("block", "asked_block")
            .cogroup(dealt(asked, "asked_block", asked_blocks, "block", blocks).groupBy("block", "asked_block"))
            .applyInArrow(searched, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
