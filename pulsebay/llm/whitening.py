"""Whitening embeddings: components of unit variance that don't correlate.

Vectors become whole numbers (fixed-point), so equal ones are found exactly and their sums don't
depend on the order of adding. Tasks sum up the covariance of the distinct vectors; its
eigenvectors are found in single precision first and then refined in double precision by
matrix products (Ogita and Aishima's iteration). Eigenvalues too close for that are
separated in a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.tables import written

#: Refinements of the eigenvectors at most; each doubles the number of right digits.
STEPS = 12
_EPS = float(np.finfo(np.float64).eps)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors in columns, in double precision."""
    size = float(np.abs(matrix).max(initial=0.0))
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    vectors = _refined(matrix / size, 1.0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _refined(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Eigenvectors of ``matrix``, whose entries carry rounding errors of numbers of size ``scale``."""
    size = float(np.abs(matrix).max(initial=0.0))
    if size <= len(matrix) * scale * _EPS:  # equal eigenvalues: any directions will do
        return np.eye(len(matrix))
    vectors = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.float64)
    identity, runs, moved = np.eye(len(matrix)), None, np.inf
    for _ in range(STEPS):
        lacking = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2  # else rounding errors would bend right angles
        values = np.diag(projected) / (1 - np.diag(lacking))
        if runs is None:
            # Eigenvalues that single precision can't tell apart form a run, and are left to the end.
            unsure = 20 * (np.linalg.norm(projected - np.diag(values)) + size * len(matrix) * np.linalg.norm(lacking))
            order = np.argsort(values)
            runs = np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1)
            number = np.empty(len(order), int)
            number[order] = np.repeat(np.arange(len(runs)), list(map(len, runs)))
            apart = number[:, None] != number[None, :]
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        change = np.where(apart, (projected + values[None, :] * lacking) / gaps, lacking / 2)
        vectors = vectors + vectors @ change
        last, moved = moved, float(np.abs(change).max())
        if moved < 4 * _EPS or last / 2 <= moved < 1e-6:  # only rounding errors are left
            break
    for run in runs:
        if len(run) > 1:
            basis = vectors[:, run]
            inner = basis.T @ matrix @ basis
            inner = (inner + inner.T) / 2 - np.eye(len(run)) * np.trace(inner) / len(run)
            vectors[:, run] = basis @ _refined(inner, scale)
    return vectors


class Axes(NamedTuple):
    """What whitens vectors of one length: their number, sums, scaled eigenvectors in columns
    (null where the variance is zero) and the share of variance of each."""
    count: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray


def fixed_point(vector, scale: int):
    """A vector column in whole numbers of ``1 / scale``, rounded down; null if any entry is null or not finite."""
    numbers = vector.cast("array<double>")
    usable = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda c: F.floor(c * float(scale))))


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, with the vectors as a matrix of whole numbers."""
    for batch in batches:
        lengths = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = batch.filter(pa.array(lengths == length))
            yield length, rows, rows.column("x").flatten().to_numpy().reshape(-1, length)


def _sums(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number and exact sums of the vectors of each length."""
    def partly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, _, x in _by_length(batches):
            # Two halves of 32 bits can't overflow within a batch.
            total = [(int(high) << 32) + int(low) for high, low in zip((x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), strict=True)]
            yield pa.record_batch([pa.array([length] * length), pa.array(range(length), pa.int64()), pa.array([len(x)] * length),
                                   pa.array([str(t) for t in total])], names=["length", "at", "n", "total"])

    rows = (distinct.mapInArrow(partly, "length long, at long, n long, total string")
            .groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            .orderBy("length", "at").collect())
    found: dict[int, tuple[int, list[int]]] = {}
    for row in rows:
        found.setdefault(row.length, (row.n, []))[1].append(int(row.total))
    return found


def _products(distinct: DataFrame, centred) -> dict[int, np.ndarray]:
    """Sums over the distinct vectors of the outer product of ``centred(length, x)`` with itself."""
    def partly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for length, _, x in _by_length(batches):
            rows = centred(length, x)
            totals[length] = totals.get(length, 0) + rows.T @ rows
        for length, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([np.full(len(i), length), i, j, total[i, j]], names=["length", "i", "j", "total"])

    sums: dict[int, list] = {}
    for row in (distinct.mapInArrow(partly, "length long, i long, j long, total double")
                .groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect()):
        sums.setdefault(row.length, []).append((row.i, row.j, row.total))
    out = {}
    for length, cells in sums.items():
        i, j, total = (np.array(part) for part in zip(*cells, strict=True))
        out[length] = np.zeros((i.max() + 1,) * 2)
        out[length][i, j] = out[length][j, i] = total
    return out


def _deviation(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distance of count * x from the sums, exactly; null beyond 64 bits."""
    largest = max(int(np.abs(x.astype(float)).max(initial=0)) * count, *map(abs, sums))
    if 4 * largest * largest * x.shape[1] < 2 ** 62:
        away = x * count - np.array(sums)
        return (away * away).sum(axis=1).tolist()
    exact = [sum((count * value - total) ** 2 for value, total in zip(row, sums, strict=True)) for row in x.tolist()]
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(vectors: DataFrame, components: int | None = None, scale: int = 256, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Project vectors on the eigenvectors of their covariance, each scaled to variance one.

    Entries are taken in whole numbers of ``1 / scale``, rounded down. Mean and covariance are those
    of the distinct vectors, so copies don't count. Result, for each row of ``vectors``: ``key``, ``n``
    (distinct vectors), ``deviation`` (the squared distance of n times the vector from the sum of
    all, in whole numbers), ``whitened`` and ``explained`` (arrays: the value and the share of all variance
    of each component, largest variance first; ``components`` of them, or all) and ``identity_error``, the largest
    difference between the covariance of the result and the identity.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out. Vectors of
    another length are whitened among themselves. A component without variance is null, as all are
    for a single distinct vector. Repeated rows and null keys come back as they are. The driver holds one
    matrix of the vectors' length for each length."""
    rows = vectors.select(F.col(key), fixed_point(F.col(vector), scale).alias("x")).where("size(x) > 0")
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    sums = _sums(distinct)
    means = {length: np.array([total / count for total in totals]) for length, (count, totals) in sums.items()}
    axes: dict[int, Axes] = {}
    for length, total in _products(distinct, lambda length, x: x - means[length]).items():
        count, totals = sums[length]
        values, directions = eigenvectors(total / count)
        flat = values <= length * _EPS * max(values[0], 0)
        weights = directions / np.sqrt(np.where(flat, np.nan, values))
        axes[length] = Axes(count, totals, weights[:, :components], (values / max(values.sum(), _EPS))[:components])
    # Components without variance have no weight in the check.
    checked = _products(distinct, lambda length, x: (x - means[length]) @ np.nan_to_num(axes[length].weights))
    errors = {length: float(np.abs(total / axes[length].count - np.diag(~np.isnan(axes[length].weights[0]))).max())
              for length, total in checked.items()}
    names = [(key, rows.schema[key].dataType.simpleString()), ("n", "long"), ("deviation", "long"), ("whitened", "array<double>"),
             ("explained", "array<double>"), ("identity_error", "double")]

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch, x in _by_length(batches):
            own = axes[length]
            values = (x - means[length]) @ own.weights
            width, flat = values.shape[1], np.isnan(own.weights[0])
            offsets = np.arange(len(x) + 1, dtype=np.int32) * width
            yield pa.record_batch(
                [batch.column(0), np.full(len(x), own.count), pa.array(_deviation(x, own.count, own.sums), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), mask=np.tile(flat, len(x)))),
                 pa.ListArray.from_arrays(offsets, np.tile(own.explained, len(x))),
                 np.full(len(x), errors[length])], names=[name for name, _ in names])

    return rows.mapInArrow(projected, ", ".join(f"`{name}` {kind}" for name, kind in names))
