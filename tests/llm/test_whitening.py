"""Whitened vectors against numpy on whole tables, close eigenvalues, and odd vectors."""

import os

import numpy as np
import pytest

from pulsebay.llm import whitening
from pulsebay.llm.queries import whitened_vectors


def wanted(vectors, scale=256):
    """Number, sums, eigenvalues (falling) and eigenvectors of the distinct whole-number vectors."""
    whole = np.unique(np.floor(np.array(vectors, float) * scale).astype(np.int64), axis=0)
    centred = whole - whole.sum(axis=0) / len(whole)
    values, directions = np.linalg.eigh(centred.T @ centred / len(whole))
    return whole, values[::-1], directions[:, ::-1]


def test_whole_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
                if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
        whole, values, directions = wanted(list(rows.values()))
        got = whitened_vectors(spark, root).collect()
        assert len(got) == 4 * len(rows)
        for row in got:
            x = np.floor(np.array(rows[row.vec_id], float) * 256).astype(np.int64)
            k = row.component - 1
            value = (x - whole.mean(axis=0)) @ directions[:, k] / np.sqrt(values[k])
            assert abs(abs(row.whitened) - abs(value)) < 1e-8
            assert row.n == len(whole) and row.deviation == ((len(whole) * x - whole.sum(axis=0)) ** 2).sum()
            assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and row.identity_error < 1e-9


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.ones(40), np.r_[np.ones(20), np.full(20, 2.0)], np.r_[1 + np.arange(20) * 1e-9, 5 + np.arange(20) * 1e-12],
    np.r_[np.zeros(10), 10.0 ** -np.arange(30)], np.zeros(3)])
def test_close_eigenvalues(values):
    base = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = base * values @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * max(1, values.max()) * len(values) / 4
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * max(1, values.max())


def test_odd_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = [draw.standard_normal(6).tolist() for _ in range(40)]
    rows = [*enumerate(vectors), (3, vectors[3]), (None, vectors[4]), (50, None), (51, []), (52, [float("nan")] * 6),
            (53, [1.0] * 5 + [None]), (54, [float("inf")] * 6), (55, [1.0, 2.0]), (56, [2.0, 0.0]), (57, [9.0])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, x string, n int")
    got = whitening.whiten(frame).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in got) == sorted(
        (i is None, i or 0) for i, _ in rows if i is None or i < 50 or i > 54)
    values = np.array([r.whitened for r in got if r.n == 40 and r.vec_id is not None])
    assert len(values) == 41 and np.abs(np.cov(values[:40].T, bias=True) - np.eye(6)).max() < 0.2
    assert {r.vec_id: r.whitened for r in got if r.n == 1} == {57: [None]}
    pair = [r.whitened for r in got if r.n == 2]
    assert all(abs(abs(first) - 1) < 1e-12 and second is None for first, second in pair)
    assert whitening.whiten(frame.limit(0)).collect() == []


def test_deviation_is_exact_or_null():
    x = np.array([[2 ** 40, 1], [2 ** 20, -5]])
    assert whitening._deviation(x, 2, [2 ** 40 + 2 ** 20, -4]) == [None, (2 ** 20 - 2 ** 40) ** 2 + 36 if 2 ** 80 < 2 ** 63 else None]
    assert whitening._deviation(np.array([[3, 1], [1, 1]]), 2, [4, 2]) == [4, 4]
