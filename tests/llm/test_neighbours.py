"""Nearest vectors against brute force: recall, exact scores, and odd vectors."""

import os

import numpy as np

from pulsebay.llm import neighbours
from pulsebay.llm.queries import nearest_vectors


def usable(vector):
    return bool(vector) and None not in vector and np.isfinite(vector).all() and any(vector)


def brute(rows, queries, count=5):
    vectors = {i: np.array(v, float) for i, v in rows if i is not None and usable(v)}
    out = {}
    for q in queries:
        if q in vectors:
            score = {i: float(v @ vectors[q] / np.sqrt(v @ v) / np.sqrt(vectors[q] @ vectors[q]))
                     for i, v in vectors.items() if i != q and len(v) == len(vectors[q])}
            out[q] = sorted(score.items(), key=lambda s: (-round(s[1], 12), s[0]))[:count]
    return out


def check(got, wanted, recall):
    hits = 0
    for query in {r.query_id for r in got}:
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, len(wanted[query]) + 1))
        assert [s for _, _, s in mine] == sorted((s for _, _, s in mine), reverse=True)
        known = dict(wanted[query])
        assert all(abs(known[i] - s) < 1e-12 for _, i, s in mine if i in known)
        hits += len(known.keys() & {i for _, i, _ in mine})
    assert {r.query_id for r in got} == {q for q, near in wanted.items() if near}
    assert hits >= recall * sum(map(len, wanted.values()))


def test_recall_on_all_queries(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        root = os.path.join(data_dir, folder)
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
        check(nearest_vectors(spark, root).collect(), brute(rows, [i for i, _ in rows if i % 50 == 0]), 0.97)


def test_odd_vectors_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 3)
    draw = np.random.default_rng(0)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(9)]  # ties go to the smaller id
    rows += [(300, None), (301, []), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [1.0] * 7 + [None]), (None, [1.0] * 8),
             (305, [1e-200] * 8), (306, [1e200] * 8), (307, [1.0, 2.0]), (308, [2.0, 1.0]), (309, [1.0, 2.0, 3.0])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, id string, rank int")
    wanted = brute([(i, [x * 1e190 for x in v] if i == 305 else [x * 1e-190 for x in v] if i == 306 else v) for i, v in rows],
                   [i for i, _ in rows if i is not None])
    got = neighbours.nearest_neighbours(frame, frame).collect()
    check(got, wanted, 0.98)
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 7] == [200, 201, 202, 203, 204]
    assert neighbours.nearest_neighbours(frame.limit(0), frame).collect() == []


def test_repeated_rows_take_no_place_from_others(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(60)]
    frame = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>")
    check(neighbours.nearest_neighbours(frame, frame).collect(), brute(rows, range(60)), 0.98)


def test_all_blocks_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 20)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    draw = np.random.default_rng(4)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(100)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        check(neighbours.nearest_neighbours(frame, frame).collect(), brute(rows, range(100)), 0.98)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_collisions_rule_out_most_vectors():
    draw = np.random.default_rng(6)
    spread, groups = draw.standard_normal((4000, 64)), np.repeat(draw.standard_normal((20, 64)), 200, axis=0)
    vectors = np.concatenate([spread, groups + draw.standard_normal((4000, 64)) / 4])
    block, asked = neighbours.ProjectedBlock(np.arange(8000), vectors), np.arange(0, 8000, 50)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            read.append(len(rows) if isinstance(rows, np.ndarray) else 0)
            return np.asarray(self)[rows]

    exact = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    block.units, block.vectors = block.units.view(Counted), vectors.view(Counted)
    hits = 0
    for own, (ids, _) in zip(asked, block.nearest(asked, vectors[asked], 5), strict=True):
        cosines = exact @ exact[own]
        cosines[own] = -2
        hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    assert hits >= 0.98 * 5 * len(asked)
    assert sum(read) < 0.2 * len(asked) * len(vectors)
