"""Target shares against a step-by-step version, and the promises of the mix."""

import os
from collections import defaultdict

import pytest
from rows import documents, odd_texts, prose

from pulsebay.llm import mixing
from pulsebay.llm.queries import source_mix


def step_by_step(sizes):
    """Share by weight, hold sources at three times their size, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, held = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in held]
        left = total - sum(held.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return held | share
        held |= {s: 3 * sizes[s] for s in above}


def check(rows, texts):
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, (t, _) in texts.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[texts[r.doc_id][1]] += r.size
        taken[texts[r.doc_id][1]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    wanted = step_by_step(sizes)
    for r in rows:
        source = texts[r.doc_id][1]
        assert r.source_size == sizes[source] and r.target == pytest.approx(wanted[source])
        assert abs(taken[source] - wanted[source]) <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_source_mix_meets_its_targets(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = source_mix(spark, root).collect()
    check(rows, texts)
    assert sorted(rows) == sorted(source_mix(spark, root).collect())


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 3)
    frame = documents(spark, odd_texts(), size=["s"] * 9, id=["i"] * 9, target=["t"] * 9)
    _, shares = mixing.mix(frame)
    check([r for r in shares.withColumnRenamed("id", "doc_id").collect()],
          {r.doc_id: (r.text, r.source) for r in frame.collect()})
    mixed, shares = mixing.mix(frame.limit(0))
    assert mixed.collect() == [] and shares.collect() == []
    assert mixing.mix(frame.where("text is null"))[1].first().taken == 0


def test_blocks_hold_the_words_they_name(spark):
    texts = [prose(i, 50 + 13 * i) for i in range(30)]
    mixed, shares = mixing.mix(documents(spark, texts), block_words=64, shard_blocks=8, with_text=True)
    rows = mixed.collect()
    blocks = defaultdict(int)
    for r in rows:
        assert r.text.split() == texts[r.id].split()[r["first"]:r["first"] + r.words]
        blocks[r.shard, r.number, r.draw] += r.words
    sources = len({r.source for r in shares.collect()})
    assert max(blocks.values()) == 64
    assert sum(n != 64 for n in blocks.values()) <= 4 * sources  # the last block of a pass, and the last draw
    assert len({shard for shard, _, _ in blocks}) > 1


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("at")).collect()
        assert sorted(r["at"] for r in got) == list(range(size))
        assert size < 1000 or [r["at"] for r in got] != list(range(size))


def test_draws_are_not_broadcast(spark):
    """The draws come from few rows, but grow with the corpus."""
    mixed, _ = mixing.mix(documents(spark, [prose(i, 300) for i in range(20)]))
    mixed.collect()
    plan = mixed._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")).split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "Join [" in line and "block" in line.split("Inner")[0]]
    assert joins and all("SortMergeJoin" in line for line in joins)
