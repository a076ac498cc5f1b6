"""Replays that are stopped and resumed deliver what an uninterrupted one does."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_streaming import _msg, _shop_body, _write

from pulsebay.operators import ingest as ing
from pulsebay.streaming import store
from pulsebay.streaming.ingest import JobFolders, append_batches
from pulsebay.streaming.replay import finish_replay, start_replay

TOPIC = "ecommerce.events"


@pytest.fixture
def root(tmp_path):
    # Made-up messages: gaps, an early one after the start, a repeated capture, and broken bodies.
    rows = [_msg(TOPIC, 0, o, None if o == 14 else "{cut" if o == 17 else _shop_body(o)) for o in (0, 3, 10, 12, 14, 17, 17, 20)]
    rows += [_msg(TOPIC, 1, o, _shop_body(o)) for o in range(5)] + [_msg(TOPIC, 2, 30, _shop_body(30)), _msg("other", 0, 11, "x")]
    rows[3] = (*rows[3][:5], dt.datetime(2025, 9, 1))
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in", "feed_messages", rows)
    return str(tmp_path / "in")


def replay(spark, root, folder, deliver=None, stop_after=None, **how):
    """Run a replay; with ``stop_after`` its delivery fails once so many batches are through."""
    seen = []

    def write(messages, batch_id):
        if stop_after is not None and len(seen) >= stop_after:
            raise RuntimeError("stopped by the test")
        (deliver or (lambda m, n: store.write_batch(m, f"{folder}/table", n)))(messages, batch_id)
        seen.append(batch_id)

    query = start_replay(spark, root, TOPIC, f"{folder}/checkpoint", write, **how)
    if stop_after is None:
        finish_replay(query)
    else:
        with pytest.raises(Exception, match="stopped by the test"):
            finish_replay(query)
    return seen


def delivered(spark, folder):
    return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{folder}/table").collect())


def test_replay_from_a_time_stopped_and_resumed(spark, root, tmp_path):
    since, wanted = dt.datetime(2025, 10, 1, 0, 10), [(0, 10), (0, 12), (0, 14), (0, 17), (0, 20), (2, 30)]
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    assert replay(spark, root, whole, since=since) == [0] and delivered(spark, whole) == wanted
    assert replay(spark, root, parts, since=since, step=3, stop_after=1) == [0]
    assert len(delivered(spark, parts)) < len(wanted)
    assert replay(spark, root, parts, since=since, step=3, stop_after=1) == [1]
    assert replay(spark, root, parts, since=since, step=3) == [2, 3] and delivered(spark, parts) == wanted
    assert replay(spark, root, parts, since=since, step=3) == []
    # Later messages, one of them in a new partition, come when it is started again.
    _write(root, "more", [_msg(TOPIC, 0, 21, "new"), _msg(TOPIC, 3, 50, "new")])
    (tmp_path / "in" / "both").mkdir()
    for name in ("feed_messages", "more"):
        (tmp_path / "in" / f"{name}.parquet").rename(tmp_path / "in" / "both" / f"{name}.parquet")
    (tmp_path / "in" / "both").rename(tmp_path / "in" / "feed_messages.parquet")
    replay(spark, root, parts, since=since)
    assert delivered(spark, parts) == sorted([*wanted, (0, 21), (3, 50)])


def test_replay_from_offsets_rebuilds_a_table(spark, root, tmp_path):
    folders = JobFolders(str(tmp_path / "job"))
    rebuild = append_batches(folders, ing.classify_shop, now=F.col("msg_ts"))
    replay(spark, root, folders.root, rebuild, offsets={0: 12, 1: 3}, step=2)
    rows = spark.read.parquet(folders.table).collect()
    assert sorted((r.partition, r.offset) for r in rows) == [(0, 12), (0, 20), (1, 3), (1, 4)]
    assert {r.offset: r.reject_reason for r in spark.read.parquet(folders.quarantine).collect()} == {
        14: "not_json_object", 17: "not_json_object"}


def test_wide_gaps_between_offsets_cost_few_batches(spark, tmp_path):
    # Made-up messages of many partitions, whose offsets are very far apart.
    wanted = [(p, n * 10 ** 12 + p) for p in range(40) for n in range(4)]
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in", "feed_messages", [(TOPIC, p, o, None, "x", dt.datetime(2025, 10, 1)) for p, o in wanted])
    batches = replay(spark, str(tmp_path / "in"), str(tmp_path), since=dt.datetime(2025, 1, 1))
    assert batches == [0] and delivered(spark, str(tmp_path)) == wanted
