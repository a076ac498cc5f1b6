"""Streaming jobs resume from their checkpoints without loss or double writes, and
upserts apply in arrival order whatever micro-batch a message comes in."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulsebay.sources import stream_feed
from pulsebay.sources.schemas import FEED_MESSAGES
from pulsebay.streaming import counters, folded, store
from pulsebay.streaming.ingest import (SENSOR_KEYS, JobFolders, read_upserted,
                                       seen_log, start_sensor_ingest, start_shop_ingest, unseen_messages)
from pulsebay.operators import ingest as ing

FEED = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                  ("key", pa.string()), ("value", pa.string()), ("msg_ts", pa.timestamp("us"))])


def _write(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in FEED]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(FEED, cols)}, schema=FEED)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _msg(topic, partition, offset, body):
    return (topic, partition, offset, None, body if isinstance(body, str) or body is None else json.dumps(body),
            dt.datetime(2025, 10, 1) + dt.timedelta(minutes=offset))


def _shop_body(i, etype="page_view", **kw):
    return {"event_id": f"e{i}", "user_id": "u", "event_type": etype,
            "timestamp": "2025-10-01T00:00:00Z", **kw}


def test_shop_ingest_resumes_from_checkpoint(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    folders = JobFolders(str(tmp_path / "job"))
    t = "ecommerce.events"
    # Made-up messages, including a cut-off body and a mis-cased event type.
    first = [_msg(t, 0, 0, _shop_body(0)), _msg(t, 0, 1, _shop_body(1, "purchase", amount=5.0)),
             _msg(t, 0, 1, _shop_body(1, "purchase", amount=5.0)),  # the same message captured twice
             _msg(t, 0, 2, "{cut"), _msg(t, 0, 3, _shop_body(3, "PURCHASE"))]
    _write(src, "feed_1", first)

    def run():
        q = start_shop_ingest(stream_feed(spark, str(src), name="feed_*"), folders, now=F.col("msg_ts"))
        q.awaitTermination()

    def table():
        empty = ing.classify_shop(spark.createDataFrame([], "topic string, partition int, offset long, "
                                                        "key string, value string, msg_ts timestamp"))
        return store.read_batches(spark, folders.table, empty.drop("reject_reason"))

    run()
    assert sorted(r.offset for r in table().collect()) == [0, 1]
    reasons = {r.offset: r.reject_reason for r in spark.read.parquet(folders.quarantine).collect()}
    assert reasons == {2: "not_json_object", 3: "enum:event_type"}

    # A later file: new messages, a repeat of an earlier message, and the same event id
    # redelivered at a new offset (stored again: appends do not deduplicate).
    _write(src, "feed_2", [_msg(t, 0, 1, _shop_body(1, "purchase", amount=5.0)),
                           _msg(t, 1, 4, _shop_body(4)), _msg(t, 1, 5, _shop_body(0))])
    run()
    assert sorted(r.offset for r in table().collect()) == [0, 1, 4, 5]
    run()  # nothing new: nothing changes
    assert table().count() == 4


def test_running_totals_survive_restart(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    folder = str(tmp_path / "counter")
    t = "ecommerce.events"
    _write(src, "feed_1", [_msg(t, 0, 0, _shop_body(0, "purchase", amount=2.5)),
                           _msg(t, 0, 1, _shop_body(1, "purchase"))])

    def run():
        feed = stream_feed(spark, str(src), name="feed_*")
        counters.start_counter(feed, counters.RUNNING_REVENUE, folder).awaitTermination()
        return counters.read_totals(spark, counters.RUNNING_REVENUE, folder,
                                    spark.createDataFrame([], FEED_MESSAGES)).first()

    assert tuple(run()) == (2, 2, 2.5)
    _write(src, "feed_2", [_msg(t, 0, 0, _shop_body(0, "purchase", amount=2.5)),
                           _msg(t, 0, 2, _shop_body(2, "purchase", total_amount=1.0))])
    assert tuple(run()) == (3, 3, 3.5)
    assert tuple(run()) == (3, 3, 3.5)  # nothing new
    assert not list((tmp_path / "counter" / "checkpoint").glob("state/*"))


def test_sensor_upsert_follows_arrival_order_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folded, "FOLD", 2)  # so that batches are merged after every second one
    src = tmp_path / "in"
    src.mkdir()
    folders = JobFolders(str(tmp_path / "job"))
    t = "smart-city-sensors"
    key = {"sensor_id": "s", "timestamp": "2025-10-01T00:00:00Z", "sensor_type": "noise_level", "city": "C"}
    _write(src, "feed_1", [_msg(t, 0, 10, {**key, "value": 1, "unit": "dB", "status": "active"})])
    _write(src, "feed_2", [_msg(t, 0, 20, {**key, "value": 2, "status": None})])
    # Processed last but earlier in arrival order (lower offset): it must not win.
    _write(src, "feed_3", [_msg(t, 1, 15, {**key, "value": 3, "unit": "%"}),
                           _msg(t, 1, 16, {**key, "sensor_type": "Noise"})])

    q = start_sensor_ingest(stream_feed(spark, str(src), name="feed_*", max_files_per_trigger=1),
                            folders, now=F.col("msg_ts"))
    q.awaitTermination()

    def table():
        nothing = ing.classify_sensors(spark.createDataFrame([], FEED_MESSAGES))
        return read_upserted(folders, SENSOR_KEYS, ing.SENSOR_FIELDS, nothing).collect()

    got = table()
    assert len(got) == 1
    assert (got[0].value, got[0].unit, got[0].status) == (2.0, "%", None)
    # A merge that was cut off leaves a folder without its success mark, which no one reads.
    merged = tmp_path / "job" / "changes" / "batches=2" / "number=0"
    merged.rename(tmp_path / "whole")
    merged.mkdir()
    assert table() == got
    merged.rename(tmp_path / "cut-off")
    (tmp_path / "whole").rename(merged)
    # Replaying every message again leaves the table as it was.
    _write(src, "feed_4", [_msg(t, 0, 10, {**key, "value": 1, "unit": "dB", "status": "active"})])
    q = start_sensor_ingest(stream_feed(spark, str(src), name="feed_*"), folders, now=F.col("msg_ts"))
    q.awaitTermination()
    assert table() == got


def test_unseen_messages_ignores_own_batch_on_rerun(spark, tmp_path):
    t = "ecommerce.events"
    rows = [_msg(t, 0, o, _shop_body(o)) for o in (1, 2, 2, 3)]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, "
                                        "value string, msg_ts timestamp")
    log = seen_log(str(tmp_path / "log"))
    log.append(batch.where("offset <= 2").select("topic", "partition", "offset"), 0)
    # A later batch drops what batch 0 stored; batch 0 run again keeps its own input.
    later = sorted(r.offset for r in unseen_messages(batch, log, 1).collect())
    again = sorted(r.offset for r in unseen_messages(batch, log, 0).collect())
    assert later == [3] and again == [1, 2, 3]


def test_folded_log_reads_every_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folded, "FOLD", 3)
    log = folded.FoldedLog(str(tmp_path / "log"), lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
    empty = spark.createDataFrame([], "key string, n long")
    assert log.count(spark) == 0 and log.read(empty).collect() == []
    for batch_id in range(14):
        stored = log.append(spark.createDataFrame([("a", 10 ** batch_id), ("b", 1)], empty.schema), batch_id)
        assert stored.count() == 2 and log.count(spark) == batch_id + 1
        if batch_id % 4 == 0:  # a batch that runs again replaces what it wrote
            log.append(spark.createDataFrame([("a", 10 ** batch_id), ("b", 1)], empty.schema), batch_id)
        totals = {r.key: r.n for r in log.read(empty).groupBy("key").agg(F.sum("n").alias("n")).collect()}
        assert totals == {"a": int("1" * (batch_id + 1)), "b": batch_id + 1}
    assert len(log.units(14)) == 4 and len(log.units(5)) == 3
    assert log.read(empty, before=2).count() == 4
