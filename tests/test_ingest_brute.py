"""Ingest and streaming jobs agree with row-by-row statements of their rules."""

import json
import os

import duckdb
import pytest

import brute
from oracle import compare
from pulsebay.plans import ingest as ip
from pulsebay.plans import streams


def _messages(root):
    rows = duckdb.sql(
        f"SELECT topic, \"partition\", \"offset\", key, value FROM '{root}/feed_messages.parquet'"
    ).fetchall()
    return [dict(zip(("topic", "partition", "offset", "key", "value"), r)) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, _messages(root)


def test_shop_ingest(spark, case):
    root, msgs = case
    got = [r[:9] for r in streams.shop_ingest(spark, root).collect()]
    assert compare(got, brute.shop_ingest(msgs)) == []


def test_mobile_ingest(spark, case):
    root, msgs = case
    assert compare(streams.mobile_ingest(spark, root).collect(), brute.mobile_ingest(msgs)) == []


def test_sensor_ingest(spark, case):
    root, msgs = case
    assert compare(streams.sensor_ingest(spark, root).collect(), brute.sensor_ingest(msgs)) == []


def test_aircraft_upsert(spark, case):
    root, msgs = case
    assert compare(streams.aircraft_upsert(spark, root).collect(), brute.aircraft_upsert(msgs)) == []


def test_envelope_flatten(spark, case):
    root, msgs = case
    want = [(p, o, d.get("event_id"), d.get("mode_s"), d.get("registration"), d.get("manufacturer"),
             d.get("event_timestamp"), d.get("event_timestamp_iso"), d.get("api_version"))
            for p, o, d in brute.expected_aircraft(msgs)]
    assert compare(ip.envelope_flatten(spark, root).collect(), want) == []


def test_topic_decode(spark, case):
    root, msgs = case
    want = []
    for m in brute.distinct(msgs):
        if m["topic"] != "ecommerce.events":
            continue
        o = brute.obj_of(m["value"])

        def text(k, o=o):
            return o.get(k) if o is not None and isinstance(o.get(k), str) else None
        want.append((m["partition"], m["offset"], m["key"], m["value"], o is not None,
                     text("event_id"), text("user_id"), text("event_type"), text("timestamp")))
    assert compare(ip.topic_decode(spark, root).collect(), want) == []


def test_running_counters(spark, case):
    root, msgs = case
    shop = [brute.obj_of(m["value"]) for m in brute.distinct(msgs)
            if m["topic"] == "ecommerce.events" and brute.shop_accept(brute.obj_of(m["value"]))]
    buys = [o for o in shop if o["event_type"] == "purchase"]
    want = [(len(shop), len(buys), sum(brute.shop_amount(o) or 0.0 for o in buys))]
    assert compare(streams.running_revenue(spark, root).collect(), want) == []
    mob = [brute.obj_of(m["value"]) for m in brute.distinct(msgs)
           if m["topic"] == "mobile-analytics" and brute.mobile_accept(brute.obj_of(m["value"]))]
    types = [brute.mobile_type(o) for o in mob]
    want = [(len(mob), types.count("crash"), types.count("session_start"), types.count("performance"))]
    assert compare(streams.running_mobile_stats(spark, root).collect(), want) == []


def test_requests(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    reqs = duckdb.sql(
        f"SELECT request_seq, body, epoch_us(received_at) // 1000 FROM '{root}/api_requests.parquet'"
    ).fetchall()
    want = [(s,) + brute.request_status(b) for s, b, _ in reqs]
    assert compare(ip.request_validation(spark, root).collect(), want) == []
    times = [(s, brute.expected_millis(brute.loads_one(b).get("timestamp"), now)) for s, b, now in reqs
             if isinstance(brute.loads_one(b), dict)]
    assert compare(ip.event_time_normalization(spark, root).collect(), times) == []


def test_per_minute_streams(spark, case):
    root, msgs = case
    from collections import Counter
    per_topic = Counter()
    per_city = Counter()
    rows = duckdb.sql(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", date_trunc('minute', msg_ts) "
        f"FROM '{root}/feed_messages.parquet'").fetchall()
    for topic, _, _, minute in rows:
        per_topic[(topic, minute)] += 1
    got = {(r.topic, r.window_start): r.events for r in streams.topic_throughput_per_minute(spark, root).collect()}
    assert got == dict(per_topic)
    for m in brute.distinct(msgs):
        if m["topic"] != "smart-city-sensors":
            continue
        o = brute.obj_of(m["value"])
        if o is None or not isinstance(o.get("city"), str):
            continue
        ts = brute.event_ts(o.get("timestamp"))
        if ts is not None:
            per_city[(o["city"], ts.replace(second=0, microsecond=0))] += 1
    got = {(r.city, r.minute_start): r.readings
           for r in streams.sensor_readings_per_minute_stream(spark, root).collect()}
    assert got == dict(per_city)


def test_outcome_counts_agree_with_each_flow(spark, case):
    from collections import Counter

    from pulsebay.operators import ingest as ing
    from pulsebay.sources import read_feed, read_table
    root, _ = case
    msgs = ing.distinct_messages(read_feed(spark, root))

    def by_topic(t):
        return msgs.where(msgs.topic == t)

    want = Counter()
    for r in ing.classify_shop(by_topic(ing.SHOP_TOPIC)).collect():
        want[("shop", "processed" if r.reject_reason is None else "error")] += 1
    for r in ing.classify_mobile(by_topic(ing.MOBILE_TOPIC)).collect():
        want[("mobile", "processed" if r.reject_reason is None else
              "skipped" if r.reject_reason == "stream" else "error")] += 1
    for r in ing.classify_sensors(by_topic(ing.SENSOR_TOPIC)).collect():
        want[("sensors", "processed" if r.reject_reason is None else "error")] += 1
    for r in ing.classify_envelopes(by_topic(ing.RAW_TOPIC)).collect():
        want[("aircraft", r.outcome)] += 1
    for r in ing.request_outcomes(read_table(spark, root, "api_requests")).collect():
        want[("envelopes", r.outcome)] += 1
    got = {(r.pipeline, r.outcome): r["count"] for r in streams.ingest_outcomes(spark, root).collect()}
    assert got == dict(want)


def test_schema_validation_flags(spark, case):
    root, msgs = case
    accept = {"ecommerce.events": brute.shop_accept, "smart-city-sensors": brute.sensor_accept,
              "mobile-analytics": brute.mobile_accept}
    want = {(m["topic"], m["partition"], m["offset"]): accept[m["topic"]](brute.obj_of(m["value"]))
            for m in brute.distinct(msgs) if m["topic"] in accept}
    got = {(r.topic, r.partition, r.offset): r.valid for r in ip.schema_validation(spark, root).collect()}
    assert got == want


def test_reject_summary_adds_up(spark, case):
    root, msgs = case
    from collections import Counter
    per_topic = Counter(m["topic"] for m in brute.distinct(msgs))
    got = Counter()
    accepted = Counter()
    for r in ip.ingest_reject_summary(spark, root).collect():
        got[r.topic] += r.messages
        if r.outcome == "accepted":
            accepted[r.topic] += r.messages
    assert got == per_topic
    assert accepted["ecommerce.events"] == len(brute.shop_ingest(msgs))
    assert accepted["mobile-analytics"] == len(brute.mobile_ingest(msgs))


def test_envelopes_of_accepted_requests(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    reqs = duckdb.sql(
        f"SELECT request_seq, body, epoch_us(received_at) // 1000 FROM '{root}/api_requests.parquet'"
    ).fetchall()
    got = {r.request_seq: r for r in ip.envelope_build(spark, root).collect()}
    want = {s for s, b, _ in reqs if brute.request_status(b)[0] == 202}
    assert set(got) == want
    for s, b, now in reqs:
        if s not in want:
            continue
        o = brute.loads_one(b)
        env = got[s]
        assert env.timestamp == brute.expected_millis(o.get("timestamp"), now) and env.ingested_at == now
        assert env.source == o["source"] and json.loads(env.payload) == o["payload"]
        if isinstance(o.get("id"), str) and o["id"]:
            assert env.id == o["id"]
        else:
            assert len(env.id) == 36


def test_aircraft_lookup_envelopes(spark, case):
    root, _ = case
    rows = duckdb.sql(f"SELECT fetch_seq, status_code, body FROM '{root}/aircraft_responses.parquet'").fetchall()
    got = {r.fetch_seq: r for r in ip.aircraft_lookup_ingest(spark, root).collect()}
    assert set(got) == {s for s, _, _ in rows}
    for s, status, body in rows:
        outcome, reason, ident = brute.aircraft_response(status, body)
        r = got[s]
        assert (r.status, r.reason) == (outcome, reason)
        if outcome == "accepted":
            assert r.id == ident if ident is not None else r.id
            assert json.loads(r.payload) == json.loads(body)["response"]["aircraft"]


def test_api_envelope_ingest_answers_and_publishes(spark, data_dir, tmp_path):
    from pulsebay.operators import ingest as ing
    from pulsebay.sources import read_table
    from pulsebay.sources.sinks import topic_file_records
    root = os.path.join(data_dir, "odd")
    answered = ip.api_envelope_ingest(spark, root)
    statuses = ip.request_validation(spark, root)
    assert answered.select("request_seq", "status", "reason").exceptAll(statuses).count() == 0
    assert answered.count() == statuses.count()
    accepted = answered.where("status = 202").drop("status", "reason")
    envelopes = ip.envelope_build(spark, root)
    assert accepted.exceptAll(envelopes).count() == 0 and envelopes.exceptAll(accepted).count() == 0
    records = topic_file_records(ing.envelope_messages(accepted)).collect()
    assert len(records) == envelopes.count()
    from collections import Counter

    def canon(ident, ts, source, ingested, payload):
        return (ident, ts, source, ingested, json.dumps(payload, sort_keys=True))

    want = Counter(canon(e.id, e.timestamp, e.source, e.ingested_at, json.loads(e.payload))
                   for e in envelopes.collect())
    got = Counter()
    for r in records:
        body = json.loads(r.value)
        assert r.topic == "events.raw" and r.key == body["id"]
        got[canon(body["id"], body["timestamp"], body["source"], body["ingested_at"], body["payload"])] += 1
    assert got == want
    assert read_table(spark, root, "api_requests").count() == answered.count()


def test_reject_reasons_match_each_classifier(spark, case):
    from collections import Counter

    from pulsebay.operators import ingest as ing
    from pulsebay.sources import read_feed
    root, _ = case
    msgs = ing.distinct_messages(read_feed(spark, root))
    want = Counter()
    for topic, classify in ((ing.SHOP_TOPIC, ing.classify_shop), (ing.MOBILE_TOPIC, ing.classify_mobile),
                            (ing.SENSOR_TOPIC, ing.classify_sensors)):
        for r in classify(msgs.where(msgs.topic == topic)).collect():
            want[(topic, r.reject_reason)] += 1
    for r in ing.classify_envelopes(msgs.where(msgs.topic == ing.RAW_TOPIC)).collect():
        want[(ing.RAW_TOPIC, None if r.outcome == "processed" else r.outcome)] += 1
    got = Counter()
    for r in ip.ingest_reject_summary(spark, root).collect():
        got[(r.topic, r.reason)] += r.messages
    assert got == want
