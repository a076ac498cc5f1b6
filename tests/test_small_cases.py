"""Hand-built inputs for the boundaries of each rule, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pulsebay.functions import event_ts, json_object, request_millis, week_label
from pulsebay.functions.times import iso_from_millis
from pulsebay.operators import dashboard, ingest, mobile, sensors, shop
from pulsebay.operators.publish import as_records
from pulsebay.sources.schemas import (API_REQUESTS, FEED_MESSAGES, MOBILE_EVENTS, SENSOR_READINGS,
                                      SHOP_EVENTS)

NOW = 1_700_000_000_000


def _rows(spark, schema, dicts):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], schema)


def _feed(spark, topic, bodies):
    return _rows(spark, FEED_MESSAGES, [
        {"topic": topic, "partition": 0, "offset": i, "key": None, "value": b,
         "msg_ts": dt.datetime(2025, 10, 1) + dt.timedelta(seconds=i)}
        for i, b in enumerate(bodies)])


def _requests(spark, bodies):
    return _rows(spark, API_REQUESTS, [
        {"request_seq": i, "received_at": dt.datetime(2025, 10, 1), "body": b}
        for i, b in enumerate(bodies)])


# ---------------------------------------------------------------- time rules

def test_request_time_rule(spark):
    cases = [("1729550000", 1729550000000), ("1729550000000", 1729550000000),
             (str(10**12), 10**15), (str(10**12 + 1), 10**12 + 1),
             ('"2025-10-25T14:00:00Z"', 1761400800000), ('"  2025-10-25T14:00:00  "', 1761400800000),
             ("1760005794.311", int(1760005794.311 * 1000)),
             ("null", NOW), ('"bad"', NOW), ("true", NOW), ('"25/10/2025"', NOW)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(request_millis(F.parse_json("t"), F.lit(NOW).cast("bigint"))).collect()]
    assert got == [w for _, w in cases]
    absent = spark.createDataFrame([("{}",)], "b string").select(
        request_millis(F.try_variant_get(F.parse_json("b"), "$.timestamp", "variant"), F.lit(NOW).cast("bigint")))
    assert absent.first()[0] == NOW


def test_event_time_rule(spark):
    cases = [("2025-10-20T07:12:47Z", dt.datetime(2025, 10, 20, 7, 12, 47)),
             ("2025-10-20T07:12:47.123456", dt.datetime(2025, 10, 20, 7, 12, 47, 123456)),
             ("2025-10-20 07:12:47+00:00", dt.datetime(2025, 10, 20, 7, 12, 47)),
             (" 2025-10-20 08:15:00 ", None), ("13/10/2025 14:05", None), ("N/A", None),
             ("", None), ("2025-02-30T00:00:00", None), ("yesterday", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(event_ts("t")).collect()] == [w for _, w in cases]


def test_iso_text_of_millis(spark):
    df = spark.createDataFrame([(1761521899012,), (1761521899000,), (None,)], "m long")
    got = [r[0] for r in df.select(iso_from_millis(F.col("m"))).collect()]
    assert got == ["2025-10-26T23:38:19.012000", "2025-10-26T23:38:19", None]


def test_week_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2023, 1, 1),)], "d date")
    assert [r[0] for r in df.select(week_label(F.col("d"))).collect()] == ["2024-W00", "2024-W01", "2023-W01"]


def test_strict_json_object(spark):
    # Made-up bodies: valid, padded, trailing text, cut off, second value, array, closing extras.
    cases = [('{"a": 1}', True), ('  {"a": 1}  \n', True), ('{"a": 1} {"note": "x"}', False),
             ('{"a": 1', False), ('{"a": 1}, {"b": 2}', False), ("[1]", False),
             ('{"a": 1}] x', False), ('{"a": 1}} x', False), ("", False), (None, False), ("null", False)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(json_object(F.col("v")).isNotNull()).collect()]
    assert got == [w for _, w in cases]


# ---------------------------------------------------------------- requests

def test_request_statuses(spark):
    # Made-up request bodies, several deliberately broken.
    ok = {"source": "x" * 64, "payload": {}}
    bodies = ["", "x" * 65537, "{x", "[1]", json.dumps({"source": "", "payload": {}}),
              json.dumps(ok), json.dumps({"source": "x" * 65, "payload": {}}),
              json.dumps({"source": "s", "payload": []}), json.dumps({"source": "s", "payload": {}, "id": 5}),
              json.dumps({"source": "s", "payload": {}, "id": None, "timestamp": None}),
              json.dumps({"source": "s", "payload": {}, "timestamp": True}),
              json.dumps({"source": "s", "payload": {}}) + " trailing"]
    got = [(r.status, r.reason) for r in ingest.validate_requests(_requests(spark, bodies)).orderBy("request_seq").collect()]
    assert got == [(400, "empty"), (413, "too_large"), (400, "bad_json"), (422, "invalid"),
                   (422, "invalid"), (202, None), (422, "invalid"), (422, "invalid"),
                   (422, "invalid"), (202, None), (422, "invalid"), (400, "bad_json")]
    strict = ingest.validate_requests(_requests(spark, [json.dumps(ok), json.dumps({**ok, "id": ""})]),
                                      require_id=True)
    assert [r.reason for r in strict.orderBy("request_seq").collect()] == ["missing_id", "missing_id"]


def test_envelopes_fill_ids_and_times(spark):
    bodies = [json.dumps({"source": "s", "payload": {"k": 1}, "id": "given", "timestamp": 1729550000}),
              json.dumps({"source": "s", "payload": {}, "id": ""}), "{bad"]
    env = ingest.build_envelopes(_requests(spark, bodies), NOW,
                                 id_expr=ingest.stable_id(F.col("request_seq"))).orderBy("request_seq").collect()
    assert len(env) == 2
    assert (env[0].id, env[0].timestamp, json.loads(env[0].payload)) == ("given", 1729550000000, {"k": 1})
    assert env[1].id not in ("", None) and env[1].timestamp == NOW and env[1].ingested_at == NOW


def test_aircraft_responses(spark):
    # Made-up lookup responses, including error pages and broken bodies.
    rows = [(0, 200, json.dumps({"response": {"aircraft": {"mode_s": "", "registration": "XA-1"}}})),
            (1, 404, "not found"), (2, 200, "<html>"), (3, 200, json.dumps({"response": {"aircraft": None}})),
            (4, 200, json.dumps({"response": {"aircraft": {"mode_s": "ABC"}}}))]
    df = spark.createDataFrame([(s, dt.datetime(2025, 10, 1), "q", c, b) for s, c, b in rows],
                               "fetch_seq long, fetched_at timestamp, query_code string, status_code int, body string")
    got = ingest.aircraft_envelopes(df, NOW).orderBy("fetch_seq").collect()
    assert [(r.status, r.reason) for r in got] == [
        ("accepted", None), ("rejected", "upstream_status"), ("rejected", "not_json"),
        ("rejected", "no_aircraft"), ("accepted", None)]
    assert got[0].id == "XA-1" and got[4].id == "ABC" and got[4].source == "adsbdb"


# ---------------------------------------------------------------- topic messages

def test_required_keys_and_schema_rules(spark):
    body = {"event_id": "e", "user_id": None, "event_type": "purchase", "timestamp": "t"}
    feed = _feed(spark, "ecommerce.events", [json.dumps(body), json.dumps({"event_id": "e"})])
    req = ingest.required_fields_check(feed).orderBy("offset").collect()
    assert [(r.passed, r.missing) for r in req] == [(True, []), (False, ["user_id", "event_type", "timestamp"])]
    rules = ingest.schema_violations(feed).orderBy("offset").collect()
    assert rules[0].valid is False and "type:user_id" in rules[0].broken


def test_envelope_payload_forms(spark):
    # Made-up envelopes, one of them cut off.
    def env(payload, source="adsbdb", ts=1761521899012):
        return json.dumps({"id": "i", "timestamp": ts, "source": source, "payload": payload,
                           "ingested_at": 1761521899000, "api_version": "1.0.0"})
    feed = _feed(spark, "events.raw", [env(None), env([]), env([1]), env({"mode_s": "A"}, source="other"),
                                       env({"mode_s": "A"}), "{cut"])
    got = ingest.flatten_envelopes(feed).orderBy("offset").collect()
    assert [r.offset for r in got] == [0, 1, 4]
    assert got[2].mode_s == "A" and got[2].event_timestamp_iso == "2025-10-26T23:38:19.012000"
    outcomes = [r.outcome for r in ingest.classify_envelopes(feed).orderBy("offset").collect()]
    assert outcomes == ["processed", "processed", "skipped", "skipped", "processed", "error"]


def test_dialects_conform_alike(spark):
    producer = {"event_id": "e", "user_id": "u", "event_type": "purchase", "timestamp": "t",
                "total_amount": 25.0, "quantity": 1, "product_name": "P", "data_source": "ecommerce_events"}
    query = {"event_id": "e", "user_id": "u", "event_type": "purchase", "timestamp": "t",
             "amount": 25.0, "quantity": 1, "product_name": "P", "stream": "ecommerce"}
    rows = ingest.conform_shop(_feed(spark, "ecommerce.events", [json.dumps(producer), json.dumps(query)])).collect()
    assert rows[0][2:] == rows[1][2:]


def test_mobile_producer_names(spark):
    body = {"event_id": "e", "user_id": "u", "event_type": "app_launch", "timestamp": "t",
            "device_info": {"os": "iOS 17", "model": "Phone"}, "data_source": "mobile_analytics",
            "performance_metrics": {"load_time_ms": 10, "memory_usage_mb": 20}}
    crash = {**body, "event_type": "crash", "platform": "Android"}
    rows = ingest.classify_mobile(_feed(spark, "mobile-analytics", [json.dumps(body), json.dumps(crash)])).orderBy("offset").collect()
    assert rows[0].event_type == "session_start" and rows[0].platform == "iOS"
    assert (rows[0].device_model, rows[0].load_time_ms, rows[0].memory_mb) == ("Phone", 10, 20)
    assert (rows[0].priority, rows[0].requires_review) == (None, None)
    assert (rows[1].priority, rows[1].requires_review, rows[1].platform) == ("HIGH", True, "Android")
    assert rows[0].reject_reason is None and rows[1].reject_reason is None


def test_field_wise_upsert(spark):
    from pulsebay.operators.upsert import finish, merge_changes, to_changes
    key = {"sensor_id": "s", "sensor_type": "noise_level", "city": "C", "timestamp": "t"}
    bodies = [json.dumps({**key, "value": 1, "unit": "dB"}), json.dumps({**key, "value": 2}),
              json.dumps({**key, "status": None})]
    rows = ingest.classify_sensors(_feed(spark, "smart-city-sensors", bodies), now=F.col("msg_ts"))
    changes = to_changes(rows, ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS)
    merged = finish(merge_changes(changes, ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS),
                    ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS).collect()
    assert len(merged) == 1
    assert (merged[0].value, merged[0].unit, merged[0].status) == (2.0, "dB", None)
    # Merging in two steps gives the same result as merging all at once.
    first = merge_changes(changes.where("seq.offset < 2"), ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS)
    again = merge_changes(first.unionByName(changes.where("seq.offset >= 2")),
                          ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS)
    assert finish(again, ["sensor_id", "timestamp"], ingest.SENSOR_FIELDS).collect() == merged


def test_record_key_skips_empty(spark):
    df = spark.createDataFrame([("", "sensor_1", "e1"), (None, None, "e2")], "user_id string, sensor_id string, event_id string")
    got = as_records(df, "t").collect()
    assert [r.key for r in got] == ["sensor_1", "e2"]
    assert json.loads(got[1].value) == {"event_id": "e2"}


# ---------------------------------------------------------------- analytics

def _shop(spark, dicts):
    return _rows(spark, SHOP_EVENTS, dicts)


def _event(i, user, etype, **kw):
    return {"event_id": f"e{i}", "user_id": user, "event_type": etype,
            "timestamp": kw.pop("timestamp", "2025-10-01T10:00:00Z"), **kw}


def test_single_buyer_funnel(spark):
    df = _shop(spark, [_event(1, "u", "product_view"), _event(2, "u", "add_to_cart"),
                       _event(3, "u", "purchase", amount=25000.0)])
    assert shop.revenue_summary(df).first().total_revenue == 25000.0
    f = shop.conversion_funnel(df).first()
    assert (f.view_to_cart_rate, f.cart_to_purchase_rate, f.overall_conversion) == (100.0, 100.0, 100.0)
    assert shop.cart_abandonment(df).first().abandoned_users == 0


def test_funnel_edges(spark):
    only = _shop(spark, [_event(1, "u", "purchase", total_amount=5.0)])
    f = shop.conversion_funnel(only).first()
    assert (f.purchases, f.view_to_cart_rate, f.overall_conversion) == (1, 0.0, 0.0)
    empty = _shop(spark, [])
    assert shop.conversion_funnel(empty).count() == 0
    assert shop.revenue_summary(empty).count() == 0
    assert shop.cart_abandonment(empty).first().abandonment_pct == 0.0


def test_abandonment_ignores_order_and_repeats(spark):
    rows = [_event(1, "a", "purchase", amount=1.0), _event(2, "a", "add_to_cart"),
            _event(3, "b", "add_to_cart"), _event(3, "b", "add_to_cart")]
    df = _shop(spark, rows)
    assert shop.cart_abandonment(df).first().abandoned_users == 1
    assert [tuple(r) for r in shop.abandoned_users(df).collect()] == [("b", 2)]


def test_segments_and_families(spark):
    rows = []
    for user, n in (("u09", 9), ("u10", 10), ("u19", 19), ("u20", 20)):
        rows += [_event(i, user, "page_view") for i in range(n)]
    seg = dict((r.segment, r.users) for r in dashboard.frequency_segments(dashboard.valid_events(_shop(spark, rows))).collect())
    assert seg == {"Bajo (1-9)": 1, "Medio (10-19)": 2, "Alto (20+)": 1}
    agents = ["Mozilla (iPad; Mac OS X)", None, "curl/8.0", "Linux; Android 14", "Windows NT", "Macintosh"]
    df = dashboard.valid_events(_shop(spark, [_event(i, "u", "login", user_agent=a) for i, a in enumerate(agents)]))
    fam = dict((r.device_family, r.events) for r in dashboard.device_share(df).collect())
    assert fam == {"iOS": 1, "Unknown": 1, "Other": 1, "Android": 1, "Windows": 1, "macOS": 1}


def test_dayparts_and_top_category(spark):
    rows = [_event(h, "u", "login", timestamp=f"2025-10-01T{h:02d}:30:00") for h in (5, 6, 12, 18)]
    got = [tuple(r) for r in dashboard.daypart_activity(dashboard.valid_events(_shop(spark, rows))).collect()]
    assert got == [("Madrugada (0-6)", 1), ("Mañana (6-12)", 1), ("Tarde (12-18)", 1), ("Noche (18-24)", 1)]
    cats = [_event(1, "u", "product_view", product_category="Sports"),
            _event(2, "u", "product_view", product_category="Education"),
            _event(3, "v", "product_view", product_category=None)]
    got = [tuple(r) for r in dashboard.top_category_segments(dashboard.valid_events(_shop(spark, cats))).collect()]
    assert got == [("Education", 1)]


def test_dropped_time_count_is_observed(spark):
    rows = [_event(1, "u", "login"), _event(2, "u", "login", timestamp="N/A"),
            _event(3, "u", "login", timestamp=" 2025-10-20 08:15:00 ")]
    prepared = dashboard.prepare_event_time(_shop(spark, rows))
    assert prepared.rows.count() == 1
    assert prepared.dropped == 2


def test_three_sensors_of_different_types(spark):
    # Made-up readings: one within reach of the default point, none above a threshold.
    def reading(sensor, kind, value, lon, lat):
        return {"sensor_id": sensor, "timestamp": "2025-11-03T06:40:00", "sensor_type": kind, "city": "Puebla",
                "value": value, "location": {"type": "Point", "coordinates": [lon, lat]}}

    df = _rows(spark, SENSOR_READINGS, [reading("a", "humidity", 41.0, -99.14, 19.44), reading("b", "noise_level", 58.5, 2.35, 48.86),
                                        reading("c", "energy_consumption", 7.25, 13.4, 52.52)])
    assert sensors.reading_count(df).first().total == 3
    assert sensors.poor_air_cities(df).count() == 0
    assert sensors.readings_above(df).count() == 0
    near = sensors.sensors_near(df).collect()
    assert [r.sensor_id for r in near] == ["a"] and 0 < near[0].distance_m < 2000


def test_mobile_seeds(spark):
    df = _rows(spark, MOBILE_EVENTS, [
        {"event_id": "m1", "user_id": "u", "event_type": "session_start", "timestamp": "t"},
        {"event_id": "m2", "user_id": "u", "event_type": "screen_view", "timestamp": "t"}])
    assert mobile.crash_rate(df).first().crash_rate == 0.0
    assert mobile.session_stats(df).count() == 0


def test_dashboard_snapshot_matches_its_reports(spark, data_dir):
    import os
    from pulsebay.sources import read_table
    table = read_table(spark, os.path.join(data_dir, "sf0.01"), "shop_events")
    working = shop.recent_events(table, 10000)
    got = {(r.section, r.label): r.value for r in dashboard.dashboard_snapshot(working).collect()}
    k = dashboard.kpi_summary(working).first()
    for name in ("total_events", "unique_users", "unique_sessions", "total_revenue"):
        assert got[("kpi", name)] == pytest.approx(float(k[name]))
    for r in dashboard.frequency_segments(working).collect():
        assert got[("segment", r.segment)] == r.users
    for r in dashboard.device_share(working).collect():
        assert got[("device", r.device_family)] == r.events


def test_readings_since_honours_zone_offsets(spark):
    rows = [{"sensor_id": "s", "timestamp": t, "sensor_type": "noise_level", "city": "C", "value": 1.0}
            for t in ("2025-11-14T18:59:59Z", "2025-11-14T19:00:00", "2025-11-15T01:00:00Z")]
    df = _rows(spark, SENSOR_READINGS, rows)
    got = [r.ts for r in sensors.readings_since(df, since="2025-11-15T00:00:00+05:00").collect()]
    assert got == [dt.datetime(2025, 11, 14, 19), dt.datetime(2025, 11, 15, 1)]


def test_recent_events_cut_inside_a_day(spark):
    times = ["2025-10-01T10:00:00Z", "2025-10-02T08:00:00", "2025-10-02T09:00:00Z",
             "2025-10-02T09:00:00Z", "2025-10-03T01:00:00", "N/A", " 2025-10-04T00:00:00"]
    rows = [_event(i, "u", "login", timestamp=t, inserted_at=f"2025-10-05T00:00:0{i}") for i, t in enumerate(times)]
    df = _shop(spark, rows)
    for n in (1, 2, 3, 4, 10):
        got = [r.event_id for r in shop.recent_events(df, n).collect()]
        readable = [(r["timestamp"].replace("Z", ""), r["event_id"]) for r in rows
                    if r["timestamp"] not in ("N/A", " 2025-10-04T00:00:00")]
        want = [e for _, e in sorted(readable, key=lambda x: (-dt.datetime.fromisoformat(x[0]).timestamp(), x[1]))][:n]
        assert got == want
