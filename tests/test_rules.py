"""Rules compiled from a schema document against a direct reading of it; and odd event messages, as the jobs take them."""

import json

import pytest
from test_streaming import _msg, _write

from pulsebay.operators.rules import validate_schema
from pulsebay.plans import ingest as ingest_plans
from pulsebay.plans import streams

SCHEMA = {
    "bsonType": "object",
    "required": ["id", "device"],
    "properties": {
        "id": {"type": ["string", "integer"], "description": "free text or number"},
        "level": {"enum": ["low", 2, None, True]},
        "device": {"type": "object", "required": ["os"],
                   "properties": {"os": {"type": "string", "enum": ["iOS", "Android"]},
                                  "screen": {"type": "object", "properties": {"width": {"type": "number"}}}}},
    },
}

CASES = {
    '{"id": "a", "device": {"os": "iOS"}}': [],
    '{"id": 7, "level": "low", "device": {"os": "iOS", "screen": {"width": 1.5}, "more": []}}': [],
    '{"id": 7.5, "level": 2, "device": {"os": "ios"}}': ["type:id", "enum:device.os"],
    '{"id": null, "level": null, "device": {}}': ["type:id", "missing:device.os"],
    '{"level": 3, "device": []}': ["missing:id", "type:device", "enum:level"],
    '{"level": false, "id": "x", "device": {"os": 1, "screen": {"width": "wide"}}}':
        ["enum:level", "type:device.os", "type:device.screen.width"],
    '{"level": true}': ["missing:id", "missing:device"],
    "[]": ["not_json_object"], "{cut": ["not_json_object"], "": ["not_json_object"], None: ["not_json_object"],
}


def test_nested_rules(spark):
    rows = spark.createDataFrame([(body, "kept") for body in CASES], "value string, `a.b` string")
    got = validate_schema(rows, SCHEMA).collect()
    assert {r.value: r.broken for r in got} == CASES and {r["a.b"] for r in got} == {"kept"}
    assert [r.broken for r in validate_schema(rows.limit(1), {}).collect()] == [[]]


@pytest.mark.parametrize("schema", [{"minimum": 3}, {"properties": {"a": {"type": "text"}}}, {"properties": {"a": {"enum": [[1]]}}}])
def test_unsupported_rules_are_refused(spark, schema):
    with pytest.raises(ValueError):
        validate_schema(spark.createDataFrame([], "value string"), schema)


def test_locations_streams_and_types_of_events(spark, tmp_path):
    # Made-up messages that break one rule each, next to a right one.
    sensor = {"sensor_id": "s", "sensor_type": "humidity", "city": "c", "timestamp": "t"}
    app = {"event_id": "e", "user_id": "u", "event_type": "crash", "timestamp": "t"}
    bodies = [sensor, {**sensor, "location": "plaza"}, {**sensor, "location": None}, {**sensor, "value": None}]
    apps = [{**app, "stream": "mobile"}, {**app, "stream": "web"}, {**app, "stream": "mobile", "platform": 7}, app]
    _write(tmp_path, "feed_messages", [_msg("smart-city-sensors", 0, i, json.dumps(b | {"timestamp": f"t{i}"})) for i, b in enumerate(bodies)]
           + [_msg("mobile-analytics", 0, i, json.dumps(b)) for i, b in enumerate(apps)])
    root = str(tmp_path)
    assert [r.timestamp for r in streams.sensor_ingest(spark, root).collect()] == ["t0"]
    assert streams.mobile_ingest(spark, root).count() == 1
    assert [tuple(r) for r in streams.running_mobile_stats(spark, root).collect()] == [(1, 1, 0, 0)]
    reasons = {(r.topic, r.reason): r.messages for r in ingest_plans.ingest_reject_summary(spark, root).collect()}
    assert reasons[("smart-city-sensors", "type:location")] == 2 and reasons[("mobile-analytics", "stream")] == 2
