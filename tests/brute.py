"""Row-by-row Python statements of the ingest rules, to check the Spark jobs against.

They read messages with the standard ``json`` module and apply the rules one message
at a time, the way a single consumer process would."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

SHOP_TYPES = {"page_view", "product_view", "add_to_cart", "remove_from_cart", "purchase",
              "search", "login", "logout"}
MOBILE_TYPES = {"session_start", "session_end", "screen_view", "user_action", "crash", "performance"}
MOBILE_ALIASES = {"app_launch": "session_start", "app_close": "session_end",
                  "performance_metric": "performance", "button_click": "user_action"}
SENSOR_TYPES = {"temperature", "humidity", "air_quality", "noise_level", "traffic_density",
                "parking_occupancy", "energy_consumption"}
EVENT_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?")


def loads_one(text):
    """The decoded value when ``text`` is exactly one JSON value, else a marker."""
    if text is None:
        return BAD
    try:
        return json.loads(text)
    except ValueError:
        return BAD


BAD = object()


def obj_of(text):
    v = loads_one(text)
    return v if isinstance(v, dict) else None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def distinct(messages):
    seen, out = set(), []
    for m in messages:
        k = (m["topic"], m["partition"], m["offset"])
        if k not in seen:
            seen.add(k)
            out.append(m)
    return out


def event_ts(text):
    if not isinstance(text, str) or not EVENT_TIME.fullmatch(text):
        return None
    base = re.sub(r"(Z|\+00:00)$", "", text)
    try:
        return dt.datetime.fromisoformat(base)
    except ValueError:
        return None


def shop_accept(o):
    if o is None:
        return False
    for k in ("event_id", "user_id", "event_type", "timestamp"):
        if not isinstance(o.get(k), str):
            return False
    if o["event_type"] not in SHOP_TYPES:
        return False
    if "product_name" in o and not isinstance(o["product_name"], str):
        return False
    for k in ("amount", "total_amount"):
        if k in o and not is_num(o[k]):
            return False
    return True


def shop_amount(o):
    a = o.get("amount")
    if is_num(a):
        return float(a)
    t = o.get("total_amount")
    return float(t) if is_num(t) else None


def shop_ingest(messages):
    rows = []
    for m in distinct(messages):
        if m["topic"] != "ecommerce.events":
            continue
        o = obj_of(m["value"])
        if shop_accept(o):
            rows.append((m["partition"], m["offset"], o["event_id"], o["user_id"], o["event_type"],
                         o["timestamp"], o.get("session_id") if isinstance(o.get("session_id"), str) else None,
                         o.get("product_name"), shop_amount(o)))
    return rows


def mobile_type(o):
    t = o.get("event_type")
    return MOBILE_ALIASES.get(t, t)


def mobile_event_ok(o):
    if o is None:
        return False
    for k in ("event_id", "user_id", "event_type", "timestamp"):
        if not isinstance(o.get(k), str):
            return False
    return mobile_type(o) in MOBILE_TYPES


def mobile_ingest(messages):
    rows = []
    for m in distinct(messages):
        if m["topic"] != "mobile-analytics":
            continue
        o = obj_of(m["value"])
        if not mobile_event_ok(o):
            continue
        if any(k in o and not isinstance(o[k], str) for k in ("platform", "app_version")):
            continue
        stream = o.get("stream") if "stream" in o else (
            "mobile" if o.get("data_source") == "mobile_analytics" else None)
        if stream != "mobile":
            continue
        info = o.get("device_info") if isinstance(o.get("device_info"), dict) else {}
        perf = o.get("performance_metrics") if isinstance(o.get("performance_metrics"), dict) else {}
        platform = o.get("platform")
        if platform is None and isinstance(info.get("os"), str) and info["os"].split():
            platform = info["os"].split()[0]
        model = o.get("device_model") if isinstance(o.get("device_model"), str) else info.get("model")
        load = o.get("load_time_ms") if is_num(o.get("load_time_ms")) else perf.get("load_time_ms")
        mem = o.get("memory_mb") if is_num(o.get("memory_mb")) else perf.get("memory_usage_mb")
        t = mobile_type(o)
        crash = t == "crash"
        rows.append((m["partition"], m["offset"], o["event_id"], o["user_id"], t, platform, model,
                     o.get("app_version"), load, mem, "HIGH" if crash else None, True if crash else None))
    return rows


def sensor_accept(o):
    if o is None:
        return False
    for k in ("sensor_id", "sensor_type", "city", "timestamp"):
        if not isinstance(o.get(k), str):
            return False
    if o["sensor_type"] not in SENSOR_TYPES:
        return False
    if "value" in o and not is_num(o["value"]):
        return False
    return isinstance(o.get("location", {}), dict)


def sensor_ingest(messages):
    """Field-wise upsert in arrival order (offset, then partition)."""
    docs = {}
    accepted = [m for m in distinct(messages) if m["topic"] == "smart-city-sensors"]
    accepted.sort(key=lambda m: (m["offset"], m["partition"]))
    for m in accepted:
        o = obj_of(m["value"])
        if not sensor_accept(o):
            continue
        doc = docs.setdefault((o["sensor_id"], o["timestamp"]), {})
        for k in ("sensor_type", "city", "unit", "status"):
            if k in o:
                doc[k] = o[k] if isinstance(o[k], str) or o[k] is None else str(o[k])
        if "value" in o:
            doc["value"] = float(o["value"]) if o["value"] is not None else None
        if "location" in o:
            loc = o["location"]
            doc["location"] = (loc.get("type"), tuple(loc.get("coordinates") or ())) if isinstance(loc, dict) else None
        elif "coordinates" in o:
            c = o["coordinates"]
            doc["location"] = ("Point", (c.get("lon"), c.get("lat"))) if isinstance(c, dict) else None
        doc["processed_by"] = "sensor_consumer"
    return [(sid, ts, d.get("sensor_type"), d.get("city"), d.get("value"), d.get("unit"),
             d.get("status"), d.get("location"), d.get("processed_by"))
            for (sid, ts), d in docs.items()]


def iso_ms(ms):
    if not isinstance(ms, int):
        return None
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + ("" if ms % 1000 == 0 else f".{(ms % 1000) * 1000:06d}")


AIRCRAFT = ("mode_s", "registration", "type", "icao_type", "manufacturer", "registered_owner",
            "registered_owner_country_iso_name", "registered_owner_country_name",
            "registered_owner_operator_flag_code", "url_photo", "url_photo_thumbnail")


def _aircraft(envelope):
    """The document that an envelope's rules promise, or None when the envelope is skipped."""
    payload = envelope.get("payload")
    empty = payload is None or payload is False or payload in ("", [], {})
    if envelope.get("source") != "adsbdb" or not (empty or isinstance(payload, dict)):
        return None
    whole = {name: v for name, v in ((n, envelope.get(n)) for n in ("timestamp", "ingested_at")) if type(v) is int}
    lifted = {} if empty else {name: payload[name] for name in AIRCRAFT if name in payload}
    document = {name: v if v is None else str(v) for name, v in lifted.items()}
    document.update(event_id=envelope["id"] if isinstance(envelope.get("id"), str) else None,
                    event_timestamp=whole.get("timestamp"), ingested_at=whole.get("ingested_at"),
                    api_version=envelope.get("api_version"))
    return document | ({"event_timestamp_iso": iso_ms(whole["timestamp"])} if "timestamp" in whole else {})


def expected_aircraft(messages):
    """(partition, offset, document) of every raw-topic envelope that is kept."""
    bodies = ((m, obj_of(m["value"])) for m in distinct(messages) if m["topic"] == "events.raw")
    kept = ((m, _aircraft(body)) for m, body in bodies if body is not None)
    return [(m["partition"], m["offset"], document) for m, document in kept if document is not None]


def aircraft_upsert(messages):
    docs = {}
    for p, o, d in sorted(expected_aircraft(messages), key=lambda x: (x[1], x[0])):
        eid = d.get("event_id")
        key = ("id", eid) if eid else ("triple", d.get("mode_s"), d.get("registration"), d.get("event_timestamp"))
        docs.setdefault(key, {}).update(d)
    cols = ("event_id", "mode_s", "registration", "manufacturer", "registered_owner",
            "event_timestamp", "event_timestamp_iso", "ingested_at", "api_version")
    return [tuple(d.get(c) for c in cols) for d in docs.values()]


def request_status(body, max_bytes=65536):
    if body is None or body == "":
        return 400, "empty"
    if len(body.encode("utf-8")) > max_bytes:
        return 413, "too_large"
    v = loads_one(body)
    if v is BAD:
        return 400, "bad_json"
    if not isinstance(v, dict):
        return 422, "invalid"
    src = v.get("source")
    if not isinstance(src, str) or not 1 <= len(src) <= 64:
        return 422, "invalid"
    if not isinstance(v.get("payload"), dict):
        return 422, "invalid"
    if v.get("id") is not None and not isinstance(v["id"], str):
        return 422, "invalid"
    ts = v.get("timestamp")
    if ts is not None and not (is_num(ts) or isinstance(ts, str)):
        return 422, "invalid"
    return 202, None


_REQUEST_TIME = re.compile(r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?(?:Z|([+-])(\d\d):(\d\d))?")


def expected_millis(value, received):
    """Epoch milliseconds of a request's time; ``received`` when it has none of the accepted forms."""
    if is_num(value):
        return int(value * (1 if value > 10**12 else 1000))
    found = _REQUEST_TIME.fullmatch(value.strip()) if isinstance(value, str) else None
    if not found:
        return received
    *clock, fraction, sign, hours, minutes = found.groups()
    try:
        day = dt.datetime(*(int(part or 0) for part in clock))
    except ValueError:
        return received
    ahead = (int(hours) * 60 + int(minutes)) * (-1 if sign == "-" else 1) if sign else 0
    return calendar.timegm(day.timetuple()) * 1000 + int(((fraction or "") + "000")[:3]) - ahead * 60_000


def mobile_accept(o):
    """The stored-row rules of a mobile message: event rules, string platform and app
    version when present, and the mobile stream."""
    if not mobile_event_ok(o):
        return False
    if any(k in o and not isinstance(o[k], str) for k in ("platform", "app_version")):
        return False
    stream = o.get("stream") if "stream" in o else (
        "mobile" if o.get("data_source") == "mobile_analytics" else None)
    return stream == "mobile"


def aircraft_response(status, body):
    """(status, reason, id) of one lookup response; id is None when it would be generated."""
    if status != 200:
        return "rejected", "upstream_status", None
    v = loads_one(body)
    if v is BAD:
        return "rejected", "not_json", None
    aircraft = v.get("response", {}).get("aircraft") if isinstance(v, dict) and isinstance(v.get("response"), dict) else None
    if not isinstance(aircraft, dict):
        return "rejected", "no_aircraft", None
    for k in ("mode_s", "registration"):
        if isinstance(aircraft.get(k), str) and aircraft[k]:
            return "accepted", None, aircraft[k]
    return "accepted", None, None
