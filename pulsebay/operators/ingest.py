"""Ingest transforms over raw topic messages, HTTP request bodies and lookup responses.

Each is stateless, so it runs unchanged on a batch frame or inside a streaming
micro-batch. A body is decoded once into a variant column (``with_json``), and each
member a rule needs is extracted once with its JSON type (``Fields``); the rules
then read those columns. So an absent key, an explicit null and a number sent as
text stay distinguishable, and per-row work stays one parse plus one lookup per key.
Nothing is dropped silently: classifiers return every message with a
``reject_reason`` that is NULL for accepted ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import iso_from_millis
from pulsebay.functions.jsonvals import Fields, is_falsy, string_member, with_json
from pulsebay.functions.times import with_request_millis
from pulsebay.operators import rules
from pulsebay.sources.schemas import (
    GEO_POINT,
    MOBILE_EVENT_TYPES,
    MOBILE_TOPIC,
    MOBILE_TYPE_ALIASES,
    RAW_TOPIC,
    SENSOR_TOPIC,
    SENSOR_TYPES,
    SHOP_EVENT_TYPES,
    SHOP_TOPIC,
    STORED_RULES,
)

# Keys each event stream must carry.
REQUIRED_KEYS = {topic: tuple(rule["required"]) for topic, rule in STORED_RULES.items()}

# Request limits of the HTTP ingest service.
MAX_BODY_BYTES = 65536
MAX_SOURCE_CHARS = 64
API_VERSION = "1.0.0"

# Fields of an aircraft record, all text.
AIRCRAFT_FIELDS = (
    "mode_s", "registration", "type", "icao_type", "manufacturer", "registered_owner",
    "registered_owner_country_iso_name", "registered_owner_country_name",
    "registered_owner_operator_flag_code", "url_photo", "url_photo_thumbnail",
)
AIRCRAFT_SOURCE = "adsbdb"

MESSAGE_ID = ("topic", "partition", "offset")
BODY = "_body"

# Members each classifier reads.
SHOP_KEYS = ("event_id", "user_id", "session_id", "event_type", "timestamp", "product_id",
             "product_name", "product_category", "product_price", "quantity", "total_amount",
             "amount", "city", "device_type", "user_agent", "ip_address", "search_query",
             "data_source", "stream")
MOBILE_KEYS = ("event_id", "user_id", "session_id", "event_type", "timestamp", "platform",
               "app_version", "device_model", "screen_name", "crash_reason",
               "session_duration_sec", "load_time_ms", "memory_mb", "location", "stream",
               "data_source", "device_info.os", "device_info.model",
               "performance_metrics.load_time_ms", "performance_metrics.memory_usage_mb")
SENSOR_KEYS = ("sensor_id", "sensor_type", "city", "timestamp", "value", "unit", "status",
               "location", "coordinates", "coordinates.lat", "coordinates.lon")


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: a capture repeated with the same (topic, partition,
    offset) counts once. Copies are identical, so this can follow the parsing of
    messages and then moves a few result columns instead of whole texts."""
    return feed.dropDuplicates(list(MESSAGE_ID))


def with_body(msgs: DataFrame, column: str = "value") -> DataFrame:
    """Add the decoded object body as column ``_body``, parsed once per message."""
    return with_json(msgs, column, BODY)


def _first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or NULL when all pass."""
    return F.coalesce(*[F.when(failed, F.lit(label)) for failed, label in checks])


def _now_ts(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def _prepared(msgs: DataFrame, keys: Sequence[str], tag: str) -> tuple[DataFrame, Fields]:
    f = Fields(BODY, keys, tag)
    return f.add(with_body(msgs)), f


# ---------------------------------------------------------------- rules


def _mobile_event_type(f: Fields) -> Column:
    raw = f.string("event_type")
    mapped = F.when(raw.isNull(), raw)
    for alias, stored in MOBILE_TYPE_ALIASES.items():
        mapped = mapped.when(raw == F.lit(alias), F.lit(stored))
    return mapped.otherwise(raw)


def _shop_amount(f: Fields) -> Column:
    return F.coalesce(f.number("amount"), f.number("total_amount"))


def _stream_name(f: Fields, source: str, stream: str) -> Column:
    """The body's ``stream``, else derived from the producer's ``data_source``."""
    derived = F.when(f.string("data_source") == F.lit(source), F.lit(stream))
    return F.when(f.has("stream"), f.string("stream")).otherwise(derived)


def _stored_checks(topic: str, f: Fields, text: dict[str, Column] | None = None) -> list[rules.Check]:
    return [(F.col(BODY).isNull(), "not_json_object"), *rules.checks(STORED_RULES[topic], f, text)]


def shop_checks(f: Fields) -> list[rules.Check]:
    """Rules of a stored shop event, in order: required string keys, known type,
    string product name and numeric amounts when present."""
    return _stored_checks(SHOP_TOPIC, f)


def mobile_checks(f: Fields) -> list[rules.Check]:
    """Rules of a stored mobile row: required string keys, a known type after producer names are
    mapped, string platform and app version when present, and the ``mobile`` stream."""
    stream = _stream_name(f, "mobile_analytics", "mobile")
    return [*_stored_checks(MOBILE_TOPIC, f, {"event_type": _mobile_event_type(f)}),
            (F.coalesce(stream, F.lit("")) != F.lit("mobile"), "stream")]


def sensor_checks(f: Fields) -> list[rules.Check]:
    """Rules of a stored sensor reading: required string keys, known type, and when present
    a numeric value and a location that is an object."""
    return _stored_checks(SENSOR_TOPIC, f)


# ---------------------------------------------------------------- decoding


def decode_topic(feed: DataFrame, topic: str = SHOP_TOPIC) -> DataFrame:
    """Typed event columns from a topic's messages, keeping the raw text.

    ``ok`` marks values that are exactly one JSON object; id, user, type and time
    are taken only when they are JSON strings."""
    keys = ("event_id", "user_id", "event_type", "timestamp")
    msgs, f = _prepared(distinct_messages(feed.where(F.col("topic") == F.lit(topic))), keys, "d")
    return msgs.select("partition", "offset", "key", F.col("value").alias("raw"),
                       F.col(BODY).isNotNull().alias("ok"), *[f.string(k).alias(k) for k in keys])


def required_fields_check(feed: DataFrame) -> DataFrame:
    """Messages of the three event topics whose value is a JSON object, with the
    required keys they lack (an explicit null counts as present)."""
    keys = sorted({k for ks in REQUIRED_KEYS.values() for k in ks})
    msgs, f = _prepared(feed.where(F.col("topic").isin(list(REQUIRED_KEYS))), keys, "r")
    missing = None
    for topic, required in REQUIRED_KEYS.items():
        lacking = F.array_compact(F.array(*[F.when(~f.has(k), F.lit(k)) for k in required]))
        cond = F.col("topic") == F.lit(topic)
        missing = F.when(cond, lacking) if missing is None else missing.when(cond, lacking)
    return (msgs.where(F.col(BODY).isNotNull())
            .select("topic", "partition", "offset", missing.alias("missing")).transform(distinct_messages)
            .select("topic", "partition", "offset", (F.size("missing") == 0).alias("passed"), "missing"))


def schema_violations(feed: DataFrame) -> DataFrame:
    """Every broken stored-form rule (required, type, enum) of each message of the
    three event topics, checked on the conformed form: producer mobile names are
    mapped and stream tags derived before the rules apply."""
    keys = SHOP_KEYS + MOBILE_KEYS + SENSOR_KEYS
    msgs, f = _prepared(feed.where(F.col("topic").isin(list(REQUIRED_KEYS))), keys, "v")
    by_topic = {SENSOR_TOPIC: sensor_checks(f), SHOP_TOPIC: shop_checks(f), MOBILE_TOPIC: mobile_checks(f)}
    broken = None
    for topic, checks in by_topic.items():
        labels = F.when(F.col(BODY).isNull(), F.array(F.lit("not_json_object"))).otherwise(rules.labels(checks[1:]))
        cond = F.col("topic") == F.lit(topic)
        broken = F.when(cond, labels) if broken is None else broken.when(cond, labels)
    return (msgs.select("topic", "partition", "offset", broken.alias("broken")).transform(distinct_messages)
            .select("topic", "partition", "offset", (F.size("broken") == 0).alias("valid"), "broken"))


def conform_shop(feed: DataFrame) -> DataFrame:
    """Producer-dialect shop messages in query-dialect columns; both dialects of one
    event give equal rows."""
    msgs, f = _prepared(feed.where(F.col("topic") == F.lit(SHOP_TOPIC)), SHOP_KEYS, "c")
    return msgs.where(F.col(BODY).isNotNull()).select(
        "partition", "offset",
        f.string("event_type").alias("event_type"),
        _shop_amount(f).alias("amount"),
        f.number("quantity", "bigint").alias("quantity"),
        f.string("product_name").alias("product_name"),
        f.string("city").alias("city"),
        f.string("device_type").alias("device_type"),
        _stream_name(f, "ecommerce_events", "ecommerce").alias("stream"),
    ).dropDuplicates(["partition", "offset"])


# ---------------------------------------------------------------- enrichment


def enrich_shop(rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Stored shop rows carry ``processed`` and the time they were stored."""
    return rows.withColumns({"processed": F.lit(True), "inserted_at": _now_ts(now)})


def enrich_sensors(rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Stored readings carry the time they were stored and the consumer that stored them."""
    return rows.withColumns({"inserted_at": _now_ts(now), "processed_by": F.lit("sensor_consumer")})


def enrich_mobile(rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Stored mobile rows carry the time they were stored; crashes are flagged for
    review with priority HIGH, other rows leave both flags NULL (not false)."""
    crash = F.col("event_type") == F.lit("crash")
    return rows.withColumns({"inserted_at": _now_ts(now),
                             "priority": F.when(crash, F.lit("HIGH")),
                             "requires_review": F.when(crash, F.lit(True))})


# ---------------------------------------------------------------- classifiers


def classify_shop(msgs: DataFrame, now: Column | None = None) -> DataFrame:
    """Shop messages as stored rows plus ``reject_reason`` (NULL when accepted).

    Accepted: one JSON object with string id, user, type and time, a known event
    type, a string product name and numeric amounts when present. Rows are enriched
    with ``processed`` and ``inserted_at``."""
    msgs, f = _prepared(msgs, SHOP_KEYS, "s")
    text = ["event_id", "user_id", "session_id", "event_type", "timestamp", "product_id",
            "product_name", "product_category", "city", "device_type", "user_agent",
            "ip_address", "search_query", "data_source"]
    return msgs.select(
        "topic", "partition", "offset",
        *[f.string(k).alias(k) for k in text],
        f.number("product_price").alias("product_price"),
        f.number("quantity", "bigint").alias("quantity"),
        f.number("total_amount").alias("total_amount"),
        _shop_amount(f).alias("amount"),
        _stream_name(f, "ecommerce_events", "ecommerce").alias("stream"),
        F.col("value").alias("raw"),
        _first_failure(shop_checks(f)).alias("reject_reason"),
        _now_ts(now).alias("_stored_at"),
    ).transform(lambda rows: enrich_shop(rows, F.col("_stored_at"))).drop("_stored_at")


def classify_mobile(msgs: DataFrame, now: Column | None = None) -> DataFrame:
    """Mobile messages as flat stored rows plus ``reject_reason``.

    Producer event names are mapped to stored ones, nested device and performance
    fields are lifted, only stream ``mobile`` is kept, and crashes are flagged."""
    msgs, f = _prepared(msgs, MOBILE_KEYS, "m")
    event_type = _mobile_event_type(f)
    platform = F.coalesce(f.string("platform"),
                          F.get(F.split(F.trim(f.cast("device_info.os", "string")), r"\s+"), 0))
    return msgs.select(
        "topic", "partition", "offset",
        f.string("event_id").alias("event_id"),
        f.string("user_id").alias("user_id"),
        f.string("session_id").alias("session_id"),
        event_type.alias("event_type"),
        f.string("timestamp").alias("timestamp"),
        platform.alias("platform"),
        f.string("app_version").alias("app_version"),
        F.coalesce(f.string("device_model"), f.cast("device_info.model", "string")).alias("device_model"),
        f.string("screen_name").alias("screen_name"),
        f.string("crash_reason").alias("crash_reason"),
        f.number("session_duration_sec", "bigint").alias("session_duration_sec"),
        F.coalesce(f.number("load_time_ms", "bigint"),
                   f.cast("performance_metrics.load_time_ms", "bigint")).alias("load_time_ms"),
        F.coalesce(f.number("memory_mb", "bigint"),
                   f.cast("performance_metrics.memory_usage_mb", "bigint")).alias("memory_mb"),
        f.cast("location", "struct<country:string,city:string>").alias("location"),
        _stream_name(f, "mobile_analytics", "mobile").alias("stream"),
        f.string("data_source").alias("data_source"),
        F.col("value").alias("raw"),
        _first_failure(mobile_checks(f)).alias("reject_reason"),
        _now_ts(now).alias("_stored_at"),
    ).transform(lambda rows: enrich_mobile(rows, F.col("_stored_at"))).drop("_stored_at")


# Sensor fields merged field by field, in output order.
SENSOR_FIELDS = ("sensor_type", "city", "value", "unit", "status", "location",
                 "inserted_at", "processed_by")


def classify_sensors(msgs: DataFrame, now: Column | None = None) -> DataFrame:
    """Sensor messages as change rows plus ``reject_reason``.

    A change row has the key (``sensor_id``, ``timestamp`` text), the arrival order
    ``seq`` = (offset, partition), and for every merged field its value and whether
    the message carried it (``has_<field>``). ``location`` is the body's GeoJSON
    point, else one built from ``coordinates`` as [lon, lat]."""
    msgs, f = _prepared(msgs, SENSOR_KEYS, "n")
    built_point = F.when(f.is_object("coordinates"), F.struct(
        F.lit("Point").alias("type"),
        F.array(f.cast("coordinates.lon", "double"), f.cast("coordinates.lat", "double")).alias("coordinates")))
    location = F.when(f.has("location"), f.cast("location", GEO_POINT.simpleString())).otherwise(built_point)
    values = {
        "sensor_type": f.string("sensor_type"), "city": f.string("city"),
        "value": f.number("value"), "unit": f.text("unit"), "status": f.text("status"),
        "location": location,
    }
    present = {
        "sensor_type": F.lit(True), "city": F.lit(True), "value": f.has("value"),
        "unit": f.has("unit"), "status": f.has("status"),
        "location": f.has("location") | f.has("coordinates"),
    }
    rows = msgs.select(
        "topic", "partition", "offset",
        f.string("sensor_id").alias("sensor_id"),
        f.string("timestamp").alias("timestamp"),
        F.struct(F.col("offset"), F.col("partition")).alias("seq"),
        *[v.alias(k) for k, v in values.items()],
        *[v.alias(f"has_{k}") for k, v in present.items()],
        F.col("value").alias("raw"),
        _first_failure(sensor_checks(f)).alias("reject_reason"),
        _now_ts(now).alias("_stored_at"),
    )
    enriched = enrich_sensors(rows, F.col("_stored_at")).withColumns(
        {"has_inserted_at": F.lit(True), "has_processed_by": F.lit(True)})
    return enriched.select(
        "topic", "partition", "offset", "sensor_id", "timestamp", "seq", *SENSOR_FIELDS,
        *[f"has_{k}" for k in SENSOR_FIELDS], "raw", "reject_reason")


def conform_events(msgs: DataFrame, domain: str, now: Column | None = None) -> DataFrame:
    """Messages of one domain (``shop``, ``mobile`` or ``sensors``) in the stored
    dialect, enriched, with ``reject_reason`` NULL for the rows the store accepts."""
    classify = {"shop": classify_shop, "mobile": classify_mobile, "sensors": classify_sensors}
    return classify[domain](msgs, now)


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id hashed from ``parts``, so a replay of the same input gets the
    same id."""
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


# ---------------------------------------------------------------- HTTP requests

PARSED = "_parsed"
REQUEST_KEYS = ("source", "payload", "id", "timestamp")


def _with_request(requests: DataFrame, max_bytes: int) -> tuple[DataFrame, Fields]:
    """Requests with the body parsed (only when within ``max_bytes``: larger ones are
    refused unread) and its members extracted."""
    body = F.col("body")
    small = requests.withColumn("_fits", F.coalesce(F.octet_length(body) <= F.lit(max_bytes), F.lit(False)))
    parsed = with_json(small.withColumn("_text", F.when(F.col("_fits"), body)), "_text", PARSED,
                       objects_only=False)
    obj = parsed.withColumn("_obj", F.when(F.col(PARSED).isNotNull()
                                           & F.col("_text").rlike(r"^[ \t\r\n]*\{"), F.col(PARSED)))
    f = Fields("_obj", REQUEST_KEYS, "q")
    return f.add(obj), f


def _answer(f: Fields, max_bytes: int, sources: Sequence[str], require_id: bool) -> Column:
    """struct(status, reason) the service answers a body with; first failure wins."""
    body = F.col("body")
    src = f.string("source")
    src_ok = src.isNotNull() & F.char_length(src).between(1, MAX_SOURCE_CHARS)
    if sources:
        src_ok = src_ok & src.isin(list(sources))
    id_ok = ~f.has("id") | f.is_null("id") | f.is_string("id")
    ts_ok = ~f.has("timestamp") | f.is_null("timestamp") | f.is_string("timestamp") | f.is_number("timestamp")
    model_ok = F.coalesce(F.col("_obj").isNotNull() & src_ok & f.is_object("payload") & id_ok & ts_ok,
                          F.lit(False))
    missing_id = F.lit(require_id) & _given_id(f).isNull()

    def answer(status: int, reason: str | None) -> Column:
        return F.struct(F.lit(status).alias("status"), F.lit(reason).cast("string").alias("reason"))

    return (F.when(body.isNull() | (body == F.lit("")), answer(400, "empty"))
            .when(~F.col("_fits"), answer(413, "too_large"))
            .when(F.col(PARSED).isNull(), answer(400, "bad_json"))
            .when(~model_ok, answer(422, "invalid"))
            .when(missing_id, answer(400, "missing_id"))
            .otherwise(answer(202, None)))


def _given_id(f: Fields) -> Column:
    """The request's id when it is a non-empty string."""
    text = f.string("id")
    return F.when(text != F.lit(""), text)


def validate_requests(requests: DataFrame, max_bytes: int = MAX_BODY_BYTES,
                      sources: Sequence[str] = (), require_id: bool = False) -> DataFrame:
    """The status the ingest service answers each request with, and why.

    First failure wins: empty 400, over ``max_bytes`` 413, not JSON 400, model
    error 422, id required but missing 400, else 202."""
    return _answered(requests, max_bytes, sources, require_id).select("request_seq", "status", "reason")


def _answered(requests: DataFrame, max_bytes: int, sources: Sequence[str],
              require_id: bool) -> DataFrame:
    """Requests with parsed members and the answer as ``status`` and ``reason``
    columns, computed in a projection of their own."""
    rows, f = _with_request(requests, max_bytes)
    rows = rows.withColumn("_answer", _answer(f, max_bytes, sources, require_id))
    return rows.withColumn("status", F.col("_answer.status")).withColumn("reason", F.col("_answer.reason"))


def _now_ms(now_ms: int | Column) -> Column:
    return now_ms if isinstance(now_ms, Column) else F.lit(now_ms).cast("bigint")


def normalize_request_time(requests: DataFrame, now_ms: int | Column) -> DataFrame:
    """Epoch milliseconds of each object body's ``timestamp`` (``now_ms`` when
    absent, null or unreadable), whatever the body's size."""
    rows, f = _with_request(requests, 2**31 - 1)
    rows = with_request_millis(rows.where(F.col("_obj").isNotNull()), f.name("m", "timestamp"),
                               "timestamp_ms", _now_ms(now_ms))
    return rows.select("request_seq", "timestamp_ms")


def answer_requests(requests: DataFrame, now_ms: int | Column, api_version: str = API_VERSION,
                    id_expr: Column | None = None, max_bytes: int = MAX_BODY_BYTES,
                    sources: Sequence[str] = (), require_id: bool = False) -> DataFrame:
    """Each request's answer and, for accepted ones, its envelope: a missing id is
    generated, the time brought to epoch ms, ingest time and version stamped."""
    now = _now_ms(now_ms)
    f = Fields("_obj", REQUEST_KEYS, "q")
    rows = _answered(requests, max_bytes, sources, require_id)
    rows = with_request_millis(rows, f.name("m", "timestamp"), "_ts_any", now)
    rows = rows.withColumn("_ok", F.col("status") == F.lit(202)).withColumn(
        "_ts_ms", F.when(F.col("_ok"), F.col("_ts_any")))
    ok = F.col("_ok")
    new_id = id_expr if id_expr is not None else F.expr("uuid()")
    return rows.select(
        "request_seq", "status", "reason",
        F.when(ok, F.coalesce(_given_id(f), new_id)).alias("id"),
        F.col("_ts_ms").alias("timestamp"),
        F.when(ok, f.string("source")).alias("source"),
        F.when(ok, F.to_json(f.m("payload"))).alias("payload"),
        F.when(ok, now).alias("ingested_at"),
        F.when(ok, F.lit(api_version)).alias("api_version"),
    )


def build_envelopes(requests: DataFrame, now_ms: int | Column, api_version: str = API_VERSION,
                    id_expr: Column | None = None, max_bytes: int = MAX_BODY_BYTES,
                    sources: Sequence[str] = ()) -> DataFrame:
    """Normalised envelopes of the requests the service accepts. Accepted requests
    are selected first, so the envelope columns need no per-row condition."""
    now = _now_ms(now_ms)
    f = Fields("_obj", REQUEST_KEYS, "q")
    accepted = _answered(requests, max_bytes, sources, False).where(F.col("status") == F.lit(202))
    rows = with_request_millis(accepted, f.name("m", "timestamp"), "timestamp", now)
    new_id = id_expr if id_expr is not None else F.expr("uuid()")
    return rows.select(
        "request_seq",
        F.coalesce(_given_id(f), new_id).alias("id"),
        "timestamp",
        f.string("source").alias("source"),
        F.to_json(f.m("payload")).alias("payload"),
        now.alias("ingested_at"),
        F.lit(api_version).alias("api_version"),
    )


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Accepted or rejected per request, for outcome counts."""
    return validate_requests(requests).select(
        F.when(F.col("status") == 202, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason")


# ---------------------------------------------------------------- aircraft


def aircraft_envelopes(responses: DataFrame, now_ms: int | Column,
                       id_expr: Column | None = None) -> DataFrame:
    """Envelopes from aircraft lookup responses, or the reason a response is refused:
    ``upstream_status`` (not 200), ``not_json``, ``no_aircraft`` (no object at
    ``response.aircraft``). The id is the first non-empty of mode S code and
    registration, else a generated one."""
    now = _now_ms(now_ms)
    parsed = with_json(responses, "body", PARSED, objects_only=False)
    f = Fields(PARSED, ("response.aircraft", "response.aircraft.mode_s",
                        "response.aircraft.registration"), "a")
    rows = f.add(parsed)
    reason = (F.when(F.col("status_code") != 200, F.lit("upstream_status"))
              .when(F.col(PARSED).isNull(), F.lit("not_json"))
              .when(~f.is_object("response.aircraft"), F.lit("no_aircraft")))
    ok = reason.isNull()
    ids = [F.when(f.string(k) != F.lit(""), f.string(k))
           for k in ("response.aircraft.mode_s", "response.aircraft.registration")]
    new_id = id_expr if id_expr is not None else F.expr("uuid()")
    return rows.select(
        "fetch_seq",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(ok, F.coalesce(*ids, new_id)).alias("id"),
        F.when(ok, F.lit(AIRCRAFT_SOURCE)).alias("source"),
        F.when(ok, now).alias("timestamp"),
        F.when(ok, now).alias("ingested_at"),
        F.when(ok, F.lit(API_VERSION)).alias("api_version"),
        F.when(ok, F.to_json(f.m("response.aircraft"))).alias("payload"),
    )


def envelope_messages(envelopes: DataFrame) -> DataFrame:
    """Accepted envelopes as topic records keyed by id, with the envelope as JSON value."""
    value = F.to_json(F.struct(
        F.col("id"), F.col("timestamp"), F.col("source"), F.parse_json(F.col("payload")).alias("payload"),
        F.col("ingested_at"), F.col("api_version")))
    return envelopes.where(F.col("id").isNotNull()).select(
        F.lit(RAW_TOPIC).alias("topic"), F.col("id").alias("key"), value.alias("value"))


# Fields of a stored aircraft document besides the payload's.
AIRCRAFT_META = ("event_id", "event_timestamp", "event_timestamp_iso", "ingested_at",
                 "ingested_at_iso", "api_version")
ENVELOPE_KEYS = ("id", "timestamp", "source", "payload", "ingested_at", "api_version")


def envelope_outcome(env: Fields, source: str = AIRCRAFT_SOURCE) -> Column:
    """``error`` for a body that is not one JSON object, ``skipped`` for another
    source or a payload that is neither an object nor empty, else ``processed``.
    A null, false or empty payload counts as an empty one."""
    payload = env.m("payload")
    empty_payload = payload.isNull() | (is_falsy(payload) & ~env.is_number("payload"))
    keep = (env.string("source") == F.lit(source)) & (env.is_object("payload") | empty_payload)
    return (F.when(F.col(BODY).isNull(), F.lit("error"))
            .when(F.coalesce(keep, F.lit(False)), F.lit("processed"))
            .otherwise(F.lit("skipped")))


def classify_envelopes(msgs: DataFrame, source: str = AIRCRAFT_SOURCE) -> DataFrame:
    """Raw-topic envelopes as aircraft documents with an ``outcome``.

    ``error``: not one JSON object; ``skipped``: another source, or a payload that is
    neither an object nor empty; ``processed``: a document. A null, false or empty
    payload counts as an empty one. Envelope fields override payload fields, and
    numeric times gain UTC ISO text. Each field carries whether the document has it
    (``has_<field>``), ``text_id`` is the id if it is a string, and ``seq`` is the arrival order (offset, partition)."""
    env = Fields(BODY, ENVELOPE_KEYS, "e")
    rows = env.add(with_body(msgs))
    payload = env.m("payload")
    rows = rows.withColumn("outcome", envelope_outcome(env, source))
    doc = Fields("_doc", AIRCRAFT_FIELDS, "p")
    rows = doc.add(rows.withColumn("_doc", F.when(env.is_object("payload"), payload)))
    ts_ms = F.when(env.is_number("timestamp"), env.cast("timestamp", "bigint"))
    ing_ms = F.when(env.is_number("ingested_at"), env.cast("ingested_at", "bigint"))
    rows = rows.withColumn("_ts", ts_ms).withColumn("_ing", ing_ms)
    meta = {
        "event_id": env.text("id"),
        "event_timestamp": F.col("_ts"),
        "event_timestamp_iso": iso_from_millis(F.col("_ts")),
        "ingested_at": F.col("_ing"),
        "ingested_at_iso": iso_from_millis(F.col("_ing")),
        "api_version": env.text("api_version"),
    }
    meta_has = {k: F.lit(True) for k in ("event_id", "event_timestamp", "ingested_at", "api_version")}
    meta_has["event_timestamp_iso"] = F.col("_ts").isNotNull()
    meta_has["ingested_at_iso"] = F.col("_ing").isNotNull()
    return rows.select(
        "topic", "partition", "offset", "outcome", env.string("id").alias("text_id"),
        F.struct(F.col("offset"), F.col("partition")).alias("seq"),
        *[doc.text(k).alias(k) for k in AIRCRAFT_FIELDS], *[meta[k].alias(k) for k in AIRCRAFT_META],
        *[doc.has(k).alias(f"has_{k}") for k in AIRCRAFT_FIELDS],
        *[meta_has[k].alias(f"has_{k}") for k in AIRCRAFT_META],
    )


def flatten_envelopes(feed: DataFrame, source: str = AIRCRAFT_SOURCE) -> DataFrame:
    """Aircraft envelopes of the raw topic with payload fields lifted to columns."""
    docs = classify_envelopes(feed.where(F.col("topic") == F.lit(RAW_TOPIC)), source)
    return (docs.where(F.col("outcome") == F.lit("processed"))
            .select("partition", "offset", *AIRCRAFT_FIELDS, *AIRCRAFT_META)
            .dropDuplicates(["partition", "offset"]))


def aircraft_sightings(feed: DataFrame, source: str = AIRCRAFT_SOURCE) -> DataFrame:
    """Registration and owner of an aircraft in each raw-topic envelope that names it, with the message's own
    time ``at`` (epoch ms)."""
    env = Fields(BODY, ("source", "timestamp", "payload"), "h")
    rows = env.add(with_body(feed.where(F.col("topic") == F.lit(RAW_TOPIC))))
    doc = Fields("_doc", ("mode_s", "registration", "registered_owner"), "a")
    rows = doc.add(rows.withColumn("_doc", F.when(env.is_object("payload"), env.m("payload"))))
    at = env.number("timestamp", "bigint")
    return (rows.where((env.string("source") == F.lit(source)) & (env.number("timestamp") == at)
                       & (doc.string("mode_s") != F.lit("")))
            .select(*MESSAGE_ID, at.alias("at"), *[doc.string(k).alias(k) for k in doc.keys])
            .transform(distinct_messages))


def aircraft_history(feed: DataFrame, source: str = AIRCRAFT_SOURCE) -> DataFrame:
    """Periods in which an aircraft kept its registration and owner, from the raw topic.

    Messages count in the order of their own time, however late they arrive. Numbering
    periods needs an aircraft's messages in order; only the few columns compared are sorted."""
    seen = aircraft_sightings(feed, source)
    state = F.struct("registration", "registered_owner")
    order = Window.partitionBy("mode_s").orderBy("at", "offset", "partition")
    changed = F.lag(state).over(order).isNull() | ~F.lag(state).over(order).eqNullSafe(state)
    periods = (seen.withColumn("_changed", changed.cast("int"))
               .withColumn("period", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("mode_s", "period", "registration", "registered_owner")
               .agg(F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("messages")))
    following = F.lead("valid_from").over(Window.partitionBy("mode_s").orderBy("period"))
    return periods.select("mode_s", "period", "registration", "registered_owner", "valid_from",
                          following.alias("valid_to"), "messages")


# Milliseconds of the spans in which lookups and messages of one aircraft meet.
SPAN = 3_600_000


def answer_lookups(responses: DataFrame, feed: DataFrame) -> DataFrame:
    """Registration and owner for every aircraft lookup: from its response (``origin`` lookup), or if that is
    refused from the last message about the aircraft up to that time (topic), or none.

    Messages and lookups of an aircraft meet within an hour; from earlier hours only the last message
    is carried on. So no task gets all messages of an aircraft and no pairs are made."""
    now = F.unix_millis("fetched_at")
    body = F.parse_json("payload")
    own = aircraft_envelopes(responses, now, F.lit("")).select(
        "fetch_seq", (F.col("status") == "accepted").alias("ok"),
        *[string_member(body, name).alias(name) for name in ("registration", "registered_owner")])
    lookups = responses.select("fetch_seq", "query_code", now.alias("now")).join(own, "fetch_seq")
    record = F.struct("at", "offset", "partition", "registration", "registered_owner")
    seen = aircraft_sightings(feed).select(F.col("mode_s").alias("code"), F.floor(F.col("at") / SPAN).alias("span"),
                                           F.col("at").alias("time"), record.alias("record"))
    asked = lookups.where("not ok").select(F.col("query_code").alias("code"), F.floor(F.col("now") / SPAN).alias("span"),
                                           F.col("now").alias("time"), "fetch_seq")
    last = (seen.groupBy("code", "span").agg(F.max("record").alias("record"))
            .unionByName(asked.select("code", "span").distinct(), allowMissingColumns=True)
            .groupBy("code", "span").agg(F.max("record").alias("record")))
    earlier = F.last("record", ignorenulls=True).over(
        Window.partitionBy("code").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    carried = last.select("code", "span", earlier.alias("carried"))
    # A message at the very time of a lookup comes before it.
    inside = Window.partitionBy("code", "span").orderBy("time", F.col("fetch_seq").isNotNull(), "record")
    known = (seen.unionByName(asked, allowMissingColumns=True)
             .withColumn("known", F.last("record", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
             .where("fetch_seq is not null").join(carried, ["code", "span"])
             .select("fetch_seq", F.coalesce("known", "carried").alias("known")))
    found = lookups.join(known, "fetch_seq", "left")
    origin = F.when(F.col("ok"), "lookup").when(F.col("known").isNotNull(), "topic").otherwise("none")
    return found.select("fetch_seq", "query_code", origin.alias("origin"),
                        *[F.when(F.col("ok"), F.col(name)).otherwise(F.col(f"known.{name}")).alias(name)
                          for name in ("registration", "registered_owner")],
                        F.when(F.col("ok"), F.col("now")).otherwise(F.col("known.at")).alias("known_at"))


# Ingest flow of each topic.
FLOWS = {SHOP_TOPIC: "shop", MOBILE_TOPIC: "mobile", SENSOR_TOPIC: "sensors", RAW_TOPIC: "aircraft"}


def message_outcomes(msgs: DataFrame) -> DataFrame:
    """Each message of the four topics with its ingest flow, outcome and first
    failing rule, from one parse: ``processed`` or ``error`` for the event consumers
    (``skipped`` for mobile events of another stream), and the envelope outcomes for
    aircraft records (whose reason is the outcome when not processed)."""
    msgs = msgs.where(F.col("topic").isin(list(FLOWS)))
    f = Fields(BODY, SHOP_KEYS + MOBILE_KEYS + SENSOR_KEYS + ENVELOPE_KEYS, "o")
    rows = f.add(with_body(msgs))
    topic = F.col("topic")
    envelope = envelope_outcome(f)
    reason = (F.when(topic == F.lit(SHOP_TOPIC), _first_failure(shop_checks(f)))
              .when(topic == F.lit(MOBILE_TOPIC), _first_failure(mobile_checks(f)))
              .when(topic == F.lit(SENSOR_TOPIC), _first_failure(sensor_checks(f)))
              .otherwise(F.when(envelope != F.lit("processed"), envelope)))
    rows = rows.select(*MESSAGE_ID, reason.alias("reason"), envelope.alias("_envelope"))
    outcome = (F.when(topic == F.lit(RAW_TOPIC), F.col("_envelope"))
               .when(F.col("reason").isNull(), F.lit("processed"))
               .when((topic == F.lit(MOBILE_TOPIC)) & (F.col("reason") == F.lit("stream")), F.lit("skipped"))
               .otherwise(F.lit("error")))
    flow = F.element_at(F.create_map(*[F.lit(x) for kv in FLOWS.items() for x in kv]), topic)
    return rows.select(*MESSAGE_ID, flow.alias("pipeline"), outcome.alias("outcome"), "reason")
