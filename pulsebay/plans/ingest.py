"""Ingest jobs over raw messages, HTTP requests and lookup responses, with reference SQL.

Jobs that stamp a time use the arrival time of each input (``received_at`` of a
request, ``fetched_at`` of a response) as "now", and ids they generate are hashed
from the input's sequence number, so a replay gives the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.plans.common import (JSON_BODY_SQL, NUMBER_TYPES_SQL, is_string_sql, number_sql,
                                   event_ts_sql, string_sql)
from pulsebay.operators import feeds, tables
from pulsebay.operators import ingest as ops
from pulsebay.operators.publish import publish_events
from pulsebay.session import run_folder, apply_settings
from pulsebay.sources import read_feed, read_table
from pulsebay.sources.schemas import RAW_TOPIC
from pulsebay.sources.sinks import materialise, write_topic_files


def _feed(spark: SparkSession, root: str, topics=None) -> DataFrame:
    apply_settings(spark)
    return read_feed(spark, root, topics)


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_topic(_feed(spark, root, [ops.SHOP_TOPIC]), ops.SHOP_TOPIC)


TOPIC_DECODE_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value
           FROM feed_messages WHERE topic = 'ecommerce.events'),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS ok FROM j)
SELECT "partition", "offset", key, value AS raw, ok,
       CASE WHEN ok THEN {string_sql('doc', 'event_id')} END AS event_id,
       CASE WHEN ok THEN {string_sql('doc', 'user_id')} END AS user_id,
       CASE WHEN ok THEN {string_sql('doc', 'event_type')} END AS event_type,
       CASE WHEN ok THEN {string_sql('doc', 'timestamp')} END AS "timestamp"
FROM o
"""


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    return ops.required_fields_check(_feed(spark, root))


def _missing_sql(keys) -> str:
    return "[" + ", ".join(f"CASE WHEN json_type(doc, '$.{k}') IS NULL THEN '{k}' END" for k in keys) + "]"


REQUIRED_FIELDS_CHECK_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
           FROM feed_messages
           WHERE topic IN ('smart-city-sensors', 'ecommerce.events', 'mobile-analytics')),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT * FROM j WHERE json_type(doc) = 'OBJECT'),
r AS (SELECT topic, "partition", "offset",
             list_filter(CASE WHEN topic = 'smart-city-sensors'
                              THEN {_missing_sql(('sensor_id', 'sensor_type', 'city', 'timestamp'))}
                              ELSE {_missing_sql(('event_id', 'user_id', 'event_type', 'timestamp'))} END,
                         lambda x: x IS NOT NULL) AS missing FROM o)
SELECT topic, "partition", "offset", len(missing) = 0 AS passed, missing FROM r
"""


def schema_validation(spark: SparkSession, root: str) -> DataFrame:
    return ops.schema_violations(_feed(spark, root))


def _required_labels_sql(keys) -> list[str]:
    out = []
    for k in keys:
        out.append(f"CASE WHEN json_type(doc, '$.{k}') IS NULL THEN 'missing:{k}' END")
        out.append(f"CASE WHEN json_type(doc, '$.{k}') IS NOT NULL AND NOT {is_string_sql('doc', k)} THEN 'type:{k}' END")
    return out


def _optional_label_sql(key: str, types: str) -> str:
    return (f"CASE WHEN json_type(doc, '$.{key}') IS NOT NULL "
            f"AND json_type(doc, '$.{key}') NOT IN {types} THEN 'type:{key}' END")


def _enum_label_sql(value: str, allowed, label: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL AND {value} NOT IN ({', '.join(repr(a) for a in allowed)}) THEN '{label}' END"


_STRING = "('VARCHAR')"
_MOBILE_KIND = ("(CASE WHEN " + is_string_sql('doc', 'event_type') + " THEN CASE json_extract_string(doc, '$.event_type') "
                + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in ops.MOBILE_TYPE_ALIASES.items())
                + " ELSE json_extract_string(doc, '$.event_type') END END)")
_MOBILE_STREAM = (f"(CASE WHEN json_type(doc, '$.stream') IS NOT NULL THEN {string_sql('doc', 'stream')} "
                  f"WHEN {string_sql('doc', 'data_source')} = 'mobile_analytics' THEN 'mobile' END)")
_SHOP_RULES = (_required_labels_sql(ops.REQUIRED_KEYS[ops.SHOP_TOPIC])
               + [_enum_label_sql(string_sql('doc', 'event_type'), ops.SHOP_EVENT_TYPES, "enum:event_type"),
                  _optional_label_sql("product_name", _STRING),
                  _optional_label_sql("amount", NUMBER_TYPES_SQL),
                  _optional_label_sql("total_amount", NUMBER_TYPES_SQL)])
_MOBILE_RULES = (_required_labels_sql(ops.REQUIRED_KEYS[ops.MOBILE_TOPIC])
                 + [_enum_label_sql(_MOBILE_KIND, ops.MOBILE_EVENT_TYPES, "enum:event_type"),
                    _optional_label_sql("platform", _STRING), _optional_label_sql("app_version", _STRING),
                    f"CASE WHEN coalesce({_MOBILE_STREAM}, '') <> 'mobile' THEN 'stream' END"])
_SENSOR_RULES = (_required_labels_sql(ops.REQUIRED_KEYS[ops.SENSOR_TOPIC])
                 + [_enum_label_sql(string_sql('doc', 'sensor_type'), ops.SENSOR_TYPES, "enum:sensor_type"),
                    _optional_label_sql("value", NUMBER_TYPES_SQL),
                    _optional_label_sql("location", "('OBJECT')")])


def _labels_sql(rules) -> str:
    return f"list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL)"


SCHEMA_VALIDATION_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
           FROM feed_messages
           WHERE topic IN ('smart-city-sensors', 'ecommerce.events', 'mobile-analytics')),
j AS (SELECT *, {JSON_BODY_SQL} AS v FROM m),
o AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS doc FROM j),
b AS (SELECT topic, "partition", "offset",
             CASE WHEN doc IS NULL THEN ['not_json_object']
                  WHEN topic = 'ecommerce.events' THEN {_labels_sql(_SHOP_RULES)}
                  WHEN topic = 'mobile-analytics' THEN {_labels_sql(_MOBILE_RULES)}
                  ELSE {_labels_sql(_SENSOR_RULES)} END AS broken
      FROM o)
SELECT topic, "partition", "offset", len(broken) = 0 AS valid, broken FROM b
"""


def dialect_conform(spark: SparkSession, root: str) -> DataFrame:
    return ops.conform_shop(_feed(spark, root, [ops.SHOP_TOPIC]))


DIALECT_CONFORM_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
           FROM feed_messages WHERE topic = 'ecommerce.events'),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT * FROM j WHERE json_type(doc) = 'OBJECT')
SELECT "partition", "offset", {string_sql('doc', 'event_type')} AS event_type,
       coalesce({number_sql('doc', 'amount')}, {number_sql('doc', 'total_amount')}) AS amount,
       {number_sql('doc', 'quantity', 'BIGINT')} AS quantity,
       {string_sql('doc', 'product_name')} AS product_name,
       {string_sql('doc', 'city')} AS city,
       {string_sql('doc', 'device_type')} AS device_type,
       CASE WHEN json_type(doc, '$.stream') IS NOT NULL THEN {string_sql('doc', 'stream')}
            WHEN {string_sql('doc', 'data_source')} = 'ecommerce_events' THEN 'ecommerce' END AS stream
FROM o
"""


def envelope_flatten(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_envelopes(_feed(spark, root, [RAW_TOPIC])).select(
        "partition", "offset", "event_id", "mode_s", "registration", "manufacturer",
        "event_timestamp", "event_timestamp_iso", "api_version")


def _iso_sql(ms: str) -> str:
    return (f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN "
            f"strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} % 1000 = 0 THEN '' "
            f"ELSE '.' || lpad((({ms} % 1000) * 1000)::VARCHAR, 6, '0') END END)")


_INT_TYPES = "('UBIGINT', 'BIGINT')"

ENVELOPE_FLATTEN_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
           FROM feed_messages WHERE topic = 'events.raw'),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT *, json_type(doc, '$.payload') AS pt, json_extract(doc, '$.payload') AS payload
      FROM j WHERE json_type(doc) = 'OBJECT' AND {is_string_sql('doc', 'source')}
                   AND json_extract_string(doc, '$.source') = 'adsbdb'),
k AS (SELECT * FROM o
      WHERE pt IS NULL OR pt IN ('OBJECT', 'NULL')
         OR (pt = 'BOOLEAN' AND payload::VARCHAR = 'false')
         OR (pt IN {NUMBER_TYPES_SQL} AND payload::DOUBLE = 0)
         OR (pt = 'VARCHAR' AND payload::VARCHAR = '""') OR (pt = 'ARRAY' AND json_array_length(payload) = 0)),
f AS (SELECT *, CASE WHEN json_type(doc, '$.timestamp') IN {NUMBER_TYPES_SQL}
                     THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT) END AS ts_ms
      FROM k)
SELECT "partition", "offset", json_extract_string(doc, '$.id') AS event_id,
       CASE WHEN pt = 'OBJECT' THEN json_extract_string(payload, '$.mode_s') END AS mode_s,
       CASE WHEN pt = 'OBJECT' THEN json_extract_string(payload, '$.registration') END AS registration,
       CASE WHEN pt = 'OBJECT' THEN json_extract_string(payload, '$.manufacturer') END AS manufacturer,
       ts_ms AS event_timestamp, {_iso_sql('ts_ms')} AS event_timestamp_iso,
       json_extract_string(doc, '$.api_version') AS api_version
FROM f
"""


def topic_throughput(spark: SparkSession, root: str) -> DataFrame:
    return feeds.topic_throughput(_feed(spark, root))


TOPIC_THROUGHPUT_SQL = """
SELECT topic, count(DISTINCT ("partition", "offset")) AS events,
       CASE WHEN epoch_us(max(msg_ts)) = epoch_us(min(msg_ts)) THEN 0.0
            ELSE count(DISTINCT ("partition", "offset")) / ((epoch_us(max(msg_ts)) - epoch_us(min(msg_ts))) / 1e6)
       END AS events_per_sec
FROM feed_messages GROUP BY topic
"""


def ingest_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_reject_summary(_feed(spark, root))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "api_requests")


def _arrival_ms(column: str):
    return F.unix_millis(F.col(column))


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_requests(_requests(spark, root))


REQUEST_VALIDATION_SQL = f"""
WITH j AS (SELECT request_seq, body, strlen(body) AS bytes,
                  CASE WHEN strlen(body) <= 65536 AND json_valid(body) THEN body END AS doc
           FROM api_requests),
t AS (SELECT *, json_type(doc) AS kind, json_type(doc, '$.source') AS st,
             json_type(doc, '$.payload') AS pt, json_type(doc, '$.id') AS it,
             json_type(doc, '$.timestamp') AS tt FROM j),
v AS (SELECT *, kind = 'OBJECT' AND st = 'VARCHAR'
                AND length(json_extract_string(doc, '$.source')) BETWEEN 1 AND 64
                AND pt = 'OBJECT' AND (it IS NULL OR it IN ('NULL', 'VARCHAR'))
                AND (tt IS NULL OR tt = 'NULL' OR tt = 'VARCHAR' OR tt IN {NUMBER_TYPES_SQL}) AS model_ok
      FROM t)
SELECT request_seq,
       CASE WHEN body IS NULL OR body = '' THEN 400 WHEN bytes > 65536 THEN 413
            WHEN doc IS NULL THEN 400 WHEN NOT coalesce(model_ok, false) THEN 422 ELSE 202 END AS status,
       CASE WHEN body IS NULL OR body = '' THEN 'empty' WHEN bytes > 65536 THEN 'too_large'
            WHEN doc IS NULL THEN 'bad_json' WHEN NOT coalesce(model_ok, false) THEN 'invalid' END AS reason
FROM v
"""


def event_time_normalization(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_request_time(_requests(spark, root), _arrival_ms("received_at"))


_REQUEST_TEXT = "trim(json_extract_string(doc, '$.timestamp'))"

EVENT_TIME_NORMALIZATION_SQL = f"""
WITH j AS (SELECT request_seq, epoch_us(received_at) // 1000 AS now_ms,
                  CASE WHEN json_valid(body) THEN body END AS doc FROM api_requests),
o AS (SELECT *, json_type(doc, '$.timestamp') AS tt FROM j WHERE json_type(doc) = 'OBJECT'),
n AS (SELECT *,
        CASE WHEN tt IN {_INT_TYPES} THEN
               CASE WHEN json_extract_string(doc, '$.timestamp')::HUGEINT > 1000000000000
                    THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT)
                    ELSE TRY_CAST(json_extract_string(doc, '$.timestamp')::HUGEINT * 1000 AS BIGINT) END
             WHEN tt IN {NUMBER_TYPES_SQL} THEN
               TRY_CAST(trunc(CASE WHEN json_extract_string(doc, '$.timestamp')::DOUBLE > 1e12
                                   THEN json_extract_string(doc, '$.timestamp')::DOUBLE
                                   ELSE json_extract_string(doc, '$.timestamp')::DOUBLE * 1000.0 END) AS BIGINT)
        END AS from_number,
        CASE WHEN tt = 'VARCHAR' AND regexp_full_match({_REQUEST_TEXT},
                  '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
             THEN {_REQUEST_TEXT} END AS text
      FROM o),
z AS (SELECT *, CASE WHEN regexp_full_match(text, '\\d{{4}}-\\d{{2}}-\\d{{2}}(Z|[+-]\\d{{2}}:\\d{{2}})?')
                     THEN substr(text, 1, 10) || 'T00:00:00' || substr(text, 11) ELSE text END AS with_time
      FROM n)
SELECT request_seq,
       coalesce(from_number,
                epoch_us(TRY_CAST(CASE WHEN regexp_matches(with_time, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN with_time
                                       ELSE with_time || 'Z' END AS TIMESTAMPTZ)) // 1000,
                now_ms) AS timestamp_ms
FROM z
"""


def envelope_build(spark: SparkSession, root: str) -> DataFrame:
    return ops.build_envelopes(
        _requests(spark, root), _arrival_ms("received_at"),
        id_expr=ops.stable_id(F.lit("request"), F.col("request_seq")))


def api_envelope_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Answer every request and publish the accepted ones as envelopes to the raw
    topic (a captured-topic folder under the work root)."""
    folder = run_folder(spark, "api_envelope_ingest")
    answered = materialise(ops.answer_requests(
        _requests(spark, root), _arrival_ms("received_at"),
        id_expr=ops.stable_id(F.lit("request"), F.col("request_seq"))), f"{folder}/answers")
    write_topic_files(ops.envelope_messages(answered), f"{folder}/topic")
    return answered


def aircraft_lookup_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes from lookup responses; accepted ones are published keyed by id."""
    apply_settings(spark)
    folder = run_folder(spark, "aircraft_lookup_ingest")
    envelopes = materialise(ops.aircraft_envelopes(
        read_table(spark, root, "aircraft_responses"), _arrival_ms("fetched_at"),
        id_expr=ops.stable_id(F.lit("fetch"), F.col("fetch_seq"))), f"{folder}/envelopes")
    write_topic_files(ops.envelope_messages(envelopes), f"{folder}/topic")
    return envelopes


def event_publishing(spark: SparkSession, root: str) -> DataFrame:
    """Stored events as topic records; also written to a captured-topic folder."""
    apply_settings(spark)
    records = publish_events(read_table(spark, root, "sensor_readings"),
                             read_table(spark, root, "shop_events"),
                             read_table(spark, root, "mobile_events"))
    folder = run_folder(spark, "event_publishing")
    write_topic_files(records, f"{folder}/topic")
    return spark.read.parquet(f"{folder}/topic").select("topic", "key", "value")


def aircraft_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.aircraft_history(_feed(spark, root, [RAW_TOPIC]))


AIRCRAFT_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
           FROM feed_messages WHERE topic = 'events.raw'),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT *, {string_sql('doc', 'payload.mode_s')} AS mode_s, {number_sql('doc', 'timestamp', 'BIGINT')} AS sent,
             {string_sql('doc', 'payload.registration')} AS registration,
             {string_sql('doc', 'payload.registered_owner')} AS registered_owner
      FROM j WHERE json_type(doc) = 'OBJECT' AND {string_sql('doc', 'source')} = 'adsbdb'
        AND {number_sql('doc', 'timestamp')} = {number_sql('doc', 'timestamp', 'BIGINT')}),
s AS (SELECT *, lag({{'r': registration, 'o': registered_owner, 'any': 1}}) OVER w AS before
      FROM o WHERE mode_s <> '' WINDOW w AS (PARTITION BY mode_s ORDER BY sent, "offset", "partition")),
p AS (SELECT *, sum((before IS NULL OR before.r IS DISTINCT FROM registration
                     OR before.o IS DISTINCT FROM registered_owner)::INTEGER)
                OVER (PARTITION BY mode_s ORDER BY sent, "offset", "partition" ROWS UNBOUNDED PRECEDING) AS period FROM s),
g AS (SELECT mode_s, period::BIGINT AS period, registration, registered_owner, min(sent) AS valid_from, count(*) AS messages
      FROM p GROUP BY ALL)
SELECT mode_s, period, registration, registered_owner, valid_from,
       lead(valid_from) OVER (PARTITION BY mode_s ORDER BY period) AS valid_to, messages
FROM g
"""


def aircraft_lookup_answers(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root, [RAW_TOPIC])
    return ops.answer_lookups(read_table(spark, root, "aircraft_responses"), feed)


_AIRCRAFT = "response.aircraft"

AIRCRAFT_LOOKUP_ANSWERS_SQL = f"""
WITH m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
           FROM feed_messages WHERE topic = 'events.raw'),
j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
o AS (SELECT "offset", "partition", {string_sql('doc', 'payload.mode_s')} AS mode_s, {number_sql('doc', 'timestamp', 'BIGINT')} AS sent,
             {string_sql('doc', 'payload.registration')} AS registration,
             {string_sql('doc', 'payload.registered_owner')} AS registered_owner
      FROM j WHERE json_type(doc) = 'OBJECT' AND {string_sql('doc', 'source')} = 'adsbdb'
        AND {number_sql('doc', 'timestamp')} = {number_sql('doc', 'timestamp', 'BIGINT')}),
r AS (SELECT fetch_seq, query_code, epoch_us(fetched_at) // 1000 AS now, status_code, CASE WHEN json_valid(body) THEN body END AS doc
      FROM aircraft_responses),
a AS (SELECT *, coalesce(status_code = 200 AND json_type(doc, '$.{_AIRCRAFT}') = 'OBJECT', false) AS ok FROM r),
k AS (SELECT fetch_seq, arg_max({{'r': registration, 'o': registered_owner, 't': sent}},
                                {{'t': sent, 'o': "offset", 'p': "partition"}}) AS known
      FROM a JOIN o ON NOT ok AND mode_s <> '' AND mode_s = query_code AND sent <= now GROUP BY 1)
SELECT fetch_seq, query_code, CASE WHEN ok THEN 'lookup' WHEN known IS NOT NULL THEN 'topic' ELSE 'none' END AS origin,
       CASE WHEN ok THEN {string_sql('doc', _AIRCRAFT + '.registration')} ELSE known.r END AS registration,
       CASE WHEN ok THEN {string_sql('doc', _AIRCRAFT + '.registered_owner')} ELSE known.o END AS registered_owner,
       CASE WHEN ok THEN now ELSE known.t END AS known_at
FROM a LEFT JOIN k USING (fetch_seq)
"""


def event_lateness(spark: SparkSession, root: str) -> DataFrame:
    return feeds.event_lateness(_feed(spark, root))


EVENT_LATENESS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value, msg_ts FROM feed_messages),
j AS (SELECT *, {JSON_BODY_SQL} AS v FROM m),
o AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS doc FROM j),
d AS (SELECT topic, (epoch_us(msg_ts) - coalesce(epoch_us({event_ts_sql(string_sql('doc', 'timestamp'))}),
                CASE WHEN topic = 'events.raw' AND {number_sql('doc', 'timestamp')} = {number_sql('doc', 'timestamp', 'BIGINT')}
                     THEN 1000 * {number_sql('doc', 'timestamp', 'BIGINT')} END)) / 1e6 AS delay FROM o),
c AS (SELECT topic, delay, cume_dist() OVER (PARTITION BY topic ORDER BY delay) AS share FROM d WHERE delay IS NOT NULL),
q AS (SELECT topic, min(delay) FILTER (WHERE share >= 0.5) AS median_sec, min(delay) FILTER (WHERE share >= 0.99) AS p99_sec FROM c GROUP BY 1)
SELECT topic, count(delay) AS messages, count(*) - count(delay) AS without_time, any_value(median_sec) AS median_sec,
       any_value(p99_sec) AS p99_sec, max(delay) AS max_sec
FROM d LEFT JOIN q USING (topic) GROUP BY topic
"""


def city_names(spark: SparkSession, root: str) -> DataFrame:
    """One name for all spellings of each city in the stored event tables."""
    apply_settings(spark)
    cities = [read_table(spark, root, name).select(F.col(column).alias("city"))
              for name, column in (("shop_events", "city"), ("sensor_readings", "city"), ("mobile_events", "location.city"))]
    return tables.city_names(cities[0].unionByName(cities[1]).unionByName(cities[2]))


CITY_NAMES_SQL = """
WITH c AS (SELECT city FROM shop_events UNION ALL SELECT city FROM sensor_readings UNION ALL SELECT location.city FROM mobile_events),
s AS (SELECT city, count(*) AS rows, lower(strip_accents(trim(city))) AS same FROM c WHERE city IS NOT NULL GROUP BY city),
n AS (SELECT same, arg_min(trim(city), {'n': -rows, 'c': city}) AS standard_name FROM s GROUP BY 1)
SELECT city, standard_name, rows FROM s JOIN n USING (same)
"""
