"""Streaming jobs run to completion over the captured topic in a folder of tables.

Each run gets a new folder under the work root (``spark.checkpoint.dir``) for its
checkpoint, tables and quarantine; the stream is started with an available-now
trigger, and the job returns the table it materialised."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.operators import ingest as ing
from pulsebay.plans.common import (JSON_BODY_SQL, NUMBER_TYPES_SQL, event_ts_sql, is_string_sql,
                                   number_sql, string_sql)
from pulsebay.session import run_folder, apply_settings
from pulsebay.sources import stream_feed
from pulsebay.sources.schemas import API_REQUESTS, FEED_MESSAGES
from pulsebay.sources.topics import stream_path
from pulsebay.streaming import counters, revenue, store
from pulsebay.streaming import ingest as jobs
from pulsebay.streaming.replay import finish_replay, start_replay

# Columns of the stored tables as the jobs report them.
SHOP_COLUMNS = ("partition", "offset", "event_id", "user_id", "event_type", "timestamp",
                "session_id", "product_name", "amount", "processed", "inserted_at")
MOBILE_COLUMNS = ("partition", "offset", "event_id", "user_id", "event_type", "platform",
                  "device_model", "app_version", "load_time_ms", "memory_mb", "priority",
                  "requires_review")
SENSOR_COLUMNS = ("sensor_id", "timestamp", "sensor_type", "city", "value", "unit", "status",
                  "location", "processed_by")
AIRCRAFT_COLUMNS = ("event_id", "mode_s", "registration", "manufacturer", "registered_owner",
                    "event_timestamp", "event_timestamp_iso", "ingested_at", "api_version")


def _empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_MESSAGES)


def _finish(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming job failed: {err}")


def _folders(spark: SparkSession, job: str) -> jobs.JobFolders:
    apply_settings(spark)
    return jobs.JobFolders(run_folder(spark, job))


def shop_ingest(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "shop_ingest")
    query = jobs.start_shop_ingest(stream_feed(spark, root, [ing.SHOP_TOPIC]), folders,
                                   now=F.col("msg_ts"))
    _finish(query)
    empty = ing.classify_shop(_empty_feed(spark)).drop("reject_reason")
    return store.read_batches(spark, folders.table, empty).select(*SHOP_COLUMNS)


def mobile_ingest(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "mobile_ingest")
    query = jobs.start_mobile_ingest(stream_feed(spark, root, [ing.MOBILE_TOPIC]), folders,
                                     now=F.col("msg_ts"))
    _finish(query)
    empty = ing.classify_mobile(_empty_feed(spark)).drop("reject_reason")
    return store.read_batches(spark, folders.table, empty).select(*MOBILE_COLUMNS)


def sensor_ingest(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "sensor_ingest")
    query = jobs.start_sensor_ingest(stream_feed(spark, root, [ing.SENSOR_TOPIC]), folders,
                                     now=F.col("msg_ts"))
    _finish(query)
    return jobs.read_upserted(folders, jobs.SENSOR_KEYS, ing.SENSOR_FIELDS,
                              ing.classify_sensors(_empty_feed(spark))).select(*SENSOR_COLUMNS)


def aircraft_upsert(spark: SparkSession, root: str) -> DataFrame:
    folders = _folders(spark, "aircraft_upsert")
    query = jobs.start_aircraft_upsert(stream_feed(spark, root, [ing.RAW_TOPIC]), folders)
    _finish(query)
    no_rows = ing.classify_envelopes(_empty_feed(spark)).withColumn(jobs.AIRCRAFT_KEY, jobs.aircraft_key())
    return jobs.read_upserted(folders, [jobs.AIRCRAFT_KEY], jobs.AIRCRAFT_DOC_FIELDS,
                              no_rows).select(*AIRCRAFT_COLUMNS)


def _run_counter(spark: SparkSession, root: str, counter: counters.Counter, job: str,
                 topics: list[str] | None = None) -> DataFrame:
    apply_settings(spark)
    folder = run_folder(spark, job)
    _finish(counters.start_counter(stream_feed(spark, root, topics), counter, folder))
    return counters.read_totals(spark, counter, folder, _empty_feed(spark))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _run_counter(spark, root, counters.RUNNING_REVENUE, "running_revenue", [ing.SHOP_TOPIC])


def running_mobile_stats(spark: SparkSession, root: str) -> DataFrame:
    return _run_counter(spark, root, counters.RUNNING_MOBILE_STATS, "running_mobile_stats", [ing.MOBILE_TOPIC])


def topic_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return _run_counter(spark, root, counters.TOPIC_THROUGHPUT_PER_MINUTE, "topic_throughput_per_minute")


def sensor_readings_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run_counter(spark, root, counters.SENSOR_READINGS_PER_MINUTE, "sensor_readings_per_minute",
                        [ing.SENSOR_TOPIC])


def approx_daily_active_users_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run_counter(spark, root, counters.APPROX_DAILY_ACTIVE_USERS, "approx_daily_active_users",
                        [ing.SHOP_TOPIC])


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of all topic consumers and of the HTTP ingest requests."""
    messages = _run_counter(spark, root, counters.MESSAGE_OUTCOMES, "message_outcomes")
    folder = run_folder(spark, "request_outcomes")
    requests = spark.readStream.schema(API_REQUESTS).parquet(stream_path(root, "api_requests"))
    _finish(counters.start_counter(requests, counters.REQUEST_OUTCOMES, folder, once_per=()))
    return messages.unionByName(counters.read_totals(
        spark, counters.REQUEST_OUTCOMES, folder, spark.createDataFrame([], API_REQUESTS)))


def live_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Shop revenue per minute of event time after all corrections, open minutes included."""
    apply_settings(spark)
    folder = run_folder(spark, "live_revenue")
    _finish(revenue.start_live_revenue(stream_feed(spark, root, [ing.SHOP_TOPIC]), folder))
    return counters.read_totals(spark, revenue.REVENUE_PER_MINUTE, folder, _empty_feed(spark)).select(
        "minute", "purchases", "revenue")


def topic_replay(spark: SparkSession, root: str, topic: str = ing.SHOP_TOPIC,
                 since: dt.datetime = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The messages of a topic from a point in time on, each once."""
    folders = _folders(spark, "topic_replay")
    columns = ("partition", "offset", "key", "value", "msg_ts")
    finish_replay(start_replay(
        spark, root, topic, folders.checkpoint,
        lambda messages, batch_id: store.write_batch(messages.select(*columns), folders.table, batch_id), since=since))
    return store.read_batches(spark, folders.table, _empty_feed(spark).select(*columns))


# Reference SQL: distinct messages of one topic with their JSON object bodies.
def _objects_sql(topic: str) -> str:
    return f"""
    m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value, msg_ts
          FROM feed_messages WHERE topic = '{topic}'),
    j AS (SELECT *, {JSON_BODY_SQL} AS doc FROM m),
    o AS (SELECT * FROM j WHERE json_type(doc) = 'OBJECT')"""


def _required_sql(keys) -> str:
    return " AND ".join(is_string_sql("doc", k) for k in keys)


_SHOP_TYPES = ", ".join(f"'{t}'" for t in ing.SHOP_EVENT_TYPES)
_MOBILE_TYPES = ", ".join(f"'{t}'" for t in ing.MOBILE_EVENT_TYPES)
_MOBILE_ALIAS = " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in ing.MOBILE_TYPE_ALIASES.items())

SHOP_ACCEPTED_SQL = f"""
    a AS (SELECT * FROM o
          WHERE {_required_sql(ing.REQUIRED_KEYS[ing.SHOP_TOPIC])}
            AND json_extract_string(doc, '$.event_type') IN ({_SHOP_TYPES})
            AND (json_type(doc, '$.product_name') IS NULL OR {is_string_sql('doc', 'product_name')})
            AND (json_type(doc, '$.amount') IS NULL OR json_type(doc, '$.amount') IN {NUMBER_TYPES_SQL})
            AND (json_type(doc, '$.total_amount') IS NULL
                 OR json_type(doc, '$.total_amount') IN {NUMBER_TYPES_SQL}))"""

SHOP_INGEST_SQL = f"""
WITH {_objects_sql(ing.SHOP_TOPIC)}, {SHOP_ACCEPTED_SQL}
SELECT "partition", "offset", {string_sql('doc', 'event_id')} AS event_id,
       {string_sql('doc', 'user_id')} AS user_id, {string_sql('doc', 'event_type')} AS event_type,
       {string_sql('doc', 'timestamp')} AS "timestamp", {string_sql('doc', 'session_id')} AS session_id,
       {string_sql('doc', 'product_name')} AS product_name,
       coalesce({number_sql('doc', 'amount')}, {number_sql('doc', 'total_amount')}) AS amount,
       true AS processed, msg_ts AS inserted_at
FROM a
"""

RUNNING_REVENUE_SQL = f"""
WITH {_objects_sql(ing.SHOP_TOPIC)}, {SHOP_ACCEPTED_SQL}
SELECT count(*) AS processed,
       count(*) FILTER (WHERE json_extract_string(doc, '$.event_type') = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN json_extract_string(doc, '$.event_type') = 'purchase'
                         THEN coalesce({number_sql('doc', 'amount')}, {number_sql('doc', 'total_amount')}) END),
                0.0) AS total_revenue
FROM a
"""

LIVE_REVENUE_SQL = f"""
WITH {_objects_sql(ing.SHOP_TOPIC)}, {SHOP_ACCEPTED_SQL},
p AS (SELECT {event_ts_sql(string_sql('doc', 'timestamp'))} AS ts,
             coalesce({number_sql('doc', 'amount')}, {number_sql('doc', 'total_amount')}, 0) AS amount
      FROM a WHERE json_extract_string(doc, '$.event_type') = 'purchase')
SELECT date_trunc('minute', ts) AS minute, count(*) AS purchases, sum(amount) AS revenue
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""

TOPIC_REPLAY_SQL = """
WITH m AS (SELECT DISTINCT ON ("partition", "offset") * FROM feed_messages WHERE topic = 'ecommerce.events'),
s AS (SELECT "partition", min("offset") AS first FROM m WHERE msg_ts >= '2025-11-01' GROUP BY 1)
SELECT m."partition", "offset", key, value, msg_ts FROM m JOIN s ON m."partition" = s."partition" WHERE "offset" >= first
"""

TOPIC_THROUGHPUT_PER_MINUTE_SQL = """
SELECT topic, date_trunc('minute', msg_ts) AS window_start,
       date_trunc('minute', msg_ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS events
FROM (SELECT DISTINCT ON (topic, "partition", "offset") topic, msg_ts FROM feed_messages)
GROUP BY 1, 2, 3
"""

SENSOR_READINGS_PER_MINUTE_STREAM_SQL = f"""
WITH {_objects_sql(ing.SENSOR_TOPIC)},
r AS (SELECT {string_sql('doc', 'city')} AS city,
             {event_ts_sql(string_sql('doc', 'timestamp'))} AS ts FROM o)
SELECT city, date_trunc('minute', ts) AS minute_start, count(*) AS readings
FROM r WHERE city IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

_MOBILE_TYPE_SQL = (f"(CASE json_extract_string(doc, '$.event_type') {_MOBILE_ALIAS} "
                    "ELSE json_extract_string(doc, '$.event_type') END)")

MOBILE_ACCEPTED_SQL = f"""
t AS (SELECT *, {_MOBILE_TYPE_SQL} AS kind,
             CASE WHEN json_type(doc, '$.stream') IS NOT NULL THEN {string_sql('doc', 'stream')}
                  WHEN {string_sql('doc', 'data_source')} = 'mobile_analytics' THEN 'mobile' END AS stream
      FROM o WHERE {_required_sql(ing.REQUIRED_KEYS[ing.MOBILE_TOPIC])}),
a AS (SELECT * FROM t
      WHERE kind IN ({_MOBILE_TYPES}) AND stream = 'mobile'
        AND (json_type(doc, '$.platform') IS NULL OR {is_string_sql('doc', 'platform')})
        AND (json_type(doc, '$.app_version') IS NULL OR {is_string_sql('doc', 'app_version')}))"""

RUNNING_MOBILE_STATS_SQL = f"""
WITH {_objects_sql(ing.MOBILE_TOPIC)}, {MOBILE_ACCEPTED_SQL}
SELECT count(*) AS processed, count(*) FILTER (WHERE kind = 'crash') AS crashes,
       count(*) FILTER (WHERE kind = 'session_start') AS sessions,
       count(*) FILTER (WHERE kind = 'performance') AS performance_events
FROM a
"""

MOBILE_INGEST_SQL = f"""
WITH {_objects_sql(ing.MOBILE_TOPIC)}, {MOBILE_ACCEPTED_SQL}
SELECT "partition", "offset", {string_sql('doc', 'event_id')} AS event_id,
       {string_sql('doc', 'user_id')} AS user_id, kind AS event_type,
       coalesce({string_sql('doc', 'platform')},
                string_split_regex(trim(json_extract_string(doc, '$.device_info.os')), '\\s+')[1]) AS platform,
       coalesce({string_sql('doc', 'device_model')}, json_extract_string(doc, '$.device_info.model')) AS device_model,
       {string_sql('doc', 'app_version')} AS app_version,
       coalesce({number_sql('doc', 'load_time_ms', 'BIGINT')},
                TRY_CAST(json_extract_string(doc, '$.performance_metrics.load_time_ms') AS BIGINT)) AS load_time_ms,
       coalesce({number_sql('doc', 'memory_mb', 'BIGINT')},
                TRY_CAST(json_extract_string(doc, '$.performance_metrics.memory_usage_mb') AS BIGINT)) AS memory_mb,
       CASE WHEN kind = 'crash' THEN 'HIGH' END AS priority,
       CASE WHEN kind = 'crash' THEN true END AS requires_review
FROM a
"""

_SENSOR_TYPES = ", ".join(f"'{t}'" for t in ing.SENSOR_TYPES)

SENSOR_INGEST_SQL = f"""
WITH {_objects_sql(ing.SENSOR_TOPIC)},
a AS (SELECT *, {{'o': "offset", 'p': "partition"}} AS seq FROM o
      WHERE {_required_sql(ing.REQUIRED_KEYS[ing.SENSOR_TOPIC])}
        AND json_extract_string(doc, '$.sensor_type') IN ({_SENSOR_TYPES})
        AND (json_type(doc, '$.value') IS NULL OR json_type(doc, '$.value') IN {NUMBER_TYPES_SQL})
        AND coalesce(json_type(doc, '$.location'), 'OBJECT') = 'OBJECT'),
c AS (SELECT *, json_extract_string(doc, '$.sensor_id') AS sensor_id,
             json_extract_string(doc, '$.timestamp') AS ts_text,
             CASE WHEN json_type(doc, '$.location') IS NOT NULL
                  THEN TRY_CAST(json_extract(doc, '$.location') AS STRUCT("type" VARCHAR, coordinates DOUBLE[]))
                  WHEN json_type(doc, '$.coordinates') = 'OBJECT'
                  THEN {{'type': 'Point', 'coordinates': [TRY_CAST(json_extract_string(doc, '$.coordinates.lon') AS DOUBLE),
                                                          TRY_CAST(json_extract_string(doc, '$.coordinates.lat') AS DOUBLE)]}}
             END AS loc,
             json_type(doc, '$.location') IS NOT NULL OR json_type(doc, '$.coordinates') IS NOT NULL AS has_loc
      FROM a)
SELECT sensor_id, ts_text AS "timestamp",
       arg_max(json_extract_string(doc, '$.sensor_type'), seq) AS sensor_type,
       arg_max(json_extract_string(doc, '$.city'), seq) AS city,
       arg_max_null({number_sql('doc', 'value')}, seq) FILTER (WHERE json_type(doc, '$.value') IS NOT NULL) AS value,
       arg_max_null(json_extract_string(doc, '$.unit'), seq) FILTER (WHERE json_type(doc, '$.unit') IS NOT NULL) AS unit,
       arg_max_null(json_extract_string(doc, '$.status'), seq) FILTER (WHERE json_type(doc, '$.status') IS NOT NULL) AS status,
       arg_max_null(loc, seq) FILTER (WHERE has_loc) AS location,
       'sensor_consumer' AS processed_by
FROM c GROUP BY sensor_id, ts_text
"""

# Reference-SQL ISO text of epoch ms (six fraction digits unless a whole second).
def _iso_ms_sql(ms: str) -> str:
    return (f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN "
            f"strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S') || CASE WHEN {ms} % 1000 = 0 THEN '' "
            f"ELSE '.' || lpad((({ms} % 1000) * 1000)::VARCHAR, 6, '0') END END)")


def _last_sql(value: str, present: str) -> str:
    return f"arg_max_null({value}, seq) FILTER (WHERE {present})"


AIRCRAFT_UPSERT_SQL = f"""
WITH {_objects_sql(ing.RAW_TOPIC)},
e AS (SELECT *, json_type(doc, '$.payload') AS pt, json_extract(doc, '$.payload') AS payload,
             {{'o': "offset", 'p': "partition"}} AS seq
      FROM o WHERE {is_string_sql('doc', 'source')} AND json_extract_string(doc, '$.source') = 'adsbdb'),
k AS (SELECT * FROM e
      WHERE pt IS NULL OR pt IN ('OBJECT', 'NULL')
         OR (pt = 'BOOLEAN' AND payload::VARCHAR = 'false')
         OR (pt IN {NUMBER_TYPES_SQL} AND payload::DOUBLE = 0)
         OR (pt = 'VARCHAR' AND payload::VARCHAR = '""') OR (pt = 'ARRAY' AND json_array_length(payload) = 0)),
d AS (SELECT *, json_extract_string(doc, '$.id') AS event_id,
             CASE WHEN json_type(doc, '$.timestamp') IN {NUMBER_TYPES_SQL}
                  THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS BIGINT) END AS ts_ms,
             CASE WHEN json_type(doc, '$.ingested_at') IN {NUMBER_TYPES_SQL}
                  THEN TRY_CAST(json_extract_string(doc, '$.ingested_at') AS BIGINT) END AS ing_ms,
             CASE WHEN pt = 'OBJECT' THEN json_extract_string(payload, '$.mode_s') END AS mode_s,
             CASE WHEN pt = 'OBJECT' THEN json_extract_string(payload, '$.registration') END AS registration,
             pt = 'OBJECT' AND json_type(payload, '$.mode_s') IS NOT NULL AS has_mode_s,
             pt = 'OBJECT' AND json_type(payload, '$.registration') IS NOT NULL AS has_registration,
             pt = 'OBJECT' AND json_type(payload, '$.manufacturer') IS NOT NULL AS has_manufacturer,
             pt = 'OBJECT' AND json_type(payload, '$.registered_owner') IS NOT NULL AS has_owner
      FROM k),
g AS (SELECT *, CASE WHEN event_id <> '' THEN 'id:' || event_id END AS id_key FROM d)
SELECT {_last_sql('event_id', 'true')} AS event_id,
       {_last_sql('mode_s', 'has_mode_s')} AS mode_s,
       {_last_sql('registration', 'has_registration')} AS registration,
       {_last_sql("json_extract_string(payload, '$.manufacturer')", 'has_manufacturer')} AS manufacturer,
       {_last_sql("json_extract_string(payload, '$.registered_owner')", 'has_owner')} AS registered_owner,
       {_last_sql('ts_ms', 'true')} AS event_timestamp,
       {_last_sql(_iso_ms_sql('ts_ms'), 'ts_ms IS NOT NULL')} AS event_timestamp_iso,
       {_last_sql('ing_ms', 'true')} AS ingested_at,
       {_last_sql("json_extract_string(doc, '$.api_version')", 'true')} AS api_version
FROM g
GROUP BY id_key, CASE WHEN id_key IS NULL THEN mode_s END, CASE WHEN id_key IS NULL THEN registration END,
         CASE WHEN id_key IS NULL THEN ts_ms END
"""
