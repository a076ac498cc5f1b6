"""Mobile analytics jobs over ``mobile_events``, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebay.operators import mobile as ops
from pulsebay.operators import summaries
from pulsebay.plans.common import event_ts_sql, pct_sql
from pulsebay.session import apply_settings, run_folder
from pulsebay.sources import read_table
from pulsebay.sources.sinks import materialise


def _mobile(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "mobile_events")


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.crash_summary(_mobile(spark, root))


CRASH_SUMMARY_SQL = """
SELECT crash_reason, count(*) AS crash_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT device_model) AS unique_devices
FROM mobile_events WHERE event_type = 'crash' GROUP BY crash_reason
ORDER BY crash_count DESC, crash_reason NULLS LAST
"""


def crash_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.crash_rate(_mobile(spark, root))


CRASH_RATE_SQL = f"""
SELECT n AS total_events, c AS crashes, {pct_sql('c', 'n')} AS crash_rate
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE event_type = 'crash') AS c FROM mobile_events)
WHERE n > 0
"""


def crash_rate_by_version(spark: SparkSession, root: str) -> DataFrame:
    return ops.crash_rate_by_version(_mobile(spark, root))


CRASH_RATE_BY_VERSION_SQL = f"""
SELECT version, n AS total_events, c AS crashes, {pct_sql('c', 'n')} AS crash_rate,
       100.0::DOUBLE - {pct_sql('c', 'n')} AS stability_score
FROM (SELECT app_version AS version, count(*) AS n,
             count(*) FILTER (WHERE event_type = 'crash') AS c FROM mobile_events GROUP BY 1)
ORDER BY crash_rate DESC, version NULLS LAST
"""


def crash_rate_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return ops.crash_rate_by_platform(_mobile(spark, root))


CRASH_RATE_BY_PLATFORM_SQL = f"""
SELECT platform, n AS total_events, c AS crashes, {pct_sql('c', 'n')} AS crash_rate
FROM (SELECT platform, count(*) AS n, count(*) FILTER (WHERE event_type = 'crash') AS c
      FROM mobile_events GROUP BY 1)
ORDER BY crash_rate DESC, platform NULLS LAST
"""


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_stats(_mobile(spark, root))


SESSION_STATS_SQL = """
SELECT avg(session_duration_sec) AS avg_duration, min(session_duration_sec) AS min_duration,
       max(session_duration_sec) AS max_duration, count(*) AS total_sessions
FROM mobile_events WHERE event_type = 'session_end' HAVING count(*) > 0
"""


def sessions_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return ops.sessions_by_platform(_mobile(spark, root))


SESSIONS_BY_PLATFORM_SQL = """
SELECT platform, avg(session_duration_sec) AS avg_duration, count(*) AS session_count
FROM mobile_events WHERE event_type = 'session_end' GROUP BY platform
ORDER BY avg_duration DESC NULLS LAST, platform NULLS LAST
"""


def performance_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return ops.performance_by_platform(_mobile(spark, root))


PERFORMANCE_BY_PLATFORM_SQL = """
SELECT platform, avg(load_time_ms) AS avg_load_time, avg(memory_mb) AS avg_memory,
       count(*) AS sample_count
FROM mobile_events WHERE event_type = 'performance' GROUP BY platform
ORDER BY avg_load_time ASC NULLS LAST, platform NULLS LAST
"""


def version_adoption(spark: SparkSession, root: str) -> DataFrame:
    return ops.version_adoption(_mobile(spark, root))


VERSION_ADOPTION_SQL = """
SELECT app_version AS version, count(DISTINCT user_id) AS unique_users, count(*) AS event_count
FROM mobile_events GROUP BY 1 ORDER BY unique_users DESC, version NULLS LAST
"""


def approx_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_version_adoption(_mobile(spark, root))


def top_crash_reasons(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_crash_reasons(_mobile(spark, root))


TOP_CRASH_REASONS_SQL = """
SELECT crash_reason, count(*) AS crash_count, count(DISTINCT user_id) AS unique_users
FROM mobile_events WHERE event_type = 'crash' GROUP BY crash_reason
ORDER BY crash_count DESC, crash_reason NULLS LAST LIMIT 5
"""


def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    return ops.most_active_users(_mobile(spark, root))


MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS session_count,
       list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))) AS platforms
FROM mobile_events WHERE event_type = 'session_start' GROUP BY user_id
ORDER BY session_count DESC, user_id NULLS LAST LIMIT 10
"""


def top_devices(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_devices(_mobile(spark, root))


TOP_DEVICES_SQL = """
SELECT platform, device_model, count(DISTINCT user_id) AS unique_users, count(*) AS event_count
FROM mobile_events GROUP BY platform, device_model
ORDER BY unique_users DESC, event_count DESC, platform NULLS LAST, device_model NULLS LAST LIMIT 10
"""


def crash_trail(spark: SparkSession, root: str) -> DataFrame:
    return ops.crash_trail(_mobile(spark, root))


CRASH_TRAIL_SQL = f"""
WITH e AS (SELECT *, {event_ts_sql()} AS ts, event_type || coalesce(':' || screen_name, '') AS what
           FROM (SELECT DISTINCT * EXCLUDE (inserted_at) FROM mobile_events) WHERE session_id IS NOT NULL),
c AS (SELECT *, row_number() OVER () AS n FROM e WHERE ts IS NOT NULL AND event_type = 'crash')
SELECT any_value(c.event_id) AS event_id, any_value(c.user_id) AS user_id, any_value(c.session_id) AS session_id,
       any_value(c.ts) AS ts, any_value(c.app_version) AS app_version, any_value(c.crash_reason) AS crash_reason,
       coalesce((epoch_us(any_value(c.ts)) - epoch_us(min(p.ts))) / 1e6, 0.0) AS seconds_before,
       coalesce(list(p.what ORDER BY p.ts, p.event_id, p.what) FILTER (WHERE p.ts IS NOT NULL), [])[-5:] AS trail
FROM c LEFT JOIN e AS p ON p.user_id = c.user_id AND p.session_id = c.session_id AND p.ts < c.ts
GROUP BY c.n
"""


def session_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and extreme session lengths per platform and day, from stored daily summaries."""
    stored = materialise(summaries.length_summaries(_mobile(spark, root)), run_folder(spark, "length_summaries"))
    return summaries.length_percentiles(stored)
