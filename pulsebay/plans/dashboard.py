"""Dashboard jobs over shop events with a readable event time, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebay.operators import dashboard as ops
from pulsebay.plans.common import AMOUNT_SQL, event_ts_sql
from pulsebay.operators.shop import recent_events
from pulsebay.session import run_folder, apply_settings
from pulsebay.sources import read_table
from pulsebay.sources.sinks import materialise

TS = event_ts_sql()

# Reference-SQL view of shop events with a readable time.
_VALID = f"(SELECT *, {TS} AS ts FROM shop_events WHERE {TS} IS NOT NULL)"

# Reference-SQL device family of the user agent.
_FAMILY = """(CASE WHEN user_agent IS NULL THEN 'Unknown'
  WHEN lower(user_agent) LIKE '%iphone%' OR lower(user_agent) LIKE '%ipad%' THEN 'iOS'
  WHEN lower(user_agent) LIKE '%android%' THEN 'Android'
  WHEN lower(user_agent) LIKE '%windows%' THEN 'Windows'
  WHEN lower(user_agent) LIKE '%mac%' THEN 'macOS' ELSE 'Other' END)"""


def _valid(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return ops.valid_events(read_table(spark, root, "shop_events"))


def event_time_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Parseable shop events with UTC hour and date, written once so that later reports do
    not parse again. The number of rows dropped is counted on the way and written beside
    them, to ``dropped`` in the run's folder."""
    apply_settings(spark)
    prepared = ops.prepare_event_time(read_table(spark, root, "shop_events"))
    folder = run_folder(spark, "event_time_prepare")
    rows = materialise(prepared.rows.select("event_id", "user_id", "event_type", "ts", "hour", "date"),
                       f"{folder}/events")
    spark.createDataFrame([(prepared.dropped,)], "dropped_rows long").write.json(f"{folder}/dropped")
    return rows


EVENT_TIME_PREPARE_SQL = f"""
SELECT event_id, user_id, event_type, ts, hour(ts)::INTEGER AS hour, ts::DATE AS date FROM {_VALID}
"""


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.kpi_summary(_valid(spark, root))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN {AMOUNT_SQL} END), 0.0) AS total_revenue,
       max(ts) AS latest_event
FROM {_VALID}
"""


def frequency_segments(spark: SparkSession, root: str) -> DataFrame:
    return ops.frequency_segments(_valid(spark, root))


FREQUENCY_SEGMENTS_SQL = f"""
SELECT CASE WHEN n >= 20 THEN 'Alto (20+)' WHEN n >= 10 THEN 'Medio (10-19)' ELSE 'Bajo (1-9)' END
       AS segment, count(*) AS users
FROM (SELECT user_id, count(*) AS n FROM {_VALID} GROUP BY user_id) GROUP BY 1 ORDER BY 1
"""


def frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.frequency_histogram(_valid(spark, root))


FREQUENCY_HISTOGRAM_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS n FROM {_VALID} GROUP BY user_id),
b AS (SELECT min(n) AS lo, ceil((max(n) - min(n) + 1) / 30)::BIGINT AS w FROM u)
SELECT (lo + floor((n - lo) / w)::BIGINT * w) AS bin_start,
       (lo + floor((n - lo) / w)::BIGINT * w + w) AS bin_end, count(*) AS users
FROM u, b GROUP BY 1, 2 ORDER BY 1
"""


def category_interactions(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_interactions(_valid(spark, root))


CATEGORY_INTERACTIONS_SQL = f"""
SELECT product_category, event_type, 2 AS level, count(*) AS count FROM {_VALID}
WHERE product_category IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT product_category, NULL, 1, count(*) FROM {_VALID}
WHERE product_category IS NOT NULL GROUP BY 1
"""


def device_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.device_share(_valid(spark, root))


DEVICE_SHARE_SQL = f"""
SELECT {_FAMILY} AS device_family, count(*) AS events FROM {_VALID} GROUP BY 1
ORDER BY events DESC, device_family
"""


def device_event_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.device_event_matrix(_valid(spark, root))


DEVICE_EVENT_MATRIX_SQL = f"""
SELECT {_FAMILY} AS device_family, event_type, count(*) AS count FROM {_VALID}
GROUP BY 1, 2 ORDER BY 1, 2
"""


def daypart_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.daypart_activity(_valid(spark, root))


DAYPART_ACTIVITY_SQL = f"""
SELECT (['Madrugada (0-6)', 'Mañana (6-12)', 'Tarde (12-18)', 'Noche (18-24)'])[p + 1] AS time_range,
       events
FROM (SELECT hour(ts) // 6 AS p, count(*) AS events FROM {_VALID} GROUP BY 1) ORDER BY p
"""


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_activity(_valid(spark, root))


HOURLY_ACTIVITY_SQL = f"""
SELECT hour(ts)::INTEGER AS hour, count(*) AS count FROM {_VALID} GROUP BY 1 ORDER BY 1
"""


def purchases_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.purchases_by_hour(_valid(spark, root))


PURCHASES_BY_HOUR_SQL = f"""
SELECT hour(ts)::INTEGER AS hour, count(*) AS purchases FROM {_VALID}
WHERE event_type = 'purchase' GROUP BY 1 ORDER BY 1
"""


def top_category_segments(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_category_segments(_valid(spark, root))


TOP_CATEGORY_SEGMENTS_SQL = f"""
WITH c AS (SELECT user_id, product_category, count(*) AS n FROM {_VALID}
           WHERE product_category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_category) AS rk FROM c)
SELECT product_category AS category, count(*) AS users FROM r WHERE rk = 1 GROUP BY 1
ORDER BY users DESC, category
"""


# Rows in the dashboard's working set: the newest readable events.
WORKING_SET_ROWS = 10000


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """KPIs, segments and device shares over the newest readable events. The working
    set is written once to the job's folder and the three reports read that copy."""
    apply_settings(spark)
    newest = recent_events(read_table(spark, root, "shop_events"), WORKING_SET_ROWS)
    working = materialise(newest, f"{run_folder(spark, 'dashboard_snapshot')}/working_set")
    return ops.dashboard_snapshot(working)
