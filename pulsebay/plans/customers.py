"""Jobs on customers over time and on the clean shop table, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsebay.operators import customers as ops
from pulsebay.operators import propensity
from pulsebay.operators.redelivery import clean_table
from pulsebay.plans.common import AMOUNT_SQL, event_ts_sql
from pulsebay.session import run_folder, apply_settings
from pulsebay.sources import read_table
from pulsebay.sources.sinks import materialise

TS = event_ts_sql()

#: Start of the week that purchases are forecast for.
FORECAST_FROM = dt.datetime(2025, 11, 23)

# Reference-SQL shop events, each once whenever it was stored, with a readable time.
_EVENTS = f"""(SELECT *, {TS} AS ts FROM (SELECT DISTINCT * EXCLUDE (inserted_at) FROM shop_events)
  WHERE {TS} IS NOT NULL)"""


def _shop(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "shop_events")


def shop_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.shop_sessions(_shop(spark, root))


SHOP_SESSIONS_SQL = f"""
SELECT user_id, session_id, min(ts) AS started_at, max(ts) AS ended_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_sec, count(*) AS events,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'purchase'
            WHEN bool_or(event_type = 'add_to_cart') THEN 'add_to_cart'
            WHEN bool_or(event_type = 'product_view') THEN 'product_view' END AS furthest_step,
       coalesce(sum({AMOUNT_SQL}) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM {_EVENTS} WHERE session_id IS NOT NULL GROUP BY user_id, session_id
"""


def open_carts(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_carts(_shop(spark, root))


OPEN_CARTS_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} WHERE product_id IS NOT NULL),
a AS (SELECT user_id, product_id, max(ts) AS added_at FROM e WHERE event_type = 'add_to_cart' GROUP BY ALL)
SELECT user_id, product_id, added_at,
       (SELECT max(product_price) FROM e WHERE e.user_id = a.user_id AND e.product_id = a.product_id
          AND e.ts = a.added_at AND event_type = 'add_to_cart') AS price
FROM a WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.user_id = a.user_id AND e.product_id = a.product_id AND e.ts >= a.added_at
    AND event_type IN ('remove_from_cart', 'purchase'))
"""


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_retention(_shop(spark, root))


WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, ts::DATE - dayofweek(ts)::INTEGER AS week FROM {_EVENTS}),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, count(*) AS active_users,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM c AS s WHERE s.cohort_week = c.cohort_week) AS retention_pct
FROM w JOIN c USING (user_id) GROUP BY cohort_week, week_number
"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_recommendations(_shop(spark, root))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_events
           WHERE event_type = 'purchase' AND product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS recommended_id, count(*) AS common_buyers
      FROM b AS x JOIN b AS y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, recommended_id) AS rank FROM p)
SELECT product_id, rank::INTEGER AS rank, recommended_id, common_buyers,
       common_buyers::DOUBLE / (SELECT count(*) FROM b WHERE b.product_id = r.product_id) AS share
FROM r WHERE rank <= 5
"""


def shop_table_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the shop table with each event once, and return what was written."""
    clean = materialise(clean_table(_shop(spark, root)), run_folder(spark, "shop_table_dedup"))
    return clean.select("event_id", "user_id", "event_type", "timestamp", "inserted_at", "copies", "conflicting")


SHOP_TABLE_DEDUP_SQL = """
WITH e AS (SELECT * EXCLUDE (inserted_at), min(inserted_at) AS inserted_at, count(*) AS copies
           FROM shop_events GROUP BY ALL)
SELECT event_id, user_id, event_type, "timestamp", inserted_at, copies,
       count(*) OVER (PARTITION BY event_id) > 1 AS conflicting
FROM e
"""


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ops.linked_accounts(_shop(spark, root))


def purchase_propensity(spark: SparkSession, root: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    return propensity.purchase_propensity(_shop(spark, root), cutoff)


def propensity_backtest(spark: SparkSession, root: str, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
    return propensity.propensity_backtest(_shop(spark, root), cutoff)
