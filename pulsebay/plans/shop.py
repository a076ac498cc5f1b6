"""Shop analytics jobs over ``shop_events`` in a folder of tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebay.operators import relevance, summaries
from pulsebay.operators import shop as ops
from pulsebay.operators.tables import TABLE_NAMES, table_counts as _table_counts
from pulsebay.plans.common import AMOUNT_SQL, event_ts_sql, pct_sql
from pulsebay.session import apply_settings, run_folder
from pulsebay.sources import read_table, scan_table
from pulsebay.sources.sinks import materialise


def _shop(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "shop_events")


TS = event_ts_sql()


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.events_by_type(_shop(spark, root))


EVENTS_BY_TYPE_SQL = """
SELECT event_type, count(*) AS count FROM shop_events
GROUP BY event_type ORDER BY count DESC, event_type NULLS LAST
"""


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_summary(_shop(spark, root))


REVENUE_SUMMARY_SQL = f"""
SELECT coalesce(sum(a), 0.0) AS total_revenue, count(*) AS purchase_count, avg(a) AS avg_purchase
FROM (SELECT {AMOUNT_SQL} AS a FROM shop_events WHERE event_type = 'purchase')
HAVING count(*) > 0
"""


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return ops.conversion_funnel(_shop(spark, root))


CONVERSION_FUNNEL_SQL = f"""
SELECT v AS total_views, c AS cart_adds, p AS purchases,
       {pct_sql('c', 'v')} AS view_to_cart_rate,
       {pct_sql('p', 'c')} AS cart_to_purchase_rate,
       {pct_sql('p', 'v')} AS overall_conversion
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE event_type = 'product_view') AS v,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events)
WHERE n > 0
"""


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_by_city(_shop(spark, root))


REVENUE_BY_CITY_SQL = f"""
SELECT city, coalesce(sum(a), 0.0) AS total_revenue, count(*) AS purchase_count,
       avg(a) AS avg_order_value
FROM (SELECT city, {AMOUNT_SQL} AS a FROM shop_events WHERE event_type = 'purchase')
GROUP BY city ORDER BY total_revenue DESC, city NULLS LAST
"""


def device_conversion(spark: SparkSession, root: str) -> DataFrame:
    return ops.device_conversion(_shop(spark, root))


DEVICE_CONVERSION_SQL = f"""
SELECT device_type, n AS event_count, p AS purchases, {pct_sql('p', 'n')} AS conversion_rate
FROM (SELECT device_type, count(*) AS n, count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM shop_events GROUP BY device_type)
ORDER BY event_count DESC, device_type NULLS LAST
"""


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_revenue(_shop(spark, root))


HOURLY_REVENUE_SQL = f"""
SELECT strftime(ts, '%H') AS hour, count(*) AS purchase_count, coalesce(sum(a), 0.0) AS revenue
FROM (SELECT {TS} AS ts, {AMOUNT_SQL} AS a FROM shop_events WHERE event_type = 'purchase')
WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def weekly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_cohorts(_shop(spark, root))


WEEKLY_COHORTS_SQL = f"""
WITH b AS (SELECT user_id, {TS} AS ts, {AMOUNT_SQL} AS a FROM shop_events WHERE event_type = 'purchase'),
u AS (SELECT user_id, min(ts) AS first, coalesce(sum(a), 0.0) AS ltv FROM b WHERE ts IS NOT NULL GROUP BY user_id)
SELECT strftime(first, '%Y-W%U') AS cohort_week, count(*) AS user_count, avg(ltv) AS avg_ltv
FROM u GROUP BY 1 ORDER BY 1 DESC LIMIT 5
"""


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return ops.cart_abandonment(_shop(spark, root))


CART_ABANDONMENT_SQL = f"""
WITH u AS (SELECT user_id, bool_or(event_type = 'add_to_cart') AS cart,
                  bool_or(event_type = 'purchase') AS bought
           FROM shop_events GROUP BY user_id)
SELECT count(*) AS total_users, count(*) FILTER (WHERE cart) AS cart_users,
       count(*) FILTER (WHERE bought) AS purchase_users,
       count(*) FILTER (WHERE cart AND NOT bought) AS abandoned_users,
       {pct_sql('count(*) FILTER (WHERE cart AND NOT bought)', 'count(*) FILTER (WHERE cart)')} AS abandonment_pct
FROM u
"""


def abandoned_users(spark: SparkSession, root: str) -> DataFrame:
    return ops.abandoned_users(_shop(spark, root))


ABANDONED_USERS_SQL = """
SELECT user_id, count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds
FROM shop_events GROUP BY user_id
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0
   AND count(*) FILTER (WHERE event_type = 'purchase') = 0
"""


def user_journey(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_journey(_shop(spark, root))


USER_JOURNEY_SQL = f"""
SELECT user_id, ts, event_type, product_name FROM (
  SELECT user_id, {TS} AS ts, event_type, coalesce(product_name, 'N/A') AS product_name, event_id
  FROM shop_events WHERE user_id = (SELECT min(user_id) FROM shop_events))
ORDER BY ts NULLS LAST, event_id NULLS LAST LIMIT 10
"""


def top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_viewed_products(_shop(spark, root))


TOP_VIEWED_PRODUCTS_SQL = """
SELECT product_name, count(*) AS views FROM shop_events WHERE event_type = 'product_view'
GROUP BY product_name ORDER BY views DESC, product_name NULLS LAST LIMIT 10
"""


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products_by_revenue(_shop(spark, root))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_name, coalesce(sum({AMOUNT_SQL}), 0.0) AS total_sales, count(*) AS units_sold
FROM shop_events WHERE event_type = 'purchase'
GROUP BY product_name ORDER BY total_sales DESC, product_name NULLS LAST LIMIT 10
"""


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_spenders(_shop(spark, root))


TOP_SPENDERS_SQL = f"""
SELECT user_id, count(*) AS ecommerce_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN {AMOUNT_SQL} END), 0.0) AS total_spent
FROM shop_events GROUP BY user_id ORDER BY total_spent DESC, user_id NULLS LAST LIMIT 10
"""


def top_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_lifetime_value(_shop(spark, root))


TOP_LIFETIME_VALUE_SQL = f"""
SELECT user_id, min(ts) AS first_purchase, count(*) AS total_purchases,
       coalesce(sum(a), 0.0) AS lifetime_value, strftime(min(ts), '%Y-%m') AS cohort_month
FROM (SELECT user_id, {TS} AS ts, {AMOUNT_SQL} AS a FROM shop_events WHERE event_type = 'purchase')
GROUP BY user_id ORDER BY lifetime_value DESC, user_id NULLS LAST LIMIT 5
"""


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_events(_shop(spark, root)).select(
        "event_id", "user_id", "event_type", "ts", "inserted_at")


RECENT_EVENTS_SQL = f"""
SELECT event_id, user_id, event_type, ts, inserted_at
FROM (SELECT *, {TS} AS ts FROM shop_events) WHERE ts IS NOT NULL
ORDER BY ts DESC, event_id NULLS LAST, inserted_at DESC NULLS LAST LIMIT 10000
"""


def product_search(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_search(_shop(spark, root))


PRODUCT_SEARCH_SQL = r"""
WITH t AS (
  SELECT event_id, product_name, inserted_at,
         list_filter(regexp_split_to_array(lower(product_name), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS toks
  FROM shop_events WHERE product_name IS NOT NULL),
s AS (SELECT event_id, product_name, inserted_at,
             len(list_filter(toks, lambda x: list_contains(['laptop'], x))) AS hits, len(toks) AS n FROM t)
SELECT event_id, product_name, hits::DOUBLE / n AS score FROM s WHERE hits > 0
ORDER BY score DESC, event_id NULLS LAST, inserted_at NULLS LAST LIMIT 5
"""


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_event_report(_shop(spark, root))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, sum(c)::BIGINT AS copies, (sum(c) - count(*))::BIGINT AS exact_copies
FROM (SELECT *, count(*) AS c FROM shop_events GROUP BY ALL)
GROUP BY event_id HAVING sum(c) > 1
"""

# Columns of the projected scan.
SCAN_COLUMNS = ("event_id", "user_id", "event_type", "timestamp")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return scan_table(spark, root, "shop_events", SCAN_COLUMNS)


TABLE_SCAN_SQL = 'SELECT event_id, user_id, event_type, "timestamp" FROM shop_events'


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return _table_counts({label: read_table(spark, root, name) for label, name in TABLE_NAMES})


TABLE_COUNTS_SQL = """
SELECT 'sensors' AS table_name, count(*) AS documents FROM sensor_readings
UNION ALL SELECT 'ecommerce', count(*) FROM shop_events
UNION ALL SELECT 'mobile_events', count(*) FROM mobile_events
"""


def search_results(spark: SparkSession, root: str) -> DataFrame:
    return relevance.search_results(_shop(spark, root))


_TOKENS = r"list_filter(regexp_split_to_array(lower({}), '[^\p{{L}}\p{{N}}]+'), lambda x: x <> '')"

SEARCH_RESULTS_SQL = f"""
WITH p AS (SELECT * FROM (SELECT DISTINCT product_name, {_TOKENS.format('product_name')} AS words FROM shop_events) WHERE len(words) > 0),
w AS (SELECT product_name, len(words) AS l, unnest(words) AS token FROM p),
t AS (SELECT product_name, l, token, count(*) AS f FROM w GROUP BY ALL),
d AS (SELECT token, count(*) AS d FROM t GROUP BY 1),
q AS (SELECT array_to_string(words, ' ') AS search, count(*) AS searches
      FROM (SELECT {_TOKENS.format('search_query')} AS words FROM shop_events) WHERE len(words) > 0 GROUP BY 1),
qt AS (SELECT DISTINCT search, unnest(string_split(search, ' ')) AS token FROM q),
s AS (SELECT search, product_name,
             sum(ln(1 + ((SELECT count(*) FROM p) - d + 0.5) / (d + 0.5)) * 2.2 * f
                 / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(len(words)) FROM p)))) AS score
      FROM qt JOIN t USING (token) JOIN d USING (token) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY round(score, 10) DESC, product_name) AS rank FROM s)
SELECT search, rank, product_name, score, searches FROM q LEFT JOIN (FROM r WHERE rank <= 10) USING (search)
"""


def abandonment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cart abandonment per date over the week that ends with it, from stored daily summaries."""
    stored = materialise(summaries.cart_summaries(_shop(spark, root)), run_folder(spark, "cart_summaries"))
    return summaries.abandonment_trend(stored)
