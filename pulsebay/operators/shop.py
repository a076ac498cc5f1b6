"""Shop analytics over the stored shop event table.

Every function takes the stored table (or any frame with its columns) and returns a
lazy DataFrame. Aggregations run as partial and final hash aggregates, so a hot user
or type is combined map-side before the shuffle. Top-n reports end in ``orderBy``
plus ``limit``, which plans as a per-partition top-n with no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import amount, event_ts, money_sum, pct, tokens, week_label



def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _purchase() -> Column:
    return _is("purchase")


def events_by_type(shop: DataFrame) -> DataFrame:
    """Events per type, most first, then by type."""
    return (shop.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("event_type")))


def revenue_summary(shop: DataFrame) -> DataFrame:
    """Total revenue, purchase count and average amount; no row without purchases."""
    return (shop.where(_purchase()).select(amount().alias("amount"))
            .agg(money_sum(F.col("amount")).alias("total_revenue"),
                 F.count(F.lit(1)).alias("purchase_count"),
                 F.avg("amount").alias("avg_purchase"))
            .where(F.col("purchase_count") > 0))


def conversion_funnel(shop: DataFrame) -> DataFrame:
    """Event counts of views, cart adds and purchases and the rates between them.
    Counts events, not users, so a rate can pass 100. No row for an empty table."""
    counts = shop.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_is("product_view")).alias("total_views"),
        F.count_if(_is("add_to_cart")).alias("cart_adds"),
        F.count_if(_purchase()).alias("purchases"),
    )
    v, c, p = F.col("total_views"), F.col("cart_adds"), F.col("purchases")
    return counts.where(F.col("_rows") > 0).select(
        v, c, p,
        pct(c, v).alias("view_to_cart_rate"),
        pct(p, c).alias("cart_to_purchase_rate"),
        pct(p, v).alias("overall_conversion"),
    )


def revenue_by_city(shop: DataFrame) -> DataFrame:
    """Purchase revenue, count and average order value per city (NULL city kept)."""
    return (shop.where(_purchase()).select("city", amount().alias("amount"))
            .groupBy("city")
            .agg(money_sum(F.col("amount")).alias("total_revenue"),
                 F.count(F.lit(1)).alias("purchase_count"),
                 F.avg("amount").alias("avg_order_value"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("city")))


def device_conversion(shop: DataFrame) -> DataFrame:
    """Share of events that are purchases per stored device type."""
    return (shop.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("event_count"), F.count_if(_purchase()).alias("purchases"))
            .withColumn("conversion_rate", pct(F.col("purchases"), F.col("event_count")))
            .orderBy(F.desc("event_count"), F.asc_nulls_last("device_type")))


def hourly_revenue(shop: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour of day as text ``00``-``23``; empty hours absent."""
    ts = event_ts("timestamp")
    return (shop.where(_purchase()).select(ts.alias("ts"), amount().alias("amount"))
            .where(F.col("ts").isNotNull())
            .groupBy(F.date_format("ts", "HH").alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 money_sum(F.col("amount")).alias("revenue"))
            .orderBy("hour"))


def _buyers(shop: DataFrame) -> DataFrame:
    return shop.where(_purchase()).select("user_id", event_ts("timestamp").alias("ts"),
                                       amount().alias("amount"))


def weekly_cohorts(shop: DataFrame, n: int = 5) -> DataFrame:
    """Buyers by the Sunday-based week of their first purchase with their average
    lifetime spend; the ``n`` latest weeks, latest first."""
    per_user = (_buyers(shop).where(F.col("ts").isNotNull())
                .groupBy("user_id")
                .agg(F.min("ts").alias("first"), money_sum(F.col("amount")).alias("ltv")))
    return (per_user.groupBy(week_label(F.to_date("first")).alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("user_count"), F.avg("ltv").alias("avg_ltv"))
            .orderBy(F.desc("cohort_week")).limit(n))


def _cart_flags(shop: DataFrame) -> DataFrame:
    return shop.groupBy("user_id").agg(
        F.count_if(_is("add_to_cart")).alias("cart_adds"),
        F.bool_or(_purchase()).alias("bought"),
    )


def cart_abandonment(shop: DataFrame) -> DataFrame:
    """Users who added to cart and never purchased, whatever product or order, and
    the rate over cart users. One shuffle by user, then a one-row global aggregate."""
    flags = _cart_flags(shop)
    cart = F.col("cart_adds") > 0
    counts = flags.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(cart).alias("cart_users"),
        F.count_if(F.col("bought")).alias("purchase_users"),
        F.count_if(cart & ~F.col("bought")).alias("abandoned_users"),
    )
    return counts.withColumn("abandonment_pct",
                             pct(F.col("abandoned_users"), F.col("cart_users")))


def abandoned_users(shop: DataFrame) -> DataFrame:
    """Users with an add-to-cart event and no purchase event, with their cart adds."""
    relevant = shop.where(F.col("event_type").isin("add_to_cart", "purchase"))
    return (_cart_flags(relevant).where((F.col("cart_adds") > 0) & ~F.col("bought"))
            .select("user_id", "cart_adds"))


def user_journey(shop: DataFrame, user_id: str | None = None, n: int = 10) -> DataFrame:
    """One user's first ``n`` events by event time (unparseable last, ties by id).
    Without a user, the smallest user id, found by a scalar subquery."""
    who = F.lit(user_id) if user_id is not None else shop.select(F.min("user_id")).scalar()
    return (shop.where(F.col("user_id") == who)
            .select("user_id", event_ts("timestamp").alias("ts"), "event_type",
                    F.coalesce(F.col("product_name"), F.lit("N/A")).alias("product_name"),
                    "event_id")
            .orderBy(F.asc_nulls_last("ts"), F.asc_nulls_last("event_id")).limit(n)
            .select("user_id", "ts", "event_type", "product_name"))


def top_viewed_products(shop: DataFrame, n: int = 10) -> DataFrame:
    """Product names with the most ``product_view`` events (NULL name is a group)."""
    return (shop.where(_is("product_view")).groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("views"))
            .orderBy(F.desc("views"), F.asc_nulls_last("product_name")).limit(n))


def top_products_by_revenue(shop: DataFrame, n: int = 10) -> DataFrame:
    """Product names by purchase revenue; units sold counts purchase events."""
    return (shop.where(_purchase()).select("product_name", amount().alias("amount"))
            .groupBy("product_name")
            .agg(money_sum(F.col("amount")).alias("total_sales"),
                 F.count(F.lit(1)).alias("units_sold"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("product_name")).limit(n))


def top_spenders(shop: DataFrame, n: int = 10) -> DataFrame:
    """Users by purchase spend over all their events; non-buyers take part with 0."""
    return (shop.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ecommerce_events"),
                 F.count_if(_purchase()).alias("purchases"),
                 money_sum(F.when(_purchase(), amount())).alias("total_spent"))
            .orderBy(F.desc("total_spent"), F.asc_nulls_last("user_id")).limit(n))


def top_lifetime_value(shop: DataFrame, n: int = 5) -> DataFrame:
    """Buyers by lifetime spend with their first purchase time and its ``yyyy-MM``."""
    return (_buyers(shop).groupBy("user_id")
            .agg(F.min("ts").alias("first_purchase"),
                 F.count(F.lit(1)).alias("total_purchases"),
                 money_sum(F.col("amount")).alias("lifetime_value"))
            .withColumn("cohort_month", F.date_format("first_purchase", "yyyy-MM"))
            .orderBy(F.desc("lifetime_value"), F.asc_nulls_last("user_id")).limit(n))


def recent_events(shop: DataFrame, n: int = 10000) -> DataFrame:
    """The newest ``n`` events with a readable time: the dashboard's working set.
    Unparseable times are dropped first; ties by event id, then latest insert.

    A plain top-n sends up to ``n`` rows from every input partition to one task.
    Instead, readable events are first counted per UTC day (a small aggregate), the
    latest day from which at least ``n`` events remain is found with a window over
    those counts, and only rows from that day on (by their time text, whose prefix
    is the UTC date) enter the top-n. The result is the same; partitions holding
    nothing that recent contribute nothing."""
    valid = shop.withColumn("ts", event_ts("timestamp")).where(F.col("ts").isNotNull())
    per_day = valid.groupBy(F.substring("timestamp", 1, 10).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    newer = F.sum("rows").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    start = (per_day.withColumn("newer", newer).where(F.col("newer") >= F.lit(n))
             .select(F.max("day")).scalar())
    return (valid.where(F.col("timestamp") >= F.coalesce(start, F.lit("")))
            .orderBy(F.desc("ts"), F.asc_nulls_last("event_id"), F.desc_nulls_last("inserted_at"))
            .limit(n))


def product_search(shop: DataFrame, query: str = "laptop", n: int = 5) -> DataFrame:
    """Events whose product name shares a word with ``query``, best score first.

    score = matching name tokens / all name tokens. Tokens are lower-cased runs of
    letters and digits; no stemming. Returns events, so repeats stay."""
    terms = tokens(F.lit(query))
    name_tokens = tokens(F.col("product_name"))
    hits = F.size(F.filter(name_tokens, lambda t: F.array_contains(terms, t)))
    scored = (shop.where(F.col("product_name").isNotNull())
              .select("event_id", "product_name", "inserted_at",
                      hits.alias("_hits"), F.size(name_tokens).alias("_n")))
    return (scored.where(F.col("_hits") > 0)
            .select("event_id", "product_name",
                    (F.col("_hits").cast("double") / F.col("_n")).alias("score"), "inserted_at")
            .orderBy(F.desc("score"), F.asc_nulls_last("event_id"), F.asc_nulls_last("inserted_at"))
            .limit(n).select("event_id", "product_name", "score"))


def row_fingerprint(columns) -> Column:
    """A 128-bit fingerprint of a row: two 64-bit hashes over the columns in opposite
    orders, each with the columns' null flags, since the hash skips nulls. Two
    different rows share it with probability about 2^-128."""
    cols = [F.col(c) for c in columns]
    flags = [c.isNull() for c in cols]
    return F.struct(F.xxhash64(*cols, *flags).alias("h1"),
                    F.xxhash64(*reversed(cols), *flags).alias("h2"))


def duplicate_event_report(shop: DataFrame) -> DataFrame:
    """Event ids stored more than once, with how many of the copies are exact repeats.

    Rows are reduced to (event id, row fingerprint), so exchanges carry an id and two
    longs rather than every column. Copies are counted per (id, fingerprint) first,
    combined map-side and spread by fingerprint, then per id, again combined
    map-side: an id whose copies make up a large share of the table never lands in
    one task as raw rows."""
    narrow = shop.select("event_id", row_fingerprint(shop.columns).alias("_row"))
    per_row = narrow.groupBy("event_id", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("event_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("copies") > 1)
            .select("event_id", "copies", (F.col("copies") - F.col("_distinct")).alias("exact_copies")))
