"""What shop customers do over time: sessions, carts, return visits and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import amount, event_ts, money_sum
from pulsebay.operators.components import connected_components
from pulsebay.operators.redelivery import each_once

#: Steps of the purchase funnel, furthest first.
FUNNEL = ("purchase", "add_to_cart", "product_view")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, with fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def shop_sessions(shop: DataFrame) -> DataFrame:
    """One row per user and session: times, events, furthest funnel step and spend.

    Redelivered events count once. Events without a session or a readable time are left out."""
    events = each_once(shop.where(F.col("session_id").isNotNull()), user_id=F.col("user_id"),
                       session_id=F.col("session_id"), ts=event_ts("timestamp"),
                       event_type=F.col("event_type"), amount=amount()).where(F.col("ts").isNotNull())
    step = F.coalesce(*[F.when(F.bool_or(F.col("event_type") == F.lit(s)), F.lit(s)) for s in FUNNEL])
    return (events.groupBy("user_id", "session_id")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("events"),
                 step.alias("furthest_step"),
                 money_sum(F.when(F.col("event_type") == F.lit("purchase"), F.col("amount"))).alias("revenue"))
            .select("user_id", "session_id", "started_at", "ended_at",
                    seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_sec"),
                    "events", "furthest_step", "revenue"))


def open_carts(shop: DataFrame) -> DataFrame:
    """Products that users added to their cart and have since neither removed nor bought.

    One aggregate per user and product compares the latest addition with the latest removal
    or purchase; at equal times the product is gone. The price is that of the latest addition."""
    added = F.col("event_type") == F.lit("add_to_cart")
    moves = (shop.where(F.col("event_type").isin("add_to_cart", "remove_from_cart", "purchase")
                        & F.col("product_id").isNotNull())
             .select("user_id", "product_id", "event_type", "product_price", event_ts("timestamp").alias("ts"))
             .where(F.col("ts").isNotNull()))
    return (moves.groupBy("user_id", "product_id")
            .agg(F.max(F.when(added, F.struct("ts", "product_price"))).alias("last"),
                 F.max(F.when(~added, F.col("ts"))).alias("gone_at"))
            .where(F.col("last").isNotNull() & (F.col("gone_at").isNull() | (F.col("last.ts") > F.col("gone_at"))))
            .select("user_id", "product_id", F.col("last.ts").alias("added_at"),
                    F.col("last.product_price").alias("price")))


def weekly_retention(shop: DataFrame) -> DataFrame:
    """Active users per week after their first, by the Sunday-based week of their first event.

    A user's weeks are few, whatever their events, and are gathered by one aggregate."""
    day = F.to_date(event_ts("timestamp"))
    weeks = (shop.select("user_id", day.alias("day")).where(F.col("day").isNotNull())
             .select("user_id", F.date_sub("day", F.dayofweek("day") - 1).alias("week")))
    users = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone is active in week 0, so its count, the largest, is the size of the cohort.
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("retention_pct", F.lit(100.0) * F.col("active_users") / size)


def product_recommendations(shop: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers bought too.

    Purchases are first reduced to one row per user and product. Each pair of products is
    then made once per common buyer, in one order only, counted map-side, and mirrored
    after counting. Only the best ``n`` per task and product are shuffled for the ranking."""
    bought = (shop.where((F.col("event_type") == F.lit("purchase")) & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = bought.select("user_id", F.col("product_id").alias("other_id"))
    pairs = (bought.join(other, "user_id").where(F.col("product_id") < F.col("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("common_buyers")))
    both = pairs.select("common_buyers", F.explode(F.array(
        F.struct(F.col("product_id").alias("product_id"), F.col("other_id").alias("recommended_id")),
        F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("recommended_id")))).alias("pair"))
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "recommended_id")
    return (both.select("pair.*", "common_buyers").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= n).join(buyers, "product_id")
            .select("product_id", "rank", "recommended_id", "common_buyers",
                    (F.col("common_buyers") / F.col("buyers")).alias("share")))


def linked_accounts(shop: DataFrame) -> DataFrame:
    """Users that share IP addresses, directly or through others: ``group_id`` (its first user) and ``members``.

    Every address links its users to the first of them, so one with very many users makes no pairs.
    Users without a link are left out; null and empty addresses link nobody."""
    used = shop.where((F.col("ip_address") != "") & F.col("user_id").isNotNull()).select("ip_address", "user_id").distinct()
    first = (used.groupBy("ip_address").agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
             .where("first_user <> last_user"))
    groups = connected_components(used.join(first, "ip_address"), "user_id", "first_user")
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "root").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"), "members")
