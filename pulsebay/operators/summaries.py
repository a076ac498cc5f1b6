"""Daily summaries that add up: any range of days is answered from them, without the events.

Users are kept as theta sketches, which can be joined and subtracted, and session lengths as KLL
sketches, which give quantiles. A summary has a bounded size however many events a day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import event_ts, pct

#: Users kept by a sketch, as a power of two (standard error 0.8 %), and the size of a length
#: sketch (rank error 0.3 points).
USER_BITS, LENGTH_SIZE = 14, 1000


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.to_date(event_ts("timestamp"))).where("day is not null")


def cart_summaries(shop: DataFrame) -> DataFrame:
    """One row per UTC ``day`` with events: sketches of the users who added to a cart (``carts``) and of those
    who bought (``buyers``)."""
    def users(event: str) -> Column:
        return F.theta_sketch_agg(F.when(F.col("event_type") == event, F.col("user_id")), USER_BITS)

    return _dated(shop).groupBy("day").agg(users("add_to_cart").alias("carts"), users("purchase").alias("buyers"))


def _abandonment(summaries: DataFrame, *keys: str) -> DataFrame:
    joined = summaries.groupBy(*keys).agg(F.theta_union_agg("carts", USER_BITS).alias("carts"),
                                          F.theta_union_agg("buyers", USER_BITS).alias("buyers"))
    rows = joined.select(*keys, F.theta_sketch_estimate("carts").alias("cart_users"),
                         F.theta_sketch_estimate(F.theta_difference("carts", "buyers")).alias("abandoned_users"))
    return rows.where("cart_users > 0").withColumn("abandonment_pct", pct(F.col("abandoned_users"), F.col("cart_users")))


def abandonment_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Cart abandonment over the days ``first`` to ``last``: at most one row."""
    return _abandonment(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))


def abandonment_trend(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Cart abandonment for each date over the ``days`` days that end with it, up to the last date with events."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    last = summaries.agg(F.max("day")).scalar()
    return _abandonment(summaries.select(later, "carts", "buyers").where(F.col("day") <= last), "day")


def length_summaries(mobile: DataFrame) -> DataFrame:
    """One row per ``platform`` and UTC ``day`` with ended sessions: their number and a sketch of their ``lengths``."""
    ended = _dated(mobile).where("event_type = 'session_end' and session_duration_sec is not null")
    return ended.groupBy("platform", "day").agg(
        F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("session_duration_sec", LENGTH_SIZE).alias("lengths"))


def length_percentiles(summaries: DataFrame) -> DataFrame:
    """Session lengths per platform and day, and per platform over all days (``day`` null)."""
    every = summaries.groupBy("platform").agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    quantiles = [F.kll_sketch_get_quantile_bigint("lengths", F.lit(rank)).alias(name)
                 for name, rank in (("median", 0.5), ("p95", 0.95), ("p99", 0.99))]
    return (summaries.unionByName(every.withColumn("day", F.lit(None).cast("date")))
            .select("platform", "day", "sessions", *quantiles))


def kth_smallest(values: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles per group: for each name in ``shares`` the smallest value that at least this share of the
    group's values doesn't exceed.

    Values are counted in whole numbers first; only those that share a whole number with a
    quantile are then counted exactly. No task gathers a group."""
    whole = F.floor(value).alias("whole")
    counts = values.groupBy(group, whole).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(group).orderBy("whole"))
    ranks = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in shares.items()]))
    wanted = (counts.select(group, "whole", "n", upto.alias("upto"), F.sum("n").over(Window.partitionBy(group)).alias("total"))
              .select("*", ranks.alias("rank")).withColumn("at", F.greatest(F.lit(1), F.ceil(F.col("rank.share") * F.col("total"))))
              .where("at between upto - n + 1 and upto")
              .select(group, "whole", F.col("rank.name").alias("name"), (F.col("at") - F.col("upto") + F.col("n")).alias("at")))
    inside = values.select(group, value, whole).join(wanted.select(group, "whole").distinct(), [group, "whole"])
    exact = (inside.groupBy(group, "whole", value).agg(F.count("*").alias("n"))
             .withColumn("upto", F.sum("n").over(Window.partitionBy(group, "whole").orderBy(value))))
    return (exact.join(wanted, [group, "whole"]).where("at between upto - n + 1 and upto")
            .groupBy(group).agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares]))
