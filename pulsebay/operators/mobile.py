"""Mobile app analytics over the stored mobile event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebay.functions import event_ts, pct
from pulsebay.operators.customers import seconds_between
from pulsebay.operators.redelivery import each_once



def _crash():
    return F.col("event_type") == F.lit("crash")

# Relative standard deviation asked of the distinct-user sketch: 2% keeps the error
# under 5% for about 95% of groups.
APPROX_RSD = 0.02


def crash_summary(mobile: DataFrame) -> DataFrame:
    """Crashes per reason (NULL reason kept) with distinct users and device models."""
    return (mobile.where(_crash()).groupBy("crash_reason")
            .agg(F.count(F.lit(1)).alias("crash_count"),
                 F.count_distinct("user_id").alias("unique_users"),
                 F.count_distinct("device_model").alias("unique_devices"))
            .orderBy(F.desc("crash_count"), F.asc_nulls_last("crash_reason")))


def crash_rate(mobile: DataFrame) -> DataFrame:
    """Share of all events that are crashes; no row for an empty table."""
    return (mobile.agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_crash()).alias("crashes"))
            .where(F.col("total_events") > 0)
            .withColumn("crash_rate", pct(F.col("crashes"), F.col("total_events"))))


def _rates_by(mobile: DataFrame, column: str, name: str) -> DataFrame:
    return (mobile.groupBy(F.col(column).alias(name))
            .agg(F.count(F.lit(1)).alias("total_events"), F.count_if(_crash()).alias("crashes"))
            .withColumn("crash_rate", pct(F.col("crashes"), F.col("total_events"))))


def crash_rate_by_version(mobile: DataFrame) -> DataFrame:
    """Crash rate and stability (100 - rate) per app version, worst first."""
    return (_rates_by(mobile, "app_version", "version")
            .withColumn("stability_score", F.lit(100.0) - F.col("crash_rate"))
            .orderBy(F.desc("crash_rate"), F.asc_nulls_last("version")))


def crash_rate_by_platform(mobile: DataFrame) -> DataFrame:
    return (_rates_by(mobile, "platform", "platform")
            .orderBy(F.desc("crash_rate"), F.asc_nulls_last("platform")))


def _ended(mobile: DataFrame) -> DataFrame:
    return mobile.where(F.col("event_type") == F.lit("session_end"))


def session_stats(mobile: DataFrame) -> DataFrame:
    """Duration statistics of ``session_end`` events in seconds; no row without any."""
    d = F.col("session_duration_sec")
    return (_ended(mobile)
            .agg(F.avg(d).alias("avg_duration"), F.min(d).alias("min_duration"),
                 F.max(d).alias("max_duration"), F.count(F.lit(1)).alias("total_sessions"))
            .where(F.col("total_sessions") > 0))


def sessions_by_platform(mobile: DataFrame) -> DataFrame:
    return (_ended(mobile).groupBy("platform")
            .agg(F.avg("session_duration_sec").alias("avg_duration"),
                 F.count(F.lit(1)).alias("session_count"))
            .orderBy(F.desc_nulls_last("avg_duration"), F.asc_nulls_last("platform")))


def performance_by_platform(mobile: DataFrame) -> DataFrame:
    """Average load time and memory of ``performance`` events, fastest first."""
    return (mobile.where(F.col("event_type") == F.lit("performance")).groupBy("platform")
            .agg(F.avg("load_time_ms").alias("avg_load_time"),
                 F.avg("memory_mb").alias("avg_memory"),
                 F.count(F.lit(1)).alias("sample_count"))
            .orderBy(F.asc_nulls_last("avg_load_time"), F.asc_nulls_last("platform")))


def version_adoption(mobile: DataFrame) -> DataFrame:
    """Distinct users and events per app version; a user counts under every version."""
    return (mobile.groupBy(F.col("app_version").alias("version"))
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("unique_users"), F.asc_nulls_last("version")))


def approx_version_adoption(mobile: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``version_adoption`` with a HyperLogLog++ estimate of users: fixed-size
    sketches merge map-side, so no per-version set of users is ever built."""
    return (mobile.groupBy(F.col("app_version").alias("version"))
            .agg(F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).alias("approx_users"),
                 F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("approx_users"), F.asc_nulls_last("version")))


def top_crash_reasons(mobile: DataFrame, n: int = 5) -> DataFrame:
    return (mobile.where(_crash()).groupBy("crash_reason")
            .agg(F.count(F.lit(1)).alias("crash_count"),
                 F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.desc("crash_count"), F.asc_nulls_last("crash_reason")).limit(n))


def most_active_users(mobile: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most ``session_start`` events and the sorted platforms they used.
    Each user's set holds at most the handful of platform names."""
    return (mobile.where(F.col("event_type") == F.lit("session_start")).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("session_count"),
                 F.array_sort(F.collect_set("platform")).alias("platforms"))
            .orderBy(F.desc("session_count"), F.asc_nulls_last("user_id")).limit(n))


def top_devices(mobile: DataFrame, n: int = 10) -> DataFrame:
    """(platform, device model) pairs with the most distinct users."""
    return (mobile.groupBy("platform", "device_model")
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("unique_users"), F.desc("event_count"),
                     F.asc_nulls_last("platform"), F.asc_nulls_last("device_model"))
            .limit(n))


def crash_trail(mobile: DataFrame, n: int = 5) -> DataFrame:
    """What the user did just before each crash: the last ``n`` events of the session, oldest first.

    Only events at an earlier time than the crash count. Every moment of a session keeps its
    last ``n`` events, and a moment's trail comes from the ``n`` moments before it, so no
    task holds more than ``n`` times ``n`` events of a session at once."""
    session = ["user_id", "session_id"]
    moment = [*session, "ts"]
    events = each_once(
        mobile.where(F.col("session_id").isNotNull()), ts=event_ts("timestamp"),
        what=F.concat("event_type", F.coalesce(F.concat(F.lit(":"), "screen_name"), F.lit(""))),
        **{c: F.col(c) for c in (*session, "event_id", "event_type", "app_version", "crash_reason")}
    ).where(F.col("ts").isNotNull())
    latest = Window.partitionBy(*moment).orderBy(F.desc("event_id"), F.desc("what"))
    ends = (events.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= n)
            .groupBy(*moment).agg(F.array_sort(F.collect_list(F.struct("event_id", "what"))).alias("last")))
    order = Window.partitionBy(*session).orderBy("ts")
    before = F.flatten(F.collect_list("last.what").over(order.rowsBetween(-n, -1)))
    trails = ends.select(*moment, F.slice(before, F.greatest(F.size(before) - n + 1, F.lit(1)), n).alias("trail"),
                         F.min("ts").over(order).alias("start"))
    return (events.where(_crash()).join(trails, moment)
            .select("event_id", "user_id", "session_id", "ts", "app_version", "crash_reason",
                    seconds_between(F.col("start"), F.col("ts")).alias("seconds_before"), "trail"))
