"""Dashboard reports: segments, device shares and activity by time of day.

They read events whose time text parses (``prepare_event_time``); the segment
labels are output values of the dashboard and keep its wording."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pulsebay.functions import amount, device_family, event_ts, money_sum

# Activity segments by events per user: at least 20, at least 10, otherwise.
SEGMENT_HIGH = "Alto (20+)"
SEGMENT_MID = "Medio (10-19)"
SEGMENT_LOW = "Bajo (1-9)"

# Parts of the day by UTC hour, in six-hour steps from midnight.
DAYPARTS = ("Madrugada (0-6)", "Mañana (6-12)", "Tarde (12-18)", "Noche (18-24)")


@dataclass
class PreparedEvents:
    """Rows with a readable time, plus the number of rows dropped. The count is an
    observed metric: it is filled in by the first action on ``rows``."""
    rows: DataFrame
    observation: Observation

    @property
    def dropped(self) -> int:
        return int(self.observation.get["dropped"])


def prepare_event_time(shop: DataFrame) -> PreparedEvents:
    """Parse event time once: keep parseable rows with ``ts``, ``hour`` and ``date``
    (UTC), and count the unparseable rows dropped without another pass."""
    obs = Observation("event_time_prepare")
    with_ts = shop.withColumn("ts", event_ts("timestamp"))
    observed = with_ts.observe(obs, F.count_if(F.col("ts").isNull()).alias("dropped"))
    rows = (observed.where(F.col("ts").isNotNull())
            .withColumn("hour", F.hour("ts")).withColumn("date", F.to_date("ts")))
    return PreparedEvents(rows, obs)


def valid_events(shop: DataFrame) -> DataFrame:
    """Events whose time text parses, with ``ts``."""
    return shop.withColumn("ts", event_ts("timestamp")).where(F.col("ts").isNotNull())


def kpi_summary(events: DataFrame) -> DataFrame:
    """Headline figures over events with a readable time."""
    purchase = F.col("event_type") == F.lit("purchase")
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        money_sum(F.when(purchase, amount())).alias("total_revenue"),
        F.max("ts").alias("latest_event"),
    )


def _events_per_user(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def segment_of(n: Column) -> Column:
    return (F.when(n >= 20, F.lit(SEGMENT_HIGH)).when(n >= 10, F.lit(SEGMENT_MID))
            .otherwise(F.lit(SEGMENT_LOW)))


def frequency_segments(events: DataFrame) -> DataFrame:
    """Users per activity segment by their event count."""
    return (_events_per_user(events).groupBy(segment_of(F.col("n")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("users")).orderBy("segment"))


def frequency_histogram(events: DataFrame, bins: int = 30) -> DataFrame:
    """Users per equal-width bin of events per user, from the smallest count.

    The bounds are scalar subqueries over the per-user counts, whose shuffle is
    reused, so no row is paired with anything."""
    per_user = _events_per_user(events)
    lo = per_user.select(F.min("n")).scalar()
    hi = per_user.select(F.max("n")).scalar()
    width = F.ceil((hi - lo + F.lit(1)) / F.lit(bins))
    start = lo + F.floor((F.col("n") - lo) / width) * width
    return (per_user.groupBy(start.alias("bin_start"), (start + width).alias("bin_end"))
            .agg(F.count(F.lit(1)).alias("users")).orderBy("bin_start"))


def category_interactions(events: DataFrame) -> DataFrame:
    """Events per (category, event type) at level 2 and per category at level 1.

    Raw rows are aggregated once; the category subtotals are summed from that small
    result, whose exchange the plan reuses."""
    leaf = (events.where(F.col("product_category").isNotNull())
            .groupBy("product_category", "event_type").agg(F.count(F.lit(1)).alias("count")))
    subtotal = (leaf.groupBy("product_category").agg(F.sum("count").alias("count"))
                .select("product_category", F.lit(None).cast("string").alias("event_type"),
                        F.lit(1).alias("level"), "count"))
    return (leaf.select("product_category", "event_type", F.lit(2).alias("level"), "count")
            .unionByName(subtotal))


def device_share(events: DataFrame) -> DataFrame:
    """Events per device family derived from the user agent."""
    return (events.groupBy(device_family(F.col("user_agent")).alias("device_family"))
            .agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "device_family"))


def device_event_matrix(events: DataFrame) -> DataFrame:
    """Event types per device family, long form."""
    return (events.groupBy(device_family(F.col("user_agent")).alias("device_family"), "event_type")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("device_family", "event_type"))


def daypart_activity(events: DataFrame) -> DataFrame:
    """Events per six-hour part of the UTC day, in day order."""
    part = F.floor(F.hour("ts") / F.lit(6)).cast("int")
    labels = F.array(*[F.lit(x) for x in DAYPARTS])
    return (events.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("events"))
            .orderBy("_part")
            .select(F.element_at(labels, F.col("_part") + 1).alias("time_range"), "events"))


def hourly_activity(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("hour"))


def purchases_by_hour(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_type") == F.lit("purchase"))
            .groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("purchases"))
            .orderBy("hour"))


def top_category_segments(events: DataFrame) -> DataFrame:
    """Each user's most frequent category (ties to the first in text order), then
    users per category. Per-user rows are aggregated before the ranking window,
    so a heavy user contributes one row per category to it."""
    per_pair = (events.where(F.col("product_category").isNotNull())
                .groupBy("user_id", "product_category").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("n"), F.asc("product_category")))
    return (per_pair.withColumn("_rank", rank).where(F.col("_rank") == 1)
            .groupBy(F.col("product_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("users")).orderBy(F.desc("users"), "category"))


def dashboard_snapshot(working: DataFrame) -> DataFrame:
    """One dashboard refresh over a working set of readable events (for example the
    newest ones, ``recent_events``), in long form ``section, label, value``: headline
    KPIs, activity segments and device shares. The three reports read the same
    working set; pass a written copy so it is computed once."""
    k = kpi_summary(working)
    kpis = k.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
          for c in ("total_events", "unique_users", "unique_sessions", "total_revenue")]
    )).alias("kv")).select(F.lit("kpi").alias("section"), "kv.label", "kv.value")
    segments = frequency_segments(working).select(
        F.lit("segment").alias("section"), F.col("segment").alias("label"),
        F.col("users").cast("double").alias("value"))
    devices = device_share(working).select(
        F.lit("device").alias("section"), F.col("device_family").alias("label"),
        F.col("events").cast("double").alias("value"))
    return kpis.unionByName(segments).unionByName(devices)
