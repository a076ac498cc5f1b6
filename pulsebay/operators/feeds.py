"""Reports over raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.functions.jsonvals import Fields
from pulsebay.operators import ingest as ing
from pulsebay.operators.summaries import kth_smallest
from pulsebay.sources.schemas import RAW_TOPIC


def topic_throughput(feed: DataFrame) -> DataFrame:
    """Distinct messages per topic and their rate over the topic's broker-time span
    (0 when the span is 0). The distinct count is planned as a two-level aggregate,
    partially combined per (topic, partition, offset) before the shuffle by topic."""
    per_topic = feed.groupBy("topic").agg(
        F.count_distinct("partition", "offset").alias("events"),
        F.min("msg_ts").alias("_first"), F.max("msg_ts").alias("_last"))
    elapsed = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)
    return per_topic.select(
        "topic", "events",
        F.when(elapsed == 0, F.lit(0.0)).otherwise(F.col("events") / elapsed).alias("events_per_sec"))


def ingest_reject_summary(feed: DataFrame) -> DataFrame:
    """Accepted and rejected messages per topic and reason across all topics.

    Event topics use their ingest rules (the reason is the first failing rule); the
    raw envelope topic counts processed aircraft documents as accepted and skipped
    or broken envelopes as rejected. Each message is parsed once."""
    rows = ing.distinct_messages(ing.message_outcomes(feed))
    return (rows.groupBy("topic", F.when(F.col("reason").isNull(), F.lit("accepted"))
                         .otherwise(F.lit("rejected")).alias("outcome"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"))
            .orderBy("topic", "outcome", F.asc_nulls_first("reason")))


def event_lateness(feed: DataFrame) -> DataFrame:
    """How long after its event each topic's messages arrive, in seconds: exact median, 99th percentile
    and maximum, to choose how long streams wait for late data.

    The event time is the body's ``timestamp``: readable text, or in raw envelopes whole epoch
    milliseconds. Messages without one are counted apart. Delays are negative for events that lie ahead."""
    f = Fields(ing.BODY, ("timestamp",), "l")
    rows = f.add(ing.with_body(feed))
    millis = f.number("timestamp", "bigint")
    whole = (F.col("topic") == RAW_TOPIC) & (f.number("timestamp") == millis)
    sent = F.coalesce(event_ts(f.string("timestamp")), F.when(whole, F.timestamp_millis(millis)))
    delays = ing.distinct_messages(rows.select(*ing.MESSAGE_ID, (F.unix_micros("msg_ts") - F.unix_micros(sent)).alias("micros")))
    delays = delays.select("topic", (F.col("micros") / F.lit(1e6)).alias("delay"))
    counts = delays.groupBy("topic").agg(F.count("delay").alias("messages"), F.count_if(F.col("delay").isNull()).alias("without_time"),
                                         F.max("delay").alias("max_sec"))
    middle = kth_smallest(delays.where("delay is not null"), "topic", "delay", {"median_sec": 0.5, "p99_sec": 0.99})
    return counts.join(middle, "topic", "left").select("topic", "messages", "without_time", "median_sec", "p99_sec", "max_sec")
