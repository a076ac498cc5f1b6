"""Running totals and windowed counts over topic streams.

Each micro-batch writes its new messages once, as their ids and the few values that are
counted, and then its own counts. Every trigger publishes the new totals of what it changed. So
totals survive restarts, a batch that runs again replaces its own counts, late messages still
count in their window, and no state store is needed. Older batches are folded together
(``folded``), so a trigger reads a few folders however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsebay.functions import event_ts, string_member
from pulsebay.operators import ingest as ing
from pulsebay.streaming import store
from pulsebay.streaming.folded import FoldedLog
from pulsebay.streaming.ingest import MESSAGE_ID, JobFolders, seen_log, start_batches, unseen_messages

# Registers of a day's user sketch, as a power of two: a standard error of 0.8%.
SKETCH_BITS = 14


class Counter(NamedTuple):
    """``values`` picks what is counted from input rows, ``count`` counts it within a batch,
    and ``total`` adds up the counts of any number of batches, by ``keys``. ``merge`` does so too
    but keeps the form of counts, where totals have another one."""
    values: Callable[[DataFrame], DataFrame]
    count: Callable[[DataFrame], DataFrame]
    total: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None


def counts_log(counter: Counter, folder: str) -> FoldedLog:
    return FoldedLog(f"{folder}/counts", counter.merge or counter.total)


def count_batches(counter: Counter, folder: str, once_per: Sequence[str] = MESSAGE_ID,
                  ) -> Callable[[DataFrame, int], DataFrame]:
    """A handler that stores a batch's new messages and counts, and returns its counts."""
    messages, counts = seen_log(f"{folder}/messages"), counts_log(counter, folder)

    def handle(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = counter.values(batch)
        if once_per:
            rows = messages.append(unseen_messages(rows, messages, batch_id), batch_id)
        return counts.append(counter.count(rows), batch_id)

    return handle


def start_counter(stream: DataFrame, counter: Counter, folder: str, once_per: Sequence[str] = MESSAGE_ID,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Count a stream into ``folder``. Rows that repeat the id ``once_per`` count once over
    the whole stream; with an empty id every row counts. Every trigger writes the totals that it
    changed to ``totals`` under its number."""
    count, log = count_batches(counter, folder, once_per), counts_log(counter, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch, batch_id)
        everything = log.read(counts.limit(0), before=batch_id + 1)
        if counter.keys:
            everything = everything.join(counts.select(*counter.keys).distinct(), list(counter.keys), "left_semi")
        store.write_batch(counter.total(everything), f"{folder}/totals", batch_id)

    return start_batches(stream, JobFolders(folder), handle, available_now, processing_time)


def read_totals(spark: SparkSession, counter: Counter, folder: str, no_input: DataFrame) -> DataFrame:
    """Totals over all batches so far; ``no_input`` is an empty frame with the stream's columns."""
    nothing = counter.count(counter.values(no_input))
    units = counts_log(counter, folder)
    return counter.total(units.read(nothing.limit(0)) if units.count(spark) else nothing)


def _summed(*names: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.agg(*[F.sum(n).alias(n) for n in names])


def _summed_by(keys: Sequence[str], name: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(*keys).agg(F.sum(name).alias(name))


def _shop_values(messages: DataFrame) -> DataFrame:
    return (ing.classify_shop(messages).where(F.col("reject_reason").isNull())
            .select(*MESSAGE_ID, "event_type", "amount"))


def _revenue(rows: DataFrame) -> DataFrame:
    purchase = F.col("event_type") == F.lit("purchase")
    return rows.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0.0)).alias("total_revenue"),
    )


#: Accepted shop events, purchases and revenue so far (a missing amount adds 0).
RUNNING_REVENUE = Counter(_shop_values, _revenue, _summed("processed", "purchases", "total_revenue"))


def _mobile_stats(rows: DataFrame) -> DataFrame:
    t = F.col("event_type")
    return rows.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(t == F.lit("crash")).alias("crashes"),
        F.count_if(t == F.lit("session_start")).alias("sessions"),
        F.count_if(t == F.lit("performance")).alias("performance_events"),
    )


#: Mobile events that the store accepts, crashes, session starts and performance events so far.
RUNNING_MOBILE_STATS = Counter(
    lambda messages: ing.classify_mobile(messages).where("reject_reason is null").select(*MESSAGE_ID, "event_type"),
    _mobile_stats, _summed("processed", "crashes", "sessions", "performance_events"))


def _outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pipeline", "outcome").agg(F.count(F.lit(1)).alias("count"))


#: Messages per topic consumer and outcome: processed, skipped or error.
MESSAGE_OUTCOMES = Counter(
    lambda messages: ing.message_outcomes(messages).select(*MESSAGE_ID, "pipeline", "outcome"),
    _outcomes, _summed_by(("pipeline", "outcome"), "count"), ("pipeline", "outcome"))
#: HTTP ingest requests per outcome: accepted or rejected.
REQUEST_OUTCOMES = Counter(
    lambda requests: ing.request_outcomes(requests).select(F.lit("envelopes").alias("pipeline"), "outcome"),
    _outcomes, _summed_by(("pipeline", "outcome"), "count"), ("pipeline", "outcome"))


#: Distinct messages per topic and tumbling minute of broker time.
TOPIC_THROUGHPUT_PER_MINUTE = Counter(
    lambda messages: messages.select(*MESSAGE_ID, "msg_ts"),
    lambda rows: (rows.groupBy("topic", F.window("msg_ts", "1 minute")).agg(F.count(F.lit(1)).alias("events"))
                  .select("topic", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "events")),
    _summed_by(("topic", "window_start", "window_end"), "events"), ("topic", "window_start", "window_end"))


def _timed(messages: DataFrame, member: str) -> DataFrame:
    """Messages that hold a text ``member`` and a readable event time, with both."""
    body = F.col(ing.BODY)
    return (ing.with_body(messages)
            .select(*MESSAGE_ID, string_member(body, member).alias(member),
                    event_ts(string_member(body, "timestamp")).alias("ts"))
            .where(F.col(member).isNotNull() & F.col("ts").isNotNull()))


#: Sensor readings per city text and minute of event time; re-sent readings count again,
#: repeated captures once.
SENSOR_READINGS_PER_MINUTE = Counter(
    lambda messages: _timed(messages, "city"),
    lambda rows: (rows.groupBy("city", F.window("ts", "1 minute")).agg(F.count(F.lit(1)).alias("readings"))
                  .select("city", F.col("window.start").alias("minute_start"), "readings")),
    _summed_by(("city", "minute_start"), "readings"), ("city", "minute_start"))


#: Estimated distinct shop users per UTC day of event time, from mergeable HyperLogLog
#: sketches, and the exact count of distinct messages that day.
APPROX_DAILY_ACTIVE_USERS = Counter(
    lambda messages: _timed(messages, "user_id"),
    lambda rows: (rows.groupBy(F.to_date("ts").alias("day"))
                  .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"), F.count(F.lit(1)).alias("events"))),
    lambda counts: (counts.groupBy("day")
                    .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
                         F.sum("events").alias("events"))),
    ("day",),
    lambda counts: counts.groupBy("day").agg(F.hll_union_agg("users").alias("users"), F.sum("events").alias("events")))
