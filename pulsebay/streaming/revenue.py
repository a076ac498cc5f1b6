"""Shop revenue per minute while purchases stream in.

A minute closes when purchases have come whose event time lies ``lateness`` behind its end. It is
then published once, and again, as a correction, whenever late purchases change it.
Every trigger also publishes the running totals and how far minutes are closed; the next one goes
on from there, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsebay.functions import event_ts
from pulsebay.operators import ingest as ing
from pulsebay.streaming import store
from pulsebay.streaming.counters import Counter, count_batches, counts_log
from pulsebay.streaming.ingest import MESSAGE_ID, JobFolders, start_batches

TOTALS = "closed_until long, purchases long, revenue double"


def _purchases(messages: DataFrame) -> DataFrame:
    minute = F.date_trunc("minute", event_ts("timestamp")).alias("minute")
    return (ing.classify_shop(messages).where("reject_reason is null and event_type = 'purchase'")
            .select(*MESSAGE_ID, minute, F.coalesce("amount", F.lit(0.0)).alias("amount")).where("minute is not null"))


#: Purchases that the shop table accepts and their revenue, per minute of event time.
REVENUE_PER_MINUTE = Counter(
    _purchases,
    lambda rows: rows.groupBy("minute").agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue")),
    lambda counts: counts.groupBy("minute").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")),
    ("minute",))


def start_live_revenue(stream: DataFrame, folder: str, lateness: int = 3600, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Publish revenue per minute of a shop topic stream, under the number of each batch:

    - ``published``: ``minute``, its ``purchases`` and ``revenue`` so far, and ``kind``, which is ``closed``
      the first time and ``correction`` after that;
    - ``totals``: purchases and revenue of the whole stream, and ``closed_until``, the second (since 1970)
      before which minutes are closed.

    ``lateness`` is in seconds. Messages captured twice count once."""
    count, log = count_batches(REVENUE_PER_MINUTE, folder), counts_log(REVENUE_PER_MINUTE, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, count(batch, batch_id)
        last = (spark.read.schema(TOTALS).parquet(f"{folder}/totals/batch_id={batch_id - 1}").first() if batch_id
                else None)
        new = counts.agg(F.max(F.unix_seconds("minute")).alias("newest"), F.sum("purchases").alias("purchases"),
                         F.sum("revenue").alias("revenue")).first()
        before = last.closed_until if last else 0
        until = before if new.newest is None else max(before, new.newest - new.newest % 60 - lateness)
        closed = F.col("minute") < F.timestamp_seconds(F.lit(before))
        totals = log.read(counts.limit(0), before=batch_id + 1)
        changed = totals.join(counts.where(closed).select("minute"), "minute", "left_semi")
        closing = totals.where(~closed & (F.col("minute") < F.timestamp_seconds(F.lit(until))))
        published = (REVENUE_PER_MINUTE.total(closing).withColumn("kind", F.lit("closed"))
                     .unionByName(REVENUE_PER_MINUTE.total(changed).withColumn("kind", F.lit("correction"))))
        store.write_batch(published, f"{folder}/published", batch_id)
        row = (until, (last.purchases if last else 0) + (new.purchases or 0), (last.revenue if last else 0.0) + (new.revenue or 0.0))
        store.write_batch(spark.createDataFrame([row], TOTALS), f"{folder}/totals", batch_id)

    return start_batches(stream, JobFolders(folder), handle, available_now, processing_time)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed minute as last published."""
    latest = F.max_by(F.struct("purchases", "revenue"), "batch_id").alias("latest")
    return spark.read.parquet(f"{folder}/published").groupBy("minute").agg(latest).select("minute", "latest.*")
