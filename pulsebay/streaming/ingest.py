"""Streaming ingest jobs: topic messages to stored tables.

Every job reads a topic stream, drops repeated captures of one message, classifies
each message once, and in ``foreachBatch`` writes accepted rows to the table and
rejected ones, with their reason, to a quarantine. Shop and mobile events are
appended without deduplication by event id. Sensor readings and aircraft records
are upserted field by field (``operators.upsert``): their accepted changes go to a log whose older
batches are merged (``folded``), and readers merge what it holds, so late or replayed messages
apply in arrival order whatever batch they come in, and a merge that is cut off loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsebay.operators import ingest as ing
from pulsebay.operators.upsert import finish, merge_changes, to_changes
from pulsebay.streaming import store
from pulsebay.streaming.folded import FoldedLog

MESSAGE_ID = ["topic", "partition", "offset"]
SEEN = "topic string, partition int, offset long"


@dataclass(frozen=True)
class JobFolders:
    """Where one ingest job keeps its table, quarantine, change log and checkpoint."""
    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def start_batches(stream: DataFrame, folders: JobFolders, handler, available_now: bool,
                  processing_time: str | None) -> StreamingQuery:
    """Hand each micro-batch and its number to ``handler``."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", folders.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "raw", "reject_reason"]


def unseen_messages(batch: DataFrame, seen: FoldedLog, batch_id: int) -> DataFrame:
    """The batch's messages, each once, minus those that earlier batches left in ``seen``.

    Repeats inside the batch are dropped by an aggregate that combines map-side. Stored ids are read
    within the batch's overall offset range (which Parquet statistics can prune), then matched to
    each topic partition's range through a broadcast of the per-partition bounds (one row per
    topic partition). A batch never reads its own ids, so a re-run batch sees the same input. No
    message id is kept in the state store."""
    spark, rows = batch.sparkSession, batch.dropDuplicates(MESSAGE_ID)
    if not batch_id:
        return rows
    bounds = rows.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"),
                                                    F.max("offset").alias("_hi"))
    # One row per topic partition in the batch, not per message.
    limits = bounds.collect()
    if not limits:
        return rows
    lo, hi = min(r["_lo"] for r in limits), max(r["_hi"] for r in limits)
    ranges = F.broadcast(spark.createDataFrame(limits, bounds.schema))
    ids = seen.read(spark.createDataFrame([], SEEN), before=batch_id).where(F.col("offset").between(F.lit(lo), F.lit(hi)))
    in_range = (ids.join(ranges, ["topic", "partition"])
                .where(F.col("offset").between(F.col("_lo"), F.col("_hi"))).select(*MESSAGE_ID))
    return rows.join(in_range, MESSAGE_ID, "left_anti")


def seen_log(folder: str) -> FoldedLog:
    """Ids of the messages a job has stored, in offset order so that ranges skip row groups."""
    return FoldedLog(folder, lambda ids: ids.select(*MESSAGE_ID).sortWithinPartitions(*MESSAGE_ID))


def append_batches(folders: JobFolders, classify: Callable[[DataFrame, Column | None], DataFrame],
                   now: Column | None = None) -> Callable[[DataFrame, int], None]:
    """A handler that appends a batch's accepted messages to ``folders.table`` and quarantines the
    rest; a message captured more than once is stored once (``unseen_messages``)."""
    seen = seen_log(folders.seen)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = classify(unseen_messages(batch, seen, batch_id), now).persist()
        store.write_batch(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                          folders.table, batch_id)
        store.write_batch(rows.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                          folders.quarantine, batch_id)
        seen.append(rows.select(*MESSAGE_ID), batch_id)
        rows.unpersist()

    return handle


def start_append_ingest(stream: DataFrame, folders: JobFolders,
                        classify: Callable[[DataFrame, Column | None], DataFrame],
                        now: Column | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append a topic stream to a table (``append_batches``)."""
    return start_batches(stream, folders, append_batches(folders, classify, now), available_now, processing_time)


def start_shop_ingest(stream: DataFrame, folders: JobFolders, **kw) -> StreamingQuery:
    """Shop topic to the shop table: decode, check keys, conform, validate, enrich, append."""
    return start_append_ingest(stream, folders, ing.classify_shop, **kw)


def start_mobile_ingest(stream: DataFrame, folders: JobFolders, **kw) -> StreamingQuery:
    """Mobile topic to the mobile table, mapping producer names and flagging crashes."""
    return start_append_ingest(stream, folders, ing.classify_mobile, **kw)


SENSOR_KEYS = ("sensor_id", "timestamp")


def changes_log(folders: JobFolders, keys: Sequence[str], fields: Sequence[str]) -> FoldedLog:
    """Changes of an upserted table. Folding merges them field by field, so the oldest, largest
    folder holds the table as of an earlier batch."""
    return FoldedLog(folders.changes, lambda changes: merge_changes(changes, keys, fields))


def start_sensor_ingest(stream: DataFrame, folders: JobFolders, now: Column | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Sensor topic upserted field by field into the reading table keyed by
    (sensor id, timestamp text). A message applied twice changes nothing, so repeats
    are only dropped within each batch, map-side."""
    changes = changes_log(folders, SENSOR_KEYS, ing.SENSOR_FIELDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ing.classify_sensors(batch.dropDuplicates(MESSAGE_ID), now).persist()
        accepted = rows.where(F.col("reject_reason").isNull())
        store.write_batch(rows.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                          folders.quarantine, batch_id)
        changes.append(to_changes(accepted, SENSOR_KEYS, ing.SENSOR_FIELDS), batch_id)
        rows.unpersist()

    return start_batches(stream, folders, handle, available_now, processing_time)


def outcome_counts(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Messages per outcome over all batches of a job that logs outcomes."""
    if not store.has_batches(spark, folders.outcomes):
        return spark.createDataFrame([], "outcome string, count long")
    return spark.read.parquet(folders.outcomes).groupBy("outcome").count()


def read_upserted(folders: JobFolders, keys: Sequence[str], fields: Sequence[str],
                  no_rows: DataFrame) -> DataFrame:
    """The table as of the last batch. ``no_rows`` is an empty frame of classified messages."""
    changes = changes_log(folders, keys, fields).read(to_changes(no_rows, keys, fields))
    return finish(merge_changes(changes, keys, fields), keys, fields)


AIRCRAFT_KEY = "doc_key"
AIRCRAFT_DOC_FIELDS = ing.AIRCRAFT_FIELDS + ing.AIRCRAFT_META


def aircraft_key() -> Column:
    """Document key: the event id when it is a non-empty string, else the triple
    (mode S code, registration, event time), with nulls equal."""
    eid = F.when(F.col("text_id") != F.lit(""), F.col("text_id"))
    null_s = F.lit(None).cast("string")
    return F.when(eid.isNotNull(), F.struct(
        F.lit(1).alias("tier"), eid.alias("event_id"), null_s.alias("mode_s"),
        null_s.alias("registration"), F.lit(None).cast("bigint").alias("event_timestamp"))
    ).otherwise(F.struct(
        F.lit(2).alias("tier"), null_s.alias("event_id"), F.col("mode_s").alias("mode_s"),
        F.col("registration").alias("registration"), F.col("event_timestamp").alias("event_timestamp")))


def start_aircraft_upsert(stream: DataFrame, folders: JobFolders, source: str = ing.AIRCRAFT_SOURCE,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Raw-topic envelopes of one source, flattened and upserted field by field into
    the aircraft table; every message's outcome (processed, skipped or error) goes
    to ``folders.outcomes``, once per message (``outcome_counts`` sums them)."""

    seen, changes = seen_log(folders.seen), changes_log(folders, [AIRCRAFT_KEY], AIRCRAFT_DOC_FIELDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = ing.classify_envelopes(unseen_messages(batch, seen, batch_id), source).persist()
        store.write_batch(docs.select(*MESSAGE_ID, "outcome"), folders.outcomes, batch_id)
        seen.append(docs.select(*MESSAGE_ID), batch_id)
        processed = docs.where(F.col("outcome") == F.lit("processed")).withColumn(AIRCRAFT_KEY, aircraft_key())
        changes.append(to_changes(processed, [AIRCRAFT_KEY], AIRCRAFT_DOC_FIELDS), batch_id)
        docs.unpersist()

    return start_batches(stream, folders, handle, available_now, processing_time)
