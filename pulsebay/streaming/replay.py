"""Replaying a captured topic from a point in time, or from given offsets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsebay.sources.offsets import stream_ranges
from pulsebay.sources.topics import read_feed
from pulsebay.streaming.ingest import MESSAGE_ID

#: Messages of a partition for which one batch is enough, and how many batches a replay takes at most, as
#: each reads the captured topic again. The gaps between offsets may be wide, so offsets don't count.
STEP, BATCHES = 1_000_000, 8


def replay_bounds(feed: DataFrame, since: dt.datetime | None = None,
                  offsets: Mapping[int, int] | None = None) -> tuple[dict[int, int], dict[int, int], int]:
    """Where the replay of each partition begins, the offset after its last message, and the most messages of one.

    It begins at the smallest offset stored at ``since`` or later, or at the partition's entry in
    ``offsets``. Partitions without either are left out. One row per partition reaches the driver."""
    early = F.min("offset") if since is None else F.min(F.when(F.col("msg_ts") >= F.lit(since), F.col("offset")))
    rows = feed.groupBy("partition").agg(early.alias("first"), (F.max("offset") + 1).alias("end"),
                                         F.count("*").alias("messages")).collect()
    first = {r.partition: r.first for r in rows} if offsets is None else offsets
    return ({r.partition: first[r.partition] for r in rows if first.get(r.partition) is not None},
            {r.partition: r.end for r in rows}, max((r.messages for r in rows), default=0))


def start_replay(spark: SparkSession, root: str, topic: str, checkpoint: str,
                 deliver: Callable[[DataFrame, int], None], since: dt.datetime | None = None,
                 offsets: Mapping[int, int] | None = None, step: int | None = None) -> StreamingQuery:
    """Hand the messages of ``topic`` to ``deliver`` in batches, with the number of the batch.
    A batch covers at most ``step`` offsets of each partition, if given.

    From its starting offset on, every message counts, whatever its time; a message captured twice
    comes once. Started again with the same ``checkpoint``, a replay goes on behind the last batch that
    ``deliver`` finished; a batch that was cut off comes again with the same number and messages, so
    writing it under its number loses and repeats nothing. The handlers of ingest jobs can be
    given as ``deliver`` to rebuild their tables. The stream covers what is stored when it starts and
    then waits; ``processAllAvailable`` tells when it is through."""
    # A zone makes the instant independent of where the driver runs.
    if since is not None and since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    first, end, messages = replay_bounds(read_feed(spark, root, [topic]), since, offsets)

    if step is None:
        batches = min(BATCHES, messages // STEP + 1)
        step = max([1, *(-(-(end[p] - o) // batches) for p, o in first.items())])

    def handle(ranges: DataFrame, batch_id: int) -> None:
        rows = ranges.collect()
        wanted = F.broadcast(ranges.sparkSession.createDataFrame(rows, ranges.schema)).alias("wanted")
        low, high = min((r.first for r in rows), default=0), max((r.end for r in rows), default=0)
        stored = (read_feed(ranges.sparkSession, root, [topic]).where((F.col("offset") >= low) & (F.col("offset") < high))
                  .alias("message"))
        inside = ((F.col("message.partition") == F.col("wanted.partition")) & (F.col("offset") >= F.col("wanted.first"))
                  & (F.col("offset") < F.col("wanted.end")))
        deliver(stored.join(wanted, inside, "left_semi").dropDuplicates(MESSAGE_ID), batch_id)

    return (stream_ranges(spark, first, end, step).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).start())


def finish_replay(query: StreamingQuery) -> None:
    """Wait until all stored messages are delivered, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
