"""Topic sources with broker columns ``topic, partition, offset, key, value, msg_ts``.

A captured topic is a Parquet file or folder with these columns; a live one is Kafka.
Both give the same frame, batch or streaming, so ingest code does not care which."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.sources.schemas import FEED_MESSAGES


def _topic_filter(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def read_feed(spark: SparkSession, root: str, topics: Sequence[str] | None = None,
              name: str = "feed_messages") -> DataFrame:
    """Batch read of captured topic messages, filtered to ``topics``."""
    df = spark.read.schema(FEED_MESSAGES).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return _topic_filter(df, topics)


def stream_path(root: str, name: str) -> str:
    """A path that a file stream accepts for a table stored as one file or as a folder of parts.

    The braces make it a pattern, which may match files; a plain path must be a folder."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def stream_feed(spark: SparkSession, root: str, topics: Sequence[str] | None = None,
                name: str = "feed_messages", max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Streaming read of captured topic files in ``root`` named ``name.parquet``.

    New files matching the name are picked up as they land; the query checkpoint
    records which files were read, so a restart resumes without re-reading them."""
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _topic_filter(reader.parquet(stream_path(root, name)), topics)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Streaming read of live Kafka topics as the same broker columns.

    Needs the Spark Kafka connector on the classpath. Offsets are tracked in the
    query checkpoint, so a restart resumes where the last committed batch ended."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"),
    )
