"""Sinks: topic records to Kafka or to files with broker columns, CSV export, and
tables rewritten in a layout for lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.streaming.store import exists

# Topic partitions a file sink spreads records over by key.
TOPIC_PARTITIONS = 3


def topic_file_records(records: DataFrame, partitions: int = TOPIC_PARTITIONS, start: int = 0) -> DataFrame:
    """Records with broker columns, as a broker would store them: the topic
    partition from the key's hash (so one key stays in one partition), offsets from
    ``start`` that are unique and rise within each writing task, with gaps, and the write time.
    Records are not moved between tasks, so a large topic is written in parallel."""
    part = F.pmod(F.hash(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions))
    return records.select(
        "topic", part.cast("int").alias("partition"), (F.monotonically_increasing_id() + start).alias("offset"),
        "key", "value", F.current_timestamp().alias("msg_ts"))


def write_topic_files(records: DataFrame, path: str, partitions: int = TOPIC_PARTITIONS) -> None:
    """Append records to a captured-topic folder readable by ``sources.stream_feed``.

    Offsets go on after the highest one stored, so earlier messages keep theirs for themselves."""
    spark, start = records.sparkSession, 0
    if exists(spark, path):
        last = spark.read.schema("offset long").parquet(path).agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    topic_file_records(records, partitions, start).write.mode("append").parquet(path)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, so later uses of the result
    do not recompute it (and a lost executor does not recompute it either)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish records to Kafka (needs the Spark Kafka connector)."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, folder: str, name: str, now: dt.datetime | None = None,
               unsorted: DataFrame | None = None) -> str | None:
    """Write ``df`` as CSV with a header to ``folder/name_yyyyMMdd_HHmmss``.

    Quotes inside fields are doubled, spaces kept, null written as an empty field,
    nested columns as JSON text. Nothing is written for empty input (None returned).

    For a sorted ``df``, give its rows before the sort as ``unsorted``: whether there are any shows there
    in the first rows read, while the first row of a sorted frame is known only after reading all."""
    if (df if unsorted is None else unsorted).isEmpty():
        return None
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")
    path = f"{folder.rstrip('/')}/{name}_{stamp}"
    flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() in ("struct", "array", "map") else F.col(f.name)
                       for f in df.schema.fields])
    flat.write.options(**CSV_OPTIONS).csv(path)
    return path


# Reading back: only an unquoted empty field is null, a quoted one ("") is empty text.
# The reader compares fields with ``nullValue`` after unquoting, so it is set to a
# character that CSV text from these tables does not contain.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def read_csv_text(spark, path: str) -> DataFrame:
    """A CSV export read back with every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


# Sort keys of each table within its date partitions.
CLUSTER_KEYS = {
    "shop_events": ("user_id",),
    "sensor_readings": ("city", "sensor_type"),
    "mobile_events": ("platform", "app_version"),
}


def write_clustered(df: DataFrame, path: str, sort_by: Sequence[str],
                    partitions: int | None = None) -> None:
    """Rewrite a table partitioned by UTC event date and sorted within files by
    ``sort_by`` then time, so date filters prune folders and lookups by the sort
    keys skip row groups. Rows are range-partitioned on (date, keys, time): a big
    date spreads over many tasks instead of landing in one."""
    ts = event_ts("timestamp")
    laid = df.withColumn("event_date", F.to_date(ts)).withColumn("_ts", ts)
    order = ["event_date", *sort_by, "_ts"]
    ranged = (laid.repartitionByRange(partitions, *order) if partitions
              else laid.repartitionByRange(*order))
    (ranged.sortWithinPartitions(*order).drop("_ts")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))
