"""Export and layout jobs: CSV export of the shop table and the clustered rewrite."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.functions import event_ts
from pulsebay.operators.dashboard import prepare_event_time
from pulsebay.operators.layout import write_for_lookups
from pulsebay.plans.common import event_ts_sql
from pulsebay.session import run_folder, apply_settings
from pulsebay.sources import read_table
from pulsebay.sources.sinks import CLUSTER_KEYS, export_csv, read_csv_text, write_clustered
from pulsebay.streaming.store import exists, size_of

# Stored bytes per task of the clustered rewrite.
LAYOUT_BYTES_PER_PARTITION = 128 * 1024 * 1024

# Columns the export job reports from the read-back file.
EXPORT_COLUMNS = ("event_id", "user_id", "event_type", "timestamp", "product_name",
                  "total_amount", "amount")

# Table names under which the clustered rewrite reports its tables.
LAYOUT_NAMES = (("shop_events", "shop_events"), ("sensor_readings", "sensor_readings"),
                ("mobile_events", "mobile_events"))


def shop_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the whole shop table, then return the file read back as text."""
    apply_settings(spark)
    shop = read_table(spark, root, "shop_events")
    path = export_csv(shop, run_folder(spark, "shop_csv_export"), "shop_events")
    if path is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS))
    return read_csv_text(spark, path).select(*EXPORT_COLUMNS)


DASHBOARD_COLUMNS = ("event_id", "user_id", "event_type", "timestamp", "product_name", "inserted_at",
                     "hour", "date")


def dashboard_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export shop events with a readable time, newest first, with hour and date; then
    return the file read back as text."""
    apply_settings(spark)
    shop = read_table(spark, root, "shop_events")
    time = F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    events = prepare_event_time(shop).rows
    rows = events.orderBy(F.desc("ts")).withColumn("timestamp", time).select(*shop.columns, "hour", "date")
    path = export_csv(rows, run_folder(spark, "dashboard_csv_export"), "ecommerce_events", unsorted=events)
    if path is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in DASHBOARD_COLUMNS))
    return read_csv_text(spark, path).select(*DASHBOARD_COLUMNS)


DASHBOARD_CSV_EXPORT_SQL = f"""
SELECT event_id, user_id, event_type, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", product_name,
       inserted_at, hour(ts)::VARCHAR AS hour, strftime(ts, '%Y-%m-%d') AS date
FROM (SELECT *, {event_ts_sql()} AS ts FROM shop_events) WHERE ts IS NOT NULL
"""


def clustered_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the three event tables by event date and sort keys, then count rows
    per table and date in what was written."""
    apply_settings(spark)
    base = run_folder(spark, "clustered_layout")
    out = None
    for label, name in LAYOUT_NAMES:
        path = f"{base}/{name}"
        size = size_of(spark, f"{root.rstrip('/')}/{name}.parquet")
        tasks = max(1, math.ceil(size / LAYOUT_BYTES_PER_PARTITION))
        table = read_table(spark, root, name)
        write_clustered(table, path, CLUSTER_KEYS[name], partitions=tasks)
        written = table.schema.add("event_date", "date")
        counts = (spark.read.schema(written).parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(label).alias("table_name"), "event_date", "rows")) if exists(spark, path) else None
        if counts is not None:
            out = counts if out is None else out.unionByName(counts)
    return out


CLUSTERED_LAYOUT_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, ({event_ts_sql()})::DATE AS event_date, count(*) AS rows "
    f"FROM {name} GROUP BY 2" for label, name in LAYOUT_NAMES)


def shop_lookup_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the shop table anew, laid out for lookups by user, event type, time and product, and read it back."""
    apply_settings(spark)
    shop, path = read_table(spark, root, "shop_events"), f"{run_folder(spark, 'shop_lookup_layout')}/shop_events"
    tasks = max(1, math.ceil(size_of(spark, f"{root.rstrip('/')}/shop_events.parquet") / LAYOUT_BYTES_PER_PARTITION))
    write_for_lookups(shop, path, {"user": F.col("user_id"), "type": F.col("event_type"),
                                   "time": F.unix_micros(event_ts("timestamp")), "product": F.col("product_name")}, tasks)
    return spark.read.schema(shop.schema).parquet(path).select(
        "event_id", "user_id", "event_type", "timestamp", "product_name", "inserted_at")


SHOP_LOOKUP_LAYOUT_SQL = 'SELECT event_id, user_id, event_type, "timestamp", product_name, inserted_at FROM shop_events'
