"""Streaming jobs read a table alike whether it is one file or a folder of part files."""

import os

import pytest

from pulsebay.plans import exports, streams
from pulsebay.sources.schemas import FEED_MESSAGES, TABLES


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("feed_messages", "api_requests"):
        source = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        source.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [streams.shop_ingest, streams.sensor_ingest, streams.topic_throughput_per_minute,
                                 streams.ingest_outcomes])
def test_folders_and_files_give_equal_rows(spark, data_dir, folder, job):
    whole = job(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert whole and sorted(map(str, job(spark, folder).collect())) == sorted(map(str, whole))


def test_tables_without_rows(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([], FEED_MESSAGES).write.parquet(f"{root}/feed_messages.parquet")
    for name in ("shop_events", "sensor_readings", "mobile_events"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    assert streams.sensor_ingest(spark, root).collect() == []
    assert streams.aircraft_upsert(spark, root).collect() == []
    assert exports.clustered_layout(spark, root).collect() == []
