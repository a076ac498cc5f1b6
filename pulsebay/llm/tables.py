"""Reading corpus tables and writing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebay.session import run_folder


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    This ends its lineage: later steps read files that outlive any executor."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
