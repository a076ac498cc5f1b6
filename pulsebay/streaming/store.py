"""Folders that streaming jobs write: one sub-folder per micro-batch.

A micro-batch writes to a folder named by its batch id with overwrite, so a batch
re-run after a failure replaces its own output instead of adding to it; together
with the query checkpoint this gives exactly-once results. Readers list the folder
through the Hadoop file system of the path, so any shared store works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def _numbers(spark: SparkSession, base: str, prefix: str) -> list[int]:
    """Numbers of the ``prefix=N`` sub-folders of ``base``, ascending, from one listing."""
    fs, p = _fs(spark, base)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(prefix + "="))


def _complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def has_batches(spark: SparkSession, base: str, below: int | None = None) -> bool:
    """Whether ``base`` holds a complete batch, numbered under ``below`` if given."""
    return any(_complete(spark, f"{base}/batch_id={n}") for n in _numbers(spark, base, "batch_id")
               if below is None or n < below)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")


def read_batches(spark: SparkSession, base: str, empty: DataFrame) -> DataFrame:
    """All batches written under ``base``, or ``empty`` when none was."""
    if not has_batches(spark, base):
        return empty
    return spark.read.parquet(base).drop("batch_id").select(*empty.columns)
