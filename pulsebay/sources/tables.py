"""Readers of stored tables and raw inputs in a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulsebay.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema, optionally projected.

    The projection and any later filters reach the Parquet scan (``ReadSchema`` and
    ``PushedFilters`` in the plan)."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str]) -> DataFrame:
    """Projected scan of a stored table: every row, only ``columns``, values unchanged."""
    return read_table(spark, root, name, columns)
