"""Session settings the jobs rely on, and the shared work folder for written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def apply_settings(spark: SparkSession) -> None:
    """Event times are UTC; hour, date and text formats are taken in UTC. Of a key that a
    JSON object repeats, the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, change logs and materialised tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without one gets a fresh folder of its own;
    a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; streaming jobs keep "
            "their checkpoints and tables there"
        )
    local = tempfile.mkdtemp(prefix="pulsebay-")
    sc.setCheckpointDir(local)
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
