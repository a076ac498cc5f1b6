"""A log of what a stream's batches wrote, whose readers open few folders however long it runs.

Each batch writes a folder. When ten are full they are folded into one, ten of those into the next,
and so on. Which folders hold the batches before a given one follows from its number alone, so
nothing is listed: a million batches lie in at most 54 folders. Folding again after a failure writes
the same folder again. Folded folders stay until whoever runs the job removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsebay.streaming.store import exists

FOLD = 10


@dataclass(frozen=True)
class FoldedLog:
    """``fold`` makes the rows of several folders into those of one with the same meaning."""
    folder: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _unit(self, batches: int, number: int) -> str:
        return f"{self.folder}/batches={batches}/number={number}"

    def units(self, before: int) -> list[str]:
        """The folders that hold all batches numbered below ``before``, each batch once."""
        size, found, start = 1, [], 0
        while size * FOLD <= before:
            size *= FOLD
        while size:
            while start + size <= before:
                found.append(self._unit(size, start // size))
                start += size
            size //= FOLD
        return found

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store what batch ``batch_id`` wrote and return it as stored."""
        rows.write.mode("overwrite").parquet(self._unit(1, batch_id))
        spark, size = rows.sparkSession, FOLD
        while (batch_id + 1) % size == 0:
            number = batch_id // size
            parts = [self._unit(size // FOLD, number * FOLD + i) for i in range(FOLD)]
            self.fold(spark.read.schema(rows.schema).parquet(*parts)).write.mode("overwrite").parquet(self._unit(size, number))
            size *= FOLD
        return spark.read.schema(rows.schema).parquet(self._unit(1, batch_id))

    def read(self, empty: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those numbered below ``before``; ``empty`` has their columns."""
        spark = empty.sparkSession
        units = self._complete(spark)[0] if before is None else self.units(before)
        return spark.read.schema(empty.schema).parquet(*units) if units else empty

    def count(self, spark: SparkSession) -> int:
        """How many batches are stored."""
        return self._complete(spark)[1]

    def _complete(self, spark: SparkSession) -> tuple[list[str], int]:
        """Folders that hold all batches stored so far, and their number. Where folding was cut off,
        they are the ones that it read."""
        size, found, start = 1, [], 0
        while exists(spark, f"{self._unit(size * FOLD, 0)}/_SUCCESS"):
            size *= FOLD
        while size:
            while exists(spark, f"{(unit := self._unit(size, start // size))}/_SUCCESS"):
                found.append(unit)
                start += size
            size //= FOLD
        return found, start
