"""A streaming source of offset ranges: which messages of a captured topic come next.

Each batch holds one row per topic partition with the offsets to read, at most ``step`` of them.
The checkpoint keeps where every partition stands, so a stream that stops goes on at the next
offset, also within a file. The messages themselves are read by whoever handles the batch, with
a filter that Parquet statistics can use; only ranges pass through this source.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

SOURCE = "topic_offset_ranges"
Offsets = dict[str, int]


class _RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, first: Offsets, end: Offsets, step: int) -> None:
        self.first, self.end, self.step = first, end, step

    def initialOffset(self) -> Offsets:
        return self.first

    def read(self, start: Offsets) -> tuple[Iterator[tuple], Offsets]:
        # A partition that is new since the stream began starts at its own first offset.
        at = {**self.first, **start}
        reached = {p: max(at[p], min(at[p] + self.step, self.end.get(p, at[p]))) for p in at}
        return self.readBetweenOffsets(start, reached), reached

    def readBetweenOffsets(self, start: Offsets, end: Offsets) -> Iterator[tuple]:
        at = {**self.first, **start}
        return iter([(int(p), at[p], end[p]) for p in sorted(end) if end[p] > at[p]])


class OffsetRanges(DataSource):
    """Options: ``first`` and ``end`` (JSON objects of partition to offset, end exclusive) and ``step``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE

    def schema(self) -> str:
        return "partition int, first long, end long"

    def simpleStreamReader(self, schema) -> _RangeReader:
        return _RangeReader(json.loads(self.options["first"]), json.loads(self.options["end"]), int(self.options["step"]))


def stream_ranges(spark: SparkSession, first: Mapping[int, int], end: Mapping[int, int], step: int) -> DataFrame:
    """A stream of offset ranges from ``first`` to before ``end`` of each partition."""
    spark.dataSource.register(OffsetRanges)
    return (spark.readStream.format(SOURCE).option("first", json.dumps({str(p): o for p, o in first.items()}))
            .option("end", json.dumps({str(p): o for p, o in end.items()})).option("step", str(step)).load())
