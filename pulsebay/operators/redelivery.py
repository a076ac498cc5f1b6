"""Events stored more than once: a redelivered message is stored again, with another ``inserted_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebay.operators.shop import row_fingerprint

#: When a row was stored; copies of one event differ in nothing else.
STORED_AT = "inserted_at"


def event_columns(events: DataFrame) -> list[str]:
    """The columns in which copies of one event agree."""
    return [c for c in events.columns if c != STORED_AT]


def with_fingerprint(events: DataFrame, name: str = "_event") -> DataFrame:
    """Add a 128-bit fingerprint of the event, whenever it was stored."""
    nested = {f.name: F.to_json(F.col(f.name)) for f in events.schema.fields
              if f.dataType.typeName() in ("struct", "array", "map")}
    flat = events.withColumns({f"_flat_{c}": text for c, text in nested.items()})
    columns = [f"_flat_{c}" if c in nested else c for c in event_columns(events)]
    return flat.withColumn(name, row_fingerprint(columns)).drop(*[f"_flat_{c}" for c in nested])


def each_once(events: DataFrame, **columns: Column) -> DataFrame:
    """One row per event with the given columns.

    Only these columns and the fingerprint are shuffled, after repeats within a task have gone."""
    narrow = with_fingerprint(events).select("_event", *[c.alias(name) for name, c in columns.items()])
    return narrow.distinct().drop("_event")


def clean_table(events: DataFrame) -> DataFrame:
    """Each event once, with the earliest ``inserted_at``, its number of ``copies``, and whether
    it is ``conflicting``: another event has the same ``event_id``.

    An id is shared by different events if its smallest and largest fingerprints differ, so
    ids are judged by an aggregate that combines map-side, however often one id occurs."""
    once = (events.groupBy(*event_columns(events))
            .agg(F.min(STORED_AT).alias(STORED_AT), F.count(F.lit(1)).alias("copies")))
    marks = with_fingerprint(events).select(F.col("event_id").alias("_id"), "_event.h1", "_event.h2")
    shared = (marks.groupBy("_id")
              .agg(((F.min("h1") != F.max("h1")) | (F.min("h2") != F.max("h2"))).alias("conflicting"))
              .where("conflicting"))
    return (once.join(shared, F.col("event_id").eqNullSafe(F.col("_id")), "left")
            .select(*events.columns, "copies", F.coalesce("conflicting", F.lit(False)).alias("conflicting")))
