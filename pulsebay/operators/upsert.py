"""Field-wise upsert of keyed documents, as a single aggregation.

A stored document is updated by later messages field by field: each field keeps the
value of the last-arriving message that carried it, an explicit null overwrites,
a nested object is replaced whole, and fields no message carried stay NULL. Keeping
the latest row instead would lose fields that a later message omitted.

Rows are in *change form*: key columns, and for every field ``f`` its value and
``seq_f``, the arrival order of the message it came from (NULL when the message did
not carry ``f``). Merging is ``groupBy(key)`` with ``max_by(f, seq_f)`` and
``max(seq_f)``. The result is again in change form, so merging is associative: the
merged table plus new changes, merged, equals merging all changes at once. Both
aggregates are partially combined before the shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_changes(rows: DataFrame, keys: Sequence[str], fields: Sequence[str],
               seq: str = "seq") -> DataFrame:
    """Change form of message rows with ``has_<field>`` flags and an arrival ``seq``."""
    return rows.select(
        *keys,
        *[F.col(f) for f in fields],
        *[F.when(F.col(f"has_{f}"), F.col(seq)).alias(f"seq_{f}") for f in fields],
    )


def merge_changes(changes: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per key with each field's last-arriving value, in change form."""
    aggs = []
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.col(f"seq_{f}")).alias(f))
        aggs.append(F.max(F.col(f"seq_{f}")).alias(f"seq_{f}"))
    return changes.groupBy(*keys).agg(*aggs)


def finish(merged: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The merged documents without their arrival orders."""
    return merged.select(*keys, *fields)
