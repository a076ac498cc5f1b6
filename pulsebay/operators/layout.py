"""One table layout for lookups by several columns, alone or combined.

Rows are sorted by their place on a space-filling curve (a Z-order): the bits of all lookup columns' ranks,
interleaved. Rows near each other on the curve are near in every column, so each row group spans a
small range of all of them, and a filter on any skips most row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of each column on the curve: rows are told apart in up to 2**BITS ranges of its values.
BITS = 10


def range_bounds(rows: DataFrame, keys: Mapping[str, Column], bits: int = BITS, rows_sampled: int = 100_000) -> dict[str, list]:
    """Values that split each key into at most ``2**bits`` ranges of about equal numbers of rows.

    They come from a random sample of about ``rows_sampled`` rows, which is what reaches the driver. The
    sample only decides how even the ranges are, not which rows are written."""
    total = rows.count()
    share = min(1.0, rows_sampled / max(total, 1))
    sample = rows.sample(share, seed=11) if share < 1 else rows
    found = sample.select(*[F.array_sort(F.collect_list(key)).alias(name) for name, key in keys.items()]).first()
    bounds = {}
    for name in keys:
        values = found[name]
        step = (len(values) >> bits) + 1
        bounds[name] = sorted(set(values[step::step]))[:(1 << bits) - 1]
    return bounds


def rank(key: Column, bounds: list) -> Column:
    """In which range a value lies, counted from 1; 0 for null. A binary search in the bounds."""
    if not bounds:
        return F.when(key.isNull(), 0).otherwise(1)
    known, steps = F.array(*map(F.lit, bounds)), len(bounds).bit_length()

    def halve(at: Column, step: Column) -> Column:
        further = at + step
        reached = (further <= len(bounds)) & (F.get(known, further - 1) <= key)
        return F.when(reached, further).otherwise(at)

    found = F.aggregate(F.array(*[F.lit(1 << i) for i in reversed(range(steps))]), F.lit(0), halve)
    return F.when(key.isNull(), 0).otherwise(found + 1)


def curve(ranks: list[Column], bits: int = BITS) -> Column:
    """The place on the curve: bits of all ranks in turn, highest first. Ranks have ``bits + 1`` bits."""
    place = F.lit(0).cast("long")
    for bit in reversed(range(bits + 1)):
        for one in ranks:
            place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(one.cast("long"), bit).bitwiseAND(F.lit(1)))
    return place


def on_curve(rows: DataFrame, keys: Mapping[str, Column], bounds: Mapping[str, list]) -> DataFrame:
    """Add ``_place``, where each row lies on the curve.

    Keys become columns before they are ranked: within the search for its rank, a key such as a
    parsed time would be computed again at every step."""
    # A key with few values takes part with its few bits from the top of the curve on.
    free = {name: BITS + 1 - (len(bounds[name]) + 1).bit_length() for name in keys}
    keyed = rows.select("*", *[key.alias(f"_key_{name}") for name, key in keys.items()])
    ranked = keyed.select("*", *[F.shiftleft(rank(F.col(f"_key_{name}"), bounds[name]), free[name]).alias(f"_rank_{name}")
                                 for name in keys])
    return (ranked.withColumn("_place", curve([F.col(f"_rank_{name}") for name in keys]))
            .drop(*[f"_{part}_{name}" for part in ("key", "rank") for name in keys]))


def write_for_lookups(rows: DataFrame, path: str, keys: Mapping[str, Column], partitions: int | None = None,
                      row_group_bytes: int = 32 << 20) -> None:
    """Write all ``rows`` to ``path``, laid out for filters on any of ``keys`` (at most five).

    Values stay as they are; nulls of a key lie together. Rows are spread over tasks by ranges of the
    curve. Rows that are equal in all keys can fill several files: the curve is followed by a hash of the
    row, so one frequent combination doesn't land in a single task."""
    if len(keys) > 5:
        raise ValueError("with more than five keys no filter would skip much")
    placed = on_curve(rows, keys, range_bounds(rows, keys)).withColumn("_spread", F.hash(*[F.col(f"`{c}`") for c in rows.columns]))
    order = ["_place", "_spread"]
    spread = placed.repartitionByRange(partitions, *order) if partitions else placed.repartitionByRange(*order)
    (spread.sortWithinPartitions(*order).select(*[F.col(f"`{c}`") for c in rows.columns])
     .write.option("parquet.block.size", row_group_bytes).parquet(path))
