"""Exact removal of repeated byte windows, by a depth-limited radix sort of suffixes.

Suffixes are told apart by their first ``window`` bytes only, most significant digit first:
equal groups are then exactly the repeated windows. The first digit is the ``ANCHOR`` bytes at
a suffix's start, and only suffixes whose first digit is the least in some window take part;
every window holds one, and equal windows hold the same. Suffixes alone under their digit
drop out; the second digit is the hash of all bytes that share a window with the first, and
what is still unsettled is ordered by the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import BASE, INVERSE, Texts, mix, pieces, prefix_sums, span_hashes, texts
from pulsebay.llm.tables import written

#: Bytes of the first digit.
ANCHOR = 24
#: Suffixes combined at once, and suffixes ordered at once (more only if they share their first digit).
SUFFIXES, ORDERED = 1_000_000, 50_000


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(source: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Text number, place, left and right reach, first and second digit of the chosen suffixes.

    The reach is what lies in a window together with the digit's bytes, cut at the text's ends."""
    size, spread = len(source.data), window - ANCHOR
    if size < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    sums = prefix_sums(source.data)
    at = np.arange(size - ANCHOR + 1)
    digits = span_hashes(sums, at, at + ANCHOR) | np.uint64(1)
    least = _slide(digits, spread + 1, np.minimum)  # of the window that starts at each byte
    row_end = np.repeat(source.ends, source.ends - source.starts)
    least[at[:len(least)] + window > row_end[:len(least)]] = 0  # such a window leaves its text
    padded = np.concatenate([np.zeros(spread, np.uint64), least, np.zeros(spread, np.uint64)])
    chosen = np.flatnonzero(digits == _slide(padded, spread + 1, np.maximum))
    row = np.searchsorted(source.ends, chosen, "right")
    low = np.maximum(chosen - spread, source.starts[row])
    high = np.minimum(chosen + window, source.ends[row])
    left, right = chosen - low, high - chosen
    around = mix(span_hashes(sums, low, high) + (left * 256 + right).astype(np.uint64))
    return row, chosen - source.starts[row], left, right, digits[chosen], around


def _first(*keys: np.ndarray) -> np.ndarray:
    """Marks rows whose keys differ from the row before."""
    return np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))[:len(keys[0])]


def _suffixes(documents: DataFrame, window: int) -> DataFrame:
    """Chosen suffixes: ``digit``, ``around``, ``id`` and ``place`` (position, left and right reach).

    Of suffixes with the same surroundings among ``SUFFIXES`` neighbouring ones only the first is left to
    compare; the others are ``settled`` as repeats and spread evenly, however many copies there are."""
    def combined(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        digit, around, ids, place = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((place, ids, around, digit))
        digit, around, ids, place = digit[order], around[order], ids[order], place[order]
        once = _first(digit, around, ids, place)  # the same row twice is one suffix, not a repeat
        digit, around, ids, place = digit[once], around[once], ids[once], place[once]
        settled = ~_first(digit, around)
        digit = np.where(settled, mix((ids * 31 + place).view(np.uint64)).view(np.int64), digit)
        for start in range(0, len(digit), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (digit, around, ids, place, settled)],
                                             ["digit", "around", "id", "place", "settled"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in pieces(batches):
            row, at, left, right, digit, around = anchors(texts(batch.column("text")), window)
            ids = batch.column("id").to_numpy(zero_copy_only=False)[row]
            parts.append((digit.view(np.int64), around.view(np.int64), ids, at << 16 | left << 8 | right))
            held += len(row)
            if held >= SUFFIXES:
                yield from combined(parts)
                parts, held = [], 0
        if held:
            yield from combined(parts)

    return documents.mapInArrow(listed, "digit long, around long, id long, place long, settled boolean")


def _compared(suffixes: DataFrame) -> DataFrame:
    """Suffixes that repeat earlier ones with all their surroundings (``settled``), and those left to order.

    Sorted suffixes stream through a task, which remembers two of them at most."""
    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the latest digit: its first suffix and, if its surroundings differ, the first with the latest ones.
        known = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            settled = batch.column("settled").to_numpy(zero_copy_only=False)
            rows = [batch.column(c).to_numpy() for c in ("digit", "around", "id", "place")]
            seen = len(known[0])
            digit, around, ids, place = (np.concatenate([k, x[~settled]]) for k, x in zip(known, rows, strict=True))
            again, keep = np.zeros(0, bool), np.zeros(0, bool)
            if len(digit):
                first = _first(digit, around)
                starts = np.flatnonzero(_first(digit))
                kinds = np.repeat(np.add.reduceat(first.astype(np.int64), starts), np.diff(np.append(starts, len(digit))))
                # The same row twice is one suffix, not a repeat.
                lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
                again = ~first & ((ids != ids[lead]) | (place != place[lead]))
                keep = again | (kinds > 1) & first
                if seen == 2:  # both went out before; one alone waits for others of its digit
                    keep[:2] = False
                latest = np.unique([starts[-1], lead[-1]])
                known = [x[latest] for x in (digit, around, ids, place)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate([x[keep], y[settled]])) for x, y in zip((digit, ids, place), (rows[0], *rows[2:]), strict=True)),
                 pa.array(np.append(again[keep], np.ones(settled.sum(), bool)))], ["digit", "id", "place", "settled"])

    return (suffixes.repartition("digit").sortWithinPartitions("digit", "around", "id", "place")
            .mapInArrow(ordered, "digit long, id long, place long, settled boolean"))


def _surroundings(documents: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The bytes around each suffix that is left to order, and how many of them lie before it."""
    wanted = suffixes.groupBy("id").agg(F.collect_list("digit").alias("digits"), F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out: list[tuple] = []
            for text, one, digits, places in zip(
                    batch.column("text").cast(pa.binary()).to_pylist(), *(batch.column(c).to_pylist() for c in ("id", "digits", "places")),
                    strict=True):
                out += [(digit, one, p >> 16, p >> 8 & 255, text[(p >> 16) - (p >> 8 & 255):(p >> 16) + (p & 255)])
                        for digit, p in zip(digits, places, strict=True)]
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (*[pa.int64()] * 4, pa.binary()), strict=True)], ["digit", "id", "at", "left", "bytes"])

    return documents.join(wanted, "id").mapInArrow(cut, "digit long, id long, at long, left long, bytes binary")


def _later(ids: np.ndarray, at: np.ndarray, left: np.ndarray, around: Texts, window: int) -> tuple[np.ndarray, ...]:
    """``id``, ``start`` and ``end`` of what windows around each suffix cover that also start earlier.

    All these windows hold the suffix's first digit, so what they cover is one stretch. They are compared
    place by place, with a hash that rolls over all suffixes at once."""
    spread, size = window - ANCHOR, len(ids)
    order = np.lexsort((at, ids))
    ids, at, left = ids[order], at[order], left[order]
    starts, lengths = around.starts[order], (around.ends - around.starts)[order]
    lined = np.zeros((window + spread, size), np.uint8)  # the first digit of all suffixes in the same lines
    for line in range(len(lined)):
        inside = np.flatnonzero((line >= spread - left) & (line < spread - left + lengths))
        lined[line, inside] = around.data[starts[inside] + line - spread + left[inside]]
    base, inverse = np.uint64(BASE), np.uint64(INVERSE)
    hashes, power = np.zeros(size, np.uint64), np.uint64(pow(BASE, window - 1, 1 << 64))
    for line in reversed(range(window)):
        hashes = hashes * base + lined[line]
    low, high = np.full(size, window), np.full(size, -1)
    for step in range(spread + 1):
        whole = np.flatnonzero((step >= spread - left) & (step + window <= spread - left + lengths))
        whole = whole[np.argsort(hashes[whole], kind="stable")]
        if len(whole):
            first = _first(hashes[whole])
            lead = whole[np.maximum.accumulate(np.where(first, np.arange(len(whole)), 0))]
            later = whole[(ids[whole] != ids[lead]) | (at[whole] != at[lead])]
            low[later] = np.minimum(low[later], step)
            high[later] = step
        if step < spread:
            hashes = (hashes - lined[step]) * inverse + lined[step + window] * power
    found = high >= 0
    return ids[found], (at - spread + low)[found], (at - spread + high + window)[found]


def _repeated(around: DataFrame, window: int) -> DataFrame:
    """Stretches of windows that also start earlier: ``id``, ``start``, ``end``."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, at, left = (rows.column(c).to_numpy() for c in ("id", "at", "left"))
        found = _later(ids, at, left, texts(pa.concat_arrays(rows.column("bytes").chunks)), window)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "start", "end"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            digits = batch.column("digit").to_numpy()
            last = int(np.searchsorted(digits, digits[-1]))  # where the digit begins that may go on
            if size + last >= ORDERED and (last or held[-1].column("digit")[-1].as_py() != digits[0]):
                yield compared(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held, size, batch = [], 0, batch.slice(last)
            held.append(batch)
            size += batch.num_rows
        if held:
            yield compared(pa.Table.from_batches(held))

    return around.repartition("digit").sortWithinPartitions("digit").mapInArrow(found, "id long, start long, end long")


def repeated_spans(documents: DataFrame, window: int = 100) -> DataFrame:
    """Byte stretches of ``documents`` (``id``, ``text``) that lie in windows which also start earlier."""
    suffixes = written(_compared(_suffixes(documents, window)), "repeated-suffixes")
    at, left, right = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    whole = suffixes.where("settled").select("id", (at - left).alias("start"), (at + right).alias("end"))
    partly = _repeated(_surroundings(documents, suffixes.where("not settled")), window)
    return whole.unionByName(partly)


def remove_repeats(documents: DataFrame, window: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``kept``, its bytes without those that an earlier window repeats.

    A byte goes if some ``window`` bytes that cover it also start earlier: in a document with a
    smaller key, or before in the same one. All is judged on the input. Columns: ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``. Null is empty.
    Rows without a key are kept whole and compared with nothing; rows that repeat key and text
    count as one document. Keys must be integers."""
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    spans = (repeated_spans(rows.where("id is not null"), window).groupBy("id")
             .agg(F.collect_list("start").alias("from"), F.collect_list("end").alias("to")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for body, begins, ends in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("from").to_pylist(),
                                          batch.column("to").to_pylist(), strict=True):
                kept, at, gone, runs, reach = [], 0, 0, 0, -1
                for begin, end in sorted(zip(begins or [], ends or [], strict=True)):
                    end = min(end, len(body))
                    if end <= at and runs:
                        continue
                    runs += begin > reach
                    kept.append(body[at:max(begin, at)])
                    gone += end - max(begin, at)
                    at = reach = end
                out.append((len(body), gone, runs, b"".join([*kept, body[at:]])))
            sizes, gone, runs, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, gone, runs)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(spans, "id", "left")
            .mapInArrow(removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key))
