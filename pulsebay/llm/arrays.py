"""Whole Arrow text columns as numpy byte arrays, and word hashes computed on them at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the temporary arrays of a task.
PIECE_BYTES = 1 << 20

#: Odd multiplier of the word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C55
INVERSE = pow(BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """Text bytes laid end to end; text i is ``data[ends[i - 1]:ends[i]]`` (from 0 for the first)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words of all texts in order: byte span, hash and the number of the text they are in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def _offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    raw = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def pieces(batches: Iterator[pa.RecordBatch], text: str | int = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = _offsets(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = max(at + 1, min(to, batch.num_rows))
            yield batch.slice(at, to - at)
            at = to


def texts(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of a string column; null is empty. ``lower`` lower-cases A-Z only."""
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64))
    column = column.fill_null("")
    offsets = _offsets(column)
    body = column.buffers()[2]
    data = (np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None
            else np.zeros(0, np.uint8))
    offsets = offsets - offsets[0]
    return Texts(_LOWER[data] if lower else data, offsets[:-1], offsets[1:])


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that marks the bytes in the inclusive ranges."""
    marked = np.zeros(256, bool)
    for low, high in ranges:
        marked[low:high + 1] = True
    return marked


#: ASCII white space: space and 09-0D.
SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def runs(data: np.ndarray, starts: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked bytes; a run never crosses a text's start."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = marked[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = starts[starts < len(data)]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    if base not in known or len(known[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """sums[i] is the sum of (byte + 1) * BASE**position over the first i bytes, modulo 2**64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers(BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(sums))[starts])


def words(source: Texts, marked: np.ndarray) -> Words:
    """Maximal runs of marked bytes with their hashes."""
    starts, ends = runs(source.data, source.starts, marked)
    hashes = span_hashes(prefix_sums(source.data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(source.ends, starts, "right"))
