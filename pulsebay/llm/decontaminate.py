"""Benchmark passages in a corpus, found through a positional inverted index.

The index is stored in segments. A segment holds a run of documents: its distinct terms and,
for each term, the ascending positions at which it stands. A search looks the terms of each
benchmark window up, starts from the list of the rarest one and intersects it with the
lists of the others, moved by their place in the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import byte_class, pieces, texts, words
from pulsebay.llm.tables import written

#: Digits, lower-case ASCII letters, and every byte of other characters.
WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of benchmark text that one search handles; a larger benchmark takes several.
SEARCH_BYTES = 4 << 20
#: Unused positions between two documents, so that no window reaches from one to the next;
#: bounds a window's words and their slack together.
GAP = 64

_SEGMENT = ("rows array<long>, ids array<{id}>, starts array<int>, sizes array<int>, "
            "terms binary, lists binary, positions binary")
_MATCH = "row long, id {id}, item {item}, start int, end int, exact boolean"


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every word of every document; one row per segment of a few megabytes of text.

    ``rows`` number the documents of the whole index; write it before it is read twice."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in pieces(batches):
            numbers = pa.array(np.arange(number, number + batch.num_rows))
            number += batch.num_rows
            found = words(texts(batch.column("text"), lower=True), WORD)
            sizes = np.bincount(found.rows, minlength=batch.num_rows)
            starts = np.cumsum(sizes + GAP) - sizes - GAP
            positions = np.arange(len(found.rows)) + found.rows * GAP
            order = np.argsort(found.hashes, kind="stable")
            terms, lists = np.unique(found.hashes[order], return_index=True)
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(whole, values) for values in (
                    numbers, batch.column("id"), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32)))),
                 *(pa.array([values.tobytes()]) for values in (
                     terms, lists.astype(np.int32), positions[order].astype(np.int32)))],
                ["rows", "ids", "starts", "sizes", "terms", "lists", "positions"])

    return rows.mapInArrow(indexed, _SEGMENT.format(id=rows.schema["id"].dataType.simpleString()))


class Windows:
    """Benchmark windows as arrays: their item, number of words, and word hashes side by side."""

    def __init__(self, items: list, item_texts: list[str | None], window: int) -> None:
        found = words(texts(pa.array(item_texts, pa.string()), lower=True), WORD)
        sizes = np.bincount(found.rows, minlength=len(items))
        firsts = np.cumsum(sizes) - sizes
        counts = np.where(sizes > window, sizes - window + 1, np.minimum(sizes, 1))
        self.items = items
        self.item = np.repeat(np.arange(len(items)), counts)
        place = np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.size = np.minimum(sizes, window)[self.item]
        at = (firsts[self.item] + place)[:, None] + np.arange(window)
        self.used = np.arange(window) < self.size[:, None]
        self.terms = np.where(self.used, np.append(found.hashes, np.uint64(0))[np.where(self.used, at, -1)],
                              np.uint64(0))


def occurrences(windows: Windows, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray,
                slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and start positions of their occurrences in one segment.

    Each word of a window may stand up to ``slack`` places from where it belongs, measured
    from the window's rarest word; 0 finds exact phrases."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(windows.item):
        return nothing
    slot = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    known = (terms[slot] == windows.terms) | ~windows.used
    alive = np.flatnonzero(known.all(axis=1))
    if not len(alive):
        return nothing
    lengths = np.diff(np.append(lists, len(positions)))
    slot, used = slot[alive], windows.used[alive]
    rarity = np.where(used, lengths[slot], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    rarest = order[:, 0]
    first = slot[np.arange(len(alive)), rarest]
    counts = lengths[first]
    which = np.repeat(np.arange(len(alive)), counts)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = positions[lists[first][which] + inside].astype(np.int64) - rarest[which]
    # Lists follow each other in the order of their terms, so (term, position) is sorted.
    keys = (np.repeat(np.arange(len(terms)), lengths) << 32) + positions
    for rank in range(1, order.shape[1]):
        place = order[which, rank]
        wanted = (slot[which, place] << 32) + starts + place
        at = np.searchsorted(keys, wanted - slack)
        hit = keys[np.minimum(at, len(keys) - 1)]
        stays = ((at < len(keys)) & (hit <= wanted + slack) & (hit >= wanted - slack)) | ~used[which, place]
        which, starts = which[stays], starts[stays]
    return alive[which], starts


def _search(index: DataFrame, windows: Windows, slack: int, item_kind: str) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                rows, ids, doc_starts, sizes, *rest = (batch.column(i)[row] for i in range(7))
                doc_starts = doc_starts.values.to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = sizes.values.to_numpy(zero_copy_only=False)
                arrays = [np.frombuffer(x.as_buffer(), kind)
                          for x, kind in zip(rest, (np.uint64, np.int32, np.int32), strict=True)]
                for exact in (True, False) if slack else (True,):
                    which, starts = occurrences(wanted, *arrays, 0 if exact else slack)
                    ends = starts + wanted.size[which]
                    doc = np.searchsorted(doc_starts, np.maximum(starts, ends - 1), "right") - 1
                    low = np.maximum(starts - doc_starts[doc], 0)
                    high = np.minimum(ends - doc_starts[doc], sizes[doc])
                    # Occurrences of an item that touch or overlap make one passage.
                    item = wanted.item[which]
                    order = np.lexsort((low, item, doc))
                    doc, item, low, high = doc[order], item[order], low[order], high[order]
                    if not len(doc):
                        continue
                    group = np.cumsum(np.append(0, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])))
                    reach = np.maximum.accumulate(high + group * (1 << 32)) - group * (1 << 32)
                    new = np.append(True, (group[1:] != group[:-1]) | (low[1:] > reach[:-1]))
                    at = np.flatnonzero(new)
                    last = np.append(at[1:], len(new)) - 1
                    yield pa.RecordBatch.from_arrays(
                        [rows.values.take(pa.array(doc[at])), ids.values.take(pa.array(doc[at])), pa.array([wanted.items[i] for i in item[at]], item_type),
                         pa.array(low[at].astype(np.int32)), pa.array(reach[last].astype(np.int32)),
                         pa.array(np.full(len(at), exact))], ["row", "id", "item", "start", "end", "exact"])

    item_type = pa.string() if item_kind == "string" else pa.int64()
    return index.mapInArrow(searched, _MATCH.format(
        id=index.schema["ids"].dataType.elementType.simpleString(), item=item_kind))


def search(index: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 2,
           item: str = "item_id", text: str = "text") -> DataFrame:
    """Passages of benchmark items in the indexed documents: ``row``, ``id``, ``item``, word ``start`` and ``end``.

    A passage joins the overlapping occurrences of an item's windows of ``window`` words; an
    item of fewer words is one window. ``exact`` rows are phrases as they stand; the others
    also allow every word to be ``slack`` places off (0 leaves these out). Items without
    words match nothing. The benchmark is searched in blocks of bounded size."""
    kind = "long" if benchmark.schema[item].dataType.simpleString() in ("int", "bigint") else "string"
    items = (benchmark.select(F.col(item).cast(kind).alias("item"), F.col(text).cast("string").alias("text"))
             .where("text is not null"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // SEARCH_BYTES) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found.append(_search(index, Windows([r.item for r in part], [r.text for r in part], window), slack, kind))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 2,
                  key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items found.

    Columns: ``key``, ``n_words``, ``n_hit``, ``items`` (ids as text, sorted), ``n_near``
    (items found with words out of place only). Null texts have no words; repeated and null
    ids keep a row each."""
    index = written(build_index(documents, key, text), "positional-index")
    matches = search(index, benchmark, window, slack, item)
    sizes = (index.select(F.explode(F.arrays_zip("rows", "ids", "sizes")).alias("doc"))
             .select(F.col("doc.rows").alias("row"), F.col("doc.ids").alias("id"),
                     F.col("doc.sizes").cast("long").alias("n_words")))
    # Overlapping passages of different items count each word once.
    span = F.struct("start", "end")
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), span)))
    union = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach")),
        lambda at, s: F.struct(
            (at["hit"] + F.greatest(s["end"] - F.greatest(s["start"], at["reach"]), F.lit(0))).alias("hit"),
            F.greatest(at["reach"], s["end"]).alias("reach")))["hit"]
    hits = (matches.groupBy("row").agg(
        spans.alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item").cast("string")))).alias("items"),
        F.collect_set(F.col("item").cast("string")).alias("all_items"))
        .select("row", union.alias("n_hit"), "items",
                (F.size("all_items") - F.size("items")).cast("long").alias("n_near")))
    return (sizes.join(hits, "row", "left")
            .select(F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))


def keep_clean(documents: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
               text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``documents`` without any exact benchmark passage, with all their columns."""
    index = written(build_index(documents, key, text), "positional-index")
    found = search(index, benchmark, window, 0, item).select(F.col("id").alias(key)).distinct()
    return documents.join(found, key, "left_anti")
