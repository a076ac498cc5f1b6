"""Packing tokenised examples into training sequences under several limits at once.

A sequence holds at most so many tokens, segments and tokens that bear loss. Each task fills
sequences one by one from a window of waiting segments: of those that still fit, the one with
the largest dot product of its needs and the sequence's free room goes in, so a limit that is
nearly used up attracts segments that ask little of it. Texts are cut only where a sequence
would otherwise need padding.
"""

from __future__ import annotations

import array
import base64
import functools
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary's texts are split before merging. The last character of white
#: space goes with what follows; texts are cut before it where white space is longer (``_LAST_SPACE``),
#: which is much faster than looking ahead in this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LAST_SPACE = re.compile(f"(?<=[{_SPACE}])(?=[{_SPACE}][^{_SPACE}])")
#: Token that ends every example.
END = 0
#: Segments that wait in a task before sequences are filled, and rows handed on at once.
WINDOW, BATCH_ROWS = 2_048, 4_096

SCHEMA = "id long, start long, length long, ids binary, example_tokens long, loss long, sequence_id long, offset long"
_ARROW = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("example_tokens", pa.int64()), ("loss", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. It may stay up to ``slack`` tokens short of ``tokens``
    rather than cut a text."""
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    slack: int = 4


@dataclass(frozen=True)
class Segment:
    """Tokens ``start`` ... of an example of ``total`` tokens; those before ``free`` (counted
    from the example's start) bear no loss. ``ids`` are little-endian 32-bit integers."""
    key: int | None
    start: int
    ids: bytes
    total: int
    free: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    @property
    def loss(self) -> int:
        return self.length - min(max(self.free - self.start, 0), self.length)

    def cut(self, length: int) -> tuple[Segment, Segment]:
        return (Segment(self.key, self.start, self.ids[:4 * length], self.total, self.free),
                Segment(self.key, self.start + length, self.ids[4 * length:], self.total, self.free))

    def room(self, tokens: int, loss: int) -> int:
        """How many of the first tokens fit into so much room."""
        free = min(max(self.free - self.start, 0), self.length)
        return min(self.length, tokens, free + loss)


class Waiting:
    """Segments that wait for a sequence, with their needs as shares of the limits."""

    def __init__(self, limits: Limits) -> None:
        self.most = np.array([limits.tokens, 1, limits.loss_tokens], float)
        self.weigh = np.array([1, 1 / limits.segments, 1])
        self.segments: list[Segment] = []
        self.needs = np.empty((0, 3))

    def __len__(self) -> int:
        return len(self.segments)

    def add(self, segments: Iterable[Segment]) -> None:
        new = list(segments)
        if new:
            needs = np.array([(s.length, 1, s.loss) for s in new], float) / self.most * self.weigh
            self.segments += new
            self.needs = np.concatenate([self.needs, needs])

    def take(self, room: np.ndarray, whole: bool = True) -> Segment | None:
        """The segment that suits ``room`` (shares of the limits) best; None if none fits.

        Without ``whole``, only its last part need fit, so it is one to cut."""
        suits = self.needs @ room
        if whole:
            suits[(self.needs > room + 1e-9).any(axis=1)] = -1
        at = int(suits.argmax()) if len(suits) else 0
        if not len(suits) or suits[at] < 0:
            return None
        last = len(self.segments) - 1
        self.segments[at], self.segments[last] = self.segments[last], self.segments[at]
        self.needs[at] = self.needs[last]
        self.needs = self.needs[:last]
        return self.segments.pop()


@dataclass
class Sequence:
    limits: Limits
    segments: list[Segment] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0

    def add(self, segment: Segment) -> None:
        self.segments.append(segment)
        self.tokens += segment.length
        self.loss += segment.loss

    def room(self) -> np.ndarray:
        most = self.limits
        return np.array([1 - self.tokens / most.tokens, 1 - len(self.segments) / most.segments,
                         1 - self.loss / most.loss_tokens])

    def shorten(self, tokens: int) -> list[Segment]:
        """Keep the first ``tokens`` and return the rest."""
        rest = []
        while self.tokens > tokens:
            last = self.segments.pop()
            self.tokens -= last.length
            self.loss -= last.loss
            if self.tokens < tokens:
                kept, last = last.cut(tokens - self.tokens)
                self.add(kept)
            rest.append(last)
        return rest


def fill(waiting: Waiting, limits: Limits) -> Sequence:
    """Fill one sequence and take what it holds out of ``waiting``.

    Its length is within the slack of the limit, or a power of two."""
    sequence = Sequence(limits)
    while sequence.tokens < limits.tokens and (best := waiting.take(sequence.room())):
        sequence.add(best)
    missing = limits.tokens - sequence.tokens
    if missing > limits.slack and len(sequence.segments) < limits.segments and (longer := waiting.take(sequence.room(), whole=False)):
        fits = longer.room(missing, limits.loss_tokens - sequence.loss)
        part, rest = longer.cut(fits)
        if fits:
            sequence.add(part)
        waiting.add([rest] if rest.length else [])
    if limits.tokens - sequence.tokens > limits.slack:
        waiting.add(sequence.shorten(1 << (sequence.tokens.bit_length() - 1)))
    return sequence


def sequences(segments: Iterable[Segment], limits: Limits) -> Iterator[Sequence]:
    """Pack a stream of segments; never more than a window of them waits."""
    waiting = Waiting(limits)
    for segment in segments:
        while segment.length > (fits := segment.room(limits.tokens, limits.loss_tokens)):
            part, segment = segment.cut(fits)
            if fits == limits.tokens:
                alone = Sequence(limits)
                alone.add(part)
                yield alone
            else:
                waiting.add([part])
        waiting.add([segment])
        while len(waiting) >= WINDOW:
            yield fill(waiting, limits)
    while len(waiting):
        yield fill(waiting, limits)


@functools.lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _little_endian(ids: list[int]) -> bytes:
    out = array.array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


#: Texts are tokenised in parts of about this many characters. A part ends before a single space
#: between two words, where no token crosses.
PART_CHARS = 1 << 20
_GAP = re.compile(r"(?<=\w)(?= \w)")


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS and (gap := _GAP.search(text, start + PART_CHARS)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


def pack(examples: DataFrame, vocabulary: str, limits: Limits = Limits(), key: str = "doc_id",
         text: str = "text", prompt: str | None = None) -> DataFrame:
    """Tokenise examples and pack them into sequences; one row per segment.

    Columns: ``id``; ``start``, the example's tokens before the segment; ``length``; ``ids``, its
    tokens as little-endian 32-bit integers; ``example_tokens``, with the closing token 0;
    ``loss``, its tokens that bear loss; ``sequence_id``; and ``offset`` within the sequence.
    ``vocabulary`` is a file of base64 tokens with their ranks, read by the driver. Tokens of the
    column ``prompt``, which stands before the text, bear no loss.

    Every token lies in one segment. A sequence is at most ``limits.slack`` tokens short of the limit
    or as long as a power of two, a shape that needs no padding either. Null and empty texts are
    their closing token alone; rows that repeat a key are packed each; an empty table gives no rows.
    Nothing is shuffled: each task packs what it reads, and packs it alike if it runs again."""
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence must have room for a token, a segment and a token that bears loss")
    with open(vocabulary, "rb") as file:
        known = examples.sparkSession.sparkContext.broadcast(file.read())

    def tokens(encoding: tiktoken.Encoding, value: str | None) -> bytes:
        return b"".join(_little_endian(encoding.encode_ordinary(piece))
                        for part in _parts(value or "") for piece in _LAST_SPACE.split(part))

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Segment]:
        encoding = _encoding(known.value)
        for batch in batches:
            for own, before, value in zip(*batch.columns, strict=True):
                head = tokens(encoding, before.as_py())
                ids = head + tokens(encoding, value.as_py()) + _little_endian([END])
                yield Segment(own.as_py(), 0, ids, len(ids) // 4, len(head) // 4)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = TaskContext.get().partitionId() << 33, []
        for number, sequence in enumerate(sequences(segments(batches), limits)):
            offset = 0
            for s in sequence.segments:
                rows.append((s.key, s.start, s.length, s.ids, s.total, s.loss, first + number, offset))
                offset += s.length
            if len(rows) >= BATCH_ROWS:
                yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_ARROW)
                rows = []
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_ARROW)

    before = F.lit(None) if prompt is None else F.col(prompt)
    return (examples.select(F.col(key).cast("long"), before.cast("string").alias("before"), F.col(text).cast("string").alias("value"))
            .mapInArrow(packed, SCHEMA))
