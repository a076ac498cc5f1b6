"""Secrets in texts, also behind URL, Unicode, base64 and compressed layers.

A worklist starts with the text itself. Each layer is scanned, and whatever can be decoded
in it joins the list as a new layer, until nothing new appears; a layer that was seen
before at the same place is not scanned again. A span found in a decoded layer is mapped
back to the characters of the text that it was decoded from.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebay.llm.arrays import pieces

#: Assigned passwords and tokens, cloud access keys, and long hexadecimal strings; in this
#: order where two spans start together.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_WORDS = re.compile(r"(?ai)password|passwd|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_CODE = "[A-Za-z0-9+/_-]"
#: The shortest secret takes 19 characters in base64 before the padding; lines that follow belong
#: to it. Compressed, a secret that repeats one character takes 15, the first two of which tell zlib data.
_BASE64 = re.compile(rf"{_CODE}{{19,}}(?:\r?\n[\x20\t]*{_CODE}+)*={{0,2}}|(?<!{_CODE})e[A-P]{_CODE}{{13,}}={{0,2}}")
_BREAK = re.compile(r"\r?\n[\x20\t]*")
_STANDARD = str.maketrans("-_", "+/")
#: Decoded bytes that can hold a secret: 14 plain characters, also as UTF-16, or compressed data.
_WIDE = re.compile(rb"(?:[\x20-\x7E]\x00){13}")
_NARROW = re.compile(rb"[\x20-\x7E]{14}")
_PACKED = re.compile(rb"\x1F\x8B\x08|\x78[\x01\x5E\x9C\xDA]")
_TEXT = re.compile(rb"[\t\n\r\x20-\x7E]+")
#: Unpacked bytes that are scanned at once, and how far two such parts overlap.
PART_BYTES, OVERLAP = 4 << 20, 4096

Locate = Callable[[int, int], tuple[int, int]]


def find(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind number, start and end of each secret that stands in ``text`` as it is."""
    if _WORDS.search(text):
        yield from ((0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8)
    if "AKIA" in text:
        yield from ((1, *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16)
    yield from ((2, *m.span()) for m in _HEX.finditer(text))


def _unescaped(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The layer with its URL and Unicode escapes resolved; surroundings stay in place."""
    out: list[str] = []
    widths: list[tuple[int, int]] = []  # characters made, and taken, by each stretch
    at = 0
    for match in _ESCAPES.finditer(text):
        raw = match[0]
        if raw[0] == "%":
            made = bytes.fromhex(raw.replace("%", "")).decode("utf-8", "replace")
        else:
            units = b"".join(int(u, 16).to_bytes(2, "big") for u in raw.split("\\u")[1:])
            made = units.decode("utf-16-be", "replace")
        out += [text[at:match.start()], made]
        widths += [(match.start() - at, match.start() - at), (len(made), len(raw))]
        at = match.end()
    if not out:
        return
    out.append(text[at:])
    widths.append((len(text) - at,) * 2)
    made_at = [0, *accumulate(w for w, _ in widths)]
    taken_at = [0, *accumulate(w for _, w in widths)]

    def back(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(made_at, start) - 1, bisect_right(made_at, end - 1) - 1
        # Inside a stretch of plain text positions move along; an escaped stretch is taken whole.
        low = taken_at[first] + (start - made_at[first]) * (first % 2 == 0)
        high = taken_at[last] + end - made_at[last] if last % 2 == 0 else taken_at[last + 1]
        return locate(low, high)

    yield "".join(out), back


def _unpacked(data: bytes | memoryview) -> Iterator[bytes]:
    """The content of gzip or zlib data in overlapping parts; nothing if it isn't such data."""
    stream, tail, rest = zlib.decompressobj(47), b"", data
    try:
        while True:
            part = stream.decompress(rest, PART_BYTES)
            if not part:
                return
            yield tail + part
            tail, rest = part[-OVERLAP:], stream.unconsumed_tail
    except zlib.error:
        return


def _stretches(match: re.Match[str]) -> Iterator[tuple[str, Callable[[int], int]]]:
    """A base64 run without its line breaks, and where each of its characters stood.

    Encoders wrap at multiples of four characters; other lines may also be runs of their own."""
    lines, starts, at = [], [], match.start()
    for gap in _BREAK.finditer(match.string, *match.span()):
        lines.append(match.string[at:gap.start()])
        starts.append(at)
        at = gap.end()
    lines.append(match.string[at:match.end()])
    starts.append(at)
    joined = [0, *accumulate(map(len, lines))]

    def place(i: int) -> int:
        line = min(bisect_right(joined, i), len(lines)) - 1
        return starts[line] + i - joined[line]

    yield "".join(lines), place
    if any(len(line) % 4 for line in lines[:-1]):
        yield from ((line, start.__add__) for line, start in zip(lines, starts))


def _decoded(text: str, locate: Locate) -> Iterator[tuple[str, Locate]]:
    """The content of each base64 run that holds text, or compressed text.

    A run may follow other characters of its alphabet, as in a path, so it is decoded from each
    of its first four characters. Bytes become characters one by one: secrets are plain ASCII,
    whatever encoding surrounds them."""
    for match in _BASE64.finditer(text):
        for code, place in _stretches(match):
            code = code.rstrip("=").translate(_STANDARD)
            for skip in range(4):
                body = code[skip:len(code) - ((len(code) - skip) % 4 == 1)]
                data = base64.b64decode(body + "=" * (-len(body) % 4))

                def back(start: int, end: int, skip: int = skip, size: int = len(code),
                         place: Callable[[int], int] = place) -> tuple[int, int]:
                    return locate(place(skip + start * 4 // 3), place(min(skip - (-end * 4 // 3), size) - 1) + 1)

                for head in _PACKED.finditer(data):
                    whole = locate(place(skip + head.start() * 4 // 3), match.end())
                    for part in _unpacked(memoryview(data)[head.start():]):
                        yield part.decode("latin-1"), lambda start, end, whole=whole: whole
                if _WIDE.search(data):
                    for odd in range(2):
                        yield (data[odd::2].decode("latin-1"),
                               lambda start, end, odd=odd, back=back: back(2 * start + odd, 2 * end + odd - 1))
                if _NARROW.search(data):
                    yield data.decode("latin-1"), back
                if _TEXT.fullmatch(data):
                    break


def scan(text: str) -> list[tuple[int, int, int, bool]]:
    """Kind number, start, end and whether it was ``decoded``, for every secret in all layers."""
    spans = {found: False for found in find(text)}
    layers: list[Iterator[tuple[str, Locate]]] = [_unescaped(text, lambda s, e: (s, e)),
                                                  _decoded(text, lambda s, e: (s, e))]
    seen = {(hash(text), (0, len(text)))}
    while layers:
        layer = next(layers[-1], None)
        if layer is None:
            layers.pop()
            continue
        inner, locate = layer
        layer_at = (hash(inner), locate(0, len(inner)))
        if layer_at in seen:
            continue
        seen.add(layer_at)
        for kind, start, end in find(inner):
            spans.setdefault((kind, *locate(start, end)), True)
        layers += [_unescaped(inner, locate), _decoded(inner, locate)]
    return sorted(((*found, decoded) for found, decoded in spans.items()), key=lambda s: (s[1], s[0], s[2]))


_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("decoded", pa.bool_())]))


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``: kind, start, end (code points, exclusive) and ``decoded`` of each span.

    Spans are ordered by start, then kind. Null and empty texts have none."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [[(KINDS[k], s, e, d) for k, s, e, d in scan(x.as_py() or "")] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, _SPAN)], ["id", "secrets"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, secrets array<struct<kind:string,start:int,end:int,decoded:boolean>>"
    return rows.mapInArrow(scanned, schema).withColumnRenamed("id", key)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, mark: str) -> str:
    """``text`` with every secret replaced by ``mark``; overlapping secrets by one mark."""
    out, at = [], 0
    for _, start, end, _ in scan(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced by ``mark``; null stays null."""
    at = documents.columns.index(text)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            column = batch.column(at)
            values = pa.array([x and redacted(x, mark) for x in column.to_pylist()], column.type)
            yield batch.set_column(at, text, values)

    return documents.mapInArrow(cleaned, documents.schema)
