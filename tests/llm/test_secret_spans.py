"""Secrets in plain sight and behind layers. All credentials here are made up for the tests."""

import base64
import gzip
import os
import re
import zlib
from urllib.parse import quote

import pytest
from rows import documents, odd_texts

from pulsebay.llm import secret_spans
from pulsebay.llm.queries import secret_report

PATTERNS = {
    "assign": re.compile("(?:" + "|".join(["password", "passwd", "secret", "token", "api_?key"]) +
                         r")[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}


def plain(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            if len(m[1]) >= 8 if kind == "assign" else len(m[0]) >= (16 if kind == "access" else 32):
                found.append((m.start(), order, kind, m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plain_secrets_match_the_patterns(spark, data_dir, folder):
    import hashlib
    root = os.path.join(data_dir, folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = secret_report(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        wanted = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(w.startswith(k) for w in wanted) for k in PATTERNS)
        assert set(wanted) <= set(r.spans.split(",")) | {""}


SECRET = "password=hunter22hunter22"


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.urlsafe_b64encode(gzip.compress(s.encode())).decode(),
    lambda s: base64.b64encode(zlib.compress(base64.b64encode(s.encode()))).decode(),
    lambda s: quote(base64.b64encode(quote(s, safe="").encode()).decode(), safe=""),
])
def test_layers_are_unwrapped_and_mapped_back(wrap):
    inner = wrap(SECRET)
    text = f"été, see {inner} and so on"
    start = text.index(inner)
    found = [(start, end) for kind, start, end, decoded in secret_spans.scan(text) if kind == 0 and decoded]
    assert found
    assert all(start <= s < e <= start + len(inner) for s, e in found)


@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda b: quote(b, safe="").encode()])
def test_every_occurrence_of_an_encoded_secret_is_reported(pack):
    inner = base64.b64encode(pack(SECRET.encode())).decode()
    text = f"first {inner} then {inner} end"
    assert secret_spans.redacted(text, "#").count("#") == 2
    places = [m.start() for m in re.finditer(re.escape(inner), text)]
    assert all(any(at <= s < e <= at + len(inner) for _, s, e, _ in secret_spans.scan(text)) for at in places)


@pytest.mark.parametrize("secret", ["token=abcdefgh", "token=abcdefgh\u00a0and more", "\u200dtoken=abcdefgh\x00"])
def test_short_secrets_and_unprintable_neighbours_are_decoded(secret):
    assert "#" in secret_spans.redacted(f"see {base64.b64encode(secret.encode()).decode()}", "#")


def test_the_shortest_compressed_secret_is_decoded():
    assert secret_spans.redacted(f"see {base64.b64encode(zlib.compress(b'f' * 32)).decode()} too", "#") == "see # too"


def encoded(data):
    return base64.b64encode(data).decode()


def wrapped(code, width=76, end="\n"):
    return end.join(code[i:i + width] for i in range(0, len(code), width))


@pytest.mark.parametrize("before", ["/", "-", "id-", "see/x/"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_layers_behind_characters_of_their_alphabet_are_decoded(before, pack):
    inner = encoded(pack(SECRET.encode())).rstrip("=")
    text = f"a {before}{inner} z"
    at = text.index(inner)
    assert any(at - 1 <= start < end <= at + len(inner) for _, start, end, _ in secret_spans.scan(text))


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_layers_are_joined(end, pack):
    # Bytes that hardly compress, so that the packed form takes several lines too.
    noise = "".join(f"{i * i * 7919 % 99991:x} " for i in range(60))
    inner = wrapped(encoded(pack(f"{noise}{SECRET} {noise}".encode())), end=end)
    text = f"été:\n\n{inner}\n\nthen words"
    at = text.index(inner)
    spans = secret_spans.scan(text)
    assert spans and all(at <= start < stop <= at + len(inner) for _, start, stop, _ in spans)
    assert secret_spans.redacted(text, "#").endswith("\n\nthen words")


def test_a_secret_across_a_line_break_is_mapped_to_both_lines():
    inner = wrapped(encoded(b"x" * 50 + b" " + SECRET.encode() + b" " + b"y" * 50))
    (_, start, end, _), = secret_spans.scan(inner)
    assert start < 76 < end and end - start <= len(SECRET) * 4 // 3 + 3


def test_lines_with_a_code_each_are_decoded_alone():
    codes = [encoded(f"token=abcdefg{i}".encode()).rstrip("=") for i in range(4)]
    text = "\n".join(codes)
    found = {(start, end) for _, start, end, _ in secret_spans.scan(text)}
    assert {(m.start(), m.end()) for code in codes for m in re.finditer(re.escape(code), text)} <= found


@pytest.mark.parametrize("data", [f"caf\u00e9 {SECRET}".encode("latin-1"), SECRET.encode("utf-16"), SECRET.encode("utf-16-be"),
                                  SECRET.encode("utf-16-le"), b"\xff\xfe\x00" + SECRET.encode() + b"\x80"])
def test_other_encodings_are_read(data):
    for text in (encoded(data), f"id-{encoded(data)}"):
        assert [kind for kind, *_ in secret_spans.scan(text)] == [0]


def test_part_of_a_base64_run_is_mapped_to_its_characters():
    text = base64.b64encode(b"nothing here, then " + SECRET.encode() + b" and more plain text").decode()
    (_, start, end, _), = secret_spans.scan(text)
    assert SECRET.encode() in base64.b64decode(text[start // 4 * 4:-(-end // 4) * 4])
    assert end - start < len(text) * 0.6


def test_layers_end_and_long_content_is_read_whole(monkeypatch):
    monkeypatch.setattr(secret_spans, "PART_BYTES", 10_000)
    long = "quiet words " * 30_000 + SECRET
    packed = base64.b64encode(zlib.compress(long.encode())).decode()
    assert [s[:3] for s in secret_spans.scan(packed)] == [(0, 0, len(packed))]
    assert secret_spans.scan("%25" * 50 + "%2525") == []


def test_odd_rows(spark):
    texts = [*odd_texts(), f"a {SECRET} b {SECRET}", "AKIA" * 4, "f" * 32, "f" * 31, "Token: 'abcdefg'"]
    frame = documents(spark, texts, secrets=["s"] * len(texts), id=["i"] * len(texts))
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets] for r in secret_spans.scan_secrets(frame).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert secret_spans.scan_secrets(frame.limit(0)).collect() == []


def test_redacted_texts_hold_no_secret_and_keep_the_rest(spark):
    texts = [None, "", f"a {SECRET}, b", "clean"]
    frame = documents(spark, texts)
    rows = secret_spans.redact(frame).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", "a [secret], b", "clean"]
    assert [r.asDict() | {"text": 0} for r in rows] == [r.asDict() | {"text": 0} for r in frame.collect()]
