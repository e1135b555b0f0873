"""Web archives: round trips of made-up pages, and records linked in every permitted way."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest

from playmart.llm.web_archives import assemble_captures, read_archives, with_originals, write_archives
from playmart.session import new_folder


def captured(spark, pages):
    folder = new_folder(spark, "archives")
    write_archives(pages, folder)
    return assemble_captures(read_archives(spark, folder))


def test_pages_come_back_whole(spark):
    long = "<p>" + "wörter 🙂 " * 30 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>"
    rows = [
        (5, "http://a.example/x?y=1", long, "t"), (3, "http://b.example\r\n/evil", long, "t"), (9, None, long, None),
        (3, "http://b.example\r\n/evil", long, "t"), (7, "http://c.example", "short", "t"), (8, "http://c.example", "short", "t"),
        (None, "http://d.example", long, "t"), (10, "http://e.example", None, None), (11, "", "", "t"),
        (12, "http://f.example", long * 5000, "t"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, type string")
    captures = with_originals(captured(spark, pages)).collect()
    page = lambda parts: parts[0].fields.get("page-id")
    got = Counter()
    for c in captures:
        assert len(c.requests) == len(c.metadata) == 1
        assert c.capture.target_uri == c.requests[0].target_uri and "\n" not in (c.capture.target_uri or "")
        number = page(c.metadata)
        origin = page(c.original.metadata) if c.original else None
        text = None if c.capture.type == "revisit" else bytes(c.capture.payload).decode()
        digest = c.original.payload_digest if c.original else c.capture.payload_digest
        assert c.capture.stated_digest == "sha256:" + digest
        got[number and int(number), c.capture.type, origin and int(origin), text, digest] += 1
    want = Counter()
    for number, kind, origin, text in [
        (3, "response", None, long), (3, "revisit", 3, long), (5, "revisit", 3, long), (9, "revisit", 3, long),
        (None, "response", None, long), (7, "response", None, "short"), (8, "response", None, "short"),
        (10, "response", None, ""), (11, "response", None, ""), (12, "response", None, long * 5000),
    ]:
        digest = hashlib.sha256(text.encode()).hexdigest()
        want[number, kind, origin, None if kind == "revisit" else text, digest] += 1
    assert got == want


def test_no_pages_give_no_captures(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert with_originals(captured(spark, pages)).count() == 0


def record(kind, name, to=(), block=b"", content="application/http"):
    links = "".join(f"WARC-Concurrent-To: <{t}>\r\n" for t in to)
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <{name}>\r\n{links}Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_links_count_in_every_direction(spark, tmp_path):
    # made-up records: two captures with different link directions, one response alone, one stray request
    page = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nhello"
    plain = record("warcinfo", "w", block=b"software: test\r\n", content="application/warc-fields")
    plain += record("request", "r1") + record("response", "a1", ["r1"], page) + record("metadata", "m1", ["r1"]) + record("metadata", "m2", ["a1"])
    packed = [record("response", "a2", block=page), record("request", "r2", ["a2"]), record("metadata", "m3", ["r2"]),
              record("response", "a3", block=page), record("request", "r9", ["gone"])]
    (tmp_path / "one.warc").write_bytes(plain)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, packed)))
    rows = {r.record_id: r for r in assemble_captures(read_archives(spark, str(tmp_path))).collect()}
    found = {k: ([p.record_id for p in r.requests], [p.record_id for p in r.metadata]) for k, r in rows.items()}
    assert found == {"<a1>": (["<r1>"], ["<m1>", "<m2>"]), "<a2>": (["<r2>"], ["<m3>"]), "<a3>": ([], [])}
    assert bytes(rows["<a1>"].capture.payload) == b"hello" and rows["<a1>"].capture.http_head.endswith("X: y")


def test_a_cut_archive_is_an_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("response", "a", block=b"x" * 50)[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()
