"""Web archives (WARC): writing pages as capture records and assembling captures again.

A capture consists of a request, a response (or a revisit, which points at an earlier
response with the same payload) and metadata. The records name each other by
identifiers; ``assemble_captures`` follows those and gives one nested row per capture.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.common import cut

# Shorter payloads are stored each time: a revisit record would save nothing.
LEAST_REVISITED = 100
# Captures in one archive file, which one task reads as a whole.
CAPTURES_PER_FILE = 2000
# Rows that point at one original are spread over this many keys before they meet it.
SPLITS = 16
BATCH_BYTES = 8 << 20

END = "\r\n"
RECORDS = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, date string, target_uri string, "
    "stated_digest string, http_head string, payload binary, payload_bytes long, payload_digest string, fields map<string,string>"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*parts: Column) -> Column:
    """A stable identifier made from ``parts``."""
    h = F.md5(F.concat_ws("\x00", *parts).cast("binary"))
    cuts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _record(kind: Column, record_id: Column, block: Column, **headers: Column) -> Column:
    names = {"date": "WARC-Date", "uri": "WARC-Target-URI", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To",
             "digest": "WARC-Payload-Digest", "profile": "WARC-Profile", "content": "Content-Type"}
    lines = [_header("WARC-Type", kind), _header("WARC-Record-ID", record_id)]
    lines += [_header(names[k], v) for k, v in headers.items()]
    return F.concat(F.lit("WARC/1.1" + END), *lines, _header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, written: dt.datetime | None = None) -> None:
    """Write a capture for each row of ``pages`` (page_id, url, html) to gzip-compressed archives in ``folder``.

    The payload is the html in UTF-8 (null: empty). Of rows with equal payloads of at
    least 100 bytes, the one with the smallest page_id is stored as a response; the others
    become revisits of it, also a row that repeats it. Rows without a page_id are always
    responses. Control characters in a url are left out, and a null url gives no address.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    long_enough = rows.where(f"size >= {LEAST_REVISITED} and page_id is not null").select("page_id", "digest")
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Ids meet the first of their group before the payloads do, spread over several keys for large groups.
    spread = firsts.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split"))
    split = F.pmod(F.hash("page_id"), F.lit(SPLITS)).alias("split")
    known = long_enough.select("page_id", "digest", split).distinct().join(spread, ["digest", "split"]).select("page_id", "digest", "first")
    rows = rows.join(known, ["page_id", "digest"], "left")
    rows = rows.withColumn("nth", F.expr("row_number() over (partition by page_id, digest order by url)"))

    stamp = F.date_format(F.lit(written) if written else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    revisit = F.col("first").isNotNull() & ((F.col("page_id") != F.col("first")) | (F.col("nth") > 1))
    # A response is named by what it holds, so that revisits can name it without meeting it.
    name = lambda page, nth: _record_id(F.lit("capture"), F.coalesce(page.cast("string"), F.lit("-")), F.col("digest"), nth.cast("string"))
    own = name(F.col("page_id"), F.col("nth"))
    digest = F.concat(F.lit("sha256:"), "digest")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size"), F.lit(END + END))
    path = F.coalesce(F.nullif(F.regexp_extract(uri, r"^[^:/]+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    ask = F.concat(F.lit("GET "), path, F.lit(f" HTTP/1.1{END}"), _header("Host", F.nullif(F.regexp_extract(uri, r"^[^:/]+://([^/?#]*)", 1), F.lit(""))), F.lit(END))
    facts = _header("page-id", F.col("page_id").cast("string"))
    capture = _record(
        F.when(revisit, "revisit").otherwise("response"), own, F.when(revisit, http).otherwise(F.concat(http, "html")), date=stamp, uri=uri,
        digest=digest, refers_to=F.when(revisit, name(F.col("first"), F.lit(1))), profile=F.when(revisit, REVISIT_PROFILE),
        content=F.lit("application/http;msgtype=response"),
    )
    request = _record(F.lit("request"), _record_id(F.lit("request"), own), ask, date=stamp, uri=uri, concurrent_to=own, content=F.lit("application/http;msgtype=request"))
    metadata = _record(F.lit("metadata"), _record_id(F.lit("metadata"), own), facts, date=stamp, uri=uri, concurrent_to=own, content=F.lit("application/warc-fields"))
    lines = rows.select(F.explode(F.array(request, capture, metadata)).alias("value"))
    lines.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(folder)


def _records_of(content: bytes, name: str) -> Iterator[tuple]:
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: not a WARC record at {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(key.strip().lower(), []).append(value.strip())
        length = int(fields["content-length"][0])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{name}: the archive ends within a record")
        one = lambda key: fields.get(key, [None])[0]
        head, payload, noted = None, block, []
        kind = (one("content-type") or "").lower()
        if kind.startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            head = top.decode("utf-8", "replace")
        elif kind.startswith("application/warc-fields"):
            parts = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if ":" in line)
            noted = list({key.strip().lower(): value.strip() for key, _, value in parts}.items())
        yield (
            one("warc-record-id"), one("warc-type"), fields.get("warc-concurrent-to", []), one("warc-refers-to"), one("warc-date"),
            one("warc-target-uri"), one("warc-payload-digest"), head, payload, len(payload), hashlib.sha256(payload).hexdigest(), noted,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, plain or gzip-compressed, one row each.

    ``payload`` is the content behind the HTTP head; its size and SHA-256 are counted from
    what is stored. ``fields`` holds the named values of metadata and archive descriptions. A task reads an archive as a whole (Spark's limit is 2 GB). An archive
    that ends within a record is an error.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 5, pa.binary(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string())]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for record in _records_of(content.as_py(), name.as_py()):
                    rows.append(record)
                    held += record[9] + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select("path", "content").mapInArrow(parsed, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit of ``records``: record_id, capture, requests and metadata.

    ``capture`` is the record itself; ``requests`` and ``metadata`` are arrays of the records
    that belong to it, in order of their identifiers, empty if there are none. Links count in either
    direction, and metadata may name the request instead of the response. Only
    identifiers meet in the joins that follow links; payloads, where ``records`` has that
    column, are moved once. Records are saved first, as several steps read them.
    """
    records = cut(records)
    links = records.select("record_id", "type", "concurrent_to")
    heads = records.where("type in ('response', 'revisit')")
    names = links.where("type in ('response', 'revisit')").select(
        F.col("record_id").alias("owner"), F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("name")
    )

    def owned(kind: str, names: DataFrame) -> DataFrame:
        own = links.where(F.col("type") == kind).select("record_id", F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("name"))
        return own.join(names, "name").select("record_id", "owner").distinct()

    requests = owned("request", names)
    metadata = owned("metadata", names.union(requests.select("owner", "record_id")))
    parts = records.where("type in ('request', 'metadata')").join(requests.union(metadata), "record_id")
    by_id = lambda a, b: F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)
    parts = parts.groupBy("owner").agg(F.array_sort(F.collect_list(F.struct(*records.columns)), by_id).alias("parts"))
    joined = heads.join(parts, heads["record_id"] == parts["owner"], "left")
    none = F.array().cast(parts.schema["parts"].dataType)
    of_kind = lambda kind: F.coalesce(F.filter("parts", lambda p: p["type"] == kind), none)
    return joined.select("record_id", F.struct(*heads.columns).alias("capture"), of_kind("request").alias("requests"), of_kind("metadata").alias("metadata"))


def with_originals(captures: DataFrame) -> DataFrame:
    """``captures`` with ``original``: what a revisit refers to (record_id, payload_bytes, payload_digest, metadata), else null.

    Many revisits of one original are spread over several keys before they meet it.
    """
    refers = F.col("capture.refers_to")
    wanted = captures.where(refers.isNotNull()).select(refers.alias("wanted")).distinct()
    brief = F.struct("record_id", "capture.payload_bytes", "capture.payload_digest", "metadata")
    originals = captures.select(F.col("record_id").alias("wanted"), brief.alias("original")).join(wanted, "wanted")
    originals = originals.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    keyed = captures.withColumns({"wanted": refers, "split": F.pmod(F.hash("record_id"), F.lit(SPLITS))})
    return keyed.join(originals, ["wanted", "split"], "left").drop("wanted", "split")
