"""WARC archives of web pages: writing, and reading back with reassembled segments."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import tables

VERSION = "WARC/1.1\r\n"
#: What a record of any version begins with, and what stands between two records.
MARK = "WARC/"
BETWEEN = "\r\n\r\n" + MARK
#: Characters of a record's block; longer ones go on in continuation records.
SEGMENT = 1 << 18
#: Characters of a chunk of an HTTP body.
CHUNK = 1 << 14
#: Payloads of at least this many bytes are stored once.
SHARED_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
_SCHEMA = ("record_id string, record_type string, refers_to string, origin string, "
           "segment int, total long, stated long, digest string, block binary")
_COLUMNS = [part.split()[0] for part in _SCHEMA.split(", ")]
_TYPES = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def _chunked(payload: str) -> str:
    """Chunked transfer framing, cut also wherever a record seems to begin.

    So no block holds a record's beginning, and readers may split archives at it.
    """
    cuts = {*range(0, len(payload), CHUNK), len(payload),
            *(m.start() + 2 for m in re.finditer(MARK, payload))}
    cuts = sorted(cuts)
    parts = [payload[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    raise ValueError("chunked body without its last chunk")


def _record(fields: dict[str, object], block: str) -> str:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"{VERSION}{head}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def page_records(page_id: int | None, url: str | None, html: str, digest: str,
                 first: int | None, segment: int = SEGMENT) -> Iterator[str]:
    """The WARC records of one page; `first` is the page that holds the same payload."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": DATE,
              "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
              "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}>",
                   "WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(fields, f"{status}Content-Length: {len(html.encode())}\r\n\r\n")
        return
    block = f"{status}Transfer-Encoding: chunked\r\n\r\n{_chunked(html)}"
    if len(block) <= segment:
        yield _record(fields, block)
        return
    # The fragment tells the segments of repeated rows apart.
    origin = f"<{name}#{uuid.uuid4().hex}>"
    parts = [block[at:at + segment] for at in range(0, len(block), segment)]
    yield _record(fields | {"WARC-Record-ID": origin, "WARC-Segment-Number": 1}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        last = len(block.encode()) if k == len(parts) else None
        yield _record({"WARC-Type": "continuation", "WARC-Date": DATE,
                       "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                       "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": k,
                       "WARC-Segment-Total-Length": last}, part)


def write_pages(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Write a record for each row of `pages` (page_id, url, html) as gzipped WARC files.

    Of rows whose payloads of SHARED_BYTES or more are equal, the one with the
    least page_id holds the payload and the others refer to it. A null html is
    an empty payload. A row with a null page_id always holds its own.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    firsts = (rows.filter(F.octet_length("html") >= SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("rows"))
              .filter("rows > 1").select("digest", "first"))
    marked = rows.join(firsts, "digest", "left").withColumn(
        "first", F.expr("if(first < page_id, first, null)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                for record in page_records(r["page_id"], r["url"], r["html"], r["digest"],
                                           r["first"], segment):
                    yield pa.RecordBatch.from_arrays([pa.array([record])], ["value"])

    (marked.mapInArrow(write, "value string")
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for record in batch["value"].to_pylist():
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = {k.lower(): v.strip() for k, _, v in
                      (line.partition(":") for line in head.decode().split("\r\n"))}
            if not {"content-length", "warc-record-id", "warc-type"} <= fields.keys():
                raise ValueError(f"not a WARC record: {head[:200]!r}")
            block = rest[:int(fields["content-length"])]
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", block.partition(b"\r\n\r\n")[0])
            number = fields.get("warc-segment-number")
            name = fields["warc-record-id"].strip("<>")
            total = fields.get("warc-segment-total-length")
            rows.append((name.partition("#")[0], fields["warc-type"],
                         fields.get("warc-refers-to", "").strip("<>") or None,
                         fields.get("warc-segment-origin-id", f"<{name}>").strip("<>")
                         if number else None,
                         int(number) if number else None, int(total) if total else None,
                         int(stated[1]) if stated else None,
                         fields.get("warc-payload-digest", "").rpartition(":")[2] or None, block))
        columns = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _COLUMNS)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each record's HTTP blocks by its payload, and add whether it is sound."""
    for batch in batches:
        found, sound = [], []
        for r in batch.select(["blocks", "digest", "record_type", "total"]).to_pylist():
            block = b"".join(r["blocks"])
            head, _, body = block.partition(b"\r\n\r\n")
            if r["record_type"] == "revisit":
                found.append(None)
                sound.append(True)
                continue
            whole = r["total"] is None or r["total"] == len(block)
            if whole and re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head):
                body = _unchunked(body)
            found.append(body)
            sound.append(whole and r["digest"] in (None, hashlib.sha256(body).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("record_id", "record_type", "refers_to", "stated", "digest")),
             pa.array(found, pa.binary()), pa.array(sound, pa.bool_())],
            ["record_id", "record_type", "refers_to", "stated", "digest", "payload", "sound"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, stated, digest, payload, sound) of WARC files.

    Files of any WARC version are split where records begin, and streamed. A record
    without its required fields is an error. Segmented records are grouped by the id of their first one and joined in order of their
    numbers. `sound` is false if the total length or the digest differs, as for
    a lost segment. A revisit has no payload; `stated` is the length it gives.
    """
    lines = (spark.read.option("lineSep", BETWEEN).text(path).filter("value <> ''")
             .select(F.col("value").cast("binary").alias("value")))
    records = lines.mapInArrow(_parse, _SCHEMA)
    pieces = records.filter("origin is not null")
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = (pieces.groupBy("origin")
              .agg(first("record_id"), first("record_type"), first("refers_to"), first("stated"),
                   first("digest"), F.coalesce(F.max("total"), F.lit(-1)).alias("total"),
                   F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
              .select("record_id", "record_type", "refers_to", "stated", "digest", "total",
                      F.col("parts.block").alias("blocks")))
    single = (records.filter("origin is null").withColumn("blocks", F.array("block"))
              .select(joined.columns))
    return single.unionByName(joined).mapInArrow(
        _payloads, "record_id string, record_type string, refers_to string, stated long, "
                   "digest string, payload binary, sound boolean")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under the shared checkpoint folder and list what reads back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    path = tables.scratch(spark, "warc")
    write_pages(tables.read(spark, folder, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "stated").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), "sound")
