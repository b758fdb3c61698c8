"""Writing crawled pages as WARC files and reading them back, on any file system that Spark writes to.

An archive is a text table whose rows are cut at the words that open a record,
so a file is streamed and never held as a whole. Where these words also stand
within a record, as archives of other tools can have it, the stated length tells
which rows belong together. Payloads written here are framed in HTTP chunks, cut
such that those words never stand in them. Long messages are split into segments
of one record each, which the reader puts together again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPENING = b"WARC/1."  # versions 1.0 and 1.1
VERSION = OPENING + b"1"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32768
BATCH_BYTES = 500_000
_OPENING_PARTS = re.compile(rb"(?<=WARC)(?=/1\.)")
_RECORD = "record_id string, record_type string, page_id long, url string, refers_to long, payload_bytes long, payload_digest string, payload binary, complete boolean"


def digest(payload: bytes) -> str:
    """Base32 of the payload's SHA-1, as in a WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing, without the opening of a record anywhere."""
    parts = _OPENING_PARTS.split(payload) if OPENING in payload else [payload]
    chunks = [part[k : k + CHUNK_BYTES] for part in parts for k in range(0, len(part), CHUNK_BYTES)]
    return b"".join([*(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk isn't as long as it says")
        parts.append(body[end + 2 : at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return b"\r\n".join([VERSION, *(line.encode() for line in lines), b"Content-Length: %d" % len(block), b"", block])


def _address(url: str | None) -> str | None:
    """A URL as a header value: in brackets, on one line."""
    return None if url is None else "<" + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) + ">"


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            payload = (row["html"] or "").encode()
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": f"<urn:crawl:{row['row']}>",
                "WARC-Date": row["date"],
                "WARC-Target-URI": _address(row["url"]),
                "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                "X-Page-ID": row["page_id"],
            }
            status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            if row["first_page"] is not None:
                # A revisit holds the response's headers alone.
                headers |= {"WARC-Type": "revisit", "WARC-Refers-To-Target-URI": _address(row["first_url"]), "X-Refers-To-Page-ID": row["first_page"]}
                out.append(_record(headers | {"Content-Type": "application/http"}, status + b"Content-Length: %d\r\n\r\n" % len(payload)))
                continue
            message = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
            headers["Content-Type"] = "application/http"
            if len(message) <= SEGMENT_BYTES:
                out.append(_record(headers, message))
                continue
            starts = range(0, len(message), SEGMENT_BYTES)
            for number, start in enumerate(starts, 1):
                if number > 1:
                    headers = {
                        "WARC-Type": "continuation",
                        "WARC-Record-ID": f"<urn:crawl:{row['row']}:{number}>",
                        "WARC-Date": row["date"],
                        "WARC-Segment-Origin-ID": f"<urn:crawl:{row['row']}>",
                        "WARC-Segment-Total-Length": len(message) if number == len(starts) else None,
                    }
                out.append(_record(headers | {"WARC-Segment-Number": number}, message[start : start + SEGMENT_BYTES]))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is a response and the others are revisits of it; smaller
    payloads are all responses. A null html is an empty payload. A missing
    page_id counts as the smallest. Rows that repeat the largest page_id are
    all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    groups = pages.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
    groups = groups.where("n > 1").select(F.col("sha1").alias("of"), "first")
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id"))
    rows = pages.join(groups, F.col("sha1") == F.col("of"), "left").select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        "html",
        F.lit(date).alias("date"),
        F.when(~is_first, F.col("first.page_id")).alias("first_page"),
        F.when(~is_first, F.col("first.url")).alias("first_url"),
    )
    records = rows.mapInArrow(_records, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _number(text: str | None) -> int | None:
    """A header's whole number; null if it isn't one."""
    return int(text) if text and re.fullmatch("-?[0-9]{1,18}", text) else None


def whole_records(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Records of one file, without their opening, from its bytes cut at every ``OPENING``.

    A record ends where its stated length says. If no cut is there, the length
    is wrong: the record is given back as far as the next opening, and reading
    goes on from that.
    """
    again: deque[bytes] = deque()
    held: list[bytes] = []
    size, end = 0, None
    while True:
        part = again.popleft() if again else next(parts, None)
        if part is None and not held:
            return
        if part is not None:
            if not held and not part.strip():
                continue
            size += len(part) + (len(OPENING) if held else 0)
            held.append(part)
            if end is None and b"\r\n\r\n" in part:
                head = OPENING.join(held).partition(b"\r\n\r\n")[0]
                end = len(head) + 4 + max(0, _number(_headers(head).get("content-length")) or 0)
            if end is None or size < end:
                continue
            record = OPENING.join(held)
            if len(held) == 1 or not record[end:].strip():
                yield record[:end]
                held, size, end = [], 0, None
                continue
        yield held[0]
        again.extendleft(reversed(held[1:]))
        held, size, end = [], 0, None


def _parse(segments: bool):
    """Records with their headers and the block that they hold: those in several segments, or all others."""

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PARTS)], schema=_PARTS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out, size = [], 0
        for _, parts in groupby(rows, key=lambda row: row[0]):
            for record in whole_records(value for _, value in parts):
                head, _, block = record.partition(b"\r\n\r\n")
                h = _headers(head)
                origin = h.get("warc-segment-origin-id", h.get("warc-record-id"))
                if segments != (origin is not None and "warc-segment-number" in h):
                    continue
                out.append((origin, _number(h.get("warc-segment-number")) or 1, _number(h.get("warc-segment-total-length")), head, block))
                size += len(record)
                if size > BATCH_BYTES:
                    yield table(out)
                    out, size = [], 0
        if out:
            yield table(out)

    return run


_PARTS = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("head", pa.binary()), ("block", pa.binary())])


def _page(origin: str | None, parts: list[dict]) -> tuple:
    """The row of a record whose segments stand together in order."""
    h = _headers(parts[0]["head"])
    kind, given = h.get("warc-type"), h.get("warc-payload-digest", "")
    message = b"".join(p["block"] for p in parts)
    whole = [p["number"] for p in parts] == list(range(1, len(parts) + 1))
    whole = whole and all(_number(_headers(p["head"]).get("content-length")) == len(p["block"]) for p in parts)
    if "warc-segment-number" in h:
        whole = whole and parts[-1]["total"] == len(message)
    http, body = {}, message
    if h.get("content-type", "").lower().startswith("application/http"):
        status, _, body = message.partition(b"\r\n\r\n")
        http = _headers(status)
    payload = None
    if kind == "revisit":
        size, found = _number(http.get("content-length")), given.removeprefix("sha1:") or None
    else:
        try:
            payload = dechunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
        except ValueError:
            whole = False
        size, found = (None, None) if payload is None else (len(payload), digest(payload))
        # Some tools take the digest before the chunked framing is decoded.
        if given.startswith("sha1:"):
            whole = whole and given[5:].upper() in (found, digest(body))
    url = h["warc-target-uri"].strip("<>") if "warc-target-uri" in h else None
    return origin, kind, _number(h.get("x-page-id")), url, _number(h.get("x-refers-to-page-id")), size, found, payload, whole


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [_page(row["origin"], row["parts"]) for row in batch.to_pylist()]
        if out:
            names = [part.split()[0] for part in _RECORD.split(", ")]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files (1.0 or 1.1, gzipped or not) in ``path``.

    Continuation records are grouped by the record that they continue, put in
    the order of their segment numbers and checked against the total length;
    then the chunked framing is decoded. ``complete`` is false where a record is
    shorter than it says, a segment is missing, the framing is broken or the
    payload doesn't match its digest. A revisit has no payload; its size and
    digest are those of the full one. ``page_id`` and ``refers_to`` are null in
    archives of other tools. Spark may split files that aren't gzipped; a record
    that is cut there because its payload holds the opening of a record is
    reported as incomplete.
    """
    values = spark.read.option("lineSep", OPENING.decode()).text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    fields = "origin string, number int, total long, head binary, block binary"
    part = F.struct("number", "total", "head", "block")
    # Only records in several segments need a shuffle.
    single = values.mapInArrow(_parse(False), fields).select("origin", F.array(part).alias("parts"))
    joined = values.mapInArrow(_parse(True), fields).groupBy("origin").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return single.union(joined).mapInArrow(_decode, _RECORD)
