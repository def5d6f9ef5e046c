"""Web archives (WARC): write pages as compressed records, and read archives back even where they are damaged.

Writing goes through Spark's own text writer, so that archives can lie in any
store that Spark reaches and a lost executor leaves no half-written file
behind. Every record is a gzip member of its own, and each file is one line to
that writer. A member ends with four bytes that hold the record's size, lowest
first; the last of them is 0 below 16 MiB, so at the end of a file it is
written as the line separator. A larger record there is followed by one zero
byte, which gzip readers skip as padding.

Reading checks each member and record (compression, framing, declared length,
payload digest). After a failed check it looks for the next place where a
member or a version line can start, goes on from the first that passes the
checks, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

HEX_TO_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
MEMBER = b"\x1f\x8b\x08"
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PADDING = re.compile(rb"[\0\r\n]*")
RECORDS = pa.schema(
    [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    + [(name, pa.string()) for name in ("gap", "record_type", "record_id", "refers_to", "target_uri", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: 40 hex digits are eight groups of 20 bits, four base32 digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), *HEX_TO_BASE32)


def mark_revisits(pages: DataFrame, id_col: str, text_col: str, least_bytes: int = 0) -> DataFrame:
    """Columns id, url, payload, payload_digest, and refers_to where another page carries the same payload.

    Among pages with equal payloads of at least ``least_bytes``, the one with
    the largest id is kept in full and the others refer to it; rows that
    repeat that id are all kept in full. A null text is an empty payload.
    """
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", base32_sha1(F.col("payload")))
    kept = (
        pages.select(F.col(id_col).alias("id"), payload.alias("payload"))
        .where(F.length("payload") >= least_bytes)
        .groupBy(base32_sha1(F.col("payload")).alias("payload_digest"))
        .agg(F.max("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    other = F.col("first_id") != F.coalesce(F.col("id"), F.col("first_id"))
    return rows.join(kept, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("first_id"))).drop("first_id")


def _member(row) -> bytes:
    """A page as one gzip member."""
    revisit = row.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    block = http if revisit else http + row.payload
    url = re.sub(r"\s", "", row.url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row.id or ''}>",
        f"WARC-Date: {row.date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{row.payload_digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row.refers_to}>",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _archives(bytes_per_file: int):
    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The contents of one file after the other, each without a last byte that is 0."""
        members, size = [], 0

        def file() -> pd.DataFrame:
            content = b"".join(members)
            return pd.DataFrame({"content": [content[:-1] if content[-1] == 0 else content]})

        for batch in batches:
            for row in batch.itertuples():
                member = _member(row)
                if members and size + len(member) > bytes_per_file:
                    yield file()
                    members, size = [], 0
                members.append(member)
                size += len(member)
        if members:
            yield file()

    return archives


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", text_col: str = "html", date: str = "1970-01-01T00:00:00Z",
               least_bytes: int = 0, bytes_per_file: int = 64 << 20) -> None:
    """Write one record per row of ``pages`` (with a ``url`` column) as archives in the new folder ``path``.

    No archive is larger than ``bytes_per_file``, since a reader takes one whole; only a record
    that is larger by itself gets a larger one. An empty table gives an archive without records; a null id is read back as null.
    """
    rows = mark_revisits(pages, id_col, text_col, least_bytes)
    rows = rows.select(F.col("id").cast("string"), "url", "payload", "payload_digest", F.col("refers_to").cast("string"), F.lit(date).alias("date"))
    files = rows.mapInPandas(_archives(bytes_per_file), "content binary").select(F.col("content").cast("string"))
    files.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _inflate(data: memoryview) -> tuple[bytes, int, bool]:
    """What the member at the start of ``data`` holds, its length, and whether it is whole."""
    unzip, out, at = zlib.decompressobj(31), [], 0
    while at < len(data) and not unzip.eof:
        piece = data[at : at + 65536]
        at += len(piece)
        try:
            out.append(unzip.decompress(piece))
        except zlib.error:
            return b"".join(out), at, False
    return b"".join(out), at - len(unzip.unused_data), unzip.eof


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and its end, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    if (head_end := data.find(b"\r\n\r\n", at)) < 0:
        return "header without end"
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdecimal():
        return "no content length"
    end = head_end + 4 + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "length does not match"
    block = data[head_end + 4 : end]
    http, _, payload = block.partition(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size, digest = len(payload), head.get("warc-payload-digest", "").removeprefix("sha1:")
    if head.get("warc-type") == "revisit":
        declared = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        size, payload = int(declared[1]) if declared else None, None
    else:
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != found:
            return "payload digest does not match"
        digest = found
    return {
        "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"), "refers_to": head.get("warc-refers-to"),
        "target_uri": head.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }, end + 4


def _uncompressed(data: bytes) -> Iterator[dict | str]:
    """The records in one member's content; for a stretch that fails, what is wrong with it."""
    at = PADDING.match(data).end()
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, str):
            yield found
            start = VERSION.search(data, at + 1)
            at = start.start() if start else len(data)
        else:
            yield found[0]
            at = PADDING.match(data, found[1]).end()


def _next(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """What starts at ``at``: its sound records, where to go on, and what is wrong, if anything."""
    if data.startswith(MEMBER, at):
        content, size, whole = _inflate(memoryview(data)[at:])
        found = list(_uncompressed(content))
        records = [x for x in found if isinstance(x, dict)]
        if whole:
            return records, at + size, next((x for x in found if isinstance(x, str)), None)
        problem = "broken member"
    else:
        found = _record(data, at)
        if not isinstance(found, str):
            return [found[0]], found[1], None
        records, problem = [], found
    start = NEXT_START.search(data, at + 1)
    return records, start.start() if start else len(data), problem


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """Start, end and fields of every sound record in an archive's bytes; for bytes that fail, the reason instead.

    Records of one gzip member share its start and end. Whole records at the
    start of a broken member are returned too, though its bytes are a gap.
    """
    at, gap = PADDING.match(data).end(), None
    while at < len(data):
        records, end, problem = _next(data, at)
        if problem and not gap:
            gap = at, problem
        elif gap and not problem:
            yield gap[0], at, gap[1]
            gap = None
        for record in records:
            yield at, end, record
        at = PADDING.match(data, end).end()
    if gap:
        yield gap[0], len(data), gap[1]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows, size = [], 0
            for start, end, found in salvage(content.as_py()):
                rows.append({"path": path.as_py(), "start": start, "end": end} | ({"gap": found} if isinstance(found, str) else found))
                size += len(rows[-1].get("payload") or b"")
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, and a row with ``gap`` set for each stretch of bytes left out.

    ``start`` and ``end`` are byte positions in the file. A revisit has no
    payload; its digest and length are those it declares. An empty file gives
    no rows. A task holds one archive file at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, from_arrow_schema(RECORDS))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in archives of ``write_warc``: id, size, digest, record type and the page a revisit refers to."""
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).try_cast("long")
    return (
        read_warc(spark, path)
        .where("gap is null")
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )
