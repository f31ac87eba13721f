"""Write web pages to WARC archives and read archives back, damaged ones too.

Each record is compressed on its own, so that damage to one leaves the others
readable. Archives are written by Spark's text writer, which takes any bytes
as text, so they land whole on any file system that Spark can reach. The reader checks every record. Where a check fails, it
looks for the next place at which a valid record (or compressed member)
begins, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.common import map_batches, utf8

END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_ARCHIVE = 2000
# Equal payloads below this size are stored again, as a reference would hardly be smaller.
LEAST_REVISITED = 1000
BATCH_BYTES = 8_000_000


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def records(pages: DataFrame) -> DataFrame:
    """The WARC record of each page as text, without the separator after it.

    Of pages with equal payloads of some size, the one with the greatest
    `page_id` is stored and the others refer to it. A missing html is empty.
    Control characters and spaces are left out of a url. The record of a page
    without `page_id` or `url` lacks that header.
    """
    pages = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    stored = (pages.where(F.col("size") >= LEAST_REVISITED).groupBy(F.col("digest").alias("of_digest"))
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = pages.join(stored, F.col("digest") == F.col("of_digest"), "left")
    again = F.coalesce(F.col("refers_to") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    return joined.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(again, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", record_id(F.col("refers_to"))))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.col("size")), F.lit(END),
        http, F.when(again, "").otherwise(F.col("html")),
    ).alias("value"))


def open_member(record: bytes) -> bytes:
    """The gzip member of a record and its separator, without the zero byte at the end.

    A member ends with the highest byte of its length, which is zero below
    16 MiB. A longer one is followed by an empty member, which ends with zero too.
    """
    whole = gzip.compress(record + END.encode(), 6, mtime=0)
    return (whole if whole[-1] == 0 else whole + gzip.compress(b"", mtime=0))[:-1]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages to a new folder of archives of bounded length, a gzip member for each record.

    The files are named `.txt`, as the text writer doesn't know that they are compressed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"member": pa.array(map(open_member, utf8(batch, "value")), pa.binary())})

    members = map_batches(records(pages), ["value"], run, "member binary").select(F.col("member").cast("string"))
    # The line separator is the zero byte that each member lacks.
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


@dataclass(frozen=True)
class Found:
    """A record, or a gap (without `headers`) that was passed over for the reason in `error`."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    http: bytes = b""
    payload: bytes = b""
    error: str | None = None


def parse(data: bytes, start: int) -> Found:
    """The record that begins at `start`; its `error` says which check failed."""
    head = data.find(b"\r\n\r\n", start)
    version = VERSION.match(data, start)
    if not version or head < 0:
        return Found(start, start, error="no version line" if not version else "headers without end")
    if VERSION.search(data, version.end(), head):
        return Found(start, start, error="another record within the headers")
    lines = data[version.end():head].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return Found(start, start, error="no content length")
    body, end = head + 4, head + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return Found(start, start, error="content length doesn't fit")
    http, payload = b"", data[body:end]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and len(digest) == 45 and digest[5:].lower() != hashlib.sha1(payload).hexdigest():
        return Found(start, start, error="payload digest differs")
    return Found(start, end + 4, headers, http, payload)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an uncompressed archive in order, with the gaps between them."""
    at, gap = 0, None
    while at < len(data):
        found = parse(data, at)
        if not found.error:
            if gap:
                yield Found(gap.start, at, error=gap.error)
                gap = None
            yield found
            at = found.end
        else:
            gap = gap or found
            following = data.find(b"WARC/", at + 1)
            at = following if following > 0 else len(data)
    if gap:
        yield Found(gap.start, len(data), error=gap.error)


def member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member that begins at `start`, and what is wrong with it.

    A damaged member gives what comes before the damage.
    """
    reader, content, at = zlib.decompressobj(wbits=31), [], start
    try:
        while at < len(data) and not reader.eof:
            content.append(reader.decompress(data[at:at + 65536]))
            at += 65536
    except zlib.error:
        return b"".join(content), start, "member can't be decompressed"
    return b"".join(content), min(at, len(data)) - len(reader.unused_data), None if reader.eof else "member without end"


def salvage_members(data: bytes) -> Iterator[Found]:
    """As `salvage`, for an archive of gzip members; places are those of the members."""
    at, gap = 0, None
    while at < len(data):
        content, end, error = member(data, at)
        if error:
            yield from (Found(at, at, f.headers, f.http, f.payload) for f in salvage(content) if f.headers)
            gap = gap or Found(at, at, error=error)
            following = data.find(GZIP_MAGIC, at + 1)
            at = following if following > 0 else len(data)
            continue
        if gap:
            yield Found(gap.start, at, error=gap.error)
            gap = None
        for f in salvage(content):
            yield Found(at, end, f.headers, f.http, f.payload, f.error)
        at = end
    if gap:
        yield Found(gap.start, len(data), error=gap.error)


def compressed(data: bytes) -> bool:
    """Whether an archive is compressed; one with damaged first bytes still shows no version line."""
    return data.startswith(GZIP_MAGIC) or not VERSION.search(data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives in a folder.

    Columns: `archive`, `start`, `end` (bytes), `type`, `record_id`, `uri`,
    `refers_to`, `payload_bytes` (of the full payload, for a revisit too),
    `payload_digest` (hex SHA-1), `payload` and `error`. A gap has only the
    first three and `error`. An archive is read by one task, so archives
    should stay well below the memory of an executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                data, rows, size = content.as_py(), [], 0
                for f in salvage_members(data) if compressed(data) else salvage(data):
                    rows.append(row(archive.as_py(), f))
                    size += len(f.payload)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    def row(archive: str, f: Found) -> dict:
        if f.headers is None:
            return {"archive": archive, "start": f.start, "end": f.end, "error": f.error}
        h = f.headers
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)", f.http)
        again = h.get("warc-type") == "revisit"
        return {
            "archive": archive, "start": f.start, "end": f.end, "type": h.get("warc-type"), "record_id": h.get("warc-record-id"),
            "uri": h.get("warc-target-uri"), "refers_to": h.get("warc-refers-to"),
            "payload_bytes": int(told[1]) if again and told else len(f.payload),
            "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") if again else hashlib.sha1(f.payload).hexdigest(),
            "payload": f.payload, "error": None,
        }

    text, number = pa.string(), pa.int64()
    schema = pa.schema([
        ("archive", text), ("start", number), ("end", number), ("type", text), ("record_id", text), ("uri", text),
        ("refers_to", text), ("payload_bytes", number), ("payload_digest", text), ("payload", pa.binary()), ("error", text)])
    return map_batches(
        spark.read.format("binaryFile").load(path), ["path", "content"], run,
        "archive string, start long, end long, type string, record_id string, uri string, refers_to string, "
        "payload_bytes long, payload_digest string, payload binary, error string")
