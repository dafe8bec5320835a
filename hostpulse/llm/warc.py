"""Writing pages to web archives (WARC) and reading archives that may be damaged.

A page whose payload another page already holds becomes a ``revisit`` record that
refers to it. The reader checks every record: its version line, its length, the
checksum of a compressed member and the digest of the payload. Where a check
fails it looks for the next valid gzip member or version line, goes on from
there, and reports the bytes between as a gap.

Defined results: a null html is an empty payload. Of equal payloads every row
with the smallest ``page_id`` is a response (null ids come last)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.staging import stage

END = "\r\n\r\n"
#: Compressed bytes that are unpacked at a time.
UNPACKED = 1 << 16
START = re.compile(rb"WARC/1\.|\x1f\x8b\x08")
#: A header ends with a blank line; one that runs into a version line was cut off.
HEADER_END = re.compile(rb"\r\n(?:\r\n|WARC/1\.)")
RECORDS = (
    "archive string, offset long, length long, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(value: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write payload digests."""
    digits = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    texts = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string")) for name, value in fields]
    return F.concat_ws("\r\n", *texts)


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20) -> None:
    """One record per row of ``pages`` (``page_id``, ``url``, ``html``), in new
    archives of about ``archive_bytes`` below ``path``.

    Payloads under ``min_revisit_bytes`` are always written in full."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"))
    sizes = stage(pages.select("page_id", "size", "digest"), "payload-digests")
    repeated = sizes.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stage(repeated.where("n > 1 and first is not null").drop("n"), "repeated-payloads")
    mean = sizes.agg(F.avg("size")).first()[0] or 0

    records = pages.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size"))), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_urn(F.col("page_id"))),
        ("WARC-Date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _page_urn(F.col("first")))),
        ("WARC-Profile", F.when(revisit, profile)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block)),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(END), block)
    # Two line breaks end a record, so Spark's text writer can lay the archive out.
    writer = records.select(record.alias("value")).write.option("lineSep", END)
    writer.option("maxRecordsPerFile", max(1, int(archive_bytes // (mean + 600)))).text(path)


class Damaged(ValueError):
    pass


def _fields(lines: list[bytes]) -> dict[bytes, bytes]:
    pairs = (line.partition(b":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _number(text: bytes | None) -> int:
    if text is None or not text.isdigit():
        raise Damaged("no valid length")
    return int(text)


def _record(data: bytes, at: int) -> tuple[int, dict]:
    """The record that starts at ``at``, and where it ends."""
    blank = HEADER_END.search(data, at) if data.startswith(b"WARC/1.", at) else None
    if not blank or blank[0] != b"\r\n\r\n":
        raise Damaged("no record header")
    head = blank.start()
    fields = _fields(data[at:head].split(b"\r\n")[1:])
    end = head + 4 + _number(fields.get(b"content-length"))
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    payload, size = data[head + 4 : end], end - head - 4
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http.split(b"\r\n")[1:]).get(b"content-length", b"")
        size = int(size) if size.isdigit() else len(payload)
    kind, digest = fields.get(b"warc-type", b"").decode("utf-8", "replace"), fields.get(b"warc-payload-digest", b"").decode("utf-8", "replace")
    if kind != "revisit" and digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
        raise Damaged("payload does not match its digest")
    text = {k: v.decode("utf-8", "replace") for k, v in fields.items()}
    return end + 4, {
        "record_id": text.get(b"warc-record-id"), "record_type": kind, "target_uri": text.get(b"warc-target-uri"),
        "refers_to": text.get(b"warc-refers-to"), "payload_digest": digest[5:] or None, "payload_bytes": size, "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[int, list[dict]]:
    """The records of the gzip member that starts at ``at``, and where it ends."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof and end < len(data):
            parts.append(unzip.decompress(data[end : end + UNPACKED]))
            end += UNPACKED
    except zlib.error as error:
        raise Damaged("compressed member is damaged") from error
    if not unzip.eof:
        raise Damaged("compressed member is cut off")
    text, found, place = b"".join(parts), [], 0
    while place < len(text):
        place, record = _record(text, place)
        found.append(record)
    return min(end, len(data)) - len(unzip.unused_data), found


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and a row with a ``problem`` for each
    range of bytes that had to be passed over. Takes plain and gzip archives."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                end, records = _member(data, at)
            else:
                end, record = _record(data, at)
                records = [record]
        except Damaged as found:
            if gap is None:
                gap, problem = at, str(found)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {"offset": at, "length": end - at, **record}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``; ``problem`` is set for
    gaps alone. An archive is read as a whole by one task."""
    schema = pa.schema([
        (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (field.split() for field in RECORDS.split(", "))
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    row["archive"] = archive.as_py()
                    held += len(row.get("payload") or b"") + 500
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
