"""WARC archives of web pages: one gzip member per record, repeated payloads as revisits.

Tasks write archive files side by side and read them back from first to last
byte: each member is decompressed a piece at a time, its record is framed by
Content-Length, and digests are checked on the way.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.storage import create_part, one_per_task, open_part, stored

MIN_REVISIT_BYTES = 100
PIECE = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "<urn:page:"


class Record(NamedTuple):
    """One record: its WARC headers, the HTTP headers of the page and its payload (None for a revisit)."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes | None


def _head(first: str, fields: dict[str, str]) -> bytes:
    return "".join([first, *(f"\r\n{name}: {value}" for name, value in fields.items()), "\r\n\r\n"]).encode()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A gzip member with the response record of a page, or its revisit record if ``refers_to`` names another page."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"{ID_PREFIX}{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    member = zlib.compressobj(wbits=31)
    return member.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + member.flush()


class _Member:
    """Reads one gzip member of an archive, decompressing as much as is asked for."""

    def __init__(self, source: BinaryIO, start: bytes):
        self.source, self.rest = source, start
        self.inflater = zlib.decompressobj(wbits=31)
        self.data = bytearray()

    def _more(self) -> None:
        packed = self.inflater.unconsumed_tail or self.rest or self.source.read(PIECE)
        self.rest = b""
        if self.inflater.eof or not packed:
            raise ValueError("the archive ends within a record")
        self.data += self.inflater.decompress(packed, PIECE)

    def until(self, end: bytes) -> bytes:
        while (at := self.data.find(end)) < 0:
            self._more()
        return self.take(at + len(end))

    def take(self, size: int) -> bytes:
        while len(self.data) < size:
            self._more()
        taken = bytes(self.data[:size])
        del self.data[:size]
        return taken

    def close(self) -> bytes:
        """Check the end of the record and return what was read beyond the member."""
        if self.take(4) != b"\r\n\r\n" or self.data:
            raise ValueError("Content-Length does not match the record")
        while not self.inflater.eof:  # the member's own checksum follows the last byte
            self._more()
        if self.data:
            raise ValueError("Content-Length does not match the record")
        return self.inflater.unused_data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:-2]
    return dict(line.split(": ", 1) for line in lines)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order. A wrong length or digest raises ValueError."""
    start = source.read(PIECE)
    while start:
        member = _Member(source, start)
        headers = _fields(member.until(b"\r\n\r\n"))
        block = member.take(int(headers["Content-Length"]))
        start = member.close() or source.read(PIECE)
        split = block.index(b"\r\n\r\n") + 4
        payload = None if headers["WARC-Type"] == "revisit" else block[split:]
        for name, content in (("WARC-Block-Digest", block), ("WARC-Payload-Digest", payload)):
            if content is not None and headers[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
                raise ValueError(f"{name} of {headers['WARC-Record-ID']} does not match")
        yield Record(headers, _fields(block[:split]), payload)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page below ``folder``; each task writes one file.

    Of equal payloads of at least ``min_revisit_bytes``, that of the smallest
    id is stored and the others refer to it. A null page is an empty payload.
    Rows that repeat the smallest id are all stored; pages without an id refer
    to the smallest one, or are stored if no equal page has an id. ``date`` is
    the capture time. Returns the manifest: part, path, n_records.
    """
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .select("digest", "first_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, n = None, None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                path, out = create_part(folder, ".warc.gz")
            for row in range(batch.num_rows):
                page_id, url, payload, digest, first_id = (column[row].as_py() for column in batch.columns)
                refers_to = None if first_id is None or first_id == page_id else str(first_id)
                out.write(format_record(page_id, url, payload, digest, refers_to, date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    joined = rows.join(first, "digest", "left").select("id", "url", "payload", "digest", "first_id")
    return stored(joined.mapInArrow(write, "path string, n_records bigint"), "warc-manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read archives back, one row per record.

    Columns: page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (both of the full page, also for revisits) and payload
    (null for revisits, or if it is not asked for).
    """

    def page_of(record_id: str | None) -> int | None:
        number = (record_id or "")[len(ID_PREFIX) : -1]
        return int(number) if number else None

    def rows(path: str) -> Iterator[dict]:
        with open_part(path) as source:
            for headers, http, payload in read_records(source):
                yield {
                    "page_id": page_of(headers["WARC-Record-ID"]),
                    "url": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": page_of(headers.get("WARC-Refers-To")),
                    "payload_bytes": int(http["Content-Length"]),
                    "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                    "payload": payload if with_payload else None,
                }

    columns = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > 8 * PIECE:
                        yield pa.RecordBatch.from_pylist(held, columns)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, columns)

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    return one_per_task(manifest.select("path"), "path").mapInArrow(read, schema)
