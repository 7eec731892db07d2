"""WARC archives: exact round trips and damaged files."""

import gzip
import hashlib
import io

import pytest

from emberwatch.llm.warc import PIECE, format_record, read_archives, read_records, write_archives
from emberwatch.session import state_root


def test_round_trip_with_revisits(spark):
    big, small = "é" * 3_000_000, "<p>same</p>"
    rows = [(5, "http://a/ b", "x" * 100), (3, "http://b", "x" * 100), (9, None, "x" * 100), (1, "u", small), (2, "u", small), (4, "u", None), (6, "u", ""), (7, "u", big), (None, "u", "x" * 100), (3, "u", "x" * 100)]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id int, url string, html string, digest string")
    found = read_archives(write_archives(pages.repartition(3), state_root(spark, "test"))).collect()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = len(payload) == 100 and page_id != 3
        expected.append((page_id, "revisit" if revisit else "response", 3 if revisit else None, len(payload), hashlib.sha256(payload).hexdigest(), None if revisit else payload))
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload else r.payload and b"" if r.record_type == "revisit" else b"") for r in found), key=str) == sorted(
        ((*e[:5], e[5] if e[5] else None if e[1] == "revisit" else b"") for e in expected), key=str
    )
    assert write_archives(pages.limit(0), state_root(spark, "test")).count() == 0


def record(payload, page_id=1):
    return format_record(page_id, "http://a", payload, hashlib.sha256(payload).hexdigest(), None, "2024-01-01T00:00:00Z")


def test_each_record_is_a_gzip_member():
    members = [record(b"a" * size, size) for size in (0, 1, PIECE, 3 * PIECE + 1)]
    assert all(gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: response") for member in members)
    assert [len(r.payload) for r in read_records(io.BytesIO(b"".join(members)))] == [0, 1, PIECE, 3 * PIECE + 1]


def test_damage_is_noticed():
    # Deliberately corrupted archives.
    whole = record(b"payload")
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(whole[:-12])))
    changed = gzip.compress(gzip.decompress(whole).replace(b"payload\r\n", b"PAYLOAD\r\n"))
    with pytest.raises(ValueError, match="does not match"):
        list(read_records(io.BytesIO(changed)))
    with pytest.raises(ValueError, match="Content-Length"):
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(whole) + b"more"))))
