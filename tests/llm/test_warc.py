"""Web archives: round trips, revisits and damaged files.  All pages are made up."""

import gzip
import hashlib
import io
import os
import zlib

import pytest

from khonha.llm import warc
from khonha.llm.warc import archive_pages, mark_revisits, read_records, record_bytes, register


def record(number, payload, refers_to=None):
    return record_bytes({"record_id": f"urn:test:{number}", "target_uri": "http://a.example/",
                         "date": "2024-05-01T00:00:00Z", "payload": payload,
                         "refers_to": refers_to})


def test_one_gzip_member_per_record():
    both = record(1, b"first") + record(2, "zweite ü".encode())
    member = zlib.decompressobj(wbits=31)
    assert member.decompress(both).endswith(b"first\r\n\r\n") and member.eof
    assert gzip.decompress(member.unused_data).startswith(b"WARC/1.1\r\nWARC-Type: response")


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_records_are_read_in_small_steps(monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk)
    payloads = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(range(256)) * 40, b"x" * 100_000]
    data = b"".join(record(i, p) for i, p in enumerate(payloads))
    rows = list(read_records(io.BytesIO(data)))
    assert [r["payload"] for r in rows] == payloads
    assert [r["payload_digest"] for r in rows] == [hashlib.sha1(p).hexdigest() for p in payloads]
    assert {r["problem"] for r in rows} == {None}


def test_damage_is_reported():
    whole = record(1, b"a page " * 50)
    text = gzip.decompress(whole)
    assert [r["problem"] for r in read_records(io.BytesIO(gzip.compress(
        text.replace(b"a page", b"A page", 1))))] == ["block digest"]
    assert [r["problem"] for r in read_records(io.BytesIO(whole + gzip.compress(text[:-90])))] \
        == [None, "truncated"]
    assert [r["problem"] for r in read_records(io.BytesIO(whole + b"no gzip"))] \
        == [None, "damaged compression"]
    assert [r["problem"] for r in read_records(io.BytesIO(gzip.compress(b"x\r\n\r\n")))] \
        == ["no record header"]
    assert list(read_records(io.BytesIO(b""))) == []


def test_records_of_other_kinds():
    block = b"software: test\r\n"
    head = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x>\r\n"
            b"Content-Type: application/warc-fields\r\nContent-Length: 16\r\n\r\n")
    row, = read_records(io.BytesIO(gzip.compress(head + block + b"\r\n\r\n")))
    assert (row["record_type"], row["payload"], row["target_uri"]) == ("warcinfo", block, None)


def test_pages_go_through_archives(spark, tmp_path):
    long, other = "<p>same</p>" * 100, "<p>ä</p>" * 200
    pages = [(1, "http://a.example/\r\nx", long), (2, None, long), (3, "", long), (4, "u", other),
             (5, "u", other), (5, "u", other), (6, "u", "short"), (7, "u", "short"), (8, "u", None),
             (None, "u", long), (9, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "y" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = archive_pages(frame, f"file:{tmp_path}/archives").collect()
    assert len(rows) == len(pages)
    refers = {1: 3, 2: 3, None: 3, 4: 5}
    for page_id, _, html in pages:
        data = (html or "").encode()
        expected = (page_id, len(data), hashlib.sha1(data).hexdigest(),
                    "revisit" if page_id in refers else "response", refers.get(page_id), None)
        assert rows.count(expected) == pages.count((page_id, _, html))
    assert archive_pages(frame.limit(0), f"{tmp_path}/none").count() == 0
    assert all(name.endswith(".warc.gz") for name in os.listdir(tmp_path / "archives"))


def test_other_columns_are_kept_and_archives_added_to(spark, tmp_path):
    rows = spark.createDataFrame(
        [(i, f"urn:test:{i}", bytes(2000), "kept", "old") for i in range(3)],
        "record_no long, record_id string, payload binary, same string, refers_to string")
    marked = mark_revisits(rows)
    assert sorted(marked.select("record_no", "same", "refers_to").collect()) == [
        (0, "kept", "urn:test:2"), (1, "kept", "urn:test:2"), (2, "kept", None)]
    register(spark)
    ready = marked.selectExpr("record_id", "'u' target_uri", "'d' date", "payload", "refers_to")
    for _ in range(2):
        ready.write.format("warc").mode("append").save(str(tmp_path / "more"))
    back = spark.read.format("warc").load(str(tmp_path / "more"))
    assert back.count() == 6
    assert back.where("payload is not null").select("record_id").distinct().count() == 1
