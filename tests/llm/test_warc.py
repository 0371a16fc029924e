"""Archives read back exactly, and reading of archives made elsewhere.  All
pages are made up for the test."""

import gzip
import hashlib
import os
from collections import defaultdict

import pytest

from pointstream.llm.warc import archive_pages, payload_report, read_archives, write_archives

SCHEMA = "page_id long, url string, html string"


def test_payloads_come_back(spark, scratch):
    long = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" + "häß\n\r\n\r\n" * 3000
    pages = [(1, "http://a/", "x" * 999), (2, "http://b/", "x" * 999), (3, "http://c/\r\nX: y", "y" * 1000),
             (4, None, "y" * 1000), (5, "u", None), (6, "u", ""), (None, "u", "y" * 1000), (7, "u", long),
             (8, "u", long), (8, "u", long), (9, "u", "\n" * 5000), (10, "u", "𝄞" * 2001), (-11, "u", "a\r")]
    frame = spark.createDataFrame(pages, SCHEMA).selectExpr("*", "1 as row", "'x' as digest").repartition(3)
    write_archives(frame, f"{scratch}/w", chunk_bytes=1001)
    chunks = read_archives(spark, f"{scratch}/w", chunk_bytes=700).cache()
    parts = defaultdict(dict)
    for r in chunks.collect():
        assert len(r.chunk) <= 700 and r.chunk_no not in parts[r.record_id]
        parts[r.record_id][r.chunk_no] = r
    assert len(parts) == len(pages)
    read = []
    for record in parts.values():
        payload = b"".join(record[i].chunk for i in range(len(record)))
        last = record[len(record) - 1]
        assert last.is_last and last.n_bytes == len(payload)
        assert last.digest == hashlib.sha1(payload).hexdigest()
        if last.record_type == "response":
            read.append(payload.decode())
    assert sorted(read) == sorted(["x" * 999] * 2 + ["y" * 1000, "", "", long, "\n" * 5000, "𝄞" * 2001, "a\r"])
    assert {r.url for r in chunks.collect()} == {"http://a/", "http://b/", "http://c/%0D%0AX: y", None, "u"}

    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        kept = {"y" * 1000: 4, long: 8}.get(html)
        refers = None if kept in (None, page_id) else kept
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(),
                     "response" if refers is None else "revisit", refers, True))
    want[9] = (*want[9][:3], "revisit", 8, True)   # the same row twice
    found = [tuple(r) for r in payload_report(chunks).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_pages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    assert archive_pages(spark, scratch).count() == 0


def member(*lines, body=b""):
    return gzip.compress("\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(body)}", "", ""]).encode()
                         + body + b"\r\n\r\n")


def test_archives_made_elsewhere(spark, scratch):
    """Every record is compressed by itself, and the last one is cut off."""
    body = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n\xff\xfe\n\r\nend"
    os.mkdir(f"{scratch}/w")
    with open(f"{scratch}/w/a.warc.gz", "wb") as f:
        f.write(member("WARC-Type: warcinfo", "warc-record-id: <a>", body=b"software: x\r\n"))
        f.write(member("WARC-Type: response", "WARC-Record-ID: <b>",
                       "Content-Type: application/http; msgtype=response", body=body))
        f.write(member("WARC-Type: metadata", "WARC-Record-ID: <c>"))
        cut = gzip.decompress(member("WARC-Type: resource", "WARC-Record-ID: <d>", body=b"a\nb\n" * 9))
        f.write(gzip.compress(cut[:-20]))
    with open(f"{scratch}/w/b.warc.gz", "wb") as f:
        f.write(member("WARC-Type: resource", "WARC-Record-ID: <e>", body=b"WARC/1.0\r\n"))
    rows = {r.record_id: bytes(r.chunk) for r in read_archives(spark, f"{scratch}/w").filter("is_last").collect()}
    assert rows == {"<a>": b"software: x\r\n", "<b>": b"\xff\xfe\n\r\nend", "<c>": b"", "<e>": b"WARC/1.0\r\n"}


def test_plain_archives_that_spark_would_split_are_refused(spark, scratch):
    os.mkdir(f"{scratch}/w")
    with open(f"{scratch}/w/a.warc", "wb") as f:
        f.write(b"WARC/1.0\r\n\r\n" * 500_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        with pytest.raises(Exception, match="must be compressed"):
            read_archives(spark, f"{scratch}/w").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
