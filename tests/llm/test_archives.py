"""WARC archives: what is written is what is read, wherever tasks begin to read."""

from __future__ import annotations

import hashlib

import pytest

from feedline.llm import warc
from feedline.sources.storage import fresh_dir

# A record made up to stand inside a payload.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
TEXTS = [
    "", None, "a" * 999, "a" * 999, "b" * 1000, "b" * 1000, "b" * 1000, "ü" * 600, "ü" * 600,
    "x WARC/ y WARC/1.0\r\n z", INNER * 3 + "tail", "WARC/", "WARC/1.1\r\nContent-Length: x\r\n\r\n",
    "before" + INNER + "WARC/1.1\r\nContent-Length: 100000\r\n\r\n" + "q" * 50,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 40, "long " * 50_000,
]
PAGES = "page_id long, url string, html string, record_type string"


def expected(rows):
    """Each page's record by a dictionary of payloads."""
    last = {}
    for page_id, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", page_id), page_id)
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = last[html or ""] if len(data) >= 1000 else page_id
        yield (page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if first == page_id else "revisit",
               None if first == page_id else first)


@pytest.mark.parametrize("part_bytes", [128 << 20, 2000])
def test_pages_survive_archiving(spark, part_bytes):
    rows = [(i, None if i % 3 else f"http://host/{i}\r\nContent-Length: 1", t, "of the page") for i, t in enumerate(TEXTS + [str(n) * n for n in range(60)])]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = warc.archive_pages(pages, fresh_dir(spark, "archives")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_payloads_are_read_byte_for_byte(spark):
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(i, "http://host/", t, "") for i, t in enumerate(TEXTS)], PAGES), path)
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, path).where("record_type = 'response'").collect()}
    for i, text in enumerate(TEXTS):
        if f"<urn:page:{i}>" in got:
            assert got[f"<urn:page:{i}>"] == (text or "").encode()
    assert len(got) == len(TEXTS) - 3


def test_missing_and_repeated_ids(spark):
    rows = [(None, None, "c" * 2000, ""), (4, None, "c" * 2000, ""), (4, None, "c" * 2000, ""), (3, None, "c" * 2000, ""), (None, None, None, "")]
    got = warc.archive_pages(spark.createDataFrame(rows, PAGES), fresh_dir(spark, "archives")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0), (0, "revisit", 4), (3, "revisit", 4), (4, "response", 0), (4, "response", 0)]


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], PAGES), fresh_dir(spark, "archives")).collect() == []


def test_cut_off_record_and_foreign_records(spark):
    """Records of other types and versions are read; one that the end of its file cuts off is not."""
    record = "WARC/1.0\r\nwarc-type: metadata\r\nContent-Length:3\r\n\r\nabc"
    cut = "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 30\r\n\r\nabc"
    path = fresh_dir(spark, "archives")
    spark.createDataFrame([(record,), (record,), (cut,)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    got = warc.read_archives(spark, path).collect()
    assert [(r.record_type, bytes(r.payload), r.payload_bytes) for r in got] == [("metadata", b"abc", 3)] * 2
