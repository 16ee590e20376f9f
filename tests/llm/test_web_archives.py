"""Web archives: exact round trips of pages, and the merged index against plain sorting."""

import gzip
import random
from datetime import datetime, timezone

import pytest

from centinela.llm import web_archives

SCHEMA = "page_id long, url string, html string, captured timestamp, archive string"


def test_losers_tree_merges_any_runs():
    rng = random.Random(1)
    for _ in range(300):
        runs = [sorted((rng.randrange(9), i, j) for j in range(rng.randrange(7))) for i in range(rng.randrange(9))]
        assert list(web_archives.merged(runs)) == sorted(entry for run in runs for entry in run)


def test_pages_come_back_in_the_order_of_url_and_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_RECORDS", 5)
    monkeypatch.setattr(web_archives, "RANGE_ROWS", 7)
    at = lambda day: datetime(2024, 1, day, 12, 30, 5, 250)
    pages = [(9, "http://b.example.com/x", "<p>ñ日</p>", at(3)), (4, "https://B.example.com/x#top", "<p>ñ日</p>", at(1)),
             (5, "http://b.example.com/x", "new", at(2)), (6, None, None, None), (7, "no host", "", at(4)), (8, "http://a.org", "y" * 70_000, at(5)),
             (8, "http://a.org", "y" * 70_000, at(5)), (10, "http://a.org/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n", at(6)),
             *((i, "http://a.org/hot", "same", at(7)) for i in range(20, 40))]
    table = spark.createDataFrame([(*page, "clash") for page in pages], SCHEMA).repartition(3)
    archives = web_archives.write_archives(table, f"{scratch}/warc")
    assert archives.agg({"records": "sum"}).first()[0] == len(pages)
    rows = web_archives.merge_index(web_archives.read_archives(archives)).collect()
    first = {}
    for page, _, html, _ in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    expected = sorted((str(page), len((html or "").encode()), web_archives.payload_digest((html or "").encode()),
                       "response" if page == first[html or ""] else "revisit",
                       None if page == first[html or ""] else str(first[html or ""])) for page, _, html, _ in pages)
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows) == sorted(
        expected, key=lambda r: r[:4])
    order = [(r.url_key, r.captured, r.archive, r.offset) for r in rows]
    assert order == sorted(order) and [r.page_id for r in rows if r.url_key == "com,example,b)/x"] == ["4", "5", "9"]
    for r in rows:
        with open(r.archive, "rb") as file:
            file.seek(r.offset)
            data = gzip.decompress(file.read(r["size"]))
        assert web_archives.parse_record(data)["page_id"] == r.page_id


def test_damaged_records_and_empty_tables(spark, scratch):
    data = web_archives.record(1, "http://a.org/", datetime(2024, 1, 1, tzinfo=timezone.utc), "<p>text</p>")
    assert web_archives.parse_record(data)["payload_bytes"] == 11
    with pytest.raises(ValueError):
        web_archives.parse_record(data.replace(b"text", b"tixt"))
    archives = web_archives.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert web_archives.merge_index(web_archives.read_archives(archives)).collect() == []
