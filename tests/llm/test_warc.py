"""Pages written as web archives and read back."""

from __future__ import annotations

import base64
import hashlib

import pytest

from ratinglab.llm import warc
from ratinglab.llm.storage import new_folder

ROWS = [
    (1, "http://a.example/1", "<p>one</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (2, None, "<p>twö</p>"),
    (3, "http://a.example/\n3", "<p>twö</p>"),
    (4, "", None),
    (5, "u", ""),
    (6, "u", "x" * 300_000),
    (7, "u", "<p>twö</p>"),
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_round_trip(spark, compression):
    path = new_folder(spark, "archives")
    pages = spark.createDataFrame(ROWS, "page_id bigint, url string, html string").repartition(2)
    warc.write_warc(pages, path, compression=compression)
    records = {row.record_id: row for row in warc.read_warc(spark, path).collect()}
    assert len(records) == len(ROWS)
    for page_id, _, html in ROWS:
        data = (html or "").encode()
        last = max(i for i, _, other in ROWS if (other or "") == (html or ""))
        row = records[f"<urn:x-page:{page_id}>"]
        assert row.http_length == len(data)
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.warc_type == ("response" if page_id == last else "revisit")
        assert row.refers_to == (None if page_id == last else f"<urn:x-page:{last}>")
        assert bytes(row.payload) == (data if page_id == last else b"")


def test_filters_reach_the_reader(spark):
    path = new_folder(spark, "archives")
    warc.write_warc(spark.createDataFrame(ROWS, "page_id bigint, url string, html string"), path, least_bytes=1)
    revisits = warc.read_warc(spark, path, payload=False).where("warc_type = 'revisit' AND http_length > 0")
    assert sorted(row.record_id for row in revisits.collect()) == ["<urn:x-page:2>", "<urn:x-page:3>"]
    assert all(row.payload is None for row in revisits.collect())
    reader = warc.WarcReader("/", True)
    tests = [warc.EqualTo(("warc_type",), "response"), warc.EqualTo(("http_length",), 3)]
    assert list(reader.pushFilters(tests)) == tests[1:]
    assert reader._wanted == {"warc-type": {"response"}}


def test_no_pages(spark):
    path = new_folder(spark, "archives")
    warc.write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_warc(spark, path).collect() == []
