"""Archives read back what was written, whatever the pages contain."""

from __future__ import annotations

import hashlib

import pytest

from kerbside.llm.web_archives import read_archives, write_archives

# Pages made up to look like records of the archive they are stored in.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [(i, f"http://example.org/{i}", f"<p>page {i} é</p>" * (i % 40)) for i in range(300)] + [
    (400, None, None), (401, "http://a\r\nX: y", ""), (402, "u", INNER), (403, "u", "WARC/1." * 3 + INNER * 4 + "WARC/1.0\r\nContent-Length: 999999\r\n\r\n"),
    (404, "u", "x\r\n\r\n" * 50), (405, "u", "same" * 50), (406, "u", "same" * 50), (399, "u", "same" * 50), (407, "u", "short"), (408, "u", "short"), (409, "u", INNER * 3 + "WARC/1.")]


@pytest.mark.parametrize("compression, split", [("gzip", "128m"), ("none", "2k")])
def test_round_trip(spark, tmp_path, compression, split):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), path, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        rows = read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    name = lambda i: f"<urn:page:{i}>"
    same = {405, 406}
    assert len(rows) == len(PAGES)
    found = {r.record_id: r for r in rows}
    for page_id, url, html in PAGES:
        row, content = found[name(page_id)], (html or "").encode()
        copied = [i for i, _, h in PAGES if h == html and len(content) >= 100]
        assert row.type == ("revisit" if copied and min(copied) != page_id else "response"), page_id
        assert row.refers_to == (name(min(copied)) if row.type == "revisit" else None)
        assert bytes(row.payload) == (b"" if row.type == "revisit" else content)
        assert row.digest == "sha256:" + hashlib.sha256(content).hexdigest()
        assert row.url == (url if url is None else url.replace("\r\n", " "))
    assert all(found[name(i)].refers_to == name(399) for i in same)


def test_records_beyond_a_broken_chain_are_left_out(spark, tmp_path):
    record = lambda i, size: f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {size}\r\n\r\nabcde\r\n\r\n"
    (tmp_path / "a.warc").write_bytes("".join([record(1, 5), record(2, 5), record(3, 7), record(4, 5)]).encode())
    got = {r.record_id: bytes(r.payload) for r in read_archives(spark, str(tmp_path)).collect()}
    assert got["<urn:page:1>"] == got["<urn:page:2>"] == b"abcde" and "<urn:page:4>" not in got


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
