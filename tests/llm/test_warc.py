"""Archives as an exact round trip."""

import base64
import hashlib

from posrecon.llm.warc import read_records, write_archives

PAGES = [(5, "http://a/5", "same"), (2, "http://a/2 x\r\nY: 1", "same"), (9, None, None), (7, "http://a/7", ""),
         (1, "http://a/1", "é\r\n\r\n" * 50000), (3, "http://a/3", "one"), (3, "http://a/3", "one")]


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = write_archives(pages, workdir)
    rows = read_records(index, workdir).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(p[0] for p in PAGES)
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in rows:
        payload = html[r["page_id"]]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {5: 2, 9: 7}.get(r["page_id"])
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if first else ("response", None))
        assert r["payload"] == (None if first else payload)


def test_selected_records_and_least_size(spark, workdir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = write_archives(pages, workdir, min_revisit_bytes=5)
    rows = read_records(index.where("page_id in (5, 9)"), workdir).collect()
    assert sorted((r["page_id"], r["record_type"], bytes(r["payload"])) for r in rows) == [
        (5, "response", b"same"), (9, "response", b"")]


def test_no_pages(spark, workdir):
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), workdir)
    assert read_records(index, workdir).count() == 0
