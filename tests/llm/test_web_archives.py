import hashlib
import os

import duckdb
import pytest

from placelens.llm import web_archives

LONG = "<p>" + "æ long page " * 200


def _rows():
    """Made-up pages: repeats of long and short content, missing values and odd addresses."""
    rows = [(i, f"https://example.com/{i}", f"<h1>Page {i}</h1>" + "plain words " * (i % 90)) for i in range(100, 400)]
    rows += [(1, "http://a", LONG), (7, "http://b c\r\nd", LONG), (3, None, LONG), (None, "http://e", LONG), (8, "http://f/é", "same"), (9, "http://f", "same")]
    return rows + [(20, "", None), (21, "http://g", ""), (22, "http://h", "\r\n\r\nWARC/1.1\r\n\r\n\x00"), (7, "http://b c\r\nd", LONG)]


def test_archives_give_back_every_page(spark, scratch_dir):
    rows = _rows()
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    path = web_archives.write_archives(pages, os.path.join(scratch_dir, "archives"), archive_bytes=100_000)
    got = web_archives.read_archives(spark, path).collect()
    assert len(got) == len(rows)
    texts = {(page_id, hashlib.sha1((html or "").encode()).hexdigest()): (html or "").encode() for page_id, _, html in rows}
    for r in got:
        text = texts[r.page_id, r.payload_digest]
        repeats = text == LONG.encode() and r.page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 7) if repeats else ("response", None))
        assert r.payload_bytes == len(text) and r.payload == (None if repeats else bytearray(text))
    urls = {r.page_id: r.url for r in got}
    assert urls[100] == "https://example.com/100" and urls[7] == "http://b%20c%0D%0Ad" and urls[3] is None and urls[8] == "http://f/%C3%A9"


def test_archives_start_with_their_dictionary(spark, scratch_dir):
    pages = spark.createDataFrame(_rows(), "page_id bigint, url string, html string").coalesce(1)
    path = web_archives.write_archives(pages, os.path.join(scratch_dir, "archives"))
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    content = open(os.path.join(path, files[0]), "rb").read()
    assert len(files) == 1 and content[:4] == bytes.fromhex("5d2a4d18") and content[8:12] == bytes.fromhex("37a430ec")
    first = next(web_archives.records_of(content))
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: ") and first.endswith(b"\r\n\r\n")
    with pytest.raises(ValueError):
        list(web_archives.records_of(content[:-2000]))


def test_no_pages_make_no_archives(spark, scratch_dir):
    path = web_archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), os.path.join(scratch_dir, "none"))
    assert web_archives.read_archives(spark, path).collect() == []


def test_landed_pages_match_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{sf001}/pages.parquet'")
    got = web_archives.archived_pages(spark, sf001)
    want = con.execute(web_archives.ARCHIVED_PAGES_SQL)
    assert got.columns == [d[0] for d in want.description] and sorted(map(tuple, got.collect())) == sorted(want.fetchall())
