"""Web pages as WARC 1.1 archives, compressed record by record with a dictionary of their own.

An archive is a run of Zstandard frames. The first is a skippable frame that holds a dictionary built from the
archive's records; then every record has a frame of its own, so that a reader can begin at any of them and short records still
compress well. A page whose content equals another's is written as a ``revisit`` that names that other record.

Spark's text writer puts the archives down, one file each, so that any storage that Spark reaches will do and
lost tasks are repeated. It ends every row with a line feed; here that byte is the content of a last skippable frame.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.tables import persisted, read_table
from placelens.runtime import ship_package
from placelens.sources.sinks import work_dir

ARCHIVE_BYTES = 64_000_000  # of records before compression; one longer record stands alone
REPEAT_BYTES = 1000
DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 4_000_000
LEVEL = 3

DICTIONARY_FRAME = 0x184D2A5D  # skippable frames as the WARC format uses them: this one holds the dictionary
LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)  # lacks its content of one byte
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LAYOUT = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"


def with_originals(pages: DataFrame, least: int = REPEAT_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to, refers_url``: pages, and for a repeat the page that its content is kept with.

    Of pages with equal content of ``least`` bytes or more, the one with the largest ``page_id`` keeps it. The ``html`` of repeats is NULL here.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    keys = persisted(pages.sparkSession, rows.filter(F.col("page_id").isNotNull() & (F.col("size") >= least)).drop("html", "size"), "page_digests")
    kept = keys.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("kept"), F.min("page_id").alias("least"))
    kept = kept.filter(F.col("least") < F.col("kept.page_id")).select("digest", F.col("kept.page_id").alias("refers_to"), F.col("kept.url").alias("refers_url"))
    repeats = keys.join(kept, "digest").filter(F.col("page_id") < F.col("refers_to")).drop("url").distinct()
    marked = rows.join(persisted(pages.sparkSession, repeats, "repeats"), ["page_id", "digest"], "left")
    return marked.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _address(url: str | None) -> str:
    """A URL for a header line; whatever isn't printable ASCII is percent-encoded."""
    return quote(url, safe="".join(map(chr, range(33, 127)))) if url else "about:blank"


def record(page: dict, date: str) -> bytes:
    """The WARC record of one page of :func:`with_originals`."""
    digest, repeats = page["digest"], page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if repeats else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _address(page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": "" if page["page_id"] is None else page["page_id"],
        "Payload-Length": page["size"],
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    if repeats:
        fields |= {
            "WARC-Profile": SAME_CONTENT, "WARC-Refers-To": _record_id(page["refers_to"], digest),
            "WARC-Refers-To-Target-URI": _address(page["refers_url"]), "WARC-Refers-To-Date": date, "Refers-To-Page-ID": page["refers_to"],
        }
    else:
        block += page["html"].encode()
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def archive(records: list[bytes], level: int = LEVEL) -> bytes:
    """Compress records one by one with a dictionary built from them; too few or too plain records do without."""
    every = 1 + sum(map(len, records)) // SAMPLE_BYTES
    parts, dictionary = [], None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::every], k=1024, d=8)
    except zstandard.ZstdError:
        pass
    if dictionary is not None:
        dictionary.precompute_compress(level=level)
        parts = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary.as_bytes()]
    pack = zstandard.ZstdCompressor(level=level, dict_data=dictionary).compress
    return b"".join([*parts, *map(pack, records)])


def records_of(content: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    at, view, unpack = 0, memoryview(content), zstandard.ZstdDecompressor()
    while at < len(view):
        kind, size = struct.unpack_from("<II", view, at)
        if kind >> 4 == DICTIONARY_FRAME >> 4:
            if kind == DICTIONARY_FRAME:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, pieces = unpack.decompressobj(), []
        while not frame.eof:
            piece = view[at : at + 8192]
            if not piece:
                raise ValueError("an archive ends within a record")
            pieces.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(pieces)


def parsed(text: bytes) -> dict:
    """The fields of a record; a ``response`` is checked against its digest and holds its ``payload``."""
    head, block = text.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if fields.get(name) else None
    out = {
        "page_id": number("Page-ID"), "url": None if fields["WARC-Target-URI"] == "about:blank" else fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"], "payload_bytes": number("Payload-Length"),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), "refers_to": number("Refers-To-Page-ID"), "payload": None,
    }
    if out["record_type"] == "response":
        payload = block[: number("Content-Length")].split(b"\r\n\r\n", 1)[1]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (out["payload_bytes"], out["payload_digest"]):
            raise ValueError(f"the record of page {out['page_id']} is damaged")
        out["payload"] = payload
    return out


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES, least: int = REPEAT_BYTES) -> str:
    """Write every row of ``pages`` (``page_id, url, html``) as a WARC record; other columns are ignored.

    A missing ``html`` is an empty payload and a missing ``url`` becomes ``about:blank``. A row without ``page_id`` is always
    a ``response``. Rows that repeat the ``page_id`` and content of a kept page are responses, too. An empty table gives an empty folder.
    """
    ship_package(pages.sparkSession)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                made = record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, date)
                if held and size + len(made) > archive_bytes:
                    yield pa.record_batch({"archive": pa.array([archive(held) + LINE_FEED_FRAME], pa.binary())})
                    held, size = [], 0
                held.append(made)
                size += len(made)
        if held:
            yield pa.record_batch({"archive": pa.array([archive(held) + LINE_FEED_FRAME], pa.binary())})

    archives = with_originals(pages, least).mapInArrow(pack, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    return path


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to``.

    With ``payload``, the content follows as a binary column; a ``revisit`` has none of its own.
    """
    ship_package(spark)
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
    layout = pa.schema([*kinds, ("payload", pa.binary())] if payload else kinds)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for text in records_of(content.as_buffer()):
                    rows.append(parsed(text))
                    size += len(text) if payload else 500
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, layout)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, LAYOUT + (", payload binary" if payload else ""))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all landed web pages and report on each from what was written."""
    path = write_archives(read_table(spark, base, "pages"), work_dir(spark, "web_archives"))
    return read_archives(spark, path, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
ARCHIVED_PAGES_SQL = f"""
WITH p AS (SELECT page_id, coalesce(html, '') AS html, octet_length(encode(coalesce(html, ''))) AS size FROM pages),
     k AS (SELECT *, CASE WHEN size >= {REPEAT_BYTES} THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS kept FROM p)
SELECT page_id, size AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN page_id < kept THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < kept THEN kept END AS refers_to
FROM k
"""
