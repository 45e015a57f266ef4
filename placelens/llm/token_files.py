"""Token-id files: documents in id order, their ids in compressed byte planes, with an index.

A data set is a Parquet folder of *chunks*. A chunk holds the ids of a run of whole
documents, cut into blocks of a fixed number of ids. The bytes of each block are
transposed, all lowest bytes first, then all next ones, so that bytes of a kind lie
together, and every plane is compressed with zstandard. The columns beside the planes are the chunk
index: which documents a chunk holds, how many ids each has, and the chunk's place in order.
Spark writes and commits the files, so any storage that it reaches will do and lost tasks are repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.batches import slices
from placelens.llm.encoding import WordEncoder, tokenizer_path
from placelens.llm.tables import read_table
from placelens.runtime import ship_package
from placelens.sources.sinks import work_dir, write_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
LEVEL = 3
CHUNK_LAYOUT = "part int, chunk int, n_ids bigint, width int, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"


def to_planes(ids: np.ndarray, width: int, block: int = BLOCK_IDS) -> list[bytes]:
    """Cut ids into blocks, split each into ``width`` byte planes and compress every plane."""
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [pack(np.ascontiguousarray(rows[a : a + block, b]).tobytes()) for a in range(0, len(rows), block) for b in range(width)]


def from_planes(planes: list[bytes], width: int) -> np.ndarray:
    """The ids of a chunk, as unsigned 32-bit integers."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = []
    for i in range(0, len(raw), width):
        rows = np.zeros((len(raw[i]), 4), np.uint8)
        rows[:, :width] = np.stack(raw[i : i + width], axis=1)
        blocks.append(rows.reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _chunks(width: int) -> object:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        part, number, size = 0, 0, 0

        def chunk() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "chunk": number, "n_ids": len(ids), "width": width, "doc_ids": doc_ids, "lengths": [len(h) for h in held], "planes": to_planes(ids, width)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            for own, doc_id, ids in zip(*(batch.column(c) for c in ("part", "doc_id", "ids"))):
                if held and (size >= CHUNK_IDS or own.as_py() != part):
                    yield chunk()
                    number, held, doc_ids, size = (number + 1 if own.as_py() == part else 0), [], [], 0
                part = own.as_py()
                held.append(np.frombuffer(ids.as_buffer(), f"<u{width}" if width != 3 else "<u4"))
                doc_ids.append(doc_id.as_py())
                size += len(held[-1])
        if held:
            yield chunk()

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> str:
    """Encode every text of ``docs`` (``doc_id, text``) and write the ids to ``path`` in ``doc_id`` order.

    ``end_id`` follows each document; a missing text has only that. A missing ``doc_id`` comes first. Rows of one
    ``doc_id`` stay side by side. Other columns are ignored. An empty table gives an empty data set.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Cut points of the ids, so that each part is a range; the texts are read once only, below.
    shares = [i / parts for i in range(1, parts)] or [1.0]
    cuts = np.array(docs.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] or [], np.int64)
    most = max(end_id, WordEncoder(definition.value).full.get_vocab_size() - 1)
    width = 2 if most < 2**16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            for part in slices(batch):
                ids, first = encoder.encode(part.column("text"))
                ended = np.insert(ids, first[1:], end_id).astype(f"<u{width}")
                offsets = (first + np.arange(len(first))) * width
                at = np.searchsorted(cuts, part.column("doc_id").fill_null(-(2**63)).to_numpy(), "left")
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ended)])
                yield pa.record_batch({"part": pa.array(at, pa.int32()), "doc_id": part.column("doc_id"), "ids": ids.cast(pa.binary())})

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "part int, doc_id bigint, ids binary")
    ordered = encoded.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    return write_table(ordered.mapInArrow(_chunks(width), CHUNK_LAYOUT), path)


def token_documents(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens`` and ``ids`` (array), or with ``digest`` their ``ids_crc32``.

    ``start`` counts the ids of all documents before, from the chunk index alone.
    """
    ship_package(spark)
    chunks = spark.read.parquet(path)
    index = chunks.select("part", "chunk", "n_ids")
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    index = index.withColumn("inside", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
    index = index.select("part", "chunk", (F.col("part_start") + F.col("inside")).alias("chunk_start"))
    value = ("ids_crc32", pa.int64()) if digest else ("ids", pa.list_(pa.int64()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = batch.slice(row, 1).to_pylist()[0]
                ids = from_planes(chunk["planes"], chunk["width"])
                ends = np.cumsum([0, *chunk["lengths"]])
                own = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                n = len(own)
                yield pa.record_batch(
                    {
                        "part": pa.array([chunk["part"]] * n, pa.int32()), "chunk": pa.array([chunk["chunk"]] * n, pa.int32()),
                        "doc_id": pa.array(chunk["doc_ids"], pa.int64()), "offset": pa.array(ends[:-1], pa.int64()),
                        "n_tokens": pa.array(chunk["lengths"], pa.int64()), value[0]: pa.array([zlib.crc32(x.tobytes()) if digest else x for x in own], value[1]),
                    }
                )

    kind = "bigint" if digest else "array<bigint>"
    rows = chunks.mapInArrow(unpack, f"part int, chunk int, doc_id bigint, offset bigint, n_tokens bigint, {value[0]} {kind}")
    placed = rows.join(index, ["part", "chunk"])
    return placed.select("doc_id", (F.col("chunk_start") + F.col("offset")).alias("start"), "n_tokens", value[0])


def document_tokens(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and report on each from what was written."""
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_file or tokenizer_path(TOKENIZER))
    return token_documents(spark, path, digest=True)
