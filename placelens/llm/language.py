"""Telling the language of a text: naive Bayes over hashed character n-grams.

Runs of one to three characters within words, word edges included, are hashed into a
fixed number of buckets. Training adds up the buckets per language on the executors; the
resulting matrix of log-probabilities (buckets times languages, whatever the corpus size)
is broadcast, and every text is scored by adding the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.batches import slices
from placelens.llm.tables import read_table
from placelens.runtime import ship_package

BUCKET_BITS = 15
SMOOTHING = 0.1
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def letter_codes() -> np.ndarray:
    """For every code point: its lower-case letter, or 0 where it is not a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def _ngrams(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the buckets in text order, and where each text begins in them."""
    listed = [t or "" for t in texts.to_pylist()]
    joined = "\n" + "\n".join(listed) + "\n\n\n"
    codes = letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    begin = np.concatenate([[0], np.cumsum([len(t) + 1 for t in listed])])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0  # one mark between words
    keep[0] = True
    codes = codes[keep]
    begin = np.concatenate([[0], np.cumsum(keep)])[begin]
    word, size = codes != 0, len(codes)
    hashed = np.zeros(size, np.uint32)
    for n in (1, 2, 3):
        hashed[: size - n + 1] += codes[n - 1 :] * _FACTORS[n - 1]
        # The middle of a longer run must be a letter, so that no run spans two words.
        inner = (word, word[:-1] | word[1:], word[1:-1])[n - 1]
        buckets = (hashed[: size - n + 1] * np.uint32(0x27D4EB2F) + np.uint32(n)) * np.uint32(0x165667B1) >> np.uint32(32 - BUCKET_BITS)
        yield buckets[inner], np.concatenate([[0], np.cumsum(inner)])[np.minimum(begin, len(inner))]


def _counted(letters) -> object:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    own = sums.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                    texts = part.column("text").filter(pa.array(langs == lang))
                    own[-1] += len(texts)
                    for buckets, _ in _ngrams(texts, letters.value):
                        own[:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": pa.array(at, pa.int64()), "n": pa.array(own[at])})

    return count


def language_model(labelled: DataFrame, letters) -> tuple[list[str], np.ndarray]:
    """Languages in order, and their log-probabilities: one row per language, the log-prior last.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out. All its rows are used.
    """
    rows = labelled.select("lang", "text").filter("lang is not null and text is not null")
    counts = rows.mapInArrow(_counted(letters), "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most buckets times languages
    langs = sorted(set(found["lang"]))
    table = np.zeros((len(langs), (1 << BUCKET_BITS) + 1))
    if langs:
        table[np.searchsorted(langs, found["lang"]), found["bucket"]] = found["n"]
        grams = table[:, :-1] + SMOOTHING
        table[:, :-1] = np.log(grams / grams.sum(axis=1, keepdims=True))
        table[:, -1] = np.log(table[:, -1] / table[:, -1].sum())
    return langs, table


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the posterior probability of the language. A text that is missing or has no letter, and
    any text when nothing was learned, gets ``und`` and score 0. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    letters = spark.sparkContext.broadcast(letter_codes())
    langs, table = language_model(labelled, letters)
    model = spark.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = np.repeat(model.value[:, -1:], part.num_rows, axis=1)
                letterless = np.ones(part.num_rows, bool)
                for buckets, begin in _ngrams(part.column("text"), letters.value):
                    full = np.flatnonzero(np.diff(begin) > 0)
                    letterless[full] = False
                    for i in range(len(langs) if len(full) else 0):
                        scores[i, full] += np.add.reduceat(model.value[i][buckets], begin[full])
                if langs:
                    best = scores.argmax(axis=0)
                    top = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
                    names = np.array(langs, object)[best]
                else:
                    top, names, letterless = np.zeros(part.num_rows), np.full(part.num_rows, UNKNOWN, object), np.ones(part.num_rows, bool)
                names[letterless], top[letterless] = UNKNOWN, 0.0
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(top)})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, base, "documents")
    predicted = with_language(docs, docs.filter(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
