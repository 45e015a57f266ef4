"""Benchmark items hidden in documents, also when reworded.

Passages (overlapping runs of words) and benchmark items are weighted by TF-IDF, with
document frequencies of the whole corpus, and compared in a latent space: the leading
singular directions of the item matrix, found by a randomised decomposition whose
products run over partitions of items. Passages near an item by cosine are then read
word by word: the longest common subsequence must cover most of the item, or half of it together with its whole answer
(its last sentence).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.batches import mix, slices, words_of
from placelens.llm.tables import read_table
from placelens.runtime import ship_package

RANK = 256
BLOCK = 256
TEXT_BYTES = 1_000_000  # read at once; finding their words takes some fifteen times as much memory
PASSAGE, STEP = 64, 32
COSINE = 0.3
COVER = 0.7
COVER_WITH_ANSWER = 0.5
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def _text_words(texts: list[str]) -> list[np.ndarray]:
    words = words_of(pa.array(texts, pa.string()))
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def _answer(text: str) -> str:
    parts = [p for p in _SENTENCE.split(text) if p.strip()]
    return parts[-1] if len(parts) > 1 else ""


def places_in(words: list[int]) -> dict[int, int]:
    """For every word a number with one bit per place where it stands."""
    masks: dict[int, int] = {}
    for i, x in enumerate(words):
        masks[x] = masks.get(x, 0) | 1 << i
    return masks


def common_length(masks: dict[int, int], size: int, other: list[int]) -> int:
    """Length of the longest common subsequence of ``other`` and the ``size`` words that ``masks`` places."""
    full = row = (1 << size) - 1
    for x in other:
        if x in masks:
            hit = row & masks[x]
            row = (row + hit | row - hit) & full
    return size - row.bit_count()


def _places(vocabulary: np.ndarray, hashes: np.ndarray, filter_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words of the vocabulary stand, and which they are. Most words fail a small bit table first."""
    maybe = np.flatnonzero(filter_bits[hashes & np.uint64(0xFFFFF)])
    at = np.searchsorted(vocabulary, hashes[maybe])
    real = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes[maybe]
    return maybe[real], at[real]


def _bits(vocabulary: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << 20, bool)
    bits[vocabulary & np.uint64(0xFFFFF)] = True
    return bits


def _weights(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of every vocabulary word over all documents, 1 for a word that all have.

    No word weighs nothing: an item copied into many documents makes its own words frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sums, total = _bits(shared.value), np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for part in slices(batch, most=TEXT_BYTES):
                words = words_of(part.column("text"))
                where, which = _places(shared.value, words.hashes, bits)
                doc = np.searchsorted(words.first, where, "right")
                once = np.unique(doc * len(shared.value) + which) % len(shared.value)
                sums += np.bincount(once, minlength=len(sums))
        at = np.flatnonzero(sums)
        yield pa.record_batch({"word": pa.array(np.append(at, -1)), "n": pa.array(np.append(sums[at], total))})

    found = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[found["word"]] = found["n"]  # the last entry, -1, is the number of documents
    n = max(counts[-1], 1.0)
    return np.log((n + 1) / (counts[:-1] + 1)) + 1


def latent_space(items: DataFrame, size: int, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (``size`` by at most ``rank``) of a sparse matrix.

    ``items`` has a row ``columns, weights`` (two arrays) per matrix row. Each round multiplies the matrix and its
    transpose with a thin random basis, row by row on the executors; they also add up the products, in blocks of
    the basis, and only one sum of the basis' size comes back. All this runs in the workers that read the documents:
    an RDD's Python functions would keep workers of their own beside them on every executor.
    """
    basis = np.random.default_rng(11).standard_normal((size, min(rank, size)))
    for _ in range(rounds + 1):
        basis = np.linalg.qr(basis)[0]
        shared = items.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for columns, weights in zip(batch.column("columns"), batch.column("weights")):
                    columns, weights = columns.values.to_numpy(), weights.values.to_numpy()
                    total[columns] += np.outer(weights, weights @ shared.value[columns])
            for a in range(0, len(total), BLOCK):
                if total[a : a + BLOCK].any():
                    yield pa.record_batch({"first": pa.array([a]), "sums": pa.array([total[a : a + BLOCK].tobytes()])})

        def add(parts: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_py()) for part in parts["sums"])
            return pa.table({"first": parts["first"][:1], "sums": pa.array([total.tobytes()])})

        layout = "first bigint, sums binary"
        sums = items.mapInArrow(multiply, layout).groupBy("first").applyInArrow(add, layout).collect()
        shared.unpersist()
        basis = np.zeros_like(basis)
        for first, part in sums:
            basis[first : first + BLOCK] = np.frombuffer(part).reshape(-1, basis.shape[1])
    left, strength, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, strength > 1e-9 * max(strength.max(initial=0), 1e-300)]


class ItemWords:
    """How often each item has each word, to tell quickly whether a passage can hold enough of an item."""

    def __init__(self, items: list[np.ndarray], vocabulary: int) -> None:
        self.vocabulary, self.sizes = vocabulary, np.array([len(own) for own in items])
        self.keys, self.counts = np.unique(np.concatenate([i * vocabulary + own for i, own in enumerate(items)]), return_counts=True)
        self.table = np.zeros(1 << (16 * len(self.keys)).bit_length(), bool)
        self.table[self._slot(self.keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.astype(np.uint64)) & np.uint64(len(self.table) - 1)

    def enough(self, share: float, items: np.ndarray, where: np.ndarray, which: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each item and stretch ``low`` to ``high``: whether the stretch has ``share`` of the item's words, in any order.

        ``where`` lists the places of vocabulary words in order, ``which`` their numbers.
        """
        first, end = np.searchsorted(where, low), np.searchsorted(where, high)
        able = np.zeros(len(items), bool)
        for a in range(0, len(items), 16_384):
            own, sizes = items[a : a + 16_384], (end - first)[a : a + 16_384]
            pair = np.repeat(np.arange(len(own)), sizes)
            at = np.arange(len(pair)) + np.repeat(first[a : a + 16_384] - (np.cumsum(sizes) - sizes), sizes)
            word = which[at]
            shared = np.flatnonzero(self.table[self._slot(own[pair] * self.vocabulary + word)])
            # Counting every occurrence gives too many; pairs that fall short even so are out.
            most = np.bincount(pair[shared], minlength=len(own))
            shared = shared[most[pair[shared]] >= share * self.sizes[own[pair[shared]]]]
            keys, times = np.unique(pair[shared] * self.vocabulary + word[shared], return_counts=True)
            pair, word = np.divmod(keys, self.vocabulary)
            wanted = own[pair] * self.vocabulary + word
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            times = np.where(self.keys[found] == wanted, np.minimum(times, self.counts[found]), 0)
            able[a : a + 16_384] = np.bincount(pair, times, len(own)) >= share * self.sizes[own]
        return able


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (``item_id, text``) found in ``docs`` (``doc_id, text``).

    Returns ``doc_id, item_id, coverage, start_word``, one row per document and item with the best coverage and the
    passage it was found in. Missing or empty texts and items match nothing. The benchmark is held in memory by every task; the documents
    are read in passing, whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    layout = "doc_id bigint, item_id bigint, coverage double, start_word bigint"
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").filter("text is not null").distinct().collect()]
    words = _text_words([t for _, t in items]) if items else []
    items, words = [i for i, w in zip(items, words) if len(w)], [w for w in words if len(w)]
    if not items:
        return spark.createDataFrame([], layout)
    answers = _text_words([_answer(t) for _, t in items])
    vocabulary = np.unique(np.concatenate(words))
    idf = _weights(docs, vocabulary)
    rows = []
    for own in words:
        columns, counts = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        rows.append((columns, counts * idf[columns]))
    matrix = pa.table({name: pa.array([row[i] for row in rows]) for i, name in enumerate(("columns", "weights"))})
    space = latent_space(spark.createDataFrame(matrix), len(vocabulary))
    latent = np.stack([values @ space[columns] for columns, values in rows]).astype(np.float32)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    shares = ItemWords([np.searchsorted(vocabulary, own) for own in words], len(vocabulary))
    sized = [[(places_in(own.tolist()), len(own)) for own in texts] for texts in (words, answers)]
    model = spark.sparkContext.broadcast((vocabulary, (space * idf[:, None]).astype(np.float32), latent, [i for i, _ in items], *sized, shares))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, space, latent, item_ids, item_words, item_answers, shares = model.value
        bits, lengths = _bits(vocabulary), shares.sizes
        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES):
                words = words_of(part.column("text"))
                known, known_words = _places(vocabulary, words.hashes, bits)
                doc = np.searchsorted(words.first, known, "right") - 1
                codes = doc * (1 << 32) + (known - words.first[doc]) // STEP + 1
                starts = np.flatnonzero(np.diff(codes, prepend=-1))
                blocks, ends = codes[starts], np.append(starts[1:], len(codes))
                # A passage is a block and the next one; blocks without known words are left out.
                follows = np.diff(blocks, prepend=-1) == 1
                found = {}
                for a in range(0, len(starts), 512):
                    b = min(a + 512, len(starts))
                    more = min(b + 1, len(starts))
                    sums = np.add.reduceat(space[known_words[starts[a] : ends[more - 1]]], starts[a:more] - starts[a], axis=0)
                    first = np.flatnonzero(~follows[a:b])
                    vectors = np.concatenate([sums[: b - a], sums[first]])
                    joined = np.flatnonzero(follows[a + 1 : more])
                    vectors[joined] += sums[joined + 1]
                    passages = np.concatenate([blocks[a:b], blocks[a:b][first] - 1])
                    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
                    passage, item = np.nonzero(vectors @ latent.T >= COSINE)
                    d, b = np.divmod(passages[passage], 1 << 32)
                    begin = words.first[d] + (b - 1) * STEP
                    low = np.maximum(begin - lengths[item], words.first[d])
                    high = np.minimum(begin + PASSAGE + lengths[item], words.first[d + 1])
                    able = shares.enough(COVER_WITH_ANSWER, item, known, known_words, low, high)
                    for d, i, low, high in zip(*(x[able].tolist() for x in (d, item, low, high))):
                        near = words.hashes[low:high].tolist()
                        cover = common_length(*item_words[i], near) / item_words[i][1]
                        answer, size = item_answers[i]
                        if cover >= COVER or (size and cover >= COVER_WITH_ANSWER and common_length(answer, size, near) == size):
                            best = found.get((d, i), (0.0, 0))
                            found[d, i] = max(best, (cover, int(words.first[d]) - low))
                doc_ids = part.column("doc_id").to_pylist()
                out = [(doc_ids[d], item_ids[i], cover, -low) for (d, i), (cover, low) in found.items()]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["doc_id", "item_id", "coverage", "start_word"])

    return docs.select("doc_id", "text").mapInArrow(search, layout)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
