"""Words and shingles of many texts at once, as numpy arrays over Arrow buffers.

Tasks receive documents as Arrow batches. The functions here find the words of a
whole slice of documents and hash them without a Python loop over words. A word is
a run of bytes other than ASCII white space; ``A``-``Z`` count as ``a``-``z``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 4_000_000

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that near values land far apart (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of documents: hashes, byte spans within ``data``, and each document's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per document, and one after the last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes (a longer text stands alone)."""
    if not batch.num_rows:
        return
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins; a missing text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, fold: bool = True) -> Words:
    """Find and hash the words of every text; without ``fold``, ``A``-``Z`` stay apart from ``a``-``z``."""
    body, offsets = text_bytes(texts)
    size = len(body)
    data = np.zeros(size + 8, np.uint8)  # room to read eight bytes from any place
    data[:size] = body
    if fold:
        upper = (data >= 65) & (data <= 90)
        data[upper] += 32
    inside = np.zeros(size + 2, np.bool_)
    inside[1:-1] = ~((data[:size] == 32) | ((data[:size] >= 9) & (data[:size] <= 13)))
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]  # at the byte after a word
    edge = offsets[1:-1]
    joined = edge[inside[edge] & inside[edge + 1]] if len(edge) else edge  # a word may not run on into the next text
    begins[joined] = True
    finishes[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    eight = np.ndarray((size + 1,), "<u8", data, 0, (1,))
    hashes = np.zeros(len(starts), np.uint64)
    at, left, rest = starts, ends - starts, slice(None)
    while len(at):
        piece = eight[at]
        short = left < 8
        keep = np.where(short, (np.uint64(1) << (np.minimum(left, 7) * 8).astype(np.uint64)) - np.uint64(1), np.uint64(2**64 - 1))
        hashes[rest] = mix((hashes[rest] ^ (piece & keep)) + _STEP * np.minimum(left, 8).astype(np.uint64))
        more = np.flatnonzero(left > 8)
        rest = more if isinstance(rest, slice) else rest[more]
        at, left = at[more] + 8, left[more] - 8
    return Words(data[:size], hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles_of(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each document's first entry (one more at the end).

    A document with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    n, counts = len(words.hashes), words.counts
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the end of the document
    out = words.hashes.copy()
    for j in range(1, width):
        has = np.flatnonzero(left > j)
        out[has] = mix(out[has] * np.uint64(3) + words.hashes[has + j] + _STEP)
    keep = left >= width
    keep[words.first[:-1][counts > 0]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]
