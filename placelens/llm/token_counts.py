"""Token counts that follow edits without encoding whole texts again.

A text is cut into *leaves*, runs of pre-tokens. Leaves begin at a single space between
two other characters, where this kind of tokenizer never joins a token, so a text's count is the sum
over its leaves. Each document keeps two segment trees over its leaves, with sums of characters
and of tokens. An edit touches the leaves it overlaps, and a neighbour where it reaches
their edge; only these are encoded again, and only the sums above them change.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.batches import slices
from placelens.llm.encoding import tokenizer_path
from placelens.llm.secrets import found_spans
from placelens.llm.tables import read_table
from placelens.runtime import ship_package

TOKENIZER = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PIECES = 64
MOST_PIECES = 400_000
CUT = re.compile(r"(?<=\S)(?= \S)")
EMAIL = r"[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]{1,63}(\.[A-Za-z0-9-]{1,63})+"
TREES = "n_tokens bigint, chars array<int>, tokens array<int>"
EDITS = "array<struct<at:int,to:int,value:string>>"


class Counter:
    """Counts tokens, remembering pieces it has seen; each task has its own."""

    def __init__(self, ranks: bytes) -> None:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))

    def pieces(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of every piece of a text."""
        parts = CUT.split(text) if text else []
        counts = list(map(self.known.get, parts))
        for i, n in enumerate(counts) if None in counts else ():
            if n is None:
                counts[i] = self.count(parts[i])
                if len(self.known) < MOST_PIECES and len(parts[i]) <= 64:
                    self.known[parts[i]] = counts[i]
        return list(map(len, parts)), counts


def tree_of(leaves: np.ndarray) -> np.ndarray:
    """Segment tree: leaf ``i`` of ``n`` at ``n + i``, and at ``j`` below ``n`` the sum of ``2j`` and ``2j + 1``."""
    n = len(leaves)
    tree = np.concatenate([np.zeros(n, np.int64), leaves])
    low = n
    while low > 1:  # whole levels at once, from the lowest up
        high, low = low, (low + 1) // 2
        at = np.arange(low, high)
        tree[at] = tree[2 * at] + tree[2 * at + 1]
    return tree


def set_leaf(tree: np.ndarray, leaf: int, value: int) -> None:
    """Change one leaf and the sums above it."""
    at = leaf + len(tree) // 2
    change = value - tree[at]
    while at >= 1:
        tree[at] += change
        at //= 2


def edited(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[dict], count) -> int:
    """Update both trees for ``edits`` (sorted, apart, in places of the old text); returns the characters encoded."""
    n = len(chars) // 2
    ends = np.cumsum(chars[n:])
    groups: list[list] = []
    for edit in edits:
        # From the leaf that holds the characters just before the edit to that which holds the one after it.
        first = min(int(np.searchsorted(ends, max(edit["at"] - 2, 0), "right")), n - 1)
        last = min(int(np.searchsorted(ends, edit["to"], "right")), n - 1)
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][2].append(edit)
        else:
            groups.append([first, last, [edit]])
    encoded = 0
    for first, last, own in groups:
        at, parts = int(ends[first - 1]) if first else 0, []
        for edit in own:
            parts += [text[at : edit["at"]], edit["value"] or ""]
            at = edit["to"]
        fresh = "".join([*parts, text[at : int(ends[last])]])
        encoded += len(fresh)
        for leaf in range(first, last + 1):
            set_leaf(chars, leaf, len(fresh) if leaf == first else 0)
            set_leaf(tokens, leaf, count(fresh) if leaf == first else 0)
    return encoded


def _total(tree: np.ndarray) -> int:
    return int(tree[1]) if len(tree) > 1 else 0


def _ranks(spark: SparkSession, tokenizer_file: str):
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def token_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, text, edits`` of ``docs`` with ``n_tokens`` and the trees ``chars`` and ``tokens``.

    A missing or empty text has one empty leaf and no tokens.
    """
    ranks = _ranks(docs.sparkSession, tokenizer_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks.value)
        for batch in batches:
            for part in slices(batch):
                trees = []
                for text in part.column("text").to_pylist():
                    sizes = [np.array(x or [0], np.int64) for x in counter.pieces(text or "")]
                    starts = np.arange(0, len(sizes[0]), LEAF_PIECES)
                    trees.append([tree_of(np.add.reduceat(x, starts)) for x in sizes])
                added = [pa.array([_total(t) for _, t in trees], pa.int64()), *(pa.array([t[i] for t in trees], pa.list_(pa.int32())) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "n_tokens", "chars", "tokens"])

    return docs.select("doc_id", "text", "edits").mapInArrow(build, f"doc_id bigint, text string, edits {EDITS}, {TREES}")


def updated_counts(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply each row's ``edits`` to its trees: ``doc_id`` and the new trees.

    Further columns: ``n_before`` (the old count), ``n_edits`` and ``n_encoded``, the characters encoded for them.

    ``edits`` are sorted by place and do not overlap; none or null leaves a document as it is.
    """
    ranks = _ranks(trees.sparkSession, tokenizer_file)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks.value)
        for batch in batches:
            chars, tokens, before, n_edits, encoded = [], [], [], [], []
            for text, edits, own_chars, own_tokens in zip(*(batch.column(c) for c in ("text", "edits", "chars", "tokens"))):
                own = edits.as_py() or []
                chars.append(np.array(own_chars.values, np.int64))
                tokens.append(np.array(own_tokens.values, np.int64))
                before.append(_total(tokens[-1]))
                n_edits.append(len(own))
                encoded.append(edited(text.as_py() or "", chars[-1], tokens[-1], own, counter.count) if own else 0)
            trees_out = {"chars": pa.array(chars, pa.list_(pa.int32())), "tokens": pa.array(tokens, pa.list_(pa.int32()))}
            counts = {"n_before": before, "n_edits": n_edits, "n_encoded": encoded}
            total = pa.array(list(map(_total, tokens)), pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": total} | trees_out | {k: pa.array(v, pa.int64()) for k, v in counts.items()})

    layout = f"doc_id bigint, {TREES}, n_before bigint, n_edits bigint, n_encoded bigint"
    return trees.select("doc_id", "text", "edits", "chars", "tokens").mapInArrow(update, layout)


def address_edits(text) -> object:
    """Edits that put a mark in place of every e-mail address."""
    return F.transform(found_spans(text, EMAIL), lambda x: F.struct(x["at"].alias("at"), x["to"].alias("to"), F.lit("[email]").alias("value")))


def redacted_token_counts(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses are masked."""
    path = tokenizer_file or tokenizer_path(TOKENIZER)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select("doc_id", "text", address_edits(text).alias("edits"))
    after = updated_counts(token_trees(docs, path), path)
    return after.select("doc_id", F.col("n_before").alias("n_tokens"), "n_edits", F.col("n_tokens").alias("n_tokens_after"), "n_encoded")
