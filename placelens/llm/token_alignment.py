"""Which tokens of two tokenizers stand for the same text, and how firmly they belong together.

Both tokenizers encode a document, and byte offsets where a token of each ends cut the text into groups. Tokens
of one group are linked. Tasks work on Arrow tables of many documents at once: id lists are flattened with the index of
their document, running sums of token lengths give the end of every token, a hash join of (document, end)
finds the common ends, and grouped counts say how many documents hold a pair. Spark adds up the counts
and brings each pair's total back to the documents that hold it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.batches import slices
from placelens.llm.encoding import tokenizer_path
from placelens.llm.tables import persisted, read_table
from placelens.runtime import ship_package

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SECTION_BYTES = 8_000_000  # of text, whose words are encoded and whose pairs are counted together
ALIGNED_BYTES = 1_000_000  # of text, whose tokens are held at once
WORDS_AT_ONCE = 1000
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"  # how the piece tokenizer spells a space

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
#: Rows of two kinds: a document of a section, or (from ``place`` on) a pair of ids that ``documents`` of the section's documents hold.
SECTION = pa.schema(
    [("section", pa.int64()), *((name, pa.int64()) for name in ["doc_id", *COUNTS]), ("groups_sha256", pa.string())]
    + [("held", pa.binary()), ("links", pa.binary())]  # of the document's pairs: the place as 32-bit, the links as 64-bit integers
    + [("place", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64())]
)
LAYOUT = "section bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, held binary, links binary, place int, a int, b int, documents bigint"


class Vocabulary:
    """A tokenizer of texts that follow a space, and the bytes and decimal text of every id."""

    def __init__(self, encode: object, tokens: list[bytes]) -> None:
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        #: The text of id i before a comma, bar, semicolon or nothing stands at 4 * i and the next three.
        self.spelled = pa.array([f"{i}{end}".encode() for i in range(len(tokens)) for end in (",", "|", ";", "")], pa.large_binary())

    def one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        found = [self.encode(t) for t in texts]
        return np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64), np.array([len(f) for f in found], np.int64)

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of words without spaces. Many are encoded as one text and told apart by their lengths."""
        ids, counts = [], []
        starts = [*range(0, len(words), WORDS_AT_ONCE), len(words)]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), pa.scalar(" ", words.type))
        for at, text in zip(starts, joined.to_pylist()):
            part, found = words.slice(at, WORDS_AT_ONCE), np.array(self.encode(text), np.int64)
            token_ends, word_ends = np.cumsum(self.lengths[found]), np.cumsum(pc.binary_length(part).to_numpy() + 1)
            last = np.searchsorted(token_ends, word_ends)
            if last[-1] < len(found) and np.array_equal(token_ends[last], word_ends):
                own = np.diff(last, prepend=-1)
            else:  # a word whose tokens spell something else
                found, own = self.one_by_one(part.to_pylist())
            ids.append(found)
            counts.append(own)
        starts = np.concatenate([[0], *counts]).cumsum()
        return pa.LargeListArray.from_arrays(pa.array(starts.astype(np.int64)), pa.array(np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int64)))


def vocabularies(ranks: bytes, model: bytes) -> tuple[Vocabulary, Vocabulary]:
    """The byte-level and the piece tokenizer from the contents of their files."""
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    byte_level = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=by_token, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spell = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()
    tokens = [b""] * (max(by_token.values()) + 1)
    for token, rank in by_token.items():
        tokens[rank] = token
    return (
        Vocabulary(lambda text: byte_level.encode_ordinary(" " + text), tokens),
        Vocabulary(pieces.encode, [spell(i) for i in range(pieces.get_piece_size())]),
    )


class Tokens:
    """Token ids of several documents in a row, with the document and the ending byte of each."""

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, parents: np.ndarray, documents: int) -> None:
        self.vocabulary, self.ids, self.parents, self.documents = vocabulary, ids, parents, documents
        self.counts = np.bincount(parents, minlength=documents)
        lengths = vocabulary.lengths[ids]
        self.sizes = np.bincount(parents, lengths, documents).astype(np.int64)
        #: Running sums that begin anew with every document.
        self.ends = np.cumsum(lengths) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.counts)

    def only(self, documents: np.ndarray) -> Tokens:
        """The same without the tokens of documents that are not marked."""
        if documents.all():
            return self
        keep = documents[self.parents]
        return Tokens(self.vocabulary, self.ids[keep], self.parents[keep], self.documents)

    def text(self) -> np.ndarray:
        return _content(self.vocabulary.tokens.take(pa.array(self.ids)))


def _content(values: pa.Array) -> np.ndarray:
    """The bytes of all values in a row."""
    _, at, data = values.buffers()
    ends = np.frombuffer(at, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if len(values) and data is not None else np.empty(0, np.uint8)


def _matching(texts: pa.Array, found: list[Tokens]) -> list[Tokens]:
    """The same without the tokens of texts that do not come back byte for byte, with a space before them."""
    sizes = pc.binary_length(texts).to_numpy()
    right = (found[0].sizes == sizes + 1) & (found[1].sizes == sizes + 1)
    found = [tokens.only(right) for tokens in found]
    spaced = _content(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.filter(pa.array(right)), pa.scalar("", pa.large_string())))
    ends = np.cumsum(np.where(right, sizes + 1, 0))
    for tokens in found:
        right[np.searchsorted(ends, np.flatnonzero(tokens.text() != spaced), "right")] = False
    return [tokens.only(right) for tokens in found]


def encoded(texts: pa.Array, vocabularies: tuple[Vocabulary, Vocabulary], at_once: int = ALIGNED_BYTES) -> Iterator[tuple[int, list[Tokens]]]:
    """Both tokenizers' tokens, for about ``at_once`` bytes of texts at a time, behind the place of the first of these texts.

    A text has none if it is missing or empty or does not come back byte for byte. Neither tokenizer has a token that spans a single
    space between words, so each distinct word is encoded once. Texts where spaces stand side by side or at an end are encoded whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    whole = pc.match_substring_regex(texts, "  |^ | $").to_numpy(zero_copy_only=False)
    by_word = np.flatnonzero((sizes > 0) & ~whole)
    words = pc.split_pattern(texts.take(pa.array(by_word)), " ")
    owners, words = by_word[pc.list_parent_indices(words).to_numpy()], words.flatten().dictionary_encode()
    lists = [vocabulary.words(words.dictionary) for vocabulary in vocabularies]
    part = np.cumsum(sizes) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        own = slice(*np.searchsorted(owners, [first, last]))
        here, found = np.flatnonzero(whole[first:last]), []
        for vocabulary, known in zip(vocabularies, lists):
            tokens = known.take(words.indices[own])
            ids, parents = tokens.flatten().to_numpy(), np.repeat(owners[own] - first, tokens.value_lengths().to_numpy())
            if len(here):
                more, counts = vocabulary.one_by_one(texts.take(pa.array(here + first)).to_pylist())
                ids, parents = np.concatenate([ids, more]), np.concatenate([parents, np.repeat(here, counts)])
                order = np.argsort(parents, kind="stable")
                ids, parents = ids[order], parents[order]
            found.append(Tokens(vocabulary, ids, parents, last - first))
        yield first, _matching(texts.slice(first, last - first), found)


def _groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of every token of ``a`` and of ``b``, and the document of every group."""
    span = int(a.sizes.max(initial=0)) + 1

    def ends(tokens: Tokens, name: str) -> pa.Table:
        return pa.table({"document_end": tokens.parents * span + tokens.ends, name: np.arange(len(tokens.ids))})

    common = ends(a, "a").join(ends(b, "b"), "document_end", join_type="inner", use_threads=False)
    found = []
    for tokens, name in ((a, "a"), (b, "b")):
        closes = np.zeros(len(tokens.ids), np.int64)
        closes[common[name].to_numpy()] = 1
        found.append(np.cumsum(closes) - closes)
    return found[0], found[1], a.parents[np.sort(common["a"].to_numpy())]


def _spelled(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, groups: np.ndarray) -> list[str]:
    """The digest of every document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
    size_a, size_b = (np.bincount(g, minlength=len(groups)) for g in (group_a, group_b))
    closing = last(groups)  # the last group of a document
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + (np.cumsum(size_b) - size_b)[group_a]] = a.ids * 4 + last(group_a)
    end_b = np.where(last(group_b), 2 + closing[group_b], 0)
    order[np.arange(len(b.ids)) + np.cumsum(size_a)[group_b]] = len(a.vocabulary.spelled) + b.ids * 4 + end_b
    pieces = pa.concat_arrays([a.vocabulary.spelled, b.vocabulary.spelled]).take(pa.array(order))
    text, ends = _content(pieces), np.zeros(1, np.int64)
    if len(pieces):
        ends = np.frombuffer(pieces.buffers()[1], np.int64)
    edges = ends[np.concatenate([[0], np.cumsum(a.counts + b.counts)])]
    return [hashlib.sha256(text[i:j]).hexdigest() if j > i else "" for i, j in zip(edges[:-1], edges[1:])]


def _entries(ids: np.ndarray, group: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``group, id, times`` in order of the group. Ids that repeat in a long group are counted, so that it doesn't pair every occurrence."""
    own = long[group]
    counted = pa.table({"group": group[own], "id": ids[own]}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])
    parts = [(group[~own], counted["group"]), (ids[~own], counted["id"]), (np.ones(np.count_nonzero(~own), np.int64), counted["count_all"])]
    groups, found, times = (np.concatenate([x, y.to_numpy()]) for x, y in parts)
    order = np.argsort(groups, kind="stable")
    return groups[order], found[order], times[order]


def linked(a: Tokens, b: Tokens) -> tuple[pa.Table, list]:
    """``document, a, b, links`` for every pair of ids linked in a document, and the counts and digests of the documents."""
    group_a, group_b, groups = _groups(a, b)
    n, n_b = len(groups), len(b.vocabulary.lengths)
    size_a, size_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    long = size_a * size_b > 4 * (size_a + size_b)
    at, id_a, times_a = _entries(a.ids, group_a, long)
    at_b, id_b, times_b = _entries(b.ids, group_b, long)
    # Every entry of a group on one side meets all of that group on the other.
    here = np.bincount(at_b, minlength=n)
    partners = here[at]
    one = np.repeat(np.arange(len(at)), partners)
    two = np.arange(len(one)) + np.repeat((np.cumsum(here) - here)[at] - (np.cumsum(partners) - partners), partners)
    keys = (groups[at[one]] * len(a.vocabulary.lengths) + id_a[one]) * n_b + id_b[two]
    pairs = pa.table({"key": keys, "links": times_a[one] * times_b[two]}).group_by("key", use_threads=False).aggregate([("links", "sum")])
    keys = pairs["key"].to_numpy()
    documents, id_a = np.divmod(keys // n_b, len(a.vocabulary.lengths))
    table = pa.table({"document": documents, "a": id_a.astype(np.int32), "b": (keys % n_b).astype(np.int32), "links": pairs["links_sum"]})
    n_links = np.bincount(groups, size_a * size_b, a.documents).astype(np.int64)
    return table, [a.counts, b.counts, np.bincount(groups, minlength=a.documents), n_links, _spelled(a, b, group_a, group_b, groups)]


def _rows(number: int, columns: dict[str, object], size: int) -> pa.RecordBatch:
    """Rows of :data:`SECTION`, null where ``columns`` has nothing."""
    columns = {"section": np.full(size, number)} | columns
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in SECTION], schema=SECTION)


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut before the places in ``ends``."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def section_of(number: int, batch: pa.RecordBatch, vocabularies: tuple[Vocabulary, Vocabulary]) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`SECTION` for a run of documents: one for each of them, and one for each pair of ids they hold."""
    tables, facts = [], []
    for first, (a, b) in encoded(batch.column("text"), vocabularies):
        pairs, found = linked(a, b)
        tables.append(pairs.set_column(0, "document", pc.add(pairs["document"], first)).sort_by("document"))
        facts.append(found)
    pairs = pa.concat_tables(tables).combine_chunks()
    key = pa.table({"key": pairs["a"].to_numpy().astype(np.int64) << 32 | pairs["b"].to_numpy()})
    held = key["key"].combine_chunks().dictionary_encode()
    distinct, places = held.dictionary.to_numpy(), held.indices.to_numpy()
    counts = np.bincount(places, minlength=len(distinct))
    yield _rows(number, {"place": np.arange(len(distinct)), "a": distinct >> 32, "b": distinct & 0xFFFFFFFF, "documents": counts}, len(distinct))
    ends = np.cumsum(np.bincount(pairs["document"].to_numpy(), minlength=batch.num_rows))
    columns = {name: np.concatenate([f[i] for f in facts]) for i, name in enumerate(COUNTS)}
    columns |= {"doc_id": batch.column("doc_id"), "groups_sha256": [digest for f in facts for digest in f[-1]]}
    yield _rows(number, columns | {"held": _cut(places.astype(np.int32), ends), "links": _cut(pairs["links"].to_numpy(), ends)}, batch.num_rows)


def _sections(vocabulary_files: object) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = vocabularies(*vocabulary_files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, most=SECTION_BYTES):
                yield from section_of(number, part, tokenizers)
                number += 1

    return run


def _sums(documents: pa.Table, rated: pa.Table) -> pa.Table:
    """Every document's links, those to the best partner of their ``a``, and the sum of their pairs' counts, within one section."""
    order = np.argsort(rated["place"].to_numpy())
    totals, best = (rated[name].to_numpy()[order] for name in ("total", "best"))
    joined = lambda name, kind: np.frombuffer(b"".join(documents[name].to_pylist()), kind)
    held, links = joined("held", np.int32), joined("links", np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(documents["held"]).to_numpy() // 4)])
    per_document = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends]).astype(np.int64)
    sums = {"n_best": per_document(links * best[held]), "count_sum": per_document(links * totals[held])}
    return pa.table({name: documents[name] for name in ["doc_id", *COUNTS]} | sums | {"groups_sha256": documents["groups_sha256"]})


def aligned(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text of ``docs`` (``doc_id, text``); other columns are ignored.

    The first result has one row per document: ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links to the ids that most documents link
    with their ``a``, ties included), ``count_sum`` (over links, how many documents hold the pair) and ``groups_sha256``.
    The second has one row per pair of ids: ``a, b``, its number of documents ``total``, and whether it is ``best`` for ``a``.

    A text that is missing, empty or not reproduced by both tokenizers has zeros and an empty digest. Rows of one ``doc_id`` count as
    documents of their own. An empty table gives two empty ones.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for name in (byte_tokenizer, piece_tokenizer):
        with open(name, "rb") as f:
            files.append(f.read())
    made = docs.select("doc_id", "text").mapInArrow(_sections(spark.sparkContext.broadcast(files)), LAYOUT)
    sections = persisted(spark, made, "aligned_sections")

    pairs = sections.filter("place is not null").select("section", "place", "a", "b", "documents")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    # One id has at most as many partners as the other tokenizer has ids.
    rated = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("a")))
    rated = persisted(spark, rated, "linked_ids")
    # The pairs of a language's texts grow with the corpus, so they are not sent to every task.
    known = pairs.join(rated.hint("merge"), ["a", "b"]).select(F.col("section").alias("of_section"), "place", "total", "best")
    documents = sections.filter("place is null").select("section", "doc_id", *COUNTS, "groups_sha256", "held", "links")
    # A task holds one section at a time, however many there are.
    layout = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return documents.groupBy("section").cogroup(known.groupBy("of_section")).applyInArrow(_sums, layout), rated


def document_alignment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens align in every document."""
    paths = [tokenizer_path(name, folder) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return aligned(read_table(spark, base, "documents"), *paths)[0]
