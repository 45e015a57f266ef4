import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from placelens.llm import token_alignment
from placelens.llm.encoding import tokenizer_path

TEXTS = [
    None, "", " ", "  a b ", "a  b", "x▁y", "a\nb \n c", "<|endoftext|> hi </s> <s>", "é ﬁ 中文 😀  z", "\x00", "abab" * 900, "a " * 50,
    "'s 't don't", "\t\t x", " lead", "trail ", "　 x", "ÅØ ½ ² ǅ", "aaaa bbbb " * 3, "a\r\nb", "plain words here", "plain words here",
]


def _byte_of() -> dict[str, int]:
    """The bytes behind the characters in which byte-level tokenizers spell their tokens."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _aligned(text, a_tokenizer, b_tokenizer, byte_of):
    """Counts, digest and links of one text, token by token."""
    if not text:
        return (0, 0, 0, 0), "", Counter()
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a_tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([i - 3]) if b_tokenizer.is_byte(i) else b_tokenizer.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return (0, 0, 0, 0), "", Counter()
    ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
    groups, links, before = [], Counter(), 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own_a, own_b = ([i for i, e in zip(ids, ends) if before < e <= end] for ids, ends in ((a, ends_a), (b, ends_b)))
        links.update((x, y) for x in own_a for y in own_b)
        groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
        before = end
    return (len(a), len(b), len(groups), links.total()), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_tokens_align_as_found_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SECTION_BYTES", 500)  # so that documents fall into several sections
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 7)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abcdeé ß'1 \n,中▁", k=rng.randint(1, 80))) for _ in range(150)]
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    expected = [_aligned(t, whole, pieces, _byte_of()) for t in texts]
    documents = Counter(pair for _, _, links in expected for pair in links)
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)

    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, section int").repartition(3)
    rows, rated = token_alignment.aligned(docs, tokenizer_path(token_alignment.BYTE_TOKENIZER), tokenizer_path(token_alignment.PIECE_TOKENIZER))
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == len(texts)
    for i, (counts, digest, links) in enumerate(expected):
        best = sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])
        total = sum(n * documents[pair] for pair, n in links.items())
        r = got[i]
        assert ((r.n_a, r.n_b, r.n_groups, r.n_links), r.groups_sha256, r.n_best, r.count_sum) == (counts, digest, best, total), texts[i]
    assert {(r.a, r.b): (r.total, r.best) for r in rated.collect()} == {p: (n, n == highest[p[0]]) for p, n in documents.items()}


def test_no_documents_have_no_alignment(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    folder = os.environ["TOKENIZER_DIR"]
    rows, rated = token_alignment.aligned(docs, f"{folder}/{token_alignment.BYTE_TOKENIZER}", f"{folder}/{token_alignment.PIECE_TOKENIZER}")
    assert rows.collect() == [] and rated.collect() == []


def test_byte_tokenizer_files_agree():
    """The rank file encodes as the tokenizer definition does, also around white space and marks of other scripts."""
    with open(tokenizer_path(token_alignment.BYTE_TOKENIZER), "rb") as ranks, open(tokenizer_path(token_alignment.PIECE_TOKENIZER), "rb") as model:
        encode = token_alignment.vocabularies(ranks.read(), model.read())[0].encode
    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(9, 14), rng.randrange(0x80, 0xD800), rng.randrange(0x10000, 0x20000)])) for _ in range(30))
        assert encode(text) == whole.encode(" " + text, add_special_tokens=False).ids


def test_no_row_holds_more_than_one_document():
    with open(tokenizer_path(token_alignment.BYTE_TOKENIZER), "rb") as ranks, open(tokenizer_path(token_alignment.PIECE_TOKENIZER), "rb") as model:
        tokenizers = token_alignment.vocabularies(ranks.read(), model.read())
    texts = ["some words", None, "", "some other words " * 20]
    pairs, documents = token_alignment.section_of(7, pa.record_batch({"doc_id": [3, 4, 5, 6], "text": texts}), tokenizers)
    assert documents["doc_id"].to_pylist() == [3, 4, 5, 6] and documents["place"].null_count == 4
    assert pairs["place"].to_pylist() == list(range(pairs.num_rows)) and pairs["doc_id"].null_count == pairs.num_rows
    held = [len(h) // 4 for h in documents["held"].to_pylist()]
    assert held[0] > 0 and held[1:3] == [0, 0] and held[3] <= pairs.num_rows
