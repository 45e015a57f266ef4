import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelens.llm import language, token_files
from placelens.llm.encoding import WordEncoder, tokenizer_path

ODD = [None, "", " \n", "Hello, World's <|endoftext|> it's 123 ½ x²", "ΑΣ ΣΑΣ İstanbul é ǅ  a b \x1cq\x85r", "naïve ÆØÅ ß µ ª # <b>", "😀 x" * 40, "a" * 3000]


def test_held_out_languages_are_told_apart(spark, data_root):
    rows = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = rows.join(docs, "doc_id").filter("held_out and lang is not null")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(list(enumerate([None, "", "123 !? ½", "the", "𝐀"])), "doc_id bigint, text string")
    labelled = spark.createDataFrame([("the other thing", "en"), ("das ist gut", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    got = {r.doc_id: r for r in language.with_language(docs, labelled).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"] and got[4].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.with_language(docs, labelled.limit(0)).collect()} == {"und"}


def test_words_encode_like_whole_texts():
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "abcXYZéÉßñ 's't  \n\t.,!<|>#12½²µªºÿİΣσ́ \u0085\x1f中😀"
    texts = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    ids, first = WordEncoder(open(path, encoding="utf-8").read()).encode(pa.array(texts))
    for text, own in zip(texts, np.split(ids, first[1:-1])):
        assert own.tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_planes_round_trip():
    ids = np.random.default_rng(2).integers(0, 70_000, 200_001, np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, 4), 4) == ids).all()
    assert (token_files.from_planes(token_files.to_planes(ids % 65_536, 2), 2) == ids % 65_536).all()


def test_token_files_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 50)
    path = tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(i * 7 % 61 - 5, ODD[i % len(ODD)], "x") for i in range(61)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    out = token_files.write_token_files(docs, os.path.join(scratch_dir, "tokens"), path)
    got = {r.doc_id: r for r in token_files.token_documents(spark, out).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_documents(spark, out, digest=True).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].ids, got[doc_id].start, got[doc_id].n_tokens) == (ids, start, len(ids))
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), os.path.join(scratch_dir, "none"), path)
    assert token_files.token_documents(spark, empty).collect() == []
