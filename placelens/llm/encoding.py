"""Encoding many texts with a word tokenizer, each distinct word of a slice once."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from placelens.llm.batches import words_of

MOST_PIECES = 200_000
LINE_END = 2**32 - 1  # no token has this id


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts as 32-bit ids, word by word.

    For tokenizers that drop white space, so that a text's ids are those of its words in a row. Words of
    printable Latin-1 characters are lowered and split here by the tokenizer's own pattern, and only the distinct pieces go
    through its merges; any other word goes through the whole tokenizer. An encoder remembers about ``MOST_PIECES``
    pieces, then starts anew; a task makes its own, so nothing stays in a worker after it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(definition)
        ids = lambda text: self.full.encode(text, add_special_tokens=False).ids
        if ids("a b\n\tc") != ids("a") + ids("b") + ids("c"):
            raise ValueError("this tokenizer encodes white space; its words cannot be encoded one by one")
        self.pieces: dict[str, bytes] = {}
        self.pattern = None
        parts = json.loads(definition)
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        norms = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        if norms == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]:
            if splits[0]["behavior"] == "Removed" and splits[0]["invert"]:
                pattern = splits[0]["pattern"]["Regex"]
                if not any("\n" in p for p in regex.findall(pattern, "a\na\n.\n.\n1\n1\n")):
                    self.pattern = regex.compile(rf"\n|{pattern}")  # words are split many at once, one a line
                self.bare = Tokenizer.from_str(definition)
                self.bare.normalizer = None
                self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.odd = regex.compile(r"[^\n\x21-\x3b=-\x7e\xa1-\xac\xae-\xff]")  # "<" too, which begins special tokens

    def _whole(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """ASCII pieces go straight to the merges; others are first spelled as bytes."""
        merge = self.bare.model.tokenize if pieces else None
        self.pieces.update((p, _packed([t.id for t in merge(p)])) for p in pieces if p.isascii())
        others = [p for p in pieces if not p.isascii()]
        self.pieces.update(zip(others, self._whole(self.bare, others)))

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in one array, each word's followed by ``LINE_END``, and where each word's begin."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", words.type))[0].as_py()
        texts = lines.split("\n") if len(words) else []
        odd = np.arange(len(words))
        if self.pattern:
            begins = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy() + 1)])
            odd = np.unique(np.searchsorted(begins, [m.start() for m in self.odd.finditer(lines)], "right") - 1)
        whole = [texts[i] for i in odd]
        for i in odd:
            texts[i] = ""
        split = self.pattern.findall("\n".join([*texts, ""]).lower()) if self.pattern else ["\n"] * len(texts)
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        self.pieces["\n"] = _packed([LINE_END])
        self._learn(set(split).difference(self.pieces))
        ids = b"".join([*map(self.pieces.__getitem__, split), *(x + self.pieces["\n"] for x in self._whole(self.full, whole))])
        ids = np.frombuffer(ids, "<u4")
        begins = np.concatenate([[0], np.flatnonzero(ids == LINE_END) + 1])[:-1]
        begins[odd] = begins[len(words) :]  # these stand behind all others
        return ids, begins[: len(words)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one more at the end)."""
        words = words_of(texts, fold=False)
        distinct = pa.array(words.hashes).dictionary_encode()
        which = distinct.indices.to_numpy()
        at = np.empty(len(distinct.dictionary), np.int64)
        at[which[::-1]] = np.arange(len(which))[::-1]  # the last one set is the first occurrence
        # Cut the text before and after every word, so that words stand at even places.
        spans = np.column_stack([words.starts, words.ends]).ravel() if len(at) else np.zeros(1, np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(spans) - 1, pa.py_buffer(spans), pa.py_buffer(words.data))
        ids, begins = self._encode_words(pieces.take(pa.array(at * 2)))
        line_ends = np.flatnonzero(ids == LINE_END)
        sizes = (line_ends[np.searchsorted(line_ends, begins)] - begins)[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begins[which] - ends[:-1], sizes) + np.arange(ends[-1])
        return ids[places], ends[words.first]
