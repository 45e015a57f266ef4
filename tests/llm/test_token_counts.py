import random

from pyspark.sql import functions as F

from placelens.llm import token_counts
from placelens.llm.encoding import tokenizer_path


def test_counts_follow_edits(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", 3)
    path = tokenizer_path(token_counts.TOKENIZER)
    whole = token_counts.Counter(open(path, "rb").read())
    rng = random.Random(4)
    parts = ["word", "it's", " ", "  ", "\n", "é", "12", "!?", " ", "a b", " x", "😀", "\x1c"]
    rows = [(0, None, None), (1, "", None), (2, "", [(0, 0, "new text")])]
    for i in range(3, 400):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60)))
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 3)) // 2 * 2))
        rows.append((i, text, [(a, b, rng.choice(["", " ", "new", None, " two words "])) for a, b in zip(cuts[::2], cuts[1::2])]))
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, edits {token_counts.EDITS}").withColumn("tokens", F.lit("x"))
    got = {r.doc_id: r for r in token_counts.updated_counts(token_counts.token_trees(docs, path), path).collect()}
    for i, text, edits in rows:
        before, new = text or "", text or ""
        for a, b, value in reversed(edits or []):
            new = new[:a] + (value or "") + new[b:]
        assert (got[i].n_before, got[i].n_tokens) == (whole.count(before), whole.count(new)), (text, edits)
        half = len(got[i].tokens) // 2
        assert sum(got[i].tokens[half:]) == got[i].n_tokens and sum(got[i].chars[half:]) == len(new)


def test_only_touched_leaves_are_encoded(spark, data_root):
    rows = token_counts.redacted_token_counts(spark, f"{data_root}/sf0.01").collect()
    assert any(r.n_edits for r in rows)
    assert all(r.n_encoded == 0 and r.n_tokens == r.n_tokens_after for r in rows if not r.n_edits)
