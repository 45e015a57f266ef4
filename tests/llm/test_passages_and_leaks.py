import random
from pathlib import Path

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from placelens.llm.contamination import common_length, contaminated, latent_space, places_in


def _words(rng, n):
    return [f"w{rng.randint(0, 10**6)}" for _ in range(n)]


def _changed(rng, passage, kind):
    """The passage with one word inserted, deleted or changed in its middle."""
    at = len(passage) // 2
    return {"same": passage, "inserted": passage[:at] + _words(rng, 1) + passage[at:], "deleted": passage[:at] + passage[at + 1 :], "changed": passage[:at] + _words(rng, 1) + passage[at + 1 :]}[kind]


def test_common_subsequence():
    assert common_length(places_in([1, 2, 3, 4]), 4, [2, 9, 4, 1]) == 2 and common_length(places_in([1]), 1, []) == 0


def test_leaks_are_found_also_when_reworded(spark):
    rng = random.Random(9)
    items = [(i, " ".join(_words(rng, rng.randint(15, 60))).capitalize() + ".") for i in range(40)] + [(98, None), (99, "")]
    rows, planted = [], set()
    for i in range(120):
        own = _words(rng, rng.randint(5, 500))
        if i % 3 == 0:
            leak = items[i % 40][1].split()
            if i % 2:
                leak = [w for j, w in enumerate(leak) if j % 6]  # reworded: every sixth word is gone
            at = rng.randint(0, len(own))
            own[at:at] = leak
            planted.add((i, i % 40))
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == planted
    assert contaminated(docs, benchmark.limit(0)).collect() == []
    assert contaminated(docs.limit(0), benchmark).collect() == []


def test_latent_space_spans_the_leading_directions(spark):
    rng = np.random.default_rng(4)
    whole = rng.standard_normal((40, 6)) @ rng.standard_normal((6, 600)) * (rng.random(600) < 0.7)  # of rank 6
    columns = [np.flatnonzero(row) for row in whole]
    items = pa.table({"columns": columns, "weights": [row[own] for row, own in zip(whole, columns)]})
    space = latent_space(spark.createDataFrame(items), 600, rank=20)
    assert space.shape == (600, 6)
    assert np.allclose(whole @ space @ space.T, whole)


def _worker_pools():
    """Processes that start Python workers for Spark; the workers themselves have such a parent."""
    parents = {}
    for path in Path("/proc").glob("[0-9]*"):
        try:
            if b"pyspark.daemon" in (path / "cmdline").read_bytes():
                parents[path.name] = (path / "stat").read_text().rsplit(")", 1)[1].split()[1]
        except OSError:
            pass  # it has ended meanwhile
    return {pid for pid, parent in parents.items() if parent not in parents}


def test_leaks_are_searched_by_one_pool_of_python_workers(spark, monkeypatch):
    monkeypatch.setitem(spark.sparkContext.environment, "LEAK_TEST", "1")  # no worker of another test fits
    before = _worker_pools()
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame(pa.table({"doc_id": [1, 2], "text": [item, "nothing of it"]}))
    found = contaminated(docs, spark.createDataFrame(pa.table({"item_id": [7], "text": [item]}))).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]
    assert len(_worker_pools() - before) == 1


def test_leaks_in_many_documents_are_found_beside_rare_words(spark):
    rng = random.Random(10)
    items = [(i, " ".join(_words(rng, 20))) for i in range(30)]
    rows = []
    for i in range(300):
        own = _words(rng, 100)
        if i % 10 == 0:  # one item in a tenth of the documents, each time next to a word of another item
            own[50:50] = [*items[0][1].split(), items[1 + i // 10 % 29][1].split()[0]]
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(i, 0) for i in range(0, 300, 10)}


@pytest.mark.parametrize("tables", ["odd"])
def test_pipeline_runs_on_odd_tables(spark, data_root, tables):
    rows = corpus_pipeline.run(spark, f"{data_root}/{tables}").collect()
    assert rows and sorted(r.start for r in rows)[0] == 0
