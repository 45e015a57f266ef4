import math
import random

from pyspark.sql import functions as F

from placelens.llm import hard_negatives

LAYOUT = "vec_id bigint, label int, embedding array<float>, score int"


def _brute(rows, anchors, k=5, share=80):
    cells = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(cells[a][1], cells[i][1])) for i in cells if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if cells[i][0] == cells[a][0]][:k]:
            fits = [i for i in ranked if cells[i][0] != cells[a][0] and share * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank + 1, n, score[p], score[n]) for rank, n in enumerate(fits[:k])]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", 60)  # so that anchors meet rows in many blocks
    rng = random.Random(4)
    vector = lambda: [round(rng.gauss(0, 0.4), 1) for _ in range(3)]  # coarse, so that many scores tie
    rows = [(i * 3, rng.randrange(3), vector(), 0) for i in range(400)]
    rows += [(i * 3 + 1, 1, [0.5, 0.5, 0.5], 0) for i in range(60)]  # one vector many times
    rows += [(2000, 9, vector(), 0), (2001, 0, [1.0], 0), (2004, 1, [], 0), (2010, 2, [1000.0, 2.0, 3.0], 0)]  # alone with its label; short; empty; large
    odd = [(5000, None, [1.0, 1.0, 1.0], 0), (5010, 1, None, 0), (5020, 1, [None, 1.0, 1.0], 0), (5030, 1, [math.nan, 1.0, 1.0], 0), (5040, 1, [math.inf, 1.0, 1.0], 0), (None, 1, [1.0, 1.0, 1.0], 0)]
    df = spark.createDataFrame(rows + odd + rows[:50], LAYOUT).repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _brute(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], LAYOUT), F.col("vec_id") > 0).collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0], 0), (2, 2, [1.0], 0)], LAYOUT)
    assert hard_negatives.hard_negatives(alone, F.col("vec_id") > 0).collect() == []
