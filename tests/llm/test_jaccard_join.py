import random

from placelens.llm import jaccard_join
from placelens.llm.jaccard_join import near_duplicate_groups


def _expected(rows):
    """Brute force: every pair compared, then groups by repeated merging."""
    sets = {}
    for key, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            lowered = lowered.replace(c, " ")
        words = [w for w in lowered.split(" ") if w]
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((k, len(sets[k]), group[k]) for k in sets)


def _rows(seed, variants):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(3000)]
    rows = []
    for _ in range(25):
        rows.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))))
    base = rng.choices(vocabulary, k=140)
    for _ in range(variants):  # copies that drift apart, so that some are linked only through others
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(140)] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0], None, "", " \n\t", "one", "ONE", "a b\x0bc", "a  b c", "a b", "x" * 5000, "x" * 5001]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = _rows(1, 60)
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in rows], "doc_id bigint, text string, n_shingles int, component string")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == _expected(rows)


def test_rings_of_large_regions_lose_no_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW_OUTSIDE", 6)
    rows = _rows(2, 14)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == _expected(rows)


def test_different_texts_around_one_long_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW_OUTSIDE", 20)
    rng = random.Random(3)
    block, rows, group = [f"b{i}" for i in range(80)], [], {}
    for i in range(500):
        own = [f"w{rng.randrange(10**9)}" for _ in range(16)]
        rows.append((i, " ".join(block + own)))
        group[i] = i
        if i % 50 == 0:  # the same text but for its last word
            rows.append((1000 + i, " ".join(block + own[:-1] + ["changed"])))
            group[1000 + i] = i
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == group


def test_a_dense_group_needs_few_comparisons(spark, monkeypatch):
    base = " ".join(f"w{i}" for i in range(140))
    rows = [(i, f"{base} own{i}") for i in range(400)]
    compared, measured = [], jaccard_join._measured

    def counted(pairs, sets):
        compared.append(pairs.count())
        return measured(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_measured", counted)
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in groups} == {0}
    assert sum(compared) <= 4 * len(rows)


def test_sketches_rule_out_no_near_pair(spark):
    rows = []
    for shared, own in [(75, 25), (60, 20), (3, 1), (600, 200), (74, 26)]:  # in common, and in one of the sets only
        rows.append((list(range(shared)), list(range(shared + own))))
    sketch = lambda ids: [sum(1 << i for i in range(64) if any(x % jaccard_join.SKETCH_BITS == 64 * w + i for x in ids)) for w in range(jaccard_join.SKETCH_BITS // 64)]
    signed = lambda words: [w - 2**64 if w >= 2**63 else w for w in words]
    table = spark.createDataFrame([(signed(sketch(a)), signed(sketch(b)), len(a) + len(b)) for a, b in rows], "a array<bigint>, b array<bigint>, n int")
    possible = jaccard_join._possible(jaccard_join._differing("a", "b"), table.n, 75)
    assert [r[0] for r in table.select(possible).collect()] == [True, True, True, True, False]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
