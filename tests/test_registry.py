"""Matching with all registry entries, against a comparison of every pair. All names and addresses are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from placelens.functions.similarity import ratio
from placelens.operators import registry


def _made_up(n, seed):
    rng = random.Random(seed)
    words = ["Café", "Grill", "Pizza", "Sushi", "Bar", "Hjørnet", "København", "og", "ApS", "x" * 70]
    name = lambda: rng.choice([None, ""]) if rng.random() < 0.04 else " ".join(rng.choices(words, k=rng.randint(1, 3)))
    address = lambda: f"{rng.choice(['Nygade', 'Vestergade', 'Åvej', 'Ny Kongensgade'])} {rng.randint(1, 40)}, {rng.choice(['2100', '2100', '2100', '2200', '21000', '1-2'])} {rng.choice(['Kbh Ø', 'Byen'])}"
    return [(i, name(), None if rng.random() < 0.03 else address()) for i in range(n)]


def _code(address):
    for part in (address or "").split(", ")[1:]:
        digits = len(part) - len(part.lstrip("0123456789"))
        if digits == 4:
            return part[:4]
    return None


def test_best_entries_equal_comparison_of_all_pairs(spark):
    places, entries = _made_up(150, 1), [(f"u{i % 90}", n, a) for i, n, a in _made_up(220, 2)]
    lower = lambda x: None if x is None else x.lower()
    expected = {}
    for place_id, name, address in places:
        scored = [
            (-(ratio(lower(name), lower(n)) + ratio(lower(address), lower(a))) / 2, u, (n is not None, n or ""), a)
            for u, n, a in entries if _code(a) is not None and _code(a) == _code(address)
        ]
        best = min(scored, default=(0,))
        if best[0] < -50:
            expected[place_id] = (-best[0], best[1], best[2][1] if best[2][0] else None, best[3])
    left = spark.createDataFrame(places, "place_id bigint, name string, address string")
    right = spark.createDataFrame(entries + entries[:30], "url string, candidate_name string, candidate_address string")
    for rows in (2000, 40):  # the second cuts each code into many cells
        got = {r.place_id: tuple(r)[1:] for r in registry.best_entries(left, right, cell_rows=rows).collect()}
        assert got == expected and len(got) > 50


def test_bounds_are_never_too_low():
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefgh æøå", k=rng.randint(0, 90))) for _ in range(200)] + [None, "", "a" * 300]
    compared = registry.Texts(texts)
    for text in texts[:60] + ["", None]:
        true = np.array([ratio(text, t) for t in texts])
        short = np.flatnonzero(compared.lengths <= 256)
        assert (compared.ratios(text, short) == true[short]).all() and (compared.ratios(text, np.arange(len(texts))) == true).all()
        assert (compared.bounds(text) >= true).all()


def test_no_registry_gives_no_matches(spark):
    places = spark.createDataFrame([(1, "a", "b 1, 2100 c")], "place_id bigint, name string, address string")
    none = spark.createDataFrame([], "url string, candidate_name string, candidate_address string")
    assert registry.best_entries(places, none).collect() == []


def test_entries_below_a_known_score_are_left_out():
    entries = {"url": ["u"], "candidate_name": ["Cafe"], "candidate_address": ["Vej 1, 2100 By"], "lower_name": ["cafe"], "lower_address": ["vej 1, 2100 by"]}
    places = pa.table({"place_id": [1, 2], "name": ["cafe x", "cafe x"], "address": ["vej 1, 2100 by"] * 2, "least": [0, 190]})
    assert registry.best_of_cell(50)(places, pa.table(entries))["place_id"].to_pylist() == [1]


def test_names_are_compared_only_where_the_address_leaves_a_chance(monkeypatch):
    compared = {"name": 0, "address": 0}
    ratios = registry.Texts.ratios

    def counted(self, text, at):
        compared["address" if "2100" in text else "name"] += len(at)
        return ratios(self, text, at)

    monkeypatch.setattr(registry.Texts, "ratios", counted)
    address = "nygade 12, 2100 by"
    rows = [(f"u{i}", "cafe roma", address[::-1]) for i in range(60)] + [("v", "cafe rom", address)]  # the same letters, but in another order
    entries = pa.table(dict(zip([*registry.ENTRY, "lower_name", "lower_address"], map(list, zip(*[r + r[1:] for r in rows])))))
    places = pa.table({"place_id": [1], "name": ["cafe roma"], "address": [address], "least": [180]})
    assert registry.best_of_cell(50)(places, entries)["url"].to_pylist() == ["v"]
    assert compared["name"] < compared["address"]
