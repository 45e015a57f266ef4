"""Collection jobs and column statistics over small tables made up for the test."""

import datetime
import json
import os
import random

import numpy as np
import pytest

from placelens.operators.statistics import column_statistics
from placelens.plans import collection, reviews

T0 = datetime.datetime(2024, 5, 1, 12, 0)


def _page(*ids):
    return json.dumps({"status": "OK", "results": [{"place_id": i, "reference": i and f"r{i}"} for i in ids]})


@pytest.fixture
def landed(spark, scratch_dir):
    def write(name, rows, layout):
        spark.createDataFrame(rows, layout).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    boxes = [(0, 10, 12.0, 12.0085, 55.5, 55.5046), (1, 100, 12.0, 12.003, 55.5, 55.6)]  # two by two cells, and none
    write("search_boxes", [*boxes, boxes[0]], "box_seq bigint, first_cell_seq bigint, lon_min double, lon_max double, lat_min double, lat_max double")
    pages = [(10, 0, T0, _page("a", "b", None)), (10, 0, T0, _page("a", "c")), (10, 1, T0, _page("a")), (11, 0, T0, _page("z", "d", "a")),
             (12, 0, T0, _page()), (13, 0, T0, "broken"), (3, 0, T0, _page("z"))]
    write("nearby_responses", pages + pages[:2], "cell_seq bigint, page_no int, fetched_at timestamp, body string")
    review = [{"author_name": "Ann", "language": "zh-CN", "rating": 4, "text": ""}, {"author_name": "Bo", "rating": 2}]
    result = {"place_id": "a", "reference": "ra", "reviews": review}
    fetches = [{"result": {**result, "reviews": review[:1] * 3}}, {"result": result}, {"status": "NOT_FOUND"}]
    write("detail_responses", [(i, "ra", T0, json.dumps(f)) for i, f in enumerate(fetches)], "fetch_seq bigint, requested_ref string, fetched_at timestamp, body string")
    write("registry_search_pages", [("rb", "u", T0, ""), ("rb", "u", T0, "")], "ref string, url string, fetched_at timestamp, html string")
    write("listing_search_pages", [("ra", "u", T0, ""), ("other", "u", T0, "")], "ref string, url string, fetched_at timestamp, html string")
    block = '<div class="o_review" data-score="5" data-lang_id="1"><a>Cy</a><p class="text_full">fine</p></div>'
    copies = [("ra", "u1", T0, block * 2), ("ra", "u1", T0, block * 2), ("ra", "u2", T0, "")]
    write("review_pages", copies, "ref string, url string, fetched_at timestamp, html string")
    write("languages", [(1, "EN")], "lang int, lang_code string")
    return scratch_dir


def test_search_cells_and_requests(spark, landed):
    got = {(r.box_seq, r.cell_seq): (r.n_pages, r.n_hits, r.new_places, r.needs_request) for r in collection.search_cells(spark, landed).collect()}
    assert got == {(0, 10): (2, 4, 3, False), (0, 11): (1, 3, 1, False), (0, 12): (1, 0, 0, False), (0, 13): (0, 0, 0, True)}
    asked = [tuple(r) for r in collection.nearby_requests(spark, landed, "https://maps.example.test/?").collect()]
    assert asked == [(0, 13, "https://maps.example.test/?location=55.50225%2C12.004&radius=300&type=restaurant")]


def test_collection_status(spark, landed):
    got = {r.place_id: tuple(r)[1:] for r in collection.collection_status(spark, landed).collect()}
    assert got.keys() == set("abcdz")
    assert got["a"] == ("ra", True, False, True, 2) and got["b"] == ("rb", False, True, False, 0) and got["z"] == ("rz", False, False, False, 0)


def test_all_reviews(spark, landed):
    got = sorted((tuple(r) for r in reviews.all_reviews(spark, landed).collect()), key=repr)
    page = ("pages", "ra", "Cy", 5.0, "EN", "fine")
    assert got == [("details", "ra", "Ann", 4.0, "ZH", ""), ("details", "ra", "Bo", 2.0, None, None), page, page]


def test_column_statistics_match_numpy(spark):
    rnd = random.Random(4)
    rows = [(rnd.random() if i % 7 else None, 0 if i % 3 else i, None) for i in range(500)]
    df = spark.createDataFrame([*rows, (None, None, 2.5)], "a double, b int, one double")
    got = {r.column: tuple(r)[1:] for r in column_statistics(df.withColumn("none", df.one * None), ["a", "b", "one", "none"]).collect()}
    for i, name in enumerate("ab"):
        x = np.array([r[i] for r in rows if r[i] is not None], float)
        want = (len(x), x.mean(), x.std(ddof=1), x.min(), *np.quantile(x, [0.25, 0.5, 0.75]), x.max())
        assert got[name] == pytest.approx(want)
    assert got["one"] == (1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5) and got["none"] == (0, *[None] * 7)
