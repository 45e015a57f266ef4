"""Linking places to registry entries, with expected rows written out; all names and addresses are made up."""

import datetime

import pytest

from placelens.operators import linkage, pages
from placelens.plans import linkage as jobs

KEYS = "place_id string, ref string, name string, match_address string, query_text string"
CANDIDATES = "ref string, fetched_at timestamp, pos int, url string, candidate_name string, candidate_address string"
DAY = datetime.datetime(2021, 3, 1)


def _page(grade, number):
    details = "".join(f"<tr><td>k<td>{number if i == 4 else 'v'}" for i in range(6))
    return f"<table><tr><td>name<td><img src='/PublishingImages/{grade}Smiley.png'></table><table>{details}</table>"


@pytest.fixture(scope="module")
def best(spark):
    keys = spark.createDataFrame(
        [
            ("tie", "r1", "Bar", "Main 1", "q1"),
            ("half", "r2", "Bar", "abc", "q2"),
            ("above", "r3", "Bar", "abc", "q3"),
            ("no address", "r4", "Bar", None, None),
            ("not searched", "r5", "Bar", "Main 1", "q5"),
        ],
        KEYS,
    )
    candidates = spark.createDataFrame(
        [
            ("r1", DAY, 1, "u-second", "BAR", "main 1"),
            ("r1", DAY, 0, "u-first", "bar", "MAIN 1"),
            ("r1", DAY, 2, "u-other", "Kiosk", "Side 9"),
            ("r2", DAY, 0, "u-half", "bar", "xyz"),
            ("r3", DAY, 0, "u-above", "bar", "xyc"),
            ("r4", DAY, 0, "u-first", "bar", "Main 1"),
        ],
        CANDIDATES,
    )
    return keys, jobs.best_candidates(keys, candidates)


def test_best_candidate_is_above_the_threshold_and_first_among_equals(best):
    got = {r.place_id: (r.pos, r.url) for r in best[1].collect()}
    # A score of exactly 50 (same name, nothing of the address) is no match.
    assert got == {"tie": (0, "u-first"), "above": (0, "u-above")}


def test_places_get_the_latest_page_of_their_match(spark, best):
    keys, matches = best
    landed = spark.createDataFrame(
        [
            ("u-first", DAY, _page("1", 11)),
            ("u-first", DAY + datetime.timedelta(days=1), _page("Elite", 12)),
            ("u-second", DAY, _page("1", 13)),
            ("u-unwanted", None, _page("1", 14)),
        ],
        "url string, fetched_at timestamp, html string",
    )
    wanted = linkage.latest_pages(landed, matches)
    assert [(r.url, r.fetched_at) for r in wanted.collect()] == [("u-first", DAY + datetime.timedelta(days=1))]
    latest = linkage.latest_inspections(pages.inspection_grades(wanted))
    got = {r.place_id: (r.url, r.smileys, r.cvr_number, r.checked) for r in jobs.link_places(keys, matches, latest).collect()}
    assert got == {
        "tie": ("u-first", ["Elite"], 12, 1),
        "above": ("u-above", None, None, 1),
        "half": (None, None, None, 1),
        "no address": (None, None, None, 1),
        "not searched": (None, None, None, 1),
    }


def test_a_missing_fetch_time_counts_as_the_earliest(spark):
    landed = spark.createDataFrame([("a", None, "x"), ("b", None, "x"), ("b", DAY, "y")], "url string, fetched_at timestamp, html string")
    got = sorted((r.url, r.html) for r in linkage.latest_pages(landed, landed).collect())
    assert got == [("a", "x"), ("b", "y")]
