"""Jobs over exported places with expected rows written out; all places are made up."""

import datetime
import math

import numpy as np
import pytest
from landed_pages import DAY, exported, inspection_page, land, registry_page

from placelens.plans import cleaning, density, geography, linkage, ranking, reviews
from placelens.streaming import jobs as streaming


def _square(x, y):
    return [[[[x, y], [x + 1.0, y], [x + 1.0, y + 1.0], [x, y + 1.0], [x, y]]]]


@pytest.fixture(scope="module")
def towns(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("towns"))
    here = {"location": "(0.5, 0.5)", "city_name": "North", "postal_code": "1000.0"}
    land(
        spark, base,
        postal_areas=[(0, "1000", "North", _square(0.0, 0.0)), (1, "2000", "South", _square(5.0, 5.0))],
        place_exports=[
            exported(0, "Roma", rating="4.0", total_ratings="10.0", price_level="2.0", smileys="[1, 3]", **here),
            exported(1, "Bar", rating="5.0", total_ratings="30", **here),
            exported(2, "Kiosk", rating="1.0", total_ratings="2", **here),  # too few ratings
            exported(3, "Grill", rating="2.0", total_ratings="12d", **here),  # no number
            exported(4, "Far", rating="3.0", total_ratings="9", location="(9.0, 2.0)"),  # in no town
        ],
    )
    return base


def test_occupied_areas_carry_their_citys_metrics(spark, towns):
    assert list(map(tuple, geography.area_metrics(spark, towns).collect())) == [(0, "1000", "North", 2, 4.5, 20.0)]
    assert sorted(map(tuple, geography.places_per_area(spark, towns).collect())) == [(0, "1000", "North", 4), (1, "2000", "South", 0)]


def test_city_summary_counts_and_averages_popular_places(spark, towns):
    (got,) = ranking.city_summary(spark, towns).collect()
    want = {
        "city_name": "North", "n_places": 2, "no_price": 1, "no_smileys": 1, "rating": 4.5, "total_ratings": 20.0, "price_level": 2.0,
        "smileys_average": 2.0, "price_level_filled": 2.0, "total_ratings_log": (math.log(10) + math.log(30)) / 2, "rating_scaled": 0.75,
    }
    assert {k: got[k] for k in want} == pytest.approx(want)


def test_places_rank_from_the_sparsest_surroundings(spark, scratch_dir):
    at = [(0.0, 0.0), (3.0, 0.5), (0.0, 0.0), (0.2, 1.0), (0.1, 0.3)]
    rows = [exported(i, "x", ref="rabcd"[i], location=f"({y}, {x})", total_ratings="5") for i, (x, y) in enumerate(at)]
    land(spark, scratch_dir, place_exports=[*rows, exported(9, "nowhere", total_ratings="5")])
    xy = np.array(at)
    h = np.cov(xy.T) * len(xy) ** (-1 / 3)
    d = xy[:, None] - xy[None]
    sums = np.exp(-0.5 * np.einsum("ijk,kl,ijl->ij", d, np.linalg.inv(h), d)).sum(axis=1) / (2 * math.pi * len(xy) * math.sqrt(np.linalg.det(h)))
    order = sorted(range(len(at)), key=lambda i: (round(sums[i], 9), "rabcd"[i]))
    got = sorted(density.by_density(spark, scratch_dir).collect())
    assert [(r.rank, r.unnamed_0) for r in got] == [(n + 1, i) for n, i in enumerate(order)]
    assert [r.density for r in got] == pytest.approx([sums[i] for i in order])


def test_match_keys_fall_back_where_parts_are_missing(spark, scratch_dir):
    cases = [
        ("Main Street 12, North", "1000", "Byen", "Main Street 12", "Main Street 12, 1000 Byen"),
        ("Main Street 12", "1000.0", "Byen", None, "1000.0 Byen"),  # no comma after the number
        ("c/o Olsen, Side 3B, South", "1000-1499", None, "c/o Olsen, Side 3B", "c/o Olsen, Side 3B,  "),
        ("Main Street 12, North", None, None, "Main Street 12", "Main Street 12"),
        (None, "nan", "Byen", None, None),
    ]
    rows = [exported(i, f"Name{i}", address=a, postal_code=p, city_name=c) for i, (a, p, c, _, _) in enumerate(cases)]
    land(spark, scratch_dir, place_exports=rows)
    streets = {r.unnamed_0: r.street for r in linkage.street_numbers(spark, scratch_dir).collect()}
    keys = {r.unnamed_0: (r.match_address, r.query_text) for r in linkage.match_keys(spark, scratch_dir).collect()}
    for i, (_, _, _, street, address) in enumerate(cases):
        assert streets[i] == street
        assert keys[i] == (address, None if address is None else f"Name{i}, {address}")


def test_listings_that_tie_both_stay_in_the_clean_table(spark, scratch_dir):
    same = {"address": "Main 1", "total_ratings": "10"}
    rows = [
        exported(0, "Roma", ref="tied", **same), exported(3, "Pizza Roma", ref="tied", **same), exported(5, "Pizza", ref="z", **same),
        exported(7, "Bar", ref="b", address="Side 2", total_ratings="4"), exported(8, "bar", ref="a", address="Side 2", total_ratings="4"),
    ]
    land(spark, scratch_dir, place_exports=rows)
    got = sorted((r.row_no, r["index"], r.ref) for r in cleaning.clean_place_table(spark, scratch_dir).collect())
    assert got == [(0, 0, "tied"), (1, 3, "tied"), (4, 8, "a")]


def test_checked_places_are_not_linked_again(spark, scratch_dir):
    known = {"address": "Main 1, North", "postal_code": "1000", "city_name": "North"}
    land(
        spark, scratch_dir,
        place_exports=[
            exported(0, "Roma", checked_registry="1", **known),  # an earlier search found nothing
            exported(1, "Bar", checked_registry="1", smileys="['Elite']", cvr_number="5.0", **known),
            exported(2, "Roma", **known), exported(3, "Unknown", **known),
        ],
        registry_search_pages=[registry_page(ref, ("/b/1", "Roma", "Main 1", "1000 North")) for ref in ("r0", "r1", "r2")],
        inspection_pages=[inspection_page("/b/1", "Elite", 77)],
    )
    got = sorted(tuple(r) for r in streaming.resume_enrichment(spark, scratch_dir).collect())
    assert got == [
        (0, "r0", "Roma", None, None, 1, False), (1, "r1", "Bar", ["Elite"], 5, 1, False),
        (2, "r2", "Roma", ["Elite"], 77, 1, True), (3, "r3", "Unknown", None, None, 1, True),
    ]


def test_first_listing_comes_from_the_earliest_page(spark, scratch_dir):
    page = lambda *hits: "".join(f'<a class="notranslate title_url" href="{u}">{n}</a>' for n, u in hits)
    later = DAY + datetime.timedelta(hours=1)
    land(
        spark, scratch_dir,
        listing_search_pages=[("r1", "/s", later, page(("Late", "/l/9"))), ("r1", "/s", DAY, page(("First", "/l/1"), ("Second", "/l/2"))), ("r2", "/s", DAY, "<p>none</p>")],
    )
    assert list(map(tuple, reviews.first_listing(spark, scratch_dir).collect())) == [("r1", "First", "/l/1", "/l/1/reviews")]
