import datetime

from landed_pages import DAY, details, inspection_page, land, nearby, registry_page

from placelens.plans import discovery, publication

SQUARE = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]


def test_restaurants_are_published_once_with_all_that_is_known(spark, scratch_dir):
    found = [
        ("a", "ra", "Roma", "Main 1, North", 10, 0.5),
        ("b", "rb", "ROMA Pizza", "Main 1, North", 10, 0.5),  # as many ratings as Roma, later reference
        ("c", "rc", "Pizza", "Main 1, North", 3, 0.5),  # within a listing that goes itself
        ("d", "rd", "Kiosk", "Side 3, South", 2, 0.5),  # too few ratings
        ("e", "re", "Far Away", None, 7, 5.0),  # nothing else is known of it
        ("f", "rf", "Roma", "Side 3, South", 4, 0.5),
    ]
    land(
        spark, scratch_dir,
        nearby_responses=[nearby(found), (0, 1, DAY, "{broken")],
        detail_responses=[
            details(1, "a", "ra", "Roma", "Main 1, 1000 North, Danmark", price_level=3),
            details(2, "a", "ra", "Roma", "Main 1, 1000 North, Danmark", price_level=2, website="http://roma"),
            details(3, "f", "other", "Roma", "elsewhere"),
        ],
        postal_areas=[(0, "1000", "North", SQUARE)],
        registry_search_pages=[registry_page("ra", ("/b/2", "Kiosk", "Far 9", "9999 Far"), ("/b/1", "Roma", "Main 1", "1000 North"))],
        inspection_pages=[inspection_page("/b/1", "Elite", 77)],
    )
    got = {r.place_id: r for r in publication.restaurant_table(spark, scratch_dir).collect()}
    assert sorted(got) == ["a", "e", "f"]
    assert tuple(got["a"]) == (
        "a", "ra", "Roma", "Main 1, North", 0.5, 0.5, 4.5, 10, None, "Main 1, 1000 North, Danmark", 2, "http://roma", "1000", "North", ["Elite"], 77,
    )
    assert tuple(got["e"]) == ("e", "re", "Far Away", None, 0.5, 5.0, 4.5, 7, None, None, None, None, None, None, None, 0)
    assert got["f"].formatted_address is None and got["f"].cvr_number == 0


def test_position_decides_a_first_sighting_before_landing_time(spark, scratch_dir):
    later = DAY + datetime.timedelta(days=1)
    early = nearby([("x", "rx", "Other", None, 1, 0.0), ("a", "early", "Roma", None, 1, 0.0)])
    land(spark, scratch_dir, nearby_responses=[early, nearby([("a", "late", "Roma", None, 1, 0.0)], landed=later)])
    got = {r.place_id: (r.ref, r.pos) for r in discovery.discover_places(spark, scratch_dir).collect()}
    assert got == {"a": ("late", 0), "x": ("rx", 0)}
