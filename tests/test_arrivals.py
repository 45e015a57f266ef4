"""Links of places and registry pages that land bit by bit, against those of one run over everything."""

import time

from landed_pages import details, land, registry_page

from placelens.streaming import arrivals

ROMA = ("/b/1", "Roma", "Main 1", "1000 North")
STEPS = [
    {
        "detail_responses": [details(1, "moved", "r1", "Roma", "Main 1, 1000 North, Danmark"), details(2, "waits", "r2", "Bar", "Side 2, 1000 North")],
        "registry_search_pages": [registry_page("r5", ("/b/8", "Grill Syd", "Side 5", "1000 North"))],
    },
    {
        "detail_responses": [details(9, "moved", "r3", "Roma", "Main 1, 1000 North, Danmark"), details(4, "empty", "r4", "Bar", "Side 2, 1000 North")],
        "registry_search_pages": [registry_page("r1", ROMA), registry_page("r4")],
    },
    {
        "detail_responses": [details(5, "late", "r5", "Grill", "Side 5, 1000 North"), details(3, "moved", "r1", "Roma", "Main 1, 1000 North")],
        "registry_search_pages": [registry_page("r3", ("/b/0", "Kiosk", "Far 9", "9999 Far"), ROMA), registry_page("r5", ("/b/9", "Grill", "Side 5", "1000 North"), ROMA)],
    },
]
LINKS = [("empty", "r4", None, None, None), ("late", "r5", "/b/9", "Grill", 100.0), ("moved", "r3", "/b/1", "Roma", 100.0)]


def test_links_depend_neither_on_order_nor_on_restarts(spark, scratch_dir):
    base, where = f"{scratch_dir}/landed", {"output": f"{scratch_dir}/links", "checkpoint": f"{scratch_dir}/progress"}
    land(spark, base, **STEPS[0])
    assert arrivals.link_arrivals(spark, base, **where).collect() == []
    land(spark, base, **STEPS[1])
    first = {r.place_id: r.ref for r in arrivals.link_arrivals(spark, base, **where).collect()}
    assert first == {"empty": "r4"}  # the page of the place's earlier reference no longer counts
    land(spark, base, **STEPS[2])
    query = arrivals.start_linking(spark, base, **where, files_per_batch=1)
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    assert sorted(map(tuple, arrivals.link_arrivals(spark, base, **where).collect())) == LINKS

    together = f"{scratch_dir}/together"
    for step in reversed(STEPS):
        land(spark, together, **step)
    assert sorted(map(tuple, arrivals.link_arrivals(spark, together).collect())) == LINKS


def test_the_last_of_close_large_fetch_numbers_counts(spark, scratch_dir):
    first, last = 2**60, 2**60 + 1  # equal as floating-point numbers
    land(
        spark, f"{scratch_dir}/large",
        detail_responses=[
            details(first, "twice", "r1", "Bar", "Side 2, 9999 Far"), details(last, "twice", "r1", "Roma", "Main 1, 1000 North"),
            details(3, "unnamed", "r1", None, None), details(4, "unsearched", None, "Roma", "Main 1, 1000 North"),
        ],
        registry_search_pages=[registry_page("r1", ROMA)],
    )
    found = sorted(map(tuple, arrivals.link_arrivals(spark, f"{scratch_dir}/large").collect()))
    assert found == [("twice", "r1", "/b/1", "Roma", 100.0), ("unnamed", "r1", None, None, None)]
