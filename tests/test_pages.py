"""Page readers: values written into built HTML pages come back out unchanged.

All pages here are made up for the test: listing searches, registry searches,
registry business pages and review pages, plus broken, empty and unclosed ones.
"""

import datetime

from pyspark.sql import functions as F

from placelens.operators import pages

T0 = datetime.datetime(2024, 5, 1, 12, 0)


def _search_page(hits):
    items = "".join(
        f'<div class="result"><a class="{cls}" href="{href}">{name}</a></div>' for name, href, cls in hits
    )
    return f"<html><body><div id=results>{items}</div></body></html>"


def test_listing_hits_round_trip(spark):
    hits = [
        ("Café &amp; Bar", "/r/1", "title_url notranslate"),
        ("Only one class", "/r/x", "title_url"),
        ("Pizza  Roma ", "/r/2", "notranslate big title_url"),
        ("<b>Bold</b> name", "/r/3", "notranslate title_url"),
    ]
    rows = [
        ("p1", "u1", T0, _search_page(hits)),
        ("p1", "u1", T0, _search_page(hits)),  # a repeated page row gives repeated hits
        ("p2", "u2", T0, "<html><body><p>no hits"),  # unclosed tags
        ("p3", "u3", T0, ""),
    ]
    df = spark.createDataFrame(rows, "ref string, url string, fetched_at timestamp, html string")
    got = sorted(tuple(r) for r in pages.listing_hits(df).select("ref", "pos", "name", "url").collect())
    one = [("p1", 0, "Café & Bar", "/r/1"), ("p1", 1, "Pizza  Roma ", "/r/2"), ("p1", 2, "Bold name", "/r/3")]
    assert got == sorted(one + one)


def _registry_search(items, second_group=""):
    body = "".join(
        f'<li class="Item"><a href="{u}" title="{n}">{n}</a><span class="addr1">{a1}</span>'
        + (f'<span class="addr2">{a2}</span>' if a2 is not None else "")
        + "</li>"
        for u, n, a1, a2 in items
    )
    return f'<div class="ResultGroup"><ul>{body}</ul></div>{second_group}'


def test_registry_candidates_read_only_the_first_group(spark):
    first = [("/b/1", "Pizza Roma ApS", "Main 1", "1000 North"), ("/b/2", "Roma &amp; Co", "Side 3", None)]
    other = _registry_search([("/b/9", "Elsewhere", "Far 9", "9999 Far")])
    rows = [("p1", T0, _registry_search(first, other)), ("p2", T0, "<div>nothing</div>")]
    df = spark.createDataFrame(rows, "ref string, fetched_at timestamp, html string")
    got = sorted(
        tuple(r) for r in pages.registry_candidates(df).select("ref", "pos", "url", "candidate_name", "candidate_address").collect()
    )
    assert got == [
        ("p1", 0, "/b/1", "Pizza Roma ApS", "Main 1, 1000 North"),
        ("p1", 1, "/b/2", "Roma & Co", "Side 3"),
    ]


def _business_page(first_img, spans, cvr="12345678"):
    img = f'<img src="{first_img}">' if first_img is not None else ""
    span_html = "".join(f'<span><a href="#"><img src="{s}"></a></span>' for s in spans)
    details = "".join(f"<tr><td>k{i}</td><td>{cvr if i == 4 else 'v'}</td></tr>" for i in range(6))
    return (
        f"<table><tr><td>name</td><td>{img}</td><td>{span_html}</td></tr></table>"
        f"<table>{details}</table>"
    )


def _grade_img(g):
    return f"/PublishingImages/{g}Smiley.png"


def test_inspection_grades_and_company_numbers(spark):
    cases = {
        "elite": (_business_page(_grade_img("Elite"), [_grade_img("1")]), ["Elite"], 12345678),
        "listed": (_business_page("/logo.png", [_grade_img("1"), _grade_img("3"), _grade_img("2")]), ["1", "3", "2"], 12345678),
        "pending": (
            _business_page("/logo.png", [_grade_img("2"), "/img/kontrolpaaVej.png", _grade_img("4")]), ["2"], 12345678
        ),
        "none": (_business_page("/logo.png", ["/img/other.png"]), None, 12345678),
        "no_image": (_business_page(None, [_grade_img("1")]), None, None),
        "bad_cvr": (_business_page("/logo.png", [_grade_img("4")], cvr=" n/a "), ["4"], None),
        "empty": ("", None, None),
    }
    df = spark.createDataFrame([(k, T0, v[0]) for k, v in cases.items()], "url string, fetched_at timestamp, html string")
    got = {r.url: (r.smileys, r.cvr_number) for r in pages.inspection_grades(df).collect()}
    assert got == {k: (v[1], v[2]) for k, v in cases.items()}
    numbers = {r.url: r.cvr_number for r in pages.company_numbers(df).collect()}
    assert numbers["elite"] == 12345678 and numbers["bad_cvr"] is None and numbers["empty"] is None
    assert numbers["no_image"] == 12345678  # the company number does not need the grade images


def test_omitted_end_tags_of_tables():
    # HTML allows cells, rows and table bodies to be left open.
    details = "".join(f"<tr><td>k{i}<td>{77 if i == 4 else 'v'}" for i in range(6))
    nested = "<table><tr><td>inner</table>"
    html = (
        f'<table><tbody><tr><td>name {nested}<td><img src="/logo.png"><td><span><a href="#"><img src="{_grade_img(2)}"></a></span></table>'
        f"<p><table>{details}</table>"
    )
    tables = pages.parse_html(html).find_all("table")
    assert [t.text().startswith(x) for t, x in zip(tables, ("name inner", "inner", "k0v"))] == [True] * 3
    flat = html.replace(nested, "")
    assert pages.inspection_result(flat) == (["2"], 77) and pages.company_number(flat) == 77


def _review(name, text, score, lang, byline):
    grey = f'<div class="user_info"><span class="grey">{byline}</span></div>' if byline is not None else ""
    return (
        f'<div class="o_review" data-score="{score}"><div data-lang_id="{lang}">'
        f'<a href="/u">{name}</a><p class="text_full">{text}</p>{grey}</div></div>'
    )


def test_review_blocks_round_trip(spark):
    html = (
        '<div class="title_container"><a href="/l">Pizza <i>&amp; Roma</i></a></div>'
        + _review("Ann", "Great food", "5", "1", "via SiteA")
        + _review("Bo", "First line<br>lost line", "2.5", "99", None)
        + _review("Cy", "x", "oops", " 2 ", "posted on   <b>SiteB</b>  ")
    )
    rows = [("p1", "u1", html), ("p2", "u2", "<p>no reviews")]
    df = spark.createDataFrame(rows, "ref string, url string, html string")
    langs = spark.createDataFrame([(1, "en"), (2, "da")], "lang int, lang_code string")
    out = pages.with_language_code(pages.review_blocks(df), langs)
    got = sorted(
        tuple(r) for r in out.select("ref", "name", "text", "rating", "lang", "lang_code", "source", "listing_name").collect()
    )
    assert got == [
        ("p1", "Ann", "Great food", 5.0, 1, "en", "SiteA", "Pizza & Roma"),
        ("p1", "Bo", "First line", 2.5, 99, "99", None, "Pizza & Roma"),
        ("p1", "Cy", "x", None, 2, "da", "SiteB", "Pizza & Roma"),
    ]


def test_parsing_spreads_few_partitions(spark):
    df = spark.createDataFrame([("p", "u", T0, "")], "ref string, url string, fetched_at timestamp, html string")
    spread = pages.spread_for_python(df.coalesce(1))
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread.select(F.count("ref")).first()[0] == 1


def test_language_summary_matches_brute_force(spark):
    # Made-up review feed rows: one language holds most rows, NULL codes form their own group.
    rows = [(f"r{i % 7}", "da" if i % 10 else ("en" if i % 20 else None), None if i % 9 == 0 else "t", float(i % 5) if i % 4 else None)
            for i in range(200)]
    feed = spark.createDataFrame(rows, "ref string, lang_code string, text string, rating double")
    got = {r.lang_code: (r.n_reviews, r.n_listings, r.no_text, r.mean_rating) for r in pages.language_summary(feed).collect()}
    want = {}
    for code in {r[1] for r in rows}:
        g = [r for r in rows if r[1] == code]
        scores = [r[3] for r in g if r[3] is not None]
        want[code] = (len(g), len({r[0] for r in g}), sum(r[2] is None for r in g), sum(scores) / len(scores) if scores else None)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert (got[k][3] is None and want[k][3] is None) or abs(got[k][3] - want[k][3]) < 1e-12
