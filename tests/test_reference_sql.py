import datetime
import glob
import math
import os
import sys

import duckdb
import pytest

from placelens.plans import cleaning, discovery, ranking

JOBS = {
    "grade_summary": ranking.grade_summary,
    "missing_flags": ranking.missing_flags,
    "impute_mean": ranking.impute_mean,
    "reverse_scale": ranking.reverse_scale,
    "popularity_weights": ranking.popularity_weights,
    "place_rankings": ranking.place_rankings,
    "top_places": ranking.top_places,
    "nearby_hits": discovery.nearby_hits,
    "discover_places": discovery.discover_places,
    "detail_requests": discovery.detail_requests,
    "page_yield": discovery.page_yield,
    "next_page_requests": discovery.next_page_requests,
    "detail_results": discovery.detail_results,
    "place_details": discovery.place_details,
    "detail_reviews": discovery.detail_reviews,
    "reviews_per_place": discovery.reviews_per_place,
    "review_coverage": discovery.review_coverage,
    "combined_places": discovery.combined_places,
    "search_names": discovery.search_names,
    "popular_places": ranking.popular_places,
    "places_without_grades": ranking.places_without_grades,
    "places_with_counts": ranking.places_with_counts,
    "address_mismatches": ranking.address_mismatches,
    "distinct_cities": ranking.distinct_cities,
    "shared_addresses": cleaning.shared_addresses,
    "renumber_rows": ranking.renumber_rows,
    "slice_rows": ranking.slice_rows,
    "minmax_scale": ranking.minmax_scale,
    "describe_numeric": ranking.describe_numeric,
    "city_hygiene": ranking.city_hygiene,
    "city_ranking": ranking.city_ranking,
    "reconcile_counts": discovery.reconcile_counts,
    "missing_details": discovery.missing_details,
}


def _norm(v):
    """Comparable form of a value: rounded floats, nested lists and structs as tuples."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for f in glob.glob(f"{base}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    module = sys.modules[JOBS[name].__module__]
    expected = _rows(con.execute(getattr(module, name.upper() + "_SQL")).fetchall())
    got = _rows(JOBS[name](spark, base).collect())
    assert got == expected


def _nearby_body(places, token=None):
    """A nearby-search response body listing ``places`` (id, name) in order."""
    import json

    results = [
        {
            "place_id": pid,
            "reference": "ref-" + pid,
            "name": name,
            "vicinity": f"{i} Test Street",
            "geometry": {"location": {"lat": 55.6 + i / 1000, "lng": 12.5 + i / 1000}},
            "rating": 4.0,
            "user_ratings_total": 10 + i,
            "types": ["restaurant", "food"],
        }
        for i, (pid, name) in enumerate(places)
    ]
    doc = {"html_attributions": [], "results": results, "status": "OK"}
    if token is not None:
        doc["next_page_token"] = token
    return json.dumps(doc)


LANDING_JOBS = ["nearby_hits", "discover_places", "page_yield", "next_page_requests", "detail_requests", "search_names"]


def test_discovery_jobs_match_reference_sql_with_same_instant_landings(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    utc = datetime.timezone.utc
    t0 = datetime.datetime(2021, 3, 1, 12, 0, tzinfo=utc)
    t1 = t0 + datetime.timedelta(minutes=5)
    # Made-up landed responses: pages landed several times, some at the same instant with
    # different bodies, exact copies, a missing time, a missing body and a broken body.
    a = _nearby_body([("p1", "Pizza One"), ("p2", "Two")], "tok-a")
    b = _nearby_body([("p3", "Three"), ("p1", "Pizza One again"), ("p9", "Nine")], "tok-b")
    c = _nearby_body([("p2", "Two"), ("p4", "Four"), ("p5", "Pizza Five")], "tok-c")
    d = _nearby_body([("p6", "Six")])
    e = _nearby_body([("p7", "Seven"), ("p6", "Six later"), ("p10", "Ten")], "tok-e")
    f = _nearby_body([("p8", "Eight"), ("p9", "Nine"), ("p11", "Eleven")], "tok-f")
    g = _nearby_body([("p12", "Twelve"), ("p13", "Thirteen")], "tok-g")
    h = _nearby_body([("p13", "Thirteen"), ("p14", "Pizza Fourteen"), ("p15", "Fifteen")])
    rows = [
        (1, 0, t0, a), (1, 0, t0, b), (1, 0, t0, a), (1, 0, t1, _nearby_body([("p0", "Zero")])),
        (1, 1, t1, c),
        (2, 0, None, d), (2, 0, t1, e), (2, 0, t1, "{not json"),
        (2, 1, t0, None), (2, 1, t0, f),
        (3, 0, t0, g), (3, 0, t0, h), (3, 0, t0, "[]"), (3, 0, t1, g),
    ]
    table = pa.table(
        {
            "cell_seq": pa.array([r[0] for r in rows], pa.int64()),
            "page_no": pa.array([r[1] for r in rows], pa.int32()),
            "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "body": pa.array([r[3] for r in rows], pa.string()),
        }
    )
    base = os.path.join(scratch_dir, "landed")
    os.makedirs(base)
    pq.write_table(table, os.path.join(base, "nearby_responses.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW nearby_responses AS SELECT * FROM read_parquet('{base}/nearby_responses.parquet')")
    for name in LANDING_JOBS:
        expected = _rows(con.execute(getattr(discovery, name.upper() + "_SQL")).fetchall())
        got = _rows(JOBS[name](spark, base).collect())
        assert got == expected, name
        assert got, name
