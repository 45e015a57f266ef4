"""Builds small folders of landed tables. Everything in them is made up for the tests."""

import datetime
import json

DAY = datetime.datetime(2021, 3, 1)

EXPORTED = [
    "unnamed_0", "ref", "name", "address", "location", "rating", "total_ratings", "types", "business_status", "formatted_address",
    "formatted_phone_number", "price_level", "website", "opening_hours", "postal_code", "city_name", "smileys", "cvr_number", "checked_registry",
]

LAYOUTS = {
    "nearby_responses": "cell_seq bigint, page_no int, fetched_at timestamp, body string",
    "detail_responses": "fetch_seq bigint, requested_ref string, fetched_at timestamp, body string",
    "postal_areas": "area_seq bigint, postal_code string, city_name string, polygons array<array<array<array<double>>>>",
    "registry_search_pages": "ref string, url string, fetched_at timestamp, html string",
    "inspection_pages": "url string, fetched_at timestamp, html string",
    "listing_search_pages": "ref string, url string, fetched_at timestamp, html string",
    "place_exports": ", ".join(f"{c} string" for c in EXPORTED),
}


def land(spark, base, **tables):
    """Add rows to the named tables of ``base``, as one more file each."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, LAYOUTS[name]).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def nearby(places, cell=0, page=0, landed=DAY):
    """A search page that lists ``(place_id, reference, name, vicinity, ratings, longitude)``."""
    results = [
        {"place_id": i, "reference": ref, "name": name, "vicinity": address, "user_ratings_total": n, "rating": 4.5, "geometry": {"location": {"lat": 0.5, "lng": lon}}}
        for i, ref, name, address, n, lon in places
    ]
    return (cell, page, landed, json.dumps({"status": "OK", "results": results}))


def details(seq, place_id, ref, name, address, **more):
    result = {"place_id": place_id, "reference": ref, "name": name, "formatted_address": address} | more
    return (seq, ref, DAY, json.dumps({"status": "OK", "result": result}))


def registry_page(ref, *items):
    """A registry search page with ``(link, name, street, town)`` in its first group."""
    listed = "".join(f'<li class="Item"><a href="{u}" title="{n}">{n}</a><i class="addr1">{a}</i><i class="addr2">{b}</i></li>' for u, n, a, b in items)
    return (ref, f"/search/{ref}", DAY, f'<div class="ResultGroup"><ul>{listed}</ul></div>')


def inspection_page(url, grade, number):
    rows = "".join(f"<tr><td>k<td>{number if i == 4 else 'v'}" for i in range(6))
    return (url, DAY, f"<table><tr><td>name<td><img src='/PublishingImages/{grade}Smiley.png'></table><table>{rows}</table>")


def exported(idx, name, **values):
    """A row of an exported place table; what isn't given is missing."""
    row = {"unnamed_0": str(idx), "ref": f"r{idx}", "name": name, "types": "[]", "checked_registry": "0"} | values
    return tuple(row.get(c) for c in EXPORTED)
