"""File sources: CSV exports and GeoJSON areas read back to the landed table layout, and
the search lattice. Files here are written by the test from made-up places and areas."""

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placelens.operators import geo
from placelens.sources import files, grid, landed


def test_export_csv_round_trip(spark, scratch_dir, sf001):
    rows = [
        {"ref": "r1", "name": 'Bar "Nord", Øst\nsecond line', "rating": "4.5", "total_ratings": "12.0", "smileys": "['Elite']"},
        {"ref": "r2", "name": "Café, Roma", "rating": None, "total_ratings": "3", "smileys": "[1, 2]"},
        {"ref": "r3", "name": "", "rating": "nan", "total_ratings": None, "smileys": None},
    ]
    path = os.path.join(scratch_dir, "export.csv")
    pd.DataFrame(rows).to_csv(path)  # pandas writes its row index under a blank header
    df = files.read_export_csv(spark, path)
    assert df.columns == ["unnamed_0", "ref", "name", "rating", "total_ratings", "smileys"]
    assert dict(df.dtypes) == {c: "string" for c in df.columns}
    got = [r.asDict() for r in df.orderBy(F.col("unnamed_0").cast("int")).collect()]
    for i, (g, want) in enumerate(zip(got, rows)):
        assert g["unnamed_0"] == str(i)
        for k, v in want.items():
            # An empty field reads as NULL, as in the landed table.
            assert g[k] == (v or None), (k, g[k], v)
    # The columns a landed export holds are a superset of what the CSV reader names.
    landed = pq.read_schema(os.path.join(sf001, "place_exports.parquet")).names
    assert set(df.columns) <= set(landed)


def _feature(code, city, geometry):
    return {"type": "Feature", "properties": {"POSTNR_TXT": code, "POSTBYNAVN": city, "OTHER": 1}, "geometry": geometry}


def test_geojson_areas_match_the_landed_layout(spark, scratch_dir, sf001):
    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    hole = [[0.4, 0.4], [0.6, 0.4], [0.6, 0.6], [0.4, 0.6], [0.4, 0.4]]
    far = [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            _feature("1000", "North", {"type": "Polygon", "coordinates": [square, hole]}),
            _feature(2000, "South", {"type": "MultiPolygon", "coordinates": [[square], far]}),
            _feature("3000", "Nowhere", {"type": "Point", "coordinates": [0.5, 0.5]}),
            _feature("4000", "Empty", None),
        ],
    }
    path = os.path.join(scratch_dir, "areas.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    areas = files.read_areas_geojson(spark, path)
    landed = spark.read.parquet(os.path.join(sf001, "postal_areas.parquet"))
    assert areas.dtypes == landed.dtypes
    got = {r.area_seq: (r.postal_code, r.city_name, r.polygons) for r in areas.collect()}
    assert got[0] == ("1000", "North", [[square, hole]])
    assert got[1] == ("2000", "South", [[square], far])
    assert got[2] == ("3000", "Nowhere", []) and got[3] == ("4000", "Empty", [])
    pts = spark.createDataFrame([(0.2, 0.2), (0.5, 0.5), (5.8, 5.2), (9.0, 9.0)], "longitude double, latitude double")
    owner = {(r.longitude, r.latitude): r.area_seq for r in geo.last_containing_area(pts, areas, sizes=(0.25,)).collect()}
    assert owner == {(0.2, 0.2): 1, (0.5, 0.5): 1, (5.8, 5.2): 1, (9.0, 9.0): None}


def test_search_lattice_and_requests(spark):
    cells = {r.cell_seq: (r.longitude, r.latitude) for r in grid.search_grid(spark).collect()}
    assert sorted(cells) == list(range(4380))
    worked = {
        0: (12.43943947366, 55.60302908406),
        1: (12.43943947366, 55.60527908406),
        73: (12.44343947366, 55.60302908406),
        4379: (12.67543947366, 55.76502908406),
    }
    for cell, place in worked.items():
        assert cells[cell] == pytest.approx(place, abs=1e-10)
    request = grid.nearby_requests(grid.search_grid(spark).filter("cell_seq = 74"), "https://maps.example.test/nearbysearch/json?").first()
    assert request.url == "https://maps.example.test/nearbysearch/json?location=55.6052791%2C12.4434395&radius=300&type=restaurant"


def test_one_odd_field_does_not_set_a_body_aside(spark):
    # Bodies made up for the test.
    good = '{"status": "OK", "html_attributions": 7, "results": [{"place_id": "p", "user_ratings_total": 12.0, "price_level": "2", "rating": "x"}]}'
    bad = ["", "  ", None, "[]", good + " more", good[:-5], "{'status': 'OK'}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate([good, *bad])], "i int, body string")
    docs = [r.doc for r in rows.select("i", landed.parse_body(F.col("body"), landed.NEARBY_BODY_SCHEMA).alias("doc")).orderBy("i").collect()]
    hit = docs[0].results[0]
    assert docs[0]._corrupt is None and (hit.place_id, hit.user_ratings_total, hit.price_level, hit.rating) == ("p", 12, 2, None)
    assert all(d._corrupt == b and d.results is None for d, b in zip(docs[1:], bad))
