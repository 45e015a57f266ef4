from pyspark.sql import functions as F

from placelens.functions import values as V


def test_numbers_read_through_double(spark):
    df = spark.createDataFrame([("12.0",), (" 3 ",), ("nan",), ("",), ("abc",), (None,), ("2.5",)], "v string")
    got = [r[0] for r in df.select(V.number("v")).collect()]
    assert got == [12.0, 3.0, None, None, None, None, 2.5]
    ints = [r[0] for r in df.select(V.whole_number("v")).collect()]
    assert ints == [12, 3, None, None, None, None, 2]


def test_postal_code_text(spark):
    df = spark.createDataFrame([("2100.0",), ("2100",), ("1000-1499",), ("nan",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(V.postal_code_text("v")).collect()]
    assert got == ["2100", "2100", "1000-1499", None, None, None]


def test_location_and_lists(spark):
    rows = [
        ("(55.7, 12.5)", "['a', 'b']", "[('0900', '2200'), ('1000', None)]", "[1, 2]"),
        ("(55.7, 12.5", "['a', 'b'", "[('0900', '2200'), ('1100'", "['Elite']"),
        (None, None, None, "[]"),
        ("(x, 1)", "[]", "[]", "['2']"),
    ]
    df = spark.createDataFrame(rows, "loc string, types string, hours string, smileys string")
    lat, lon = V.location_parts("loc")
    out = df.select(
        lat.alias("lat"), lon.alias("lon"), V.string_list("types").alias("t"),
        V.pair_list("hours").alias("h"), V.grade_list("smileys").alias("g"),
    ).collect()
    assert (out[0].lat, out[0].lon) == (55.7, 12.5)
    assert out[0].t == ["a", "b"]
    assert [tuple(x) for x in out[0].h] == [("0900", "2200"), ("1000", None)]
    assert out[0].g == ["1", "2"]
    assert out[1].lat is None and out[1].t is None and out[1].h is None
    assert out[1].g == ["Elite"]
    assert out[2].g == [] and out[2].t is None
    assert out[3].lat is None and out[3].t == [] and out[3].h == [] and out[3].g == ["2"]


def test_grade_summary(spark):
    df = spark.createDataFrame([(None,), ("['Elite']",), ("[1, 2]",), ("[]",), ("['2']",)], "s string")
    g = V.grade_list("s")
    got = df.select(V.grade_count(g), V.grade_average(g)).collect()
    assert [tuple(r) for r in got] == [(0, None), (4, 1.0), (2, 1.5), (0, None), (1, 2.0)]


def test_odd_numbers_fail_no_row(spark):
    df = spark.createDataFrame([("Infinity",), ("1e30",), ("12.0",), (None,)], "v string")
    assert [r[0] for r in df.select(V.whole_number("v")).collect()] == [None, None, 12, None]
    codes = spark.createDataFrame([("0800",), ("2100.0",), ("1000-1499",), ("nan",)], "v string")
    assert [r[0] for r in codes.select(V.postal_code_text("v")).collect()] == ["0800", "2100", "1000-1499", None]
