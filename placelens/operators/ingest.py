"""Flattening landed nearby-search and place-detail responses.

Nearby pages are exploded into hits; the first sighting of a place wins, the
latest detail fetch of a place wins. Both "winner per key" steps are written as
``min``/``max`` of a struct whose leading fields are the ordering keys: Spark
aggregates that partially on every map task, so a place seen on very many pages
is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions import values as V

HIT_FIELDS = [
    "place_id",
    "ref",
    "name",
    "address",
    "latitude",
    "longitude",
    "rating",
    "total_ratings",
    "types",
]

DETAIL_FIELDS = [
    "business_status",
    "formatted_address",
    "formatted_phone_number",
    "price_level",
    "website",
]


def nearby_hits(parsed: DataFrame) -> DataFrame:
    """One row per element of ``results`` in parseable nearby pages, repeats included.

    Keeps ``cell_seq``, ``page_no``, ``pos`` (0-based index in results), the page's
    ``next_page_token`` and its ``landing`` key (which orders repeated landings of one
    page), next to the flattened result fields.
    """
    # Not a filter: Spark would move it below the parsing and parse twice.
    pages = parsed.select(
        "cell_seq",
        "page_no",
        "landing",
        F.col("doc.next_page_token").alias("next_page_token"),
        F.posexplode(F.when(F.col("parsed"), F.col("doc.results"))).alias("pos", "r"),
    )
    return pages.select(
        "cell_seq",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        "next_page_token",
        "landing",
        F.col("r.place_id").alias("place_id"),
        F.col("r.reference").alias("ref"),
        F.col("r.name").alias("name"),
        F.col("r.vicinity").alias("address"),
        F.col("r.geometry.location.lat").alias("latitude"),
        F.col("r.geometry.location.lng").alias("longitude"),
        F.col("r.rating").alias("rating"),
        F.col("r.user_ratings_total").alias("total_ratings"),
        F.col("r.types").alias("types"),
    )


def first_by(df: DataFrame, key: str, order: list[str], payload: list[str], largest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the smallest (or largest) ``order`` tuple."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *payload)
    agg = F.max(packed) if largest else F.min(packed)
    won = df.groupBy(key).agg(agg.alias("_w"))
    return won.select(key, *[F.col(f"_w._o{i}").alias(c) for i, c in enumerate(order)], *[F.col(f"_w.{c}").alias(c) for c in payload])


def first_seen(hits: DataFrame) -> DataFrame:
    """The first sighting of every place: pages in (cell_seq, page_no) order, results in position
    order; landing order decides only between landings that list the place at one position."""
    named = hits.filter(F.col("place_id").isNotNull())
    payload = [c for c in HIT_FIELDS if c != "place_id"]
    won = first_by(named, "place_id", ["cell_seq", "page_no", "pos", "landing"], payload)
    return won.select(*HIT_FIELDS, "cell_seq", "page_no", "pos")


def detail_results(parsed: DataFrame) -> DataFrame:
    """Parseable detail fetches that returned a place: one row per fetch."""
    # Chosen while unnesting, because Spark would move a filter below the parsing and parse twice.
    found = F.filter(F.array("doc"), lambda d: d["_corrupt"].isNull() & d["result"]["place_id"].isNotNull())
    return parsed.select("fetch_seq", "requested_ref", "fetched_at", F.explode(found).alias("doc")).select(
        "fetch_seq",
        "requested_ref",
        "fetched_at",
        F.col("doc.result.place_id").alias("place_id"),
        F.col("doc.result.reference").alias("ref"),
        F.col("doc.status").alias("status"),
        F.col("doc.result").alias("result"),
    )


def opening_schedule(periods: Column) -> Column:
    """(open, close) time pairs when there are exactly seven periods, else NULL."""
    pairs = F.transform(
        periods,
        lambda p: F.struct(p["open"]["time"].alias("open"), p["close"]["time"].alias("close")),
    )
    return F.when(F.size(periods) == 7, pairs).cast(V.OPENING_HOURS_TYPE)


def without_country(address: Column) -> Column:
    """An address without ``', Danmark'`` at its end."""
    return F.regexp_replace(address, r", Danmark\z", "")


def latest_details(results: DataFrame) -> DataFrame:
    """The last fetch (largest ``fetch_seq``) of every returned place, flattened."""
    flat = results.select(
        "place_id",
        "fetch_seq",
        "ref",
        "requested_ref",
        "status",
        *[F.col(f"result.{c}").alias(c) for c in DETAIL_FIELDS],
        opening_schedule(F.col("result.opening_hours.periods")).alias("opening_hours"),
    )
    payload = ["ref", "requested_ref", "status", *DETAIL_FIELDS, "opening_hours"]
    return first_by(flat, "place_id", ["fetch_seq"], payload, largest=True)


def latest_reviews(results: DataFrame) -> DataFrame:
    """One row per review embedded in the latest fetch of every returned place."""
    latest = first_by(
        results.select("place_id", "fetch_seq", "ref", F.col("result.reviews").alias("reviews")),
        "place_id",
        ["fetch_seq"],
        ["ref", "reviews"],
        largest=True,
    )
    return latest.select(F.col("place_id").alias("id"), "ref", F.explode("reviews").alias("rv")).select(
        "id",
        F.col("rv.author_name").alias("author_name"),
        F.col("rv.language").alias("language"),
        F.col("rv.rating").alias("rating"),
        F.col("rv.time").alias("time"),
        F.col("rv.text").alias("text"),
        "ref",
    )


def attach_details(places: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of places to details on the returned reference; every place kept once.

    When several detail rows carry the same reference, the one from the latest fetch wins.
    """
    by_ref = first_by(
        details.filter(F.col("ref").isNotNull()), "ref", ["fetch_seq"], DETAIL_FIELDS, largest=True
    )
    return places.join(by_ref.drop("fetch_seq"), "ref", "left")


def standing_pages(parsed: DataFrame) -> DataFrame:
    """``cell_seq, page_no, landing, next_page_token`` of the landing that stands for each page: its earliest."""
    token = F.when(F.col("parsed"), F.col("doc.next_page_token")).alias("next_page_token")
    landings = parsed.select(F.struct("cell_seq", "page_no").alias("page"), "landing", token)
    return first_by(landings, "page", ["landing"], ["next_page_token"]).select("page.*", "landing", "next_page_token")


def new_places(pages: DataFrame, hits: DataFrame) -> DataFrame:
    """The places on ``pages``, each with the first page that lists it."""
    return first_seen(hits.join(pages.select("cell_seq", "page_no", "landing"), ["cell_seq", "page_no", "landing"], "left_semi"))


def page_yield(pages: DataFrame, found: DataFrame, max_page: int = 10) -> DataFrame:
    """Per page: places no earlier page had, whether it has a token, whether its next page is due.

    ``pages`` comes from :func:`standing_pages` and ``found`` from :func:`new_places`.
    """
    winners = found.groupBy("cell_seq", "page_no").agg(F.count(F.lit(1)).alias("new_places"))
    out = pages.join(winners, ["cell_seq", "page_no"], "left").select(
        "cell_seq",
        "page_no",
        F.coalesce("new_places", F.lit(0)).cast("bigint").alias("new_places"),
        F.col("next_page_token").isNotNull().alias("has_token"),
        "next_page_token",
    )
    return out.withColumn(
        "next_due",
        F.col("has_token") & (F.col("new_places") >= 2) & (F.col("page_no") < max_page),
    )
