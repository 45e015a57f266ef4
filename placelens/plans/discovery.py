"""Jobs over landed nearby-search and place-detail responses.

Nearby pages become hits and then one row per place (first sighting wins);
detail fetches become one row per returned place (last fetch wins); the two are
combined by reference. Jobs take ``(spark, base)`` and read ``<base>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import ingest
from placelens.sources import sinks
from placelens.sources.landed import parsed_details, parsed_nearby, quarantine, read_table
from placelens.plans import sql_text as S

PLACES_API = "https://maps.example.test/maps/api/place/"
DETAILS_URL = PLACES_API + "details/json?"
NEARBY_URL = PLACES_API + "nearbysearch/json?"


def _nearby(spark: SparkSession, base: str) -> DataFrame:
    return parsed_nearby(read_table(spark, base, "nearby_responses"))


def _details(spark: SparkSession, base: str) -> DataFrame:
    return parsed_details(read_table(spark, base, "detail_responses"))


def hits(spark: SparkSession, base: str) -> DataFrame:
    """Every search result of every parseable nearby page."""
    return ingest.nearby_hits(_nearby(spark, base))


def places(spark: SparkSession, base: str) -> DataFrame:
    """One row per discovered place, first sighting winning (not persisted)."""
    return ingest.first_seen(hits(spark, base))


def latest_details(spark: SparkSession, base: str) -> DataFrame:
    """The last fetch of every returned place, flattened (not persisted)."""
    return ingest.latest_details(ingest.detail_results(_details(spark, base)))


def detailed_places(spark: SparkSession, base: str) -> DataFrame:
    """``place_id, ref, name, address`` from the last fetch of every place, the address without its country."""
    fetched = ingest.detail_results(_details(spark, base)).select(
        "place_id", "fetch_seq", "ref", F.col("result.name").alias("name"), ingest.without_country(F.col("result.formatted_address")).alias("address")
    )
    return ingest.first_by(fetched, "place_id", ["fetch_seq"], ["ref", "name", "address"], largest=True).drop("fetch_seq")


def nearby_hits(spark: SparkSession, base: str) -> DataFrame:
    """One row per search result; unparseable bodies are written to a quarantine table."""
    parsed = _nearby(spark, base)
    sinks.write_table(quarantine(parsed, ["cell_seq", "page_no", "fetched_at"]), sinks.work_dir(spark, "nearby_quarantine"))
    return ingest.nearby_hits(parsed).select(
        "cell_seq", "page_no", "pos", "next_page_token", *ingest.HIT_FIELDS
    ).select(
        "cell_seq", "page_no", "pos", "next_page_token", "place_id", "ref", "name", "address",
        "latitude", "longitude", "rating", "total_ratings", "types",
    )


# Nearby landings numbered per page: earliest fetched_at first, then smaller body text.
# In the statements below a body parses only when it is a JSON object.
_LANDINGS = """
landings AS (
    SELECT *, row_number() OVER (PARTITION BY cell_seq, page_no ORDER BY fetched_at, body) AS landing
    FROM nearby_responses
)"""


# Every search result of every parseable landing, with its page keys and 0-based position.
_HITS = """
results AS (
    SELECT cell_seq, page_no, landing, json_extract_string(body, '$.next_page_token') AS next_page_token,
           json_extract(body, '$.results[*]') AS res
    FROM landings WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
hits AS (
    SELECT cell_seq, page_no, landing, next_page_token,
           unnest(res) AS r, unnest(generate_series(0, len(res) - 1)) AS pos
    FROM results
),
flat AS (
    SELECT cell_seq, CAST(page_no AS INTEGER) AS page_no, landing, CAST(pos AS INTEGER) AS pos, next_page_token,
           json_extract_string(r, '$.place_id') AS place_id,
           json_extract_string(r, '$.reference') AS ref,
           json_extract_string(r, '$.name') AS name,
           json_extract_string(r, '$.vicinity') AS address,
           TRY_CAST(json_extract_string(r, '$.geometry.location.lat') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract_string(r, '$.geometry.location.lng') AS DOUBLE) AS longitude,
           TRY_CAST(json_extract_string(r, '$.rating') AS DOUBLE) AS rating,
           TRY_CAST(json_extract_string(r, '$.user_ratings_total') AS BIGINT) AS total_ratings,
           CASE WHEN json_type(r, '$.types') = 'ARRAY' THEN json_extract_string(r, '$.types[*]') END AS types
    FROM hits
),
first_seen AS (
    SELECT * FROM flat WHERE place_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY cell_seq, page_no, pos, landing) = 1
)"""


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
NEARBY_HITS_SQL = f"""
WITH {_LANDINGS}, {_HITS}
SELECT cell_seq, page_no, pos, next_page_token, place_id, ref, name, address,
       latitude, longitude, rating, total_ratings, types
FROM flat
"""


def discover_places(spark: SparkSession, base: str) -> DataFrame:
    """The place table: parse bodies, quarantine the unparseable ones, keep first sightings, write."""
    parsed = _nearby(spark, base)
    sinks.write_table(quarantine(parsed, ["cell_seq", "page_no", "fetched_at"]), sinks.work_dir(spark, "nearby_quarantine"))
    table = ingest.first_seen(ingest.nearby_hits(parsed))
    return sinks.persisted(spark, table, "places")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DISCOVER_PLACES_SQL = f"""
WITH {_LANDINGS}, {_HITS}
SELECT place_id, ref, name, address, latitude, longitude, rating, total_ratings, types, cell_seq, page_no, pos
FROM first_seen
"""


def search_names(spark: SparkSession, base: str, needle: str = "pizza") -> DataFrame:
    """Discovered places whose lower-cased name contains ``needle`` literally."""
    return places(spark, base).filter(F.lower("name").contains(needle.lower())).select(
        "place_id", "name", "address"
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
SEARCH_NAMES_SQL = f"""
WITH {_LANDINGS}, {_HITS}
SELECT place_id, name, address FROM first_seen WHERE contains(lower(name), 'pizza')
"""


def detail_requests(spark: SparkSession, base: str, base_url: str = DETAILS_URL) -> DataFrame:
    """One details request per discovered place, keyed by its reference; no credentials."""
    return places(spark, base).select(
        "place_id", "ref", F.concat(F.lit(base_url + "place_id="), F.col("ref")).alias("url")
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DETAIL_REQUESTS_SQL = f"""
WITH {_LANDINGS}, {_HITS}
SELECT place_id, ref, 'https://maps.example.test/maps/api/place/details/json?place_id=' || ref AS url
FROM first_seen
"""


def _page_yield(parsed: DataFrame) -> DataFrame:
    pages = ingest.standing_pages(parsed)
    return ingest.page_yield(pages, ingest.new_places(pages, ingest.nearby_hits(parsed)))


def page_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per landed page: places it added first, whether it has a token and whether its next page is due."""
    return _page_yield(_nearby(spark, base)).select(
        "cell_seq", "page_no", "new_places", "has_token", "next_due"
    )


# New places per page: only the first given landing of each page counts, hits in page order.
_PAGE_YIELD = """
pages AS (SELECT * FROM landings QUALIFY row_number() OVER (PARTITION BY cell_seq, page_no ORDER BY landing) = 1),
page_hits AS (
    SELECT cell_seq, page_no, unnest(res) AS r, unnest(generate_series(0, len(res) - 1)) AS pos
    FROM (SELECT cell_seq, page_no, json_extract(body, '$.results[*]') AS res FROM pages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
new_hits AS (
    SELECT cell_seq, page_no FROM page_hits WHERE json_extract_string(r, '$.place_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r, '$.place_id') ORDER BY cell_seq, page_no, pos) = 1
),
yield AS (
    SELECT p.cell_seq, CAST(p.page_no AS INTEGER) AS page_no,
           (SELECT count(*) FROM new_hits n WHERE n.cell_seq = p.cell_seq AND n.page_no = p.page_no) AS new_places,
           CASE WHEN CASE WHEN json_valid(p.body) THEN json_type(p.body) = 'OBJECT' ELSE false END THEN json_extract_string(p.body, '$.next_page_token') END AS token
    FROM pages p
)"""


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
PAGE_YIELD_SQL = f"""
WITH {_LANDINGS}, {_PAGE_YIELD}
SELECT cell_seq, page_no, new_places, token IS NOT NULL AS has_token,
       token IS NOT NULL AND new_places >= 2 AND page_no < 10 AS next_due
FROM yield
"""


def next_page_requests(spark: SparkSession, base: str, base_url: str = NEARBY_URL) -> DataFrame:
    """A request for the next page of every parseable landed page whose next page is due."""
    parsed = _nearby(spark, base).filter(F.col("parsed"))
    due = _page_yield(parsed).filter(F.col("next_due"))
    return due.select(
        "cell_seq",
        (F.col("page_no") + 1).cast("int").alias("next_page_no"),
        F.concat(F.lit(base_url + "pagetoken="), F.col("next_page_token")).alias("url"),
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
NEXT_PAGE_REQUESTS_SQL = f"""
WITH landings AS (
    SELECT *, row_number() OVER (PARTITION BY cell_seq, page_no ORDER BY fetched_at, body) AS landing
    FROM nearby_responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), {_PAGE_YIELD}
SELECT cell_seq, page_no + 1 AS next_page_no,
       'https://maps.example.test/maps/api/place/nearbysearch/json?pagetoken=' || token AS url
FROM yield WHERE token IS NOT NULL AND new_places >= 2 AND page_no < 10
"""


def detail_results(spark: SparkSession, base: str) -> DataFrame:
    """Parsed detail fetches that returned a place; unparseable bodies go to a quarantine table."""
    parsed = _details(spark, base)
    sinks.write_table(quarantine(parsed, ["fetch_seq"]), sinks.work_dir(spark, "details_quarantine"))
    return ingest.detail_results(parsed).drop("result")


# Detail fetches that returned a place, and the latest fetch of each returned place.
_DETAILS = """
returned AS (
    SELECT fetch_seq, requested_ref, fetched_at, body,
           json_extract_string(body, '$.result.place_id') AS place_id,
           json_extract_string(body, '$.result.reference') AS ref,
           json_extract_string(body, '$.status') AS status
    FROM detail_responses
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND json_extract_string(body, '$.result.place_id') IS NOT NULL
),
latest AS (SELECT * FROM returned QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetch_seq DESC) = 1),
latest_flat AS (
    SELECT place_id, ref, requested_ref, fetch_seq,
           json_extract_string(body, '$.result.business_status') AS business_status,
           json_extract_string(body, '$.result.formatted_address') AS formatted_address,
           json_extract_string(body, '$.result.formatted_phone_number') AS formatted_phone_number,
           TRY_CAST(json_extract_string(body, '$.result.price_level') AS INTEGER) AS price_level,
           json_extract_string(body, '$.result.website') AS website,
           CASE WHEN json_array_length(body, '$.result.opening_hours.periods') = 7 THEN
               list_transform(json_extract(body, '$.result.opening_hours.periods[*]'),
                   lambda p: {'open': json_extract_string(p, '$.open.time'), 'close': json_extract_string(p, '$.close.time')})
           END AS opening_hours
    FROM latest
),
reviews AS (
    SELECT place_id AS id, unnest(json_extract(body, '$.result.reviews[*]')) AS rv FROM latest
)"""


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DETAIL_RESULTS_SQL = f"""
WITH {_DETAILS}
SELECT fetch_seq, requested_ref, fetched_at, place_id, ref, status FROM returned
"""


def place_details(spark: SparkSession, base: str) -> DataFrame:
    """The details table: last fetch per returned place, with a seven-day schedule; written."""
    parsed = _details(spark, base)
    sinks.write_table(quarantine(parsed, ["fetch_seq"]), sinks.work_dir(spark, "details_quarantine"))
    table = ingest.latest_details(ingest.detail_results(parsed)).select(
        "place_id", "ref", "requested_ref", "fetch_seq", *ingest.DETAIL_FIELDS, "opening_hours"
    )
    return sinks.persisted(spark, table, "details")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
PLACE_DETAILS_SQL = f"""
WITH {_DETAILS}
SELECT * FROM latest_flat
"""


def detail_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews embedded in the latest details of every returned place."""
    return ingest.latest_reviews(ingest.detail_results(_details(spark, base))).drop("ref")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DETAIL_REVIEWS_SQL = f"""
WITH {_DETAILS}
SELECT id, json_extract_string(rv, '$.author_name') AS author_name,
       json_extract_string(rv, '$.language') AS language,
       TRY_CAST(json_extract_string(rv, '$.rating') AS INTEGER) AS rating,
       TRY_CAST(json_extract_string(rv, '$.time') AS BIGINT) AS time,
       json_extract_string(rv, '$.text') AS text
FROM reviews
"""


def combined_places(spark: SparkSession, base: str) -> DataFrame:
    """Discovered places with their latest details attached by reference; written."""
    found = places(spark, base).drop("types", "cell_seq", "page_no", "pos")
    table = ingest.attach_details(found, latest_details(spark, base)).select(
        "place_id", "ref", "name", "address", "latitude", "longitude", "rating", "total_ratings",
        *ingest.DETAIL_FIELDS,
    )
    return sinks.persisted(spark, table, "combined_places")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
COMBINED_PLACES_SQL = f"""
WITH {_LANDINGS}, {_HITS}, {_DETAILS},
by_ref AS (SELECT * FROM latest_flat WHERE ref IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ref ORDER BY fetch_seq DESC) = 1)
SELECT p.place_id, p.ref, p.name, p.address, p.latitude, p.longitude, p.rating, p.total_ratings,
       d.business_status, d.formatted_address, d.formatted_phone_number, d.price_level, d.website
FROM first_seen p LEFT JOIN by_ref d ON p.ref = d.ref
"""


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct discovered places, distinct returned places, and their difference."""
    n_places = hits(spark, base).agg(F.count_distinct("place_id").alias("n_places"))
    n_details = ingest.detail_results(_details(spark, base)).agg(
        F.count_distinct("place_id").alias("n_details")
    )
    return n_places.crossJoin(n_details).select(
        "n_places", "n_details", (F.col("n_details") - F.col("n_places")).alias("difference")
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
RECONCILE_COUNTS_SQL = """
WITH hits AS (
  SELECT unnest(json_extract(body, '$.results[*]')) AS r FROM nearby_responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
pl AS (SELECT count(DISTINCT json_extract_string(r, '$.place_id')) AS n FROM hits),
dt AS (SELECT count(DISTINCT json_extract_string(body, '$.result.place_id')) AS n
       FROM detail_responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
SELECT pl.n AS n_places, dt.n AS n_details, dt.n - pl.n AS difference FROM pl, dt
"""


def missing_details(spark: SparkSession, base: str) -> DataFrame:
    """Requested references that no fetch returned as a place id (EXCEPT DISTINCT)."""
    parsed = _details(spark, base)
    returned = ingest.detail_results(parsed).select(F.col("place_id").alias("requested_ref"))
    return parsed.select("requested_ref").subtract(returned)


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
MISSING_DETAILS_SQL = """
SELECT DISTINCT requested_ref FROM detail_responses
EXCEPT
SELECT json_extract_string(body, '$.result.place_id') FROM detail_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND json_extract_string(body, '$.result.place_id') IS NOT NULL
"""


def reviews_per_place(spark: SparkSession, base: str) -> DataFrame:
    """Embedded reviews per returned place and how many lack text."""
    reviews = ingest.latest_reviews(ingest.detail_results(_details(spark, base)))
    return reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("text").isNull()).alias("n_without_text")
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
REVIEWS_PER_PLACE_SQL = f"""
WITH {_DETAILS}
SELECT id, count(*) AS n_reviews, count(*) FILTER (WHERE json_extract_string(rv, '$.text') IS NULL) AS n_without_text
FROM reviews GROUP BY id
"""


def review_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, places with reviews, reviews without text, and places minus textless reviews."""
    reviews = ingest.latest_reviews(ingest.detail_results(_details(spark, base)))
    one = reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("id").alias("n_places"),
        F.count_if(F.col("text").isNull()).alias("n_without_text"),
    )
    return one.withColumn("difference", F.col("n_places") - F.col("n_without_text"))


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
REVIEW_COVERAGE_SQL = f"""
WITH {_DETAILS}
SELECT count(*) AS n_reviews, count(DISTINCT id) AS n_places,
       count(*) FILTER (WHERE json_extract_string(rv, '$.text') IS NULL) AS n_without_text,
       count(DISTINCT id) - count(*) FILTER (WHERE json_extract_string(rv, '$.text') IS NULL) AS difference
FROM reviews
"""
