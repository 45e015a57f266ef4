"""Jobs over review-site and inspection-registry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.requests import percent_encode
from placelens.functions.values import location_text_parts
from placelens.operators import ingest, pages
from placelens.sources import sinks
from placelens.sources.landed import parsed_details, read_table

REVIEW_SITE = "https://reviews.example.test/"


def listing_hits(spark: SparkSession, base: str) -> DataFrame:
    """Every search hit on review-site search pages, with the searched place's ref."""
    return pages.listing_hits(read_table(spark, base, "listing_search_pages")).select("ref", "pos", "name", "url")


def first_listing(spark: SparkSession, base: str) -> DataFrame:
    """The first hit of each searched place's search page and the review-page URL it leads to.

    The page that counts for a ref is its earliest landing (then smallest URL); its hit
    with the smallest position wins, with no similarity check.
    """
    search = read_table(spark, base, "listing_search_pages")
    chosen = search.groupBy("ref").agg(F.min(F.struct("fetched_at", "url")).alias("_p")).select(
        "ref", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.url").alias("page_url")
    )
    wanted = search.join(chosen.withColumnRenamed("page_url", "url"), ["ref", "fetched_at", "url"], "left_semi")
    first = pages.listing_hits(wanted).groupBy("ref").agg(F.min(F.struct("pos", "name", "url")).alias("_h"))
    return first.select(
        "ref",
        F.col("_h.name").alias("name"),
        F.col("_h.url").alias("url"),
        F.concat(F.col("_h.url"), F.lit("/reviews")).alias("review_url"),
    )


def registry_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every business item in the first result group of each registry search page."""
    return pages.registry_candidates(read_table(spark, base, "registry_search_pages")).select(
        "ref", "pos", "url", "candidate_name", "candidate_address"
    )


def inspection_grades(spark: SparkSession, base: str) -> DataFrame:
    """Elite mark or ordered grades, and company number, of every registry business page row."""
    return pages.inspection_grades(read_table(spark, base, "inspection_pages")).select(
        "url", "smileys", "cvr_number"
    )


def company_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Company registration number of every registry business page row."""
    return pages.company_numbers(read_table(spark, base, "inspection_pages"))


def review_feed(spark: SparkSession, base: str) -> DataFrame:
    """One row per review block with its language code; written as UTF-8 JSON lines too."""
    blocks = pages.review_blocks(read_table(spark, base, "review_pages"))
    feed = pages.with_language_code(blocks, read_table(spark, base, "languages")).select(
        "ref", "url", "name", "text", "rating", "lang", "lang_code", "source", "listing_name"
    )
    table = sinks.persisted(spark, feed, "review_feed")
    sinks.write_documents(table, sinks.work_dir(spark, "review_feed_json"))
    return table


def all_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews from place details and from review-site pages in one table; written.

    Landed copies of one review page count once; equal reviews within it are all kept.
    """
    details = ingest.latest_reviews(ingest.detail_results(parsed_details(read_table(spark, base, "detail_responses"))))
    blocks = pages.review_blocks(read_table(spark, base, "review_pages").distinct())
    coded = pages.with_language_code(blocks, read_table(spark, base, "languages"))
    table = details.select(
        F.lit("details").alias("origin"), "ref", F.col("author_name").alias("author"), F.col("rating").cast("double").alias("rating"),
        F.upper(F.substring_index("language", "-", 1)).alias("lang_code"), "text",
    ).unionByName(coded.select(F.lit("pages").alias("origin"), "ref", F.col("name").alias("author"), "rating", "lang_code", "text"))
    return sinks.persisted(spark, table, "all_reviews")


def review_languages(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, listings reviewed, reviews without text and mean score per language code: the
    summary behind deciding which review languages to keep and how to map their ids."""
    blocks = pages.review_blocks(read_table(spark, base, "review_pages"))
    feed = pages.with_language_code(blocks, read_table(spark, base, "languages"))
    return pages.language_summary(feed).select("lang_code", "n_reviews", "n_listings", "no_text", "mean_rating")


def review_search_queue(
    spark: SparkSession, base: str, limit: int = 200, base_url: str = REVIEW_SITE
) -> DataFrame:
    """Review-site search requests for the first ``limit`` exported places, by name and position."""
    exports = read_table(spark, base, "place_exports")
    from placelens.functions.values import whole_number

    first = exports.withColumn("unnamed_0", whole_number("unnamed_0")).orderBy("unnamed_0").limit(limit)
    lat, lon = location_text_parts("location")
    url = F.concat(
        F.lit(base_url + "search/"),
        percent_encode(F.col("name")),
        F.lit("?sorting=distance&location=-1&geo_point="),
        lat,
        F.lit(","),
        lon,
    )
    return first.select("unnamed_0", "ref", url.alias("url"))
