"""Jobs that show how far collection has come, and what is still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import ingest
from placelens.plans.discovery import NEARBY_URL, places
from placelens.sources import grid, sinks
from placelens.sources.landed import NEARBY_BODY_SCHEMA, parse_body, parsed_details, read_table


def _cell_hits(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``cell_seq, page_no, place_id`` of all readable pages; a page without places has a NULL one."""
    pages = read_table(spark, base, "nearby_responses").filter(F.col("body").isNotNull())
    pages = pages.select("cell_seq", "page_no", parse_body(F.col("body"), NEARBY_BODY_SCHEMA).alias("doc"))
    found = pages.filter(F.col("doc._corrupt").isNull())
    return found.select("cell_seq", "page_no", F.explode_outer("doc.results.place_id").alias("place_id")).distinct()


def search_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every search centre with its landed pages, hits, and places that no earlier cell had."""
    hits = sinks.persisted(spark, _cell_hits(spark, base), "cell_hits")
    searched = hits.groupBy("cell_seq").agg(F.count_distinct("page_no").alias("n_pages"), F.count("place_id").alias("n_hits"))
    first = hits.filter(F.col("place_id").isNotNull()).groupBy("place_id").agg(F.min("cell_seq").alias("cell_seq"))
    new = first.groupBy("cell_seq").agg(F.count(F.lit(1)).alias("new_places"))
    cells = grid.lattice(read_table(spark, base, "search_boxes")).join(searched, "cell_seq", "left").join(new, "cell_seq", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_pages", "n_hits", "new_places")]
    return cells.select("box_seq", "cell_seq", "longitude", "latitude", *counts, F.col("n_pages").isNull().alias("needs_request"))


def nearby_requests(spark: SparkSession, base: str, base_url: str = NEARBY_URL) -> DataFrame:
    """First-page searches for the centres that have no readable page yet."""
    searched = _cell_hits(spark, base).select("cell_seq").distinct()
    cells = grid.lattice(read_table(spark, base, "search_boxes")).join(searched, "cell_seq", "left_anti")
    return grid.nearby_requests(cells, base_url).select("box_seq", "cell_seq", "url")


def collection_status(spark: SparkSession, base: str) -> DataFrame:
    """For every discovered place, which later stages have landed data under its reference."""
    details = ingest.detail_results(parsed_details(read_table(spark, base, "detail_responses")))
    stages = {
        "has_details": details,
        "has_registry_search": read_table(spark, base, "registry_search_pages"),
        "has_listing_search": read_table(spark, base, "listing_search_pages"),
    }
    status = places(spark, base).select("place_id", "ref")
    for name, landed in stages.items():
        status = status.join(landed.select("ref").distinct().withColumn(name, F.lit(True)), "ref", "left")
    reviews = read_table(spark, base, "review_pages").groupBy("ref").agg(F.count_distinct("url").alias("n_review_pages"))
    return status.join(reviews, "ref", "left").select(
        "place_id", "ref", *[F.coalesce(c, F.lit(False)).alias(c) for c in stages], F.coalesce("n_review_pages", F.lit(0)).cast("bigint").alias("n_review_pages")
    )
