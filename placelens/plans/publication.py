"""The restaurant table made from landed data in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions import text as T
from placelens.operators import duplicates, geo, ingest, linkage
from placelens.plans import discovery
from placelens.plans import linkage as link_jobs
from placelens.sources import sinks
from placelens.sources.landed import read_table

COLUMNS = [
    "place_id", "ref", "name", "address", "latitude", "longitude", "rating", "total_ratings", "business_status",
    "formatted_address", "price_level", "website", "postal_code", "city_name", "smileys", "cvr_number",
]


def restaurant_table(spark: SparkSession, base: str, more_than: int = 2) -> DataFrame:
    """Popular places without repeat listings, with details, postal area, inspection grades and company number; written.

    Repeats are judged among places with more than ``more_than`` ratings, the most-rated staying. Places without details, area or a
    registry match keep their row with NULLs, and a company number that isn't known is 0.
    """
    popular = discovery.discover_places(spark, base).filter(F.col("total_ratings") > more_than)
    kept = duplicates.resolve_duplicates(popular, [(-F.col("total_ratings")).alias("most"), F.col("ref"), F.col("place_id")])
    located = sinks.persisted(spark, geo.last_containing_area(kept, read_table(spark, base, "postal_areas")), "located_restaurants")

    address = T.match_address(T.street(F.col("address")), F.col("postal_code"), F.col("city_name"))
    best = link_jobs.best_candidates(located.withColumn("match_address", address), link_jobs.registry_candidates(spark, base))
    linked = linkage.attach_inspections(located, best.select("place_id", "url"), link_jobs.inspections(spark, base, best), "place_id")

    complete = ingest.attach_details(linked, discovery.latest_details(spark, base))
    table = complete.withColumn("cvr_number", F.coalesce("cvr_number", F.lit(0).cast("bigint"))).select(*COLUMNS)
    return sinks.persisted(spark, table, "restaurant_table")
