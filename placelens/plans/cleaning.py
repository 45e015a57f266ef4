"""Jobs that clean an exported place table: shared addresses, repeat listings, typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import duplicates
from placelens.operators.ordering import renumber
from placelens.plans.ranking import exported_places
from placelens.sources import sinks
from placelens.sources.exports import popular, typed_places
from placelens.plans import sql_text as S


def shared_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Exported places whose exact address is shared with at least one other row."""
    rows = exported_places(spark, base).select(F.col("idx").alias("unnamed_0"), "ref", "name", "address")
    return duplicates.shared_addresses(rows).select("unnamed_0", "ref", "name", "address", "n_same")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
SHARED_ADDRESSES_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, ref, name, address,
       count(*) OVER (PARTITION BY address) AS n_same
FROM place_exports WHERE address IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY address) > 1
"""


def duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of popular places at one address whose names contain one another, for review."""
    rows = popular(exported_places(spark, base)).select(F.col("idx").alias("unnamed_0"), "name", "address")
    return duplicates.duplicate_pairs(rows).select("unnamed_0_a", "unnamed_0_b", "name_a", "name_b", "same_name")


def _most_rated_first() -> list:
    return [(-F.col("total_ratings_n")).alias("neg_ratings"), F.col("ref"), F.col("idx")]


def resolve_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Popular places with repeat listings at one address removed, the most-rated kept."""
    rows = popular(exported_places(spark, base))
    kept = duplicates.resolve_duplicates(rows, _most_rated_first())
    return kept.select(F.col("idx").alias("unnamed_0"), "ref", "name", "address")


def reviewed_places(exports: DataFrame, decisions: DataFrame) -> DataFrame:
    """Popular places of an export after a person's ``decisions`` (``ref, keep``) on repeat listings.

    Where there is no decision, the most-rated listing is kept as in :func:`resolve_duplicates`.
    """
    kept = duplicates.resolve_duplicates(popular(typed_places(exports)), _most_rated_first(), decisions)
    return kept.select(F.col("idx").alias("unnamed_0"), "ref", "name", "address", F.col("keep").isNotNull().alias("decided"))


def clean_place_table(spark: SparkSession, base: str) -> DataFrame:
    """Popular places, numbered in export order, repeat listings removed, columns typed; written."""
    rows = popular(exported_places(spark, base))
    numbered = renumber(rows, "idx", "row_no")
    # Rows equal in both rating count and ref are not repeats of one another here; both stay.
    kept = duplicates.resolve_duplicates(numbered, _most_rated_first()[:2])
    table = kept.select(
        "row_no",
        F.col("idx").alias("index"),
        "ref",
        "name",
        "address",
        F.col("rating_d").alias("rating"),
        F.col("total_ratings_n").alias("total_ratings"),
        F.col("price_level_d").cast("int").alias("price_level"),
        F.col("postal_code_t").alias("postal_code"),
        "city_name",
        F.coalesce(F.col("cvr_number_n"), F.lit(0).cast("bigint")).alias("cvr_number"),
    )
    return sinks.persisted(spark, table, "clean_place_table")
