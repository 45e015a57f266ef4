"""Jobs that build search keys and link places to inspection-registry results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions import text as T
from placelens.functions.similarity import ratio_col
from placelens.operators import geo, linkage, pages, registry
from placelens.plans.discovery import detailed_places, places as discovered_places
from placelens.plans.ranking import exported_places
from placelens.sources import sinks
from placelens.sources.landed import read_table


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of every whitespace token in the raw names of all exported places."""
    return linkage.token_counts(read_table(spark, base, "place_exports"))


def top_tokens(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent name tokens: the stopword list for search names."""
    return linkage.top_tokens(token_counts(spark, base), k)


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    """Search name of every exported place: city tokens and corpus stopwords removed."""
    exports = exported_places(spark, base)
    named = linkage.with_clean_names(exports.select("idx", "name"), linkage.stopwords(exports), exports)
    return named.select(F.col("idx").alias("unnamed_0"), "clean_name")


def street_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Street and house number of every exported address, where the pattern finds one."""
    return exported_places(spark, base).select(
        F.col("idx").alias("unnamed_0"), T.street(F.col("address")).alias("street")
    )


def _postal_or_null(c: str) -> F.Column:
    v = F.col(c)
    return F.when(F.trim(v).isin("", "nan") | v.isNull(), F.lit(None).cast("string")).otherwise(v)


def match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Match address and registry query text of every exported place."""
    exports = exported_places(spark, base)
    named = linkage.with_clean_names(
        exports.select("idx", "name", "address", _postal_or_null("postal_code").alias("pc"), "city_name"),
        linkage.stopwords(exports),
        exports,
    )
    keyed = linkage.with_match_keys(named, "address", "pc", "city_name")
    return keyed.select(F.col("idx").alias("unnamed_0"), "match_address", "query_text")


def registry_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Registry search candidates with the landing time of their page."""
    return pages.registry_candidates(read_table(spark, base, "registry_search_pages"))


def candidate_name_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Similarity of each candidate's name to the raw name of the place it was searched for."""
    found = discovered_places(spark, base).select("ref", "name")
    paired = linkage.pair_candidates(found, registry_candidates(spark, base))
    return paired.select(
        "ref", "pos", "url", "candidate_name", linkage.name_ratio(F.col("name"), F.col("candidate_name")).alias("name_ratio")
    )


def best_match(spark: SparkSession, base: str, threshold: float = 50) -> DataFrame:
    """Per searched ref, the candidate with the highest name score above ``threshold``."""
    found = discovered_places(spark, base).select("ref", "name")
    scored = linkage.pair_candidates(found, registry_candidates(spark, base)).withColumn(
        "score", linkage.name_ratio(F.col("name"), F.col("candidate_name"))
    )
    best = linkage.best_candidates(scored, "ref", "score", ["pos", "fetched_at", "url"], [], threshold)
    return best.select("ref", "pos", "url", "score")


def inspections(spark: SparkSession, base: str, urls: DataFrame) -> DataFrame:
    """Latest grades and company number of the registry business pages at ``urls``."""
    landed = linkage.latest_pages(read_table(spark, base, "inspection_pages"), urls)
    return linkage.latest_inspections(pages.inspection_grades(landed))


def attach_inspections(spark: SparkSession, base: str, threshold: float = 50) -> DataFrame:
    """Every discovered place with its best name match's grades and company number; all checked."""
    found = discovered_places(spark, base).select("place_id", "ref", "name")
    scored = linkage.pair_candidates(found, registry_candidates(spark, base)).withColumn(
        "score", linkage.name_ratio(F.col("name"), F.col("candidate_name"))
    )
    best = sinks.persisted(spark, linkage.best_candidates(scored, "place_id", "score", ["pos", "url"], [], threshold), "best_matches")
    out = linkage.attach_inspections(found.select("place_id"), best, inspections(spark, base, best), "place_id")
    return out.select("place_id", "url", "smileys", "cvr_number", F.col("checked").cast("int"))


def located_search_keys(spark: SparkSession, base: str) -> DataFrame:
    """Discovered places with area, search name and match keys.

    Stopwords come from the raw names of all discovered places and cities from their areas,
    both computed once over the whole table before any place is linked.
    """
    found = discovered_places(spark, base).select("place_id", "ref", "name", "address", "latitude", "longitude")
    located = sinks.persisted(
        spark, geo.last_containing_area(found, read_table(spark, base, "postal_areas")), "located_for_linkage"
    )
    named = linkage.with_clean_names(located, linkage.stopwords(located), located)
    return linkage.with_match_keys(named, "address", "postal_code", "city_name")


def scored_candidates(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates of places that have a match address, scored by name and address similarity."""
    usable = keys.filter(F.col("match_address").isNotNull()).select("place_id", "ref", "name", "match_address")
    paired = linkage.pair_candidates(usable, candidates)
    return paired.withColumns(
        {
            "name_ratio": ratio_col(F.lower("name"), F.lower("candidate_name")),
            "address_ratio": ratio_col(F.lower("match_address"), F.lower("candidate_address")),
        }
    ).withColumn("score", (F.col("name_ratio") + F.col("address_ratio")) / 2.0)


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Score of each registry candidate: mean of name and match-address similarity."""
    scored = scored_candidates(located_search_keys(spark, base), registry_candidates(spark, base))
    return scored.select(
        "place_id", "ref", "pos", "url", "candidate_name", "candidate_address", "name_ratio", "address_ratio", "score"
    )


def best_candidates(keys: DataFrame, candidates: DataFrame, threshold: float = 50) -> DataFrame:
    """``place_id, pos, url, score`` of the best candidate of every place that has one above ``threshold``; written."""
    best = linkage.best_candidates(scored_candidates(keys, candidates), "place_id", "score", ["pos", "url"], [], threshold)
    return sinks.persisted(keys.sparkSession, best, "best_candidates")


def link_places(keys: DataFrame, best: DataFrame, latest: DataFrame) -> DataFrame:
    """Places (with match keys) with the inspection results of their best candidate."""
    return linkage.attach_inspections(keys.select("place_id", "ref", "name", "query_text"), best, latest, "place_id")


def inspection_linkage(spark: SparkSession, base: str) -> DataFrame:
    """Every located place with the grades and company number of its best registry match; written."""
    keys = located_search_keys(spark, base)
    best = best_candidates(keys, registry_candidates(spark, base))
    linked = link_places(keys, best, inspections(spark, base, best))
    table = linked.select(
        "place_id", "ref", "name", "query_text", "url", "score", "smileys", "cvr_number", F.col("checked").cast("int")
    )
    return sinks.persisted(spark, table, "inspection_linkage")


def match_whole_registry(spark: SparkSession, base: str, threshold: float = 50) -> DataFrame:
    """Every place with details and the inspection results of its best match among all registry entries of its postal code.

    Unlike :func:`inspection_linkage` this needs no search page of the place's own: any entry that some search has
    brought up counts. A place without a match keeps its row with NULLs.
    """
    places = sinks.persisted(spark, detailed_places(spark, base), "detailed_places")
    best = sinks.persisted(spark, registry.best_entries(places, registry_candidates(spark, base), threshold), "registry_matches")
    linked = linkage.attach_inspections(places.select("place_id", "ref"), best, inspections(spark, base, best), "place_id")
    return linked.select("place_id", "ref", "url", "candidate_name", "candidate_address", "score", "smileys", "cvr_number")
