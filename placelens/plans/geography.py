"""Jobs that place discovered and exported places into postal areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import geo
from placelens.plans.discovery import places
from placelens.plans.ranking import exported_places
from placelens.sources import sinks
from placelens.sources.exports import popular
from placelens.sources.landed import read_table


def postal_areas(spark: SparkSession, base: str) -> DataFrame:
    """The postal-area polygons, in file order (``area_seq``)."""
    return read_table(spark, base, "postal_areas")


def located_places(spark: SparkSession, base: str) -> DataFrame:
    """Every discovered place with the last containing postal area; written."""
    found = places(spark, base).select("place_id", "latitude", "longitude")
    table = geo.last_containing_area(found, postal_areas(spark, base)).select(
        "place_id", "latitude", "longitude", "area_seq", "postal_code", "city_name"
    )
    return sinks.persisted(spark, table, "located_places")


def export_areas(spark: SparkSession, base: str) -> DataFrame:
    """Every exported place with the last containing postal area (its own columns ignored)."""
    pts = exported_places(spark, base).select(F.col("idx").alias("unnamed_0"), "latitude", "longitude")
    return geo.last_containing_area(pts, postal_areas(spark, base)).select(
        "unnamed_0", "area_seq", "postal_code", "city_name"
    )


def places_per_area(spark: SparkSession, base: str) -> DataFrame:
    """Exported places assigned to each postal area (last containing area wins); every area listed."""
    areas = postal_areas(spark, base)
    pts = exported_places(spark, base).select(F.col("idx").alias("unnamed_0"), "latitude", "longitude")
    assigned = geo.last_containing_area(pts, areas).filter(F.col("area_seq").isNotNull())
    counts = assigned.groupBy("area_seq").agg(F.count(F.lit(1)).alias("n_places"))
    return areas.select("area_seq", "postal_code", "city_name").join(counts, "area_seq", "left").select(
        "area_seq", "postal_code", "city_name", F.coalesce("n_places", F.lit(0)).cast("bigint").alias("n_places")
    )


def occupied_areas(spark: SparkSession, base: str) -> DataFrame:
    """Postal areas containing at least one exported place."""
    pts = exported_places(spark, base).select("latitude", "longitude")
    return geo.occupied_areas(pts, postal_areas(spark, base)).select("area_seq", "postal_code", "city_name")


def city_metrics(exported: DataFrame) -> DataFrame:
    """Per city over popular places: count, mean rating and mean rating count."""
    return (
        popular(exported)
        .filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.avg("rating_d").alias("mean_rating"),
            F.avg(F.col("total_ratings_n").cast("double")).alias("mean_total_ratings"),
        )
    )


def area_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Occupied postal areas joined to their city's metrics: the table behind city maps."""
    exported = exported_places(spark, base)
    occupied = geo.occupied_areas(exported.select("latitude", "longitude"), postal_areas(spark, base))
    # One row per city: bounded by the number of distinct cities, far below the area count bound.
    metrics = city_metrics(exported)
    return occupied.select("area_seq", "postal_code", "city_name").join(metrics, "city_name", "left").select(
        "area_seq", "postal_code", "city_name", "n_places", "mean_rating", "mean_total_ratings"
    )
