"""Typed view of an exported place table.

The export is a text table read back from CSV: all columns are strings, numbers
look like ``'12.0'`` and nested values are Python literal text. ``typed_places``
adds typed columns next to the raw ones so every job reads the same meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions import values as V


def typed_places(exports: DataFrame) -> DataFrame:
    """Add typed columns to an exported place table.

    Adds ``idx`` (the leftover row index as bigint), ``rating_d``, ``total_ratings_n``
    (and its unrounded ``total_ratings_d``),
    ``price_level_d``, ``latitude``, ``longitude``, ``grades`` (``array<string>``),
    ``postal_code_t`` and ``cvr_number_n``; the original text columns stay.
    """
    lat, lon = V.location_parts("location")
    return exports.select(
        "*",
        V.whole_number("unnamed_0").alias("idx"),
        V.number("rating").alias("rating_d"),
        V.whole_number("total_ratings").alias("total_ratings_n"),
        V.number("total_ratings").alias("total_ratings_d"),
        V.number("price_level").alias("price_level_d"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        V.grade_list("smileys").alias("grades"),
        V.postal_code_text("postal_code").alias("postal_code_t"),
        V.whole_number("cvr_number").alias("cvr_number_n"),
    )


def popular(places: DataFrame, more_than: int = 2) -> DataFrame:
    """Places whose rating count is known and greater than ``more_than`` (so at least 3)."""
    return places.filter(F.col("total_ratings_d") > more_than)


def conform_types(exports: DataFrame) -> DataFrame:
    """Repair the column types of an exported table.

    Company number and rating count become integers (a missing company number is 0),
    rating a double, price level an int and the postal code text without a decimal
    tail; ranges such as ``1000-1499`` are kept and ``nan`` becomes NULL.
    """
    return exports.withColumns(
        {
            "unnamed_0": V.whole_number("unnamed_0"),
            "cvr_number": F.coalesce(V.whole_number("cvr_number"), F.lit(0).cast("bigint")),
            "total_ratings": V.whole_number("total_ratings"),
            "rating": V.number("rating"),
            "price_level": V.whole_number("price_level", "int"),
            "postal_code": V.postal_code_text("postal_code"),
        }
    )


def restore_nested(exports: DataFrame) -> DataFrame:
    """Typed coordinates, types, opening hours and grades from their literal text."""
    lat, lon = V.location_parts("location")
    return exports.select(
        V.whole_number("unnamed_0").alias("unnamed_0"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        V.string_list("types").alias("types"),
        V.pair_list("opening_hours").alias("opening_hours"),
        V.grade_list("smileys").alias("smileys"),
    )
