"""Readers for the file formats places are exchanged in: headed CSV exports and GeoJSON areas.

Both produce the same columns as the landed Parquet tables (``place_exports`` and
``postal_areas``), so every job runs unchanged on either source.

A CSV export written by pandas has a blank first header for its leftover row
index and may hold quoted fields that span lines. Multi-line parsing cannot
split a file, so each CSV file is one scan task: land an export as many files,
or convert it to Parquet once, before running jobs over a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# GeoJSON feature properties holding the postal code and the city name of a postal area.
POSTAL_CODE_PROPERTY = "POSTNR_TXT"
CITY_NAME_PROPERTY = "POSTBYNAVN"

_FEATURES_SCHEMA = (
    "features array<struct<type: string, properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV place export as text columns, the leftover index column named ``unnamed_0``.

    Quoted fields may contain commas, doubled quotes and line breaks. Every column stays
    text, exactly as the landed export table holds it, and is typed by the jobs.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    first = df.columns[0]
    if first in ("_c0", "Unnamed: 0", ""):
        df = df.withColumnRenamed(first, "unnamed_0")
    return df


def read_areas_geojson(
    spark: SparkSession,
    path: str,
    code_property: str = POSTAL_CODE_PROPERTY,
    city_property: str = CITY_NAME_PROPERTY,
) -> DataFrame:
    """One row per feature of a GeoJSON FeatureCollection: ``area_seq`` (file position),
    ``postal_code``, ``city_name`` and ``polygons`` (a list of polygons, each a list of rings).

    Polygon and MultiPolygon geometries are read; any other geometry gives an empty list.
    Coordinates are read as raw JSON text first and typed by geometry type afterwards.
    """
    doc = spark.read.schema(_FEATURES_SCHEMA).option("multiLine", True).json(path)
    features = doc.select(F.posexplode("features").alias("area_seq", "f"))
    kind = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    polygons = (
        F.when(kind == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>")))
        .when(kind == "MultiPolygon", F.from_json(coords, "array<array<array<array<double>>>>"))
        .otherwise(F.array().cast("array<array<array<array<double>>>>"))
    )
    return features.select(
        F.col("area_seq").cast("bigint").alias("area_seq"),
        F.col("f.properties").getItem(code_property).alias("postal_code"),
        F.col("f.properties").getItem(city_property).alias("city_name"),
        F.coalesce(polygons, F.array().cast("array<array<array<array<double>>>>")).alias("polygons"),
    )
