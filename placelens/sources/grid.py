"""The lattice of nearby-search centres over search boxes, and its first-page requests.

Cells are numbered longitude-major: ``cell_seq = lon_index * n_lat + lat_index``, the
order in which the cells are searched. The lattice is generated on the executors,
so no list of cells is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Search box as (longitude min, latitude min, longitude max, latitude max), in degrees.
SEARCH_BOX = (12.43943947366, 55.60302908406, 12.68002470150, 55.76820299353)
# Spacing of search centres: about 250 m apart in longitude and latitude at this latitude.
LON_STEP = 0.004
LAT_STEP = 0.00225
# Search radius in metres and the place type of every nearby search.
SEARCH_RADIUS = 300
PLACE_TYPE = "restaurant"


def lattice(boxes: DataFrame, lon_step: float = LON_STEP, lat_step: float = LAT_STEP) -> DataFrame:
    """One row per search centre of every box: ``box_seq, cell_seq, longitude, latitude``.

    ``boxes`` has ``box_seq, first_cell_seq, lon_min, lon_max, lat_min, lat_max``; repeated rows count once. An axis
    holds ``floor(width / step)`` centres from its lower bound on, so a narrow box may have none.
    """
    width = lambda axis, step: F.floor((F.col(f"{axis}_max") - F.col(f"{axis}_min")) / step)
    numbers = lambda n: F.explode(F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)))
    sized = boxes.distinct().withColumns({"n_lon": width("lon", lon_step), "n_lat": width("lat", lat_step)})
    cells = sized.withColumn("i", numbers("n_lon")).withColumn("j", numbers("n_lat"))
    return cells.select(
        "box_seq",
        (F.col("first_cell_seq") + F.col("i") * F.col("n_lat") + F.col("j")).alias("cell_seq"),
        (F.col("lon_min") + F.col("i") * lon_step).alias("longitude"),
        (F.col("lat_min") + F.col("j") * lat_step).alias("latitude"),
    )


def search_grid(spark: SparkSession, box: tuple[float, float, float, float] = SEARCH_BOX) -> DataFrame:
    """The centres of one box: ``cell_seq``, ``longitude``, ``latitude``."""
    layout = "box_seq bigint, first_cell_seq bigint, lon_min double, lat_min double, lon_max double, lat_max double"
    return lattice(spark.createDataFrame([(0, 0, *box)], layout)).drop("box_seq")


def _degrees(value: Column) -> Column:
    """Seven decimals at most, without exponent or trailing zeros, but with one decimal at least."""
    return F.regexp_replace(value.cast("decimal(12,7)").cast("string"), r"(\.\d+?)0+$", "$1")


def nearby_requests(
    cells: DataFrame, base_url: str, radius: int = SEARCH_RADIUS, place_type: str = PLACE_TYPE
) -> DataFrame:
    """``cells`` with the ``url`` of their first-page nearby search, ``location=lat%2Clon``; no credentials."""
    place = [F.lit(base_url + "location="), _degrees(F.col("latitude")), F.lit("%2C"), _degrees(F.col("longitude"))]
    return cells.withColumn("url", F.concat(*place, F.lit(f"&radius={radius}&type={place_type}")))
