"""Kernel density of popular exported places and the sparsest-to-densest ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import density
from placelens.operators.ordering import renumber
from placelens.plans.ranking import exported_places
from placelens.sources import sinks
from placelens.sources.exports import popular

ROUGHLY = 0.01  # error of a density's sum, to which every point adds 1 at its own place


def _points(spark: SparkSession, base: str) -> DataFrame:
    rows = popular(exported_places(spark, base)).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return rows.select(
        F.col("idx").alias("unnamed_0"), "ref", "latitude", "longitude",
        F.col("longitude").alias("x"), F.col("latitude").alias("y"),
    )


def point_density(spark: SparkSession, base: str) -> DataFrame:
    """Exact Gaussian kernel density at every popular place (Scott's rule bandwidth)."""
    pts = _points(spark, base)
    out = density.density_at_points(pts, density.kernel_density(pts.select("x", "y")))
    return out.select("unnamed_0", "latitude", "longitude", "density")


def point_density_binned(spark: SparkSession, base: str) -> DataFrame:
    """Approximate kernel density from shorter series, for very large inputs."""
    pts = _points(spark, base)
    out = density.density_at_points(pts, density.kernel_density(pts.select("x", "y"), tolerance=ROUGHLY))
    return out.select("unnamed_0", "latitude", "longitude", "density")


def by_density(spark: SparkSession, base: str) -> DataFrame:
    """Popular places ranked from the sparsest to the densest surroundings."""
    pts = _points(spark, base)
    # Numbering reads its input twice (partition counts, then rows); the pairwise density
    # sums are written once under the shared folder so they are not computed twice.
    dens = sinks.persisted(
        spark,
        density.density_at_points(pts, density.kernel_density(pts.select("x", "y"))).select(
            "unnamed_0", "ref", "density"
        ),
        "density_for_ranking",
    )
    keyed = dens.withColumn(
        "_ord", F.struct(F.col("density").isNull().alias("a"), F.col("density").alias("b"), F.col("ref").alias("c"), F.col("unnamed_0").alias("d"))
    )
    ranked = renumber(keyed, "_ord", "_r")
    return ranked.select((F.col("_r") + 1).alias("rank"), "unnamed_0", "ref", "density")
