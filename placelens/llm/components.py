"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.tables import persisted


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node reachable from it.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Returns ``node, component``, one row per node; no links give no rows.

    Each pass points every node at its neighbour of lowest rank (a hash of the node, so that
    long chains shrink by a constant factor a pass) and replaces nodes by what they point at,
    until no link between different nodes is left. Every pass is written to the shared folder,
    so a lost executor repeats one pass at most.
    """
    spark = links.sparkSession
    links = persisted(spark, links.filter("a <> b").distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = persisted(spark, labels.withColumn("label", F.col("node")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        target = F.least(F.col("low"), rank("a"))["node"]
        step = persisted(spark, lowest.select(F.col("a").alias("from"), target.alias("to")), "steps")
        labels = persisted(
            spark,
            labels.join(step, F.col("label") == F.col("from"), "left").select("node", F.coalesce("to", "label").alias("label")),
            "labels",
        )
        a, b = step.select(F.col("from").alias("a"), F.col("to").alias("ra")), step.select(F.col("from").alias("b"), F.col("to").alias("rb"))
        moved = links.join(a, "a").join(b, "b").filter("ra <> rb")
        links = persisted(spark, moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(persisted(spark, smallest, "roots"), "label").select("node", "component")
