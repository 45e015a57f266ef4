"""Exact statistics of many numeric columns, quartiles included, without sorting a column in one task.

Equal values are counted first, so a value that most rows share is one row from there on. The
counted values are dealt to tasks by ranges and written once; the totals of the ranges tell
every value its positions in the sorted column, and the quartiles are read off there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.sources import sinks

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def column_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column, count, mean, std, min, q25, q50, q75, max``.

    NULLs are left out. ``std`` is the sample deviation (NULL below two values); quartiles lie between
    neighbouring values in proportion. A column without values has count 0 and NULLs.
    """
    spark = df.sparkSession
    long = df.select([F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "column", "value")
    counted = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    dealt = counted.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id())
    dealt = sinks.persisted(spark, dealt, "counted_values")

    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = dealt.groupBy("column", "part").agg(F.sum("n").alias("n"))
    parts = parts.select("column", "part", earlier(Window.partitionBy("column").orderBy("part")).alias("part_start"))
    placed = dealt.withColumn("inside", earlier(Window.partitionBy("column", "part").orderBy("value"))).join(parts, ["column", "part"])
    first = F.col("part_start") + F.col("inside")

    totals = dealt.groupBy("column").agg(F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    known = placed.join(F.broadcast(totals), "column")  # one row per column
    value_at = lambda position: F.max(F.when((first <= position) & (position < first + F.col("n")), F.col("value")))
    spots = {name: (F.col("count") - 1) * share for name, share in QUARTILES.items()}
    found = known.groupBy("column", "count", "mean").agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2))).alias("squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *[value_at(F.floor(at)).alias(f"{name}_low") for name, at in spots.items()],
        *[value_at(F.ceil(at)).alias(f"{name}_high") for name, at in spots.items()],
    )
    between = [
        (F.col(f"{name}_low") + (at - F.floor(at)) * (F.col(f"{name}_high") - F.col(f"{name}_low"))).alias(name)
        for name, at in spots.items()
    ]
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    named = spark.createDataFrame([(c,) for c in columns], "column string")
    table = found.select("column", "count", "mean", deviation.alias("std"), "min", *between, "max")
    return named.join(table, "column", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
