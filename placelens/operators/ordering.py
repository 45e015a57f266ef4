"""Order-dependent operators that scale: global renumbering and positional slices.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. ``renumber`` instead range-partitions by the order key, numbers rows inside
each partition, and adds the running count of the earlier partitions, which is a
table with one row per partition. The partitioned rows are written once, because
partitioning them again for the counts could draw other bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.sources import sinks

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def renumber(df: DataFrame, order: str, out: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Number rows from 0 in ``order`` (a unique key) without a single-task window.

    Without an explicit ``partitions`` count, adaptive execution may merge adjacent
    small ranges; merging keeps their order, so the numbering is unchanged.
    """
    ranged = (
        df.repartitionByRange(partitions, F.col(order)) if partitions else df.repartitionByRange(F.col(order))
    ).sortWithinPartitions(order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    tagged = sinks.persisted(df.sparkSession, tagged, "numbered")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum is over a table the size of the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def positional_slice(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Rows at positions ``start <= position < stop`` in ``order``, with their position.

    Planned as a top-k (``TakeOrderedAndProject`` with an offset): each task keeps at
    most ``stop`` rows, so the slice never gathers the table. For slices far down a large table, write it with
    ``write_in_order`` and read them with ``read_slice``.
    """
    if stop <= start:
        return df.limit(0).withColumn("position", F.lit(None).cast("bigint"))
    window = df.orderBy(order).offset(start).limit(stop - start)
    w = Window.orderBy(order)
    return window.withColumn("position", (F.row_number().over(w) - 1 + start).cast("bigint"))


def write_in_order(df: DataFrame, order: str, path: str) -> str:
    """Write ``df`` cut into ranges of ``order`` (a unique key), with an index of how many rows come before each range.

    ``df`` has no column named ``range``. Rows with a null key come first.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(F.col(order)).withColumn("range", F.spark_partition_id())
    # Without rows there are no range folders to tell the columns from, so an empty table is written in one.
    (ranged.write if df.isEmpty() else ranged.write.partitionBy("range")).parquet(f"{path}/rows")
    counts = spark.read.parquet(f"{path}/rows").groupBy("range").agg(F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sinks.write_table(counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), f"{path}/index")
    return path


def read_slice(spark: SparkSession, path: str, order: str, start: int, stop: int) -> DataFrame:
    """Rows at positions ``start <= position < stop`` of a table that ``write_in_order`` wrote, with their position.

    Only the ranges that hold such rows are read, each numbered in a task of its own.
    """
    index = spark.read.parquet(f"{path}/index").filter((F.col("first") < stop) & (F.col("first") + F.col("n") > start))
    held = [row["range"] for row in index.select("range").collect()]  # a number per range, not per row
    rows = spark.read.parquet(f"{path}/rows").filter(F.col("range").isin(held))
    rows = rows.join(F.broadcast(index.select("range", F.col("first").alias("_first"))), "range")
    inside = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    placed = rows.withColumn("position", F.col("_first") + inside).drop("range", "_first")
    return placed.filter((F.col("position") >= start) & (F.col("position") < stop))
