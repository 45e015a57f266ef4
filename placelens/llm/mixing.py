"""Mixing sources to target weights by weighted random order.

Every document gets the key ``-ln(u) / weight`` with ``u`` uniform from a hash of its id
(Efraimidis and Spirakis): sorted by it, heavier documents tend to come first. A source
first gives all its documents as often as its target holds whole epochs; the rest of the
target is filled from the sorted documents until their sizes add up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.tables import persisted, read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
SEED = 17
KEY_BANDS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` for a table of one row per source (``source, source_size``).

    Sources in code point order, a missing one last, take ``weights`` in turn and share ``share`` times the
    total size. A target stops at ``most`` times its source's size; the excess goes to the others by weight.
    The final targets are ``min(cap, level * weight)``, and sorting by ``cap / weight`` finds the level at once.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    rows = rows.withColumn("cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - capped) / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    # The first source that does not fill up sets the level for itself and all after it.
    found = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(Window.partitionBy())["level"]
    target = F.least(F.col("cap"), F.coalesce(found * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def _places(rows: DataFrame, group: str) -> DataFrame:
    """Add ``before``: the sizes of the documents of ``group`` with smaller keys.

    Sizes are summed per band of keys first, so no source is sorted in one task; only the documents of one
    band meet in a window.
    """
    spark = rows.sparkSession
    bands = rows.groupBy(group, "band").agg(F.sum("size").alias("band_size"))
    earlier = Window.partitionBy(group).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = persisted(spark, bands.withColumn("band_before", F.coalesce(F.sum("band_size").over(earlier), F.lit(0))), "bands")
    within = Window.partitionBy(group, "band").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    found = bands.select(F.col(group).alias("_group"), F.col("band").alias("_band"), "band_before")
    joined = ranked.join(found, F.col(group).eqNullSafe(F.col("_group")) & (F.col("band") == F.col("_band")))
    return joined.withColumn("before", F.col("band_before") + F.col("inside")).drop("_group", "_band", "band_before", "inside")


def mixture(docs: DataFrame, seed: int = SEED, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_EPOCHS) -> DataFrame:
    """How often every document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` has ``doc_id, source, size`` (in any unit) and a positive ``weight``; a missing or non-positive weight
    counts as the least one. Documents of size 0 follow their source's whole epochs. The same input gives the
    same mix. A source's sum differs from its target by half of its document at the cut at most. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    uniform = (F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.001))
    rows = docs.select("doc_id", "source", "size", (-F.log(uniform) / weight).alias("key"))
    rows = persisted(spark, rows.withColumn("band", F.floor(KEY_BANDS * F.exp(-F.col("key")))), "keyed")
    # Large keys come last: bands run from the smallest key on.
    rows = rows.withColumn("band", KEY_BANDS - F.col("band"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = persisted(spark, source_targets(sizes, weights, share, most), "targets")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    mixed = _places(rows, "source").join(targets, F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12)
    left = F.col("target") - epochs * F.col("source_size")
    chosen = (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= left)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (epochs + chosen.cast("int")).cast("int").alias("copies"))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("bigint")


def prose_share(text: Column) -> Column:
    """Share of characters that are letters, marks or white space: a plain weight for prose over tables and junk."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}\s]+", ""))
    return F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.0))


def weighted_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, weight`` of every document: size in words, weight by the share of prose."""
    return docs.select("doc_id", "source", F.when(F.col("text").isNull(), F.lit(0)).otherwise(word_count(F.col("text"))).cast("bigint").alias("size"), prose_share(F.col("text")).alias("weight"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    mixed = mixture(weighted_documents(read_table(spark, base, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
