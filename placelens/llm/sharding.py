"""Shards of near-equal bytes through fixed virtual slots.

Documents are hashed into a fixed number of slots. Only the slots are dealt to shards,
by a small table of version, slot and shard. When sizes drift or shards are added, the
next version keeps every slot it can and moves only what overfull shards must give up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelens.llm.tables import persisted, read_table

SLOTS = 4096
SHARDS = 24


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a document, the same for ever."""
    return F.pmod(F.xxhash64(doc_id.cast("string")), F.lit(slots)).cast("int")


def slot_map(slot_bytes: DataFrame, shards: int = SHARDS, before: DataFrame | None = None) -> DataFrame:
    """The next version of the map: ``version, slot, shard`` for every slot of ``slot_bytes`` (``slot, bytes``).

    ``before`` is an earlier version to edit. A slot stays on its shard while that shard's slots, largest first,
    fit into an equal share; the others go, largest first, each to the shard that is emptiest then. The work runs over one
    row per slot, whose number is fixed.
    """
    fresh = slot_bytes.withColumns({"old": F.lit(None).cast("int"), "old_version": F.lit(0)})
    if before is not None:
        kept = before.select("slot", F.when(F.col("shard") < shards, F.col("shard")).alias("old"), F.col("version").alias("old_version"))
        fresh = slot_bytes.join(kept, "slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "slot"))
    stays = F.when(F.col("old").isNotNull() & (filled <= share), F.col("old"))
    rows = fresh.withColumn("stay", stays)
    whole = rows.agg(
        F.coalesce(F.max("old_version"), F.lit(0)).alias("last"),
        F.sort_array(F.collect_list(F.struct("bytes", "slot", "stay")), asc=False).alias("slots"),
    )
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(
            F.aggregate("slots", F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["stay"] == s, x["bytes"]).otherwise(0)).alias("load"), s.alias("shard")
        ),
    )

    def place(acc: Column, x: Column) -> Column:
        emptiest = F.array_min(acc["loads"])["shard"]
        grown = F.transform(acc["loads"], lambda l: F.struct((l["load"] + F.when(l["shard"] == emptiest, x["bytes"]).otherwise(0)).alias("load"), l["shard"].alias("shard")))
        return F.struct(grown.alias("loads"), F.array_append(acc["placed"], F.struct(x["slot"].alias("slot"), emptiest.alias("shard"))).alias("placed"))

    nothing = F.array().cast("array<struct<slot:int,shard:int>>")
    moved = F.aggregate(F.filter("slots", lambda x: x["stay"].isNull()), F.struct(F.col("loads"), nothing.alias("placed")), place)["placed"]
    stayed = F.transform(F.filter("slots", lambda x: x["stay"].isNotNull()), lambda x: F.struct(x["slot"].alias("slot"), x["stay"].alias("shard")))
    placed = whole.withColumn("loads", loads).select((F.col("last") + 1).alias("version"), F.explode(F.concat(stayed, moved)).alias("at"))
    return placed.select("version", "at.slot", "at.shard")


def sharded(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, before: DataFrame | None = None) -> DataFrame:
    """Every document with its shard and its place there: all columns of ``docs`` and ``slot, shard, place``.

    ``docs`` has ``doc_id`` and ``bytes``. Places of a shard run from 0 without gaps: slots follow one another, and only the
    documents of one slot are sorted together. The map is written once, so that all rows see the same one.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = persisted(spark, docs.withColumn("slot", slot_of(F.col("doc_id"), slots)), "slotted")
    per_slot = rows.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    chosen = slot_map(per_slot.select("slot", "bytes"), shards, before)
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    at = per_slot.select("slot", "n").join(chosen, "slot").select("slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("slot").orderBy("doc_id")
    numbered = rows.withColumn("inside", F.row_number().over(own) - 1)
    joined = numbered.join(persisted(spark, at, "slot_map"), "slot")
    return joined.withColumn("place", (F.col("offset") + F.col("inside")).cast("bigint")).drop("offset", "inside")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, shards being near equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("bytes"), F.crc32(text).alias("text_crc32"))
    placed = sharded(docs)
    return placed.select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
