"""Exact similarity join of documents by the Jaccard index of their word shingles.

The number of shingles that only one of two sets has is a metric, so a document's distances to a few
pivots say which other documents can be near it. Every set has a short sketch: one bit for each
shingle, several shingles to a bit. Bits that differ between two sketches can't be more than the shingles that differ
between the sets, and they obey the triangle inequality too, so sketches rule pairs out without the
sets being read, and never a near one. The join works on distinct shingle sets only:

1. Documents with equal sets become one class (copies are never paired).
2. Classes are dealt into regions. Two classes share a region when four of their
   min-hashes agree; with ``REGIONS`` such groups of four a pair at similarity 0.75 misses
   all of them with a chance of about 1 in 80 million, and nearer pairs with less. Regions are also
   cut by size, since near sets differ little in size.
3. Where few members of a region lie outside its largest connected part, those are held against
   the others. Otherwise the region gets a pivot, and every member's distance to it is taken from the sketches.
   By the triangle inequality two members can only be near each other if these distances differ by no more than
   near sets can, so the region is cut into rings of that width and members visit the ring
   below their own. Pairs that the sketches leave possible are compared exactly, but a member
   with two pivots at most, whatever the number of its regions: that connects nearly all of a dense group.
4. Rings whose members are connected are done. Members of the others meet by their rare
   shingles: sets of given sizes that are near have one in common among the rarest of each.
   How many of those count depends on both sizes, so partners are sought size by size.
5. Connected components of the exact links give every document its group.

No step emits all pairs of a large region, and no region is gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.batches import mix, shingles_of, slices, words_of
from placelens.llm.components import components
from placelens.llm.tables import persisted, read_table
from placelens.runtime import ship_package

REGIONS = 48
AGREEING = 4
FEW_OUTSIDE = 24
SIZE_STEP = 1.05
SKETCH_BITS = 512
PERCENT = 75


def _distinct_sets(hashes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    for a, b in zip(first[:-1], first[1:]):
        own = np.sort(hashes[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and identity of its shingle set, and the keys of its regions."""
    seeds = mix(np.arange(1, REGIONS * AGREEING + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for batch in batches:
        for part in slices(batch):
            hashes, first = shingles_of(words_of(part.column("text")))
            sizes, sums, marks = [], [], []
            for own in _distinct_sets(hashes, first):
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                marks.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            full = np.flatnonzero(np.diff(first) > 0)
            keys = np.zeros((len(full), REGIONS), np.uint64)
            if len(full):
                for i, seed in enumerate(seeds):
                    lowest = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), first[full])
                    keys[:, i // AGREEING] = mix(keys[:, i // AGREEING] + lowest + np.uint64(i))
            offsets = np.zeros(part.num_rows + 1, np.int32)
            offsets[full + 1] = REGIONS
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "h1": pa.array(np.array(sums, np.uint64).view(np.int64)),
                    "h2": pa.array(np.array(marks, np.uint64).view(np.int64)),
                    "regions": pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), keys.ravel().view(np.int64)),
                }
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            own = list(_distinct_sets(*shingles_of(words_of(part.column("text")))))
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            values = np.concatenate([*own, np.empty(0, np.uint64)])
            bits = np.zeros((len(own), SKETCH_BITS), np.bool_)
            bits[np.repeat(np.arange(len(own)), np.diff(ends)), (values % np.uint64(SKETCH_BITS)).astype(np.int64)] = True
            sketches = np.packbits(bits, axis=1).ravel().view(np.int64)
            words = np.arange(len(own) + 1, dtype=np.int32) * (SKETCH_BITS // 64)
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "size": pa.array(np.diff(ends), pa.int32()),
                    "sketch": pa.ListArray.from_arrays(words, sketches),
                    "shingles": pa.ListArray.from_arrays(ends, values.view(np.int64)),
                }
            )


def _differing(sketch: str, other: str) -> Column:
    """Bits that differ between two sketches: at most as many as shingles that only one of the sets has."""
    return sum((F.bit_count(F.get(sketch, i).bitwiseXOR(F.get(other, i))) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _possible(differing: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these sizes together can be near: ``percent`` of the union in common leaves only so many apart."""
    return differing * (100 + percent) <= sizes * (100 - percent)


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact intersection and union sizes of the shingle sets of ``a`` and ``b``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.select(*pairs.columns, "common", (F.size("sa") + F.size("sb") - F.col("common")).alias("all"))


def _near(percent: int) -> Column:
    return F.col("common") * 100 >= F.col("all") * percent


def _by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``members`` (``doc_id, component``) to compare, enough to connect all that are near.

    All shingles are put in one order, rarest first. Sets of ``m`` and ``n`` shingles that are near share at least
    ``percent * (m + n) / (100 + percent)`` of them, so each has one of the shared ones before its last so many.
    Shingles that no other member has cannot be shared. Among members that are equal but for those, the one
    with the fewest is near to whatever any of them is near to, so members are compared with such heads only.
    """
    spark = members.sparkSession
    held = members.join(sets, "doc_id").select("doc_id", "component", "size", F.explode("shingles").alias("shingle"))
    held = persisted(spark, held, "held_shingles")
    holders = held.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    rest = held.join(holders, "shingle").groupBy("doc_id", "component", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("rest"))
    near = math.ceil(math.log(100 / percent) / math.log(SIZE_STEP)) + 1
    band = F.floor(F.log("size") / math.log(SIZE_STEP))
    facing = F.explode(F.sequence(F.greatest(F.col("band") - near, F.lit(0)), F.col("band") + near))
    least = F.ceil(F.pow(F.lit(SIZE_STEP), "facing") - 1e-6)  # the smallest size in the band faced
    needed = F.ceil((F.col("size") + least) * percent / (100 + percent) - 1e-9)
    rest = rest.withColumn("band", band).withColumn("facing", facing).withColumn("room", (F.size("rest") - needed + 1).cast("int"))
    rest = persisted(spark, rest.filter("room > 0"), "shared_parts")
    heads = rest.groupBy("rest").agg(F.min(F.struct("size", "doc_id"))["doc_id"].alias("doc_id")).select("doc_id")
    rare = rest.select("doc_id", "component", "size", "band", "facing", F.size("rest").alias("n"), F.posexplode(F.slice("rest", F.lit(1), F.col("room"))).alias("at", "shingle"))
    rare = rare.withColumn("left", F.col("n") - F.col("at")).drop("n", "at").join(sets.select("doc_id", "sketch"), "doc_id")
    rare = persisted(spark, rare, "rare_shingles")
    facing_heads = rare.join(heads, "doc_id").select(
        "shingle", F.col("band").alias("facing"), F.col("facing").alias("band"), *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "component", "size", "left", "sketch")]
    )
    enough = F.least("left", "other_left") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    possible = _possible(_differing("sketch", "other_sketch"), F.col("size") + F.col("other_size"), percent)
    met = rare.join(facing_heads, ["shingle", "band", "facing"]).filter((F.col("component") != F.col("other_component")) & enough & possible)
    return met.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def _unsettled(members: DataFrame) -> DataFrame:
    """Members of regions that are not connected yet, with the region's ``pivot``, largest part (``main``) and how many are ``outside`` it.

    A region of visitors only has nothing to find: its members meet in their own ring.
    """
    parts = members.groupBy("region", "component").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id", "region"), F.col("doc_id").alias("doc_id"))).alias("pivot"), F.min("visits").alias("visits")
    )
    regions = parts.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"), F.min("pivot")["doc_id"].alias("pivot"), F.min("visits").alias("visits"))
    regions = regions.filter("n > main.n and not visits").select("region", "pivot", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n")).alias("outside"))
    return members.join(persisted(members.sparkSession, regions, "regions"), "region")


def jaccard_links(docs: DataFrame, classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` between classes whose sets overlap by ``percent``; enough of them to connect every group.

    ``classes`` has ``doc_id`` (its representative in ``docs``), ``n_shingles`` and ``regions``. A pair of classes that
    other links connect already may be left out.
    """
    spark = docs.sparkSession
    slack = 1e-9  # so that rounding never parts two members
    dealt = classes.select("doc_id", F.explode("regions").alias("region"))
    shared = persisted(spark, dealt.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1"), "regions")
    # Near sets differ in size by at most this factor, so they are in one band or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / (slack - math.log(percent / 100)))
    own_and_below = lambda place: F.explode(F.array(F.struct(place.alias("place"), F.lit(False).alias("visits")), F.struct((place - 1).alias("place"), F.lit(True).alias("visits"))))
    sized = dealt.join(shared, "region").join(classes.select("doc_id", "n_shingles"), "doc_id").withColumn("at", own_and_below(band))
    members = persisted(spark, sized.select(F.xxhash64("region", "at.place").alias("region"), "doc_id", F.col("doc_id").alias("component"), "at.visits"), "members")
    sets = docs.join(persisted(spark, members.select("doc_id").distinct(), "wanted"), "doc_id").mapInArrow(_shingle_sets, "doc_id bigint, size int, sketch array<bigint>, shingles array<bigint>")
    sets = persisted(spark, sets, "shingle_sets")

    unsettled = persisted(spark, _unsettled(members).join(sets.select("doc_id", "size", "sketch"), "doc_id"), "unsettled")
    few, many = unsettled.filter(F.col("outside") <= FEW_OUTSIDE), unsettled.filter(F.col("outside") > FEW_OUTSIDE)
    others = few.select("region", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "visits", "size", "sketch")])
    direct = few.filter("component <> main").join(others, "region").filter("doc_id <> other_doc_id and not (visits and other_visits)")
    direct = direct.filter(_possible(_differing("sketch", "other_sketch"), F.col("size") + F.col("other_size"), percent))
    pivots = many.groupBy("region").agg(F.max("size").alias("largest"), F.max(F.when(F.col("doc_id") == F.col("pivot"), F.struct("size", "sketch"))).alias("middle"))
    faced = many.join(persisted(spark, pivots.select("region", "largest", "middle.*").toDF("region", "largest", "pivot_size", "pivot_sketch"), "pivots"), "region")
    faced = persisted(spark, faced.withColumn("far", _differing("sketch", "pivot_sketch")).drop("sketch", "pivot_sketch"), "faced")
    close = faced.filter((F.col("doc_id") != F.col("pivot")) & _possible(F.col("far"), F.col("size") + F.col("pivot_size"), percent))
    # Of several pivots a member takes the one that most members are close to, where they all meet, and its nearest.
    drawn = close.join(close.groupBy("pivot").agg(F.count("*").alias("n")), "pivot").withColumn("apart", F.col("far") / (F.col("size") + F.col("pivot_size")))
    taken = F.array(F.max(F.struct("n", "pivot"))["pivot"], F.min(F.struct("apart", "pivot"))["pivot"])
    close = drawn.groupBy("doc_id").agg(taken.alias("pivots")).select("doc_id", F.explode("pivots"))
    pairs = direct.select("doc_id", "other_doc_id").union(close).toDF("doc_id", "other")
    measured = _measured(pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct(), sets)
    links = persisted(spark, measured.filter(_near(percent)).select("a", "b"), "links")
    if many.isEmpty():
        return links

    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    width = 2 * F.col("largest") * (100 - percent) / (100 + percent) + slack  # near members differ by no more
    rings = faced.withColumn("at", own_and_below(F.floor(F.col("far") / width)))
    rings = rings.join(groups, "doc_id", "left").select(F.xxhash64("region", "at.place").alias("region"), "doc_id", F.coalesce("group", "doc_id").alias("component"), "at.visits")
    left = persisted(spark, _unsettled(persisted(spark, rings, "rings")).select("doc_id", "component").distinct(), "left")
    late = _measured(_by_rare_shingles(left, sets, percent), sets).filter(_near(percent))
    return links.union(persisted(spark, late.select("a", "b"), "late_links"))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of five-word shingles overlap by ``percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A text of fewer than five words is one
    shingle; a missing text or one without words has none and stays alone. ``doc_id`` is expected to be
    unique and not null; repeated rows of one id give repeated rows in one group. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    layout = "doc_id bigint, n_shingles bigint, h1 bigint, h2 bigint, regions array<bigint>"
    signed = persisted(spark, docs.mapInArrow(_signatures, layout), "signatures")
    same = ["n_shingles", "h1", "h2"]
    full = signed.filter("n_shingles > 0")
    classes = persisted(spark, full.groupBy(*same).agg(F.min("doc_id").alias("class")), "classes")
    heads = signed.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = components(jaccard_links(docs, heads, percent))
    named = classes.join(groups, F.col("class") == F.col("node"), "left").select(*same, F.coalesce("component", "class").alias("component_id"))
    joined = signed.drop("regions").join(persisted(spark, named, "class_groups"), same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
