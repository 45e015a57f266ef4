"""Repeat listings: places at one address whose names contain one another.

Comparing every pair of places at an address is quadratic, and one address may
hold a large share of all rows. The jobs here never enumerate all pairs:

* rows with the same lower-cased name at an address form a group, and groups,
  not rows, are compared;
* a group ``y`` can only be contained in a group ``x`` if every 3-gram of ``y``
  occurs in ``x``. Each ``y`` is therefore joined only to the groups holding its
  *rarest* 3-gram at that address (names of one or two characters use the whole
  name), and the containment is verified exactly on those candidates.

Only pairs that really qualify are expanded back to rows.

All tables joined here grow with the places, and Spark's size estimates leave out how many 3-grams a name
has. The joins therefore ask for a sort-merge join, so that no such table is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.sources import sinks

Q = 3


def _grams(s: Column, q: int) -> Column:
    """Distinct substrings of length ``q`` (empty when the text is shorter)."""
    n = F.length(s)
    return F.when(
        n >= q, F.array_distinct(F.transform(F.sequence(F.lit(1), n - q + 1), lambda i: F.substring(s, i, q)))
    ).otherwise(F.array().cast("array<string>"))


def shared_addresses(df: DataFrame, address: str = "address") -> DataFrame:
    """Rows whose exact, non-NULL address occurs more than once, with the group size ``n_same``."""
    counts = (
        df.filter(F.col(address).isNotNull())
        .groupBy(address)
        .agg(F.count(F.lit(1)).alias("n_same"))
        .filter(F.col("n_same") > 1)
    )
    return df.join(counts.hint("merge"), address)


def name_groups(df: DataFrame) -> DataFrame:
    """Distinct (address, lower-cased non-empty name) groups of rows with an address."""
    return (
        df.filter(F.col("address").isNotNull() & F.col("lname").isNotNull() & (F.length("lname") > 0))
        .select("address", "lname")
        .distinct()
    )


def containment_pairs(groups: DataFrame) -> DataFrame:
    """All (address, outer, inner) with distinct names where ``outer`` contains ``inner``; ``groups`` has each name of an address once."""
    several = groups.groupBy("address").agg(F.count("*").alias("names")).filter("names > 1")
    groups = groups.join(several.hint("merge"), "address", "left_semi")
    outer_grams = groups.select(
        "address",
        F.col("lname").alias("outer"),
        F.explode(F.array_distinct(F.concat(_grams(F.col("lname"), 1), _grams(F.col("lname"), 2), _grams(F.col("lname"), Q)))).alias("gram"),
    )
    freq = outer_grams.filter(F.length("gram") == Q).groupBy("address", "gram").agg(F.count(F.lit(1)).alias("f"))
    inner_grams = groups.filter(F.length("lname") >= Q).select(
        "address", F.col("lname").alias("inner"), F.explode(_grams(F.col("lname"), Q)).alias("gram")
    )
    rarest = (
        inner_grams.join(freq.hint("merge"), ["address", "gram"])
        .groupBy("address", "inner")
        .agg(F.min(F.struct("f", "gram")).alias("_k"))
        .select("address", "inner", F.col("_k.gram").alias("gram"))
    )
    short = groups.filter(F.length("lname") < Q).select("address", F.col("lname").alias("inner"), F.col("lname").alias("gram"))
    keys = rarest.unionByName(short)
    cand = keys.join(outer_grams.hint("merge"), ["address", "gram"])
    return cand.filter((F.col("outer") != F.col("inner")) & F.col("outer").contains(F.col("inner"))).select(
        "address", "outer", "inner"
    ).distinct()


def duplicate_pairs(df: DataFrame, id_col: str = "unnamed_0") -> DataFrame:
    """Pairs (a, b), a before b by ``id_col``, at one address with names containing one another.

    Expects ``address``, ``name`` and ``id_col``; names are compared lower-cased, untrimmed,
    and an empty name never qualifies.
    """
    rows = df.select(id_col, "address", "name", F.lower("name").alias("lname"))
    usable = rows.filter(F.col("address").isNotNull() & (F.length("lname") > 0))
    a = usable.select(*[F.col(c).alias(f"{c}_a") for c in (id_col, "name", "lname")], "address")
    b = usable.select(*[F.col(c).alias(f"{c}_b") for c in (id_col, "name", "lname")], "address")
    b = b.withColumnRenamed("address", "address_b")
    same = (
        a.join(b.hint("merge"), (F.col("address") == F.col("address_b")) & (F.col("lname_a") == F.col("lname_b")))
        .filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        .select(f"{id_col}_a", f"{id_col}_b", "name_a", "name_b")
    )
    pairs = containment_pairs(name_groups(rows))
    outer = usable.select(
        "address", F.col("lname").alias("outer"), F.col(id_col).alias("id_o"), F.col("name").alias("name_o")
    )
    inner = usable.select(
        "address", F.col("lname").alias("inner"), F.col(id_col).alias("id_i"), F.col("name").alias("name_i")
    )
    related = pairs.join(outer.hint("merge"), ["address", "outer"]).join(inner.hint("merge"), ["address", "inner"])
    first_is_outer = F.col("id_o") < F.col("id_i")
    related = related.select(
        F.when(first_is_outer, F.col("id_o")).otherwise(F.col("id_i")).alias(f"{id_col}_a"),
        F.when(first_is_outer, F.col("id_i")).otherwise(F.col("id_o")).alias(f"{id_col}_b"),
        F.when(first_is_outer, F.col("name_o")).otherwise(F.col("name_i")).alias("name_a"),
        F.when(first_is_outer, F.col("name_i")).otherwise(F.col("name_o")).alias("name_b"),
    )
    out = same.unionByName(related)
    return out.withColumn("same_name", F.lower("name_a") == F.lower("name_b"))


def resolve_duplicates(df: DataFrame, order: list[Column], decisions: DataFrame | None = None) -> DataFrame:
    """Drop repeat listings: a row goes when another row at the same address, with a
    non-empty lower-cased name containing or contained in its own, sorts earlier by ``order``.

    ``order`` lists the sort columns (earliest first, ascending); rows need ``address`` and ``name``.
    Whether the earlier row is itself dropped does not matter.

    ``decisions`` (``ref, keep``, at most one row per ``ref``) are a person's and come first: a row to keep
    stays, one not to keep goes and drops no other. The result then has the column ``keep``, NULL where undecided.
    """
    stays = F.lit(False)
    if decisions is not None:
        df = df.join(decisions.select("ref", "keep").hint("merge"), "ref", "left").filter(F.coalesce("keep", F.lit(True)))
        stays = F.col("keep").isNotNull()
    keyed = df.withColumn("lname", F.lower("name")).withColumn("_sk", F.struct(*order))
    with_addr = keyed.filter(F.col("address").isNotNull())
    # Best row of every (address, name) group; other rows of the group always go.
    # Read by several branches below; written once so the rows are scanned and grouped once.
    best = sinks.persisted(
        df.sparkSession,
        with_addr.filter(F.length("lname") > 0).groupBy("address", "lname").agg(F.min("_sk").alias("_best")),
        "address_name_groups",
    )
    pairs = containment_pairs(best.select("address", "lname"))
    o = best.select("address", F.col("lname").alias("outer"), F.col("_best").alias("_bo"))
    i = best.select("address", F.col("lname").alias("inner"), F.col("_best").alias("_bi"))
    rel = pairs.join(o.hint("merge"), ["address", "outer"]).join(i.hint("merge"), ["address", "inner"])
    # Of two names the one whose best row sorts later goes; where both sort equally, both stay.
    later = F.when(F.col("_bo") < F.col("_bi"), F.col("inner")).when(F.col("_bi") < F.col("_bo"), F.col("outer"))
    beaten = rel.select("address", later.alias("lname")).filter(F.col("lname").isNotNull()).distinct()
    lost = best.join(beaten.withColumn("_lost", F.lit(True)).hint("merge"), ["address", "lname"], "left")
    # An empty name is contained in every other name at the address, so it is judged by the first of them all.
    empty = best.groupBy("address").agg(F.min("_best").alias("_best")).select("address", F.lit("").alias("lname"), "_best", F.lit(None).cast("boolean").alias("_lost"))
    # Whole rows are joined once only, with what their address and name decide.
    marked = keyed.join(lost.unionByName(empty).hint("merge"), ["address", "lname"], "left")
    drop = (F.col("_best") < F.col("_sk")) | F.coalesce("_lost", F.lit(False))
    return marked.filter(stays | ~F.coalesce(drop, F.lit(False))).drop("lname", "_sk", "_best", "_lost")
