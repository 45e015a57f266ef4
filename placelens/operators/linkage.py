"""Linking places to inspection-registry entries.

Search names drop city tokens and the corpus's most frequent name tokens; match
addresses combine street, postal code and city. Registry candidates meet their
place in an equi-join on the searched reference (the blocking key), are scored
by LCS similarity, and the best candidate strictly above a threshold wins. Every
"best per key" step is a ``min`` of a struct, which Spark aggregates partially
on each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions import text as T
from placelens.functions.similarity import ratio_col


def token_counts(df: DataFrame, column: str = "name") -> DataFrame:
    """Case-sensitive frequency of every whitespace token; each occurrence counts."""
    toks = df.select(F.explode(T.tokens(F.col(column))).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(counts: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in code-point order; rank from 1."""
    top = counts.orderBy(F.desc("n"), F.asc("token")).limit(k)
    # At most k rows remain, so this window sorts a bounded table.
    w = Window.orderBy(F.desc("n"), F.asc("token"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "token", "n")


def stopwords(names: DataFrame, k: int = 30) -> DataFrame:
    """One row with ``stopwords``: the ``k`` most frequent tokens of all raw names given, in rank order."""
    ranked = top_tokens(token_counts(names), k).agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("ranked"))
    return ranked.select(F.transform("ranked", lambda s: s["token"]).alias("stopwords"))


def with_clean_names(df: DataFrame, stop: DataFrame, cities: DataFrame, name: str = "name") -> DataFrame:
    """Add ``clean_name``: ``name`` without its city tokens and without stopwords.

    ``stop`` is the row of :func:`stopwords`; ``cities`` has ``city_name``, with repeats or NULLs. City tokens are
    found by joining the tokens of every distinct name with the cities, so neither list is held in a task.
    """
    names = df.filter(F.col(name).isNotNull()).select(F.col(name).alias("_name")).distinct()
    first = names.select("_name", F.posexplode(T.tokens(F.col("_name"))).alias("pos", "token")).groupBy("_name", "token").agg(F.min("pos").alias("pos"))
    city = cities.select(F.col("city_name").alias("token")).distinct()
    found = first.join(city, "token", "left_semi").groupBy("_name").agg(F.collect_list("pos").alias("_city_pos"))
    marked = df.join(found, F.col(name) == F.col("_name"), "left").crossJoin(F.broadcast(stop))
    drop = F.coalesce(F.col("_city_pos"), F.array().cast("array<int>"))
    return marked.withColumn("clean_name", T.clean_name(F.col(name), drop, F.col("stopwords"))).drop("_name", "_city_pos", "stopwords")


def with_match_keys(df: DataFrame, address: str, postal_code: str, city: str) -> DataFrame:
    """Add ``street``, ``match_address`` and ``query_text`` (needs ``clean_name``)."""
    out = df.withColumn("street", T.street(F.col(address)))
    out = out.withColumn("match_address", T.match_address(F.col("street"), F.col(postal_code), F.col(city)))
    return out.withColumn(
        "query_text",
        F.when(
            F.col("match_address").isNotNull(),
            F.concat(F.coalesce(F.col("clean_name"), F.lit("")), F.lit(", "), F.col("match_address")),
        ),
    )


def pair_candidates(places: DataFrame, candidates: DataFrame, key: str = "ref") -> DataFrame:
    """Registry candidates paired with the place they were searched for (equi-join on ``key``)."""
    return candidates.join(places, key)


def name_ratio(place_name: Column, candidate_name: Column) -> Column:
    """Similarity of lower-cased names."""
    return ratio_col(F.lower(place_name), F.lower(candidate_name))


def best_candidates(
    scored: DataFrame, key: str, score: str, tiebreak: list[str], payload: list[str], threshold: float = 50
) -> DataFrame:
    """Per ``key`` the candidate with the highest ``score`` strictly above ``threshold``.

    Ties go to the smallest values of ``tiebreak`` in order. Keys without a passing
    candidate give no row.
    """
    passing = scored.filter(F.col(score) > threshold)
    packed = F.struct(
        (-F.col(score)).alias("_neg"),
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)],
        *[F.col(c).alias(c) for c in payload if c not in tiebreak and c != score],
        F.col(score).alias("_score"),
    )
    best = passing.groupBy(key).agg(F.min(packed).alias("_b"))
    cols = [F.col(key)]
    cols += [F.col(f"_b._t{i}").alias(c) for i, c in enumerate(tiebreak)]
    cols += [F.col(f"_b.{c}").alias(c) for c in payload if c not in tiebreak and c != score]
    cols += [F.col("_b._score").alias(score)]
    return best.select(*cols)


def latest_pages(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The pages of the last fetch of every address in ``urls``, so that no other page is read."""
    last = pages.join(urls.select("url").distinct(), "url", "left_semi").groupBy("url").agg(F.max("fetched_at").alias("_last"))
    wanted = last.select(F.col("url").alias("_url"), "_last")
    same = (F.col("url") == F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_last"))
    return pages.join(wanted, same, "left_semi")


def latest_inspections(grades: DataFrame) -> DataFrame:
    """Grades and company number of the latest fetch of every registry page."""
    last = grades.groupBy("url").agg(F.max(F.struct("fetched_at", "smileys", "cvr_number")).alias("_g"))
    return last.select("url", F.col("_g.smileys").alias("smileys"), F.col("_g.cvr_number").alias("cvr_number"))


def attach_inspections(places: DataFrame, best: DataFrame, inspections: DataFrame, key: str) -> DataFrame:
    """Every place with its row of ``best`` (with ``url``), grades and company number; all marked checked."""
    linked = best.join(inspections, "url", "left")
    return (
        places.join(linked, key, "left")
        .withColumn("smileys", F.when(F.size("smileys") > 0, F.col("smileys")))
        .withColumn("checked", F.lit(1))
    )
