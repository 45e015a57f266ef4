"""Jobs over an exported place table: popularity filter, ranking model, statistics.

Each job takes ``(spark, base)``, reads ``<base>/place_exports.parquet`` and
returns a DataFrame. The popular-place filter (at least three ratings) runs
before any table-wide statistic, because the statistics describe popular places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import scoring
from placelens.operators.statistics import column_statistics
from placelens.sources.exports import popular, typed_places
from placelens.sources.landed import read_table
from placelens.plans import sql_text as S


def exported_places(spark: SparkSession, base: str) -> DataFrame:
    """The exported place table with typed columns added."""
    return typed_places(read_table(spark, base, "place_exports"))


def scored_places(spark: SparkSession, base: str) -> DataFrame:
    """Popular exported places with the grade summary and all 26 ranking columns."""
    places = popular(exported_places(spark, base)).select(
        F.col("idx").alias("unnamed_0"),
        "ref",
        "name",
        "city_name",
        F.col("rating_d").alias("rating"),
        F.col("total_ratings_n").alias("total_ratings"),
        F.col("price_level_d").alias("price_level"),
        "grades",
    )
    return scoring.ranking_model(scoring.with_grade_summary(places))


def popular_places(spark: SparkSession, base: str) -> DataFrame:
    """Exported places with more than two ratings."""
    return popular(exported_places(spark, base)).select(
        F.col("idx").alias("unnamed_0"), "ref", "name", F.col("total_ratings_n").alias("total_ratings")
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
POPULAR_PLACES_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, ref, name, {S.whole('total_ratings')} AS total_ratings
FROM place_exports WHERE {S.num('total_ratings')} > 2
"""


def grade_summary(spark: SparkSession, base: str) -> DataFrame:
    """Grade count and average per exported place; Elite counts as four grades of 1."""
    places = scoring.with_grade_summary(exported_places(spark, base))
    return places.select(F.col("idx").alias("unnamed_0"), "smileys_count", "smileys_average")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
GRADE_SUMMARY_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, {S.grade_count('smileys')} AS smileys_count,
       {S.grade_average('smileys')} AS smileys_average
FROM place_exports
"""


def missing_flags(spark: SparkSession, base: str) -> DataFrame:
    """0/1 flags for a missing price level and for missing usable grades."""
    places = scoring.with_grade_summary(exported_places(spark, base))
    return places.select(
        F.col("idx").alias("unnamed_0"),
        F.col("price_level_d").isNull().cast("int").alias("no_price"),
        F.col("smileys_average").isNull().cast("int").alias("no_smileys"),
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
MISSING_FLAGS_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, CAST({S.num('price_level')} IS NULL AS INTEGER) AS no_price,
       CAST({S.grade_average('smileys')} IS NULL AS INTEGER) AS no_smileys
FROM place_exports
"""


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Price level and grade average with NULLs replaced by the mean over popular places."""
    return scored_places(spark, base).select(
        "unnamed_0", "price_level_filled", "smileys_average_filled"
    )


# Every ranking input and derived column of the popular export rows, statistics over all of them.
_FEATURES = f"""
p AS (
  SELECT {S.whole('unnamed_0')} AS unnamed_0, ref, name, city_name, {S.num('rating')} AS r,
         {S.num('total_ratings')} AS n, {S.num('price_level')} AS pl, {S.grade_average('smileys')} AS g
  FROM place_exports WHERE {S.num('total_ratings')} > 2),
s1 AS (SELECT min(r) r0, max(r) r1, min(pl) p0, max(pl) p1, avg(pl) pm, min(g) g0, max(g) g1, avg(g) gm FROM p),
d AS (
  SELECT *, ln(n) AS w,
         coalesce(pl, pm) AS pl_filled, coalesce(g, gm) AS g_filled,
         p1 - (pl - p0) AS pt, g1 - (g - g0) AS gt,
         coalesce(p1 - (pl - p0), p1 + p0 - pm) AS ptf, coalesce(g1 - (g - g0), g1 + g0 - gm) AS gtf
  FROM p, s1),
e AS (SELECT *, r * w AS rw, pt * w AS pw, ptf * w AS pwf FROM d),
s2 AS (SELECT min(rw) rw0, max(rw) rw1, min(pw) pw0, max(pw) pw1, min(pwf) pwf0, max(pwf) pwf1 FROM e),
m AS (
  SELECT *,
    CASE WHEN r IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (r - r0) / (r1 - r0) END AS mr,
    CASE WHEN pt IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (pt - p0) / (p1 - p0) END AS mp,
    CASE WHEN gt IS NULL THEN NULL WHEN g1 = g0 THEN 0.0 ELSE (gt - g0) / (g1 - g0) END AS mq,
    CASE WHEN ptf IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (ptf - p0) / (p1 - p0) END AS mpf,
    CASE WHEN gtf IS NULL THEN NULL WHEN g1 = g0 THEN 0.0 ELSE (gtf - g0) / (g1 - g0) END AS mqf,
    CASE WHEN rw IS NULL THEN NULL WHEN rw1 = rw0 THEN 0.0 ELSE (rw - rw0) / (rw1 - rw0) END AS mrw,
    CASE WHEN pw IS NULL THEN NULL WHEN pw1 = pw0 THEN 0.0 ELSE (pw - pw0) / (pw1 - pw0) END AS mpw,
    CASE WHEN pwf IS NULL THEN NULL WHEN pwf1 = pwf0 THEN 0.0 ELSE (pwf - pwf0) / (pwf1 - pwf0) END AS mpwf
  FROM e, s2),
ranked AS (
  SELECT *,
    {S.mean_of_three('mr', 'mp', 'mq')} AS ranking_scaled,
    {S.mean_of_three('mr', 'mpf', 'mqf')} AS ranking_scaled_filled,
    {S.mean_of_three('mrw', 'mpw', 'mq')} AS ranking_weighted_scaled,
    {S.mean_of_three('mrw', 'mpwf', 'mqf')} AS ranking_weighted_scaled_filled
  FROM m)"""


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
IMPUTE_MEAN_SQL = f"""
WITH {_FEATURES}
SELECT unnamed_0, pl_filled AS price_level_filled, g_filled AS smileys_average_filled FROM ranked
"""


def reverse_scale(spark: SparkSession, base: str) -> DataFrame:
    """Price level and grade average reversed within their observed bounds."""
    return scored_places(spark, base).select(
        "unnamed_0",
        F.col("price_level_traversed").cast("double"),
        F.col("smileys_average_traversed").cast("double"),
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
REVERSE_SCALE_SQL = f"""
WITH {_FEATURES}
SELECT unnamed_0, pt AS price_level_traversed, gt AS smileys_average_traversed FROM ranked
"""


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Rating, rating count and price level scaled to [0, 1] over popular places."""
    places = popular(exported_places(spark, base))
    cols = {"rating": "rating_d", "total_ratings": "total_ratings_n", "price_level": "price_level_d"}
    stats = places.agg(
        *[F.min(F.col(v).cast("double")).alias(f"_{k}_lo") for k, v in cols.items()],
        *[F.max(F.col(v).cast("double")).alias(f"_{k}_hi") for k, v in cols.items()],
    )
    joined = places.crossJoin(F.broadcast(stats))
    return joined.select(
        F.col("idx").alias("unnamed_0"),
        *[
            scoring.scaled(F.col(v).cast("double"), F.col(f"_{k}_lo"), F.col(f"_{k}_hi")).alias(f"{k}_scaled")
            for k, v in cols.items()
        ],
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
MINMAX_SCALE_SQL = f"""
WITH p AS (
  SELECT {S.whole('unnamed_0')} AS unnamed_0, {S.num('rating')} AS r,
         CAST({S.whole('total_ratings')} AS DOUBLE) AS t, {S.num('price_level')} AS pl
  FROM place_exports WHERE {S.num('total_ratings')} > 2),
s AS (SELECT min(r) r0, max(r) r1, min(t) t0, max(t) t1, min(pl) p0, max(pl) p1 FROM p)
SELECT unnamed_0,
  CASE WHEN r IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (r - r0) / (r1 - r0) END AS rating_scaled,
  CASE WHEN t IS NULL THEN NULL WHEN t1 = t0 THEN 0.0 ELSE (t - t0) / (t1 - t0) END AS total_ratings_scaled,
  CASE WHEN pl IS NULL THEN NULL WHEN p1 = p0 THEN 0.0 ELSE (pl - p0) / (p1 - p0) END AS price_level_scaled
FROM p, s
"""


def popularity_weights(spark: SparkSession, base: str) -> DataFrame:
    """Log rating count, and rating and reversed price level weighted by it."""
    return scored_places(spark, base).select(
        "unnamed_0", "total_ratings_log", "rating_weighted", "price_weighted", "price_weighted_filled"
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
POPULARITY_WEIGHTS_SQL = f"""
WITH {_FEATURES}
SELECT unnamed_0, w AS total_ratings_log, rw AS rating_weighted, pw AS price_weighted, pwf AS price_weighted_filled
FROM ranked
"""


def ranking_features(spark: SparkSession, base: str) -> DataFrame:
    """All 26 derived ranking columns per popular place."""
    return scored_places(spark, base).select(
        "unnamed_0", "ref", "name", "city_name", "rating", "total_ratings", "price_level",
        *scoring.RANKING_COLUMNS,
    )


def place_rankings(spark: SparkSession, base: str) -> DataFrame:
    """The four composite scores per popular place."""
    return scored_places(spark, base).select(
        "unnamed_0",
        "ref",
        "city_name",
        "ranking_scaled",
        "ranking_scaled_filled",
        "ranking_weighted_scaled",
        "ranking_weighted_scaled_filled",
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
PLACE_RANKINGS_SQL = f"""
WITH {_FEATURES}
SELECT unnamed_0, ref, city_name, ranking_scaled, ranking_scaled_filled, ranking_weighted_scaled,
       ranking_weighted_scaled_filled
FROM ranked
"""


def top_places(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` best popular places by the filled and the weighted filled ranking."""
    return scoring.top_places(
        scored_places(spark, base), ["ranking_scaled_filled", "ranking_weighted_scaled_filled"], k
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
TOP_PLACES_SQL = f"""
WITH {_FEATURES},
stacked AS (
  SELECT 'ranking_scaled_filled' AS measure, unnamed_0, ref, name, ranking_scaled_filled AS value FROM ranked
  UNION ALL
  SELECT 'ranking_weighted_scaled_filled', unnamed_0, ref, name, ranking_weighted_scaled_filled FROM ranked)
SELECT * FROM (
  SELECT measure,
         CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, ref, unnamed_0) AS INTEGER) AS rank,
         unnamed_0, ref, name, value
  FROM stacked)
WHERE rank <= 5
"""


def city_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-city count, missing-value sums and 19 means of the ranking model."""
    return scoring.city_summary(scored_places(spark, base))


def city_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Cities ranked by the mean weighted, filled ranking of their popular places."""
    return scoring.city_ranking(scored_places(spark, base)).select(
        "city_name", "n_places", "score", "rank"
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
CITY_RANKING_SQL = f"""
WITH p AS (
  SELECT city_name, {S.num('rating')} AS r, {S.num('total_ratings')} AS n,
         {S.num('price_level')} AS pl, {S.grade_average('smileys')} AS g
  FROM place_exports WHERE {S.num('total_ratings')} > 2),
s1 AS (SELECT min(r) r0, max(r) r1, min(pl) p0, max(pl) p1, avg(pl) pm, min(g) g0, max(g) g1, avg(g) gm FROM p),
d AS (
  SELECT city_name, r * ln(n) AS rw,
         coalesce(p1 - (pl - p0), p1 + p0 - pm) * ln(n) AS pwf,
         coalesce(g1 - (g - g0), g1 + g0 - gm) AS qf, g0, g1
  FROM p, s1),
s2 AS (SELECT min(rw) rw0, max(rw) rw1, min(pwf) pw0, max(pwf) pw1 FROM d),
m AS (
  SELECT city_name,
    CASE WHEN rw IS NULL THEN NULL WHEN rw1 = rw0 THEN 0.0 ELSE (rw - rw0) / (rw1 - rw0) END AS a,
    CASE WHEN pwf IS NULL THEN NULL WHEN pw1 = pw0 THEN 0.0 ELSE (pwf - pw0) / (pw1 - pw0) END AS b,
    CASE WHEN qf IS NULL THEN NULL WHEN g1 = g0 THEN 0.0 ELSE (qf - g0) / (g1 - g0) END AS c
  FROM d, s2),
sc AS (
  SELECT city_name,
    CASE WHEN a IS NULL AND b IS NULL AND c IS NULL THEN NULL
         ELSE (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0))
              / ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT) END AS s
  FROM m),
agg AS (SELECT city_name, count(*) AS n_places, avg(s) AS score FROM sc WHERE city_name IS NOT NULL GROUP BY city_name)
SELECT city_name, n_places, score,
       CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, city_name) AS INTEGER) AS rank
FROM agg
"""


def city_hygiene(spark: SparkSession, base: str) -> DataFrame:
    """Per city: popular places, places without a grade average, and the mean grade average."""
    places = scoring.with_grade_summary(popular(exported_places(spark, base)))
    return (
        places.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(
            F.count(F.lit(1)).alias("n_places"),
            F.count_if(F.col("smileys_average").isNull()).alias("no_smileys"),
            F.avg("smileys_average").alias("smileys_average"),
        )
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
CITY_HYGIENE_SQL = f"""
WITH p AS (SELECT city_name, {S.grade_average('smileys')} AS g
           FROM place_exports WHERE {S.num('total_ratings')} > 2 AND city_name IS NOT NULL)
SELECT city_name, count(*) AS n_places, count(*) FILTER (WHERE g IS NULL) AS no_smileys,
       avg(g) AS smileys_average
FROM p GROUP BY city_name
"""


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric columns.

    One aggregate pass computes every statistic of every column; ``percentile`` is
    exact with linear interpolation (1, 2, 3, 4 give 1.75, 2.5, 3.25). Its buffer maps
    each distinct value to a count, combined per task before the final merge, so its size
    follows the distinct values (ratings on a 0.1 grid, five price levels, whole rating
    counts), not the number of rows.
    """
    places = popular(exported_places(spark, base))
    cols = {"rating": "rating_d", "total_ratings": "total_ratings_n", "price_level": "price_level_d"}
    aggs = []
    for k, v in cols.items():
        x = F.col(v).cast("double")
        aggs += [
            F.struct(
                F.lit(k).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.percentile(x, F.lit(0.25)).alias("q25"),
                F.percentile(x, F.lit(0.5)).alias("q50"),
                F.percentile(x, F.lit(0.75)).alias("q75"),
                F.max(x).alias("max"),
            ).alias(k)
        ]
    one_row = places.agg(*aggs)
    return one_row.select(F.explode(F.array(*[F.col(k) for k in cols])).alias("s")).select("s.*")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DESCRIBE_NUMERIC_SQL = f"""
WITH p AS (
  SELECT {S.num('rating')} AS rating, CAST({S.whole('total_ratings')} AS DOUBLE) AS total_ratings,
         {S.num('price_level')} AS price_level
  FROM place_exports WHERE {S.num('total_ratings')} > 2),
u AS (UNPIVOT p ON rating, total_ratings, price_level INTO NAME "column" VALUE v)
SELECT c."column", count(u.v) AS count, avg(u.v) AS mean, stddev_samp(u.v) AS std, min(u.v) AS min,
       quantile_cont(u.v, 0.25) AS q25, quantile_cont(u.v, 0.5) AS q50, quantile_cont(u.v, 0.75) AS q75,
       max(u.v) AS max
FROM (VALUES ('rating'), ('total_ratings'), ('price_level')) c("column")
LEFT JOIN u ON u."column" = c."column"
GROUP BY c."column"
"""


def describe_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, bounds and quartiles of all 26 ranking columns over popular places."""
    return column_statistics(scored_places(spark, base), scoring.RANKING_COLUMNS)


def renumber_rows(spark: SparkSession, base: str) -> DataFrame:
    """Number popular places from 0 in export order, keeping the old position as ``index``."""
    places = popular(exported_places(spark, base)).select(F.col("idx").alias("index"))
    from placelens.operators.ordering import renumber

    return renumber(places, "index", "row_no").select("index", "row_no")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
RENUMBER_ROWS_SQL = f"""
SELECT {S.whole('unnamed_0')} AS index,
       row_number() OVER (ORDER BY {S.num('unnamed_0')}) - 1 AS row_no
FROM place_exports WHERE {S.num('total_ratings')} > 2
"""


def slice_rows(spark: SparkSession, base: str, start: int = 200, stop: int = 250) -> DataFrame:
    """Rows ``start <= position < stop`` of the export in its original order."""
    from placelens.operators.ordering import positional_slice

    places = exported_places(spark, base).select(F.col("idx").alias("unnamed_0"), "ref", "name")
    return positional_slice(places, "unnamed_0", start, stop).select("position", "unnamed_0", "ref", "name")


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
SLICE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {S.num('unnamed_0')}) - 1 AS position,
         {S.whole('unnamed_0')} AS unnamed_0, ref, name
  FROM place_exports)
WHERE position >= 200 AND position < 250
"""


def places_without_grades(spark: SparkSession, base: str) -> DataFrame:
    """Name and address of exported places whose grade list is missing."""
    return exported_places(spark, base).filter(F.col("smileys").isNull()).select(
        F.col("idx").alias("unnamed_0"), "name", "address"
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
PLACES_WITHOUT_GRADES_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, name, address FROM place_exports WHERE smileys IS NULL
"""


def places_with_counts(spark: SparkSession, base: str) -> DataFrame:
    """Name and address of exported places that have a rating count."""
    return exported_places(spark, base).filter(F.col("total_ratings_n").isNotNull()).select(
        F.col("idx").alias("unnamed_0"), "name", "address", F.col("total_ratings_n").alias("total_ratings")
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
PLACES_WITH_COUNTS_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, name, address, {S.whole('total_ratings')} AS total_ratings
FROM place_exports WHERE {S.num('total_ratings')} IS NOT NULL
"""


def address_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Places whose short and formatted addresses differ; a missing side counts as different."""
    same = F.col("address") == F.col("formatted_address")
    return exported_places(spark, base).filter(F.coalesce(~same, F.lit(True))).select(
        F.col("idx").alias("unnamed_0"), "name", "address", "formatted_address"
    )


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
ADDRESS_MISMATCHES_SQL = f"""
SELECT {S.whole('unnamed_0')} AS unnamed_0, name, address, formatted_address
FROM place_exports WHERE address IS DISTINCT FROM formatted_address OR address IS NULL
"""


def distinct_cities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL city names of the exported places."""
    return exported_places(spark, base).select("city_name").filter(F.col("city_name").isNotNull()).distinct()


# Reference SQL (DuckDB, over the tables as views) stating what the job above returns.
DISTINCT_CITIES_SQL = """
SELECT DISTINCT city_name FROM place_exports WHERE city_name IS NOT NULL
"""


def conform_types(spark: SparkSession, base: str) -> DataFrame:
    """The export with repaired column types."""
    from placelens.sources.exports import conform_types as conform

    return conform(read_table(spark, base, "place_exports")).select(
        "unnamed_0", "cvr_number", "total_ratings", "rating", "price_level", "postal_code"
    )


def restore_nested(spark: SparkSession, base: str) -> DataFrame:
    """Typed coordinates, types, opening hours and grades from the export's literal text."""
    from placelens.sources.exports import restore_nested as restore

    return restore(read_table(spark, base, "place_exports"))
