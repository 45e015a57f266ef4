"""Readers for landed tables and JSON body parsing.

Every landed table is one Parquet dataset per name under a base folder. JSON
bodies are parsed with ``from_json`` against fixed schemas; a body that is not a
JSON object lands in the ``_corrupt`` field so callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    _parse_datatype_string,
)

from placelens.functions.values import once

NEARBY_BODY_SCHEMA = (
    "next_page_token string, status string, "
    "results array<struct<place_id: string, reference: string, name: string, vicinity: string, "
    "geometry: struct<location: struct<lat: double, lng: double>>, rating: double, "
    "user_ratings_total: bigint, types: array<string>, price_level: int, business_status: string>>, "
    "_corrupt string"
)

DETAIL_BODY_SCHEMA = (
    "status string, "
    "result struct<place_id: string, reference: string, name: string, business_status: string, "
    "formatted_address: string, formatted_phone_number: string, price_level: int, website: string, "
    "opening_hours: struct<periods: array<struct<open: struct<day: int, time: string>, "
    "close: struct<day: int, time: string>>>>, "
    "reviews: array<struct<author_name: string, language: string, rating: int, time: bigint, text: string>>>, "
    "_corrupt string"
)

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _lenient(kind: DataType) -> DataType:
    """The same layout with text in place of numbers, so that no value's type can spoil its body."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _lenient(f.dataType)) for f in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_lenient(kind.elementType))
    return StringType()


def _typed(value: Column, kind: DataType) -> Column:
    """Turn the texts of a leniently parsed value into the wanted types; what does not fit becomes NULL."""
    if isinstance(kind, StructType):
        fields = F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, ArrayType):
        return value if isinstance(kind.elementType, StringType) else F.transform(value, lambda x: _typed(x, kind.elementType))
    if isinstance(kind, StringType):
        return value
    return value.try_cast(kind) if isinstance(kind, DoubleType) else F.coalesce(value.try_cast(kind), value.try_cast("double").try_cast(kind))


def parse_body(body: Column, schema: str) -> Column:
    """Parse a JSON body; one that is blank, truncated or not an object sets ``_corrupt``.

    Numbers are read from any form (``12``, ``12.0``, ``"12"``); a field of another type is NULL by itself.
    """
    kind = _parse_datatype_string(schema)
    whole = F.coalesce(body.rlike(r"^\s*\{(?s:.*)\}\s*$"), F.lit(False))
    spoiled = F.struct(*[(body if f.name == "_corrupt" else F.lit(None).cast(f.dataType)).alias(f.name) for f in kind])
    return F.when(whole, once(F.from_json(body, _lenient(kind), _JSON_OPTIONS), lambda doc: _typed(doc, kind))).otherwise(spoiled)


# Rows of (page, instant, body id, rank) sent to every task when repeated landings tie on time.
MAX_SHIPPED_TIES = 1_000_000


def _body_id(body: Column) -> Column:
    """Identity of a body text: two independent 64- and 32-bit hashes, and whether it is NULL."""
    return F.struct(body.isNull().alias("n"), F.xxhash64(body).alias("h1"), F.hash(body).alias("h2"))


def _landing_key(body_rank: Column) -> Column:
    """Landing key: a missing time sorts after every time, then time, then body rank."""
    return F.struct(
        F.col("fetched_at").isNull().alias("no_time"), F.col("fetched_at").alias("time"), body_rank.alias("body_rank")
    )


def landing_order(responses: DataFrame, max_shipped: int = MAX_SHIPPED_TIES) -> DataFrame:
    """Add ``landing``: a key ordering the repeated landings of one page.

    Landings of one (cell_seq, page_no) are ordered by ``fetched_at``, then by body text;
    identical copies get equal keys and are interchangeable. The key is
    ``struct(no_time, time, body_rank)``: a missing time sorts after every time, and
    ``body_rank`` is 0 unless different bodies landed for the page at the same instant,
    and then the 0-based rank of the body among them (a missing body last). Keys are only
    ever compared within one page.

    Nothing is sorted by body text except the rare tied rows: ties are found by a partial
    aggregate of body identities (a 64-bit and a 32-bit hash) per (page, instant), their
    ranks come from a window over the tied rows only, and the ranks reach the rows through
    a broadcast join when their counted number is at most ``max_shipped`` (a shuffle join
    otherwise).
    """
    group = ["cell_seq", "page_no", "fetched_at"]
    keyed = responses.withColumn("_bid", _body_id(F.col("body")))
    tied = (
        keyed.groupBy(*group)
        .agg(F.min("_bid").alias("_lo"), F.max("_bid").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select(*[F.col(c).alias(f"_t_{c}") for c in group])
    )
    n_tied = tied.count()
    if n_tied == 0:
        return keyed.withColumn("landing", _landing_key(F.lit(0))).drop("_bid")
    tied = F.broadcast(tied) if n_tied <= max_shipped else tied
    in_tie = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in group]
    bodies = (
        keyed.join(tied, in_tie, "left_semi")
        .groupBy(*group, "_bid")
        .agg(F.min("body").alias("_body"))
    )
    # Partitioned by page and instant: only bodies landed for one page at one instant meet here.
    w = Window.partitionBy(*group).orderBy(F.asc_nulls_last("_body"))
    ranks = bodies.select(
        *[F.col(c).alias(f"_r_{c}") for c in group],
        F.col("_bid").alias("_r_bid"),
        (F.dense_rank().over(w) - 1).alias("_rank"),
    )
    if ranks.count() <= max_shipped:
        ranks = F.broadcast(ranks)
    # Null-safe on the page and instant, so rows with a missing time or page still find their rank.
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in group] + [F.col("_bid") == F.col("_r_bid")]
    joined = keyed.join(ranks, cond, "left")
    return joined.withColumn("landing", _landing_key(F.coalesce("_rank", F.lit(0)))).drop(
        "_bid", "_rank", "_r_bid", *[f"_r_{c}" for c in group]
    )


def parsed_nearby(responses: DataFrame) -> DataFrame:
    """Nearby-search landings with their order key, the parsed body in ``doc`` and a ``parsed`` flag."""
    doc = parse_body(F.col("body"), NEARBY_BODY_SCHEMA)
    return landing_order(responses).withColumn("doc", doc).withColumn(
        "parsed", F.col("doc._corrupt").isNull() & F.col("body").isNotNull()
    )


def parsed_details(responses: DataFrame) -> DataFrame:
    """Detail responses with the parsed body in ``doc`` and a ``parsed`` flag."""
    doc = parse_body(F.col("body"), DETAIL_BODY_SCHEMA)
    return responses.withColumn("doc", doc).withColumn(
        "parsed", F.col("doc._corrupt").isNull() & F.col("body").isNotNull()
    )


def quarantine(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose body did not parse, with their keys and the raw body, for later inspection."""
    return parsed.filter(~F.col("parsed")).select(*keys, "body")
