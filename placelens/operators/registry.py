"""Matching places with a whole registry: the most similar entry of a place's postal code.

A postal code can hold a large share of all places and entries, so every code is cut into cells. A cell
holds a bounded part of the code's places and a bounded part of its entries, and each place meets each entry in just one cell. Within
a cell most pairs are never scored: two texts share at most as many characters as their character counts have in
common, which bounds the score of a pair from above, and only pairs that could still beat the best score found are
compared. The rest is compared for many entries at once.

Most places are in the registry under their own name or address. Joins on these find an entry that is equal, which
settles the place, or one whose score the place's best entry has to reach in every cell.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.similarity import ratio, ratio_col
from placelens.runtime import ship_package
from placelens.sources import sinks

CELL_ROWS = 2000
BUCKETS = 32  # characters are counted in so many classes, which can only raise the bound
PATTERN_LENGTH, TEXT_LENGTH = 64, 256  # longer texts are compared one by one
FIRST = 16  # entries compared before others are ruled out; so few are compared faster one by one
ROUNDED_LENGTH = 100  # from here on, different texts can have a ratio of 100

ENTRY = ["url", "candidate_name", "candidate_address"]


def postal_code(address: Column) -> Column:
    """The first run of exactly four digits directly after ``', '``, or NULL."""
    return F.regexp_substr(address, F.lit(r"(?<=, )[0-9]{4}(?![0-9])"))


class Texts:
    """One text column of a cell's entries, ready to be compared with a place's text."""

    def __init__(self, texts: list[str | None]) -> None:
        self.texts = texts
        self.missing = np.array([t is None for t in texts])
        self.lengths = np.array([len(t or "") for t in texts])
        characters = np.array([ord(c) for t in texts for c in t or ""], np.int64)
        owner = np.repeat(np.arange(len(texts)), self.lengths)
        # No count and no sum of a text's counts is above its length, so the smallest type that holds the lengths will do.
        self.counts = np.zeros((BUCKETS, len(texts)), np.min_scalar_type(self.lengths.max(initial=0)))
        np.add.at(self.counts, (characters % BUCKETS, owner), 1)
        self.alphabet, codes = np.unique(characters, return_inverse=True)
        # One row per text, filled up with a code that no pattern has.
        width = min(int(self.lengths.max(initial=0)), TEXT_LENGTH)
        self.codes = np.full((len(texts), width), len(self.alphabet))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        fits = place < width
        self.codes[owner[fits], place[fits]] = codes[fits]

    def bounds(self, text: str | None) -> np.ndarray:
        """No ratio with ``text`` is higher."""
        if text is None:
            return np.zeros(len(self.texts))
        kind = self.counts.dtype
        own = np.bincount([ord(c) % BUCKETS for c in text], minlength=BUCKETS).clip(max=np.iinfo(kind).max).astype(kind)
        used = np.flatnonzero(own)
        common = np.minimum(self.counts[used], own[used, None]).sum(axis=0, dtype=kind)
        return self._ratios(text, common.astype(np.int64), slice(None))

    def _ratios(self, text: str, common: np.ndarray, at: object) -> np.ndarray:
        total = self.lengths[at] + len(text)
        found = np.rint(200 * common / np.maximum(total, 1))
        return np.where(self.missing[at], 0, np.where(total == 0, 100, found))

    def ratios(self, text: str | None, at: np.ndarray) -> np.ndarray:
        """The ratio of ``text`` with each entry in ``at``, from the longest common subsequences of all of them at once."""
        if text is None:
            return np.zeros(len(at))
        if len(at) <= FIRST or len(text) > PATTERN_LENGTH or self.lengths[at].max(initial=0) > TEXT_LENGTH:
            return np.array([ratio(text, self.texts[i]) for i in at], np.float64)
        masks = dict.fromkeys(text, 0)
        for i, c in enumerate(text):
            masks[c] |= 1 << i
        table = np.array([masks.get(chr(c), 0) for c in self.alphabet] + [0], np.uint64)
        rows = np.full(len(at), 2**64 - 1, np.uint64)
        for column in self.codes[at, : self.lengths[at].max(initial=0)].T:
            shared = rows & table[column]
            rows = (rows + shared) | (rows - shared)
        return self._ratios(text, np.bitwise_count(~rows & np.uint64((1 << len(text)) - 1)).astype(np.int64), at)


def best_of_cell(threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For two tables of a cell, the best entry above ``threshold`` of each place; ties go to the smallest entry.

    Entries whose two ratios add up to less than a place's ``least`` may be left out.
    """

    def run(places: pa.Table, entries: pa.Table) -> pa.Table:
        first_missing = lambda e: [(x is not None, x or "") for x in e]
        rows = sorted(zip(*(entries[c].to_pylist() for c in [*ENTRY, "lower_name", "lower_address"])), key=first_missing)
        names, addresses = Texts([r[3] for r in rows]), Texts([r[4] for r in rows])
        found = []
        for place_id, name, address, least in zip(*(places[c].to_pylist() for c in ("place_id", "name", "address", "least"))) if rows else ():
            most_name = names.bounds(name)
            most = most_name + addresses.bounds(address)
            least = max(least, np.nextafter(2 * threshold, 999))
            open_ = np.flatnonzero(most >= least)
            if len(open_) > FIRST:
                likely = open_[np.argpartition(-most[open_], FIRST - 1)[:FIRST]]
                least = max(least, (names.ratios(name, likely) + addresses.ratios(address, likely)).max())
                open_ = open_[most[open_] >= least]
            # The address alone rules out most entries, so few names are compared.
            scores = addresses.ratios(address, open_)
            reach = scores + most_name[open_] >= least
            open_, scores = open_[reach], scores[reach]
            if len(open_):
                scores = scores + names.ratios(name, open_)
                top = int(scores.argmax())
                if scores[top] >= least:
                    found.append((place_id, scores[top] / 2, *rows[open_[top]][:3]))
        columns = list(zip(*found)) or [[]] * 5
        kinds = [places.schema.field("place_id").type, pa.float64(), pa.string(), pa.string(), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["place_id", "score", *ENTRY])

    return run


def _with_least(places: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``least``, the sum of both ratios that some entry of the place's code reaches, and ``equal``, the smallest equal entry."""
    entry = F.min(F.struct(*ENTRY))
    equal = entries.groupBy(F.col("lower_name").alias("name"), F.col("lower_address").alias("address")).agg(entry.alias("equal"))
    named = entries.groupBy("code", F.col("lower_name").alias("name")).agg(F.min("lower_address").alias("_address"))
    housed = entries.groupBy(F.col("lower_address").alias("address")).agg(F.min("lower_name").alias("_name"))
    joined = places.join(equal, ["name", "address"], "left").join(named, ["code", "name"], "left").join(housed, "address", "left")
    # An equal text has a ratio of 100.
    by_name = F.when(F.col("_address").isNotNull(), 100 + ratio_col(F.col("address"), F.col("_address")))
    by_address = F.when(F.col("_name").isNotNull(), 100 + ratio_col(F.col("name"), F.col("_name")))
    return joined.select(*places.columns, "equal", F.coalesce(F.greatest(by_name, by_address), F.lit(0)).alias("least"))


def best_entries(places: DataFrame, entries: DataFrame, threshold: float = 50, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``place_id, score, url, candidate_name, candidate_address``: each place's most similar entry of its postal code.

    ``places`` has ``place_id, name, address``; ``entries`` has ``url, candidate_name, candidate_address``, repeats allowed. The score
    is the mean of name and address similarity in lower case. A place without an entry above ``threshold`` gives no row.
    """
    spark = places.sparkSession
    ship_package(spark)
    left = places.select("place_id", F.lower("name").alias("name"), F.lower("address").alias("address"), postal_code(F.col("address")).alias("code"))
    right = entries.select(*ENTRY).distinct().withColumns(
        {"lower_name": F.lower("candidate_name"), "lower_address": F.lower("candidate_address"), "code": postal_code(F.col("candidate_address"))}
    )
    right = sinks.persisted(spark, right.filter(F.col("code").isNotNull()), "registry_entries")
    left = sinks.persisted(spark, _with_least(left.filter(F.col("code").isNotNull()), right), "places_with_least")
    short = (F.length("name") < ROUNDED_LENGTH) & (F.length("address") < ROUNDED_LENGTH)
    settled = F.col("equal").isNotNull() & short & F.lit(threshold < 100)
    equal = left.filter(settled).select("place_id", F.lit(100.0).alias("score"), "equal.*")
    left = left.filter(~F.coalesce(settled, F.lit(False))).drop("equal")
    parts = lambda df, name: df.groupBy("code").agg(F.ceil(F.count("*") / cell_rows).alias(name))
    # A code has four digits, so there are at most 10,000.
    codes = F.broadcast(parts(left, "place_parts").join(parts(right, "entry_parts"), "code"))

    def dealt(df: DataFrame, own: str, other: str, *key: str) -> DataFrame:
        """Each row in one part of its own kind, and in all parts of the other kind."""
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")
        return df.join(codes, "code").select(*df.columns, F.pmod(F.xxhash64(*key), F.col(f"{own}_parts")).alias(f"{own}_part"), every)

    left, right = dealt(left, "place", "entry", "place_id"), dealt(right, "entry", "place", *ENTRY)
    cell = ["code", "place_part", "entry_part"]
    kind = places.schema["place_id"].dataType.simpleString()
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        best_of_cell(threshold), f"place_id {kind}, score double, url string, candidate_name string, candidate_address string"
    )
    best = found.unionByName(equal).groupBy("place_id").agg(F.min(F.struct((-F.col("score")).alias("down"), *ENTRY)).alias("best"))
    return best.select("place_id", (-F.col("best.down")).alias("score"), *[F.col(f"best.{c}").alias(c) for c in ENTRY])
