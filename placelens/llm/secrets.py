"""Finding secrets in texts: known patterns, and strings that pass tests of randomness.

Known kinds are found by pattern. Beyond those, every long string of letters and digits is
measured against the alphabet of its likely encoding: chi-squared distance from uniform use
of the alphabet, runs above and below its middle, and serial correlation. Random strings
stay near zero on all three; words, names and paths do not. How near is near enough depends
on length, so each string is paired with a decoy, prose of the same length from beside it,
measured the same way. Per length band the loosest threshold is used at which decoys
make up no more than ``FALSE_SHARE`` of what it accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.tables import persisted, read_table

# Kind, pattern, and the least length (of group 2 for assignments, of the whole match otherwise).
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Encodings from narrow to wide: the strings they cover and their alphabets in order.
ENCODINGS = (
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_+/"),
)
FALSE_SHARE = 0.05
LENGTH_BANDS = (28, 40, 64)
SCORE_STEPS = 60


def found_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as ``array<struct<at, to, value>>`` in characters, ``to`` exclusive.

    The pieces between matches give the positions; texts without a match are scanned once.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<at:int,to:int,value:string>>")
    gaps = F.split(text, pattern, -1)

    def step(acc: Column, pair: Column) -> Column:
        at = acc["at"] + F.length(pair["gap"])
        to = at + F.length(pair["value"])
        return F.struct(to.alias("at"), F.array_append(acc["list"], F.struct(at.alias("at"), to.alias("to"), pair["value"].alias("value"))).alias("list"))

    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"))
    listed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("list")), step)["list"]
    return F.when(text.rlike(pattern), listed).otherwise(none)


def _of_kind(found: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(found, lambda x: F.struct(x["at"].alias("at"), F.lit(number).alias("kind"), x["to"].alias("to")))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["at"], x["to"])), ",")


def randomness(value: Column) -> Column:
    """How far a string is from random use of its encoding's alphabet: near 3 for random ones, more for others.

    Sum of the squares of three scores that are about standard normal for random strings; only an
    excess of the chi-squared distance counts.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    parts = F.struct(F.filter(F.split(value, ""), lambda c: c != "").alias("chars"), alphabet.alias("alphabet"))

    def scored(x: Column) -> Column:
        n, k = F.size(x["chars"]), F.length(x["alphabet"])
        codes = F.transform(x["chars"], lambda c: F.instr(x["alphabet"], c) - 1)
        return F.struct(n.alias("n"), k.alias("k"), codes.alias("codes"))

    def tested(x: Column) -> Column:
        n, k, codes = x["n"], x["k"], x["codes"]
        number = lambda start, f, over: F.aggregate(over, F.lit(start), f)
        squares = number(0.0, lambda acc, c: acc + F.pow(F.size(F.filter(codes, lambda y: y == c)), F.lit(2)), F.array_distinct(codes))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        steps = F.sequence(F.lit(1), n - 1)
        high = lambda i: F.get(codes, i) * 2 >= k
        runs = number(0.0, lambda acc, i: acc + F.when(high(i) != high(i - 1), 1.0).otherwise(0.0), steps)
        runs = (runs - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle = (k - 1) / 2
        serial = number(0.0, lambda acc, i: acc + (F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle), steps)
        serial = serial / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + runs * runs + serial * serial

    once = lambda x, f: F.get(F.transform(F.array(x), f), 0)  # names a value that is used many times
    return F.when(F.length(value) >= 2, once(once(parts, scored), tested))


def _candidates(docs: DataFrame) -> DataFrame:
    """Long strings with digits and letters outside the known spans, each with its decoy's score."""
    apart = lambda x: ~F.exists("known", lambda y: (y["at"] < x["to"]) & (x["at"] < y["to"]))
    mixed = lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
    raw = F.filter(found_spans(F.col("text"), CANDIDATE), lambda x: mixed(x) & apart(x))

    def measured(x: Column) -> Column:
        size = x["to"] - x["at"]
        begin = F.greatest(F.lit(1), x["at"] + 1 - 3 * size)
        before = F.substring(F.col("text"), begin, x["at"] + 1 - begin)
        beside = F.concat(before, F.substring(F.col("text"), x["to"] + 1, 3 * size))
        decoy = F.substring(F.regexp_replace(F.lower(beside), "[^a-z]+", ""), F.lit(1), size)
        band = sum((F.when(size >= b, 1).otherwise(0) for b in LENGTH_BANDS), F.lit(0))
        step = lambda v: F.least(F.floor(randomness(v)), F.lit(SCORE_STEPS)).cast("int")
        return F.struct(x["at"].alias("at"), x["to"].alias("to"), band.alias("band"), step(x["value"]).alias("score"), F.when(F.length(decoy) == size, step(decoy)).alias("decoy"))

    return docs.withColumn("raw", raw).withColumn("candidates", F.transform("raw", measured)).drop("raw")


def _thresholds(found: DataFrame) -> DataFrame:
    """One row: for each length band the highest accepted score, or -1 where none keeps decoys rare."""
    rows = found.select(F.explode("candidates").alias("c")).select("c.band", "c.score", "c.decoy").filter("decoy is not null")
    per_step = rows.groupBy("band", "score", "decoy").agg(F.count("*").alias("n"))
    steps = per_step.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(SCORE_STEPS - 1))))
    counted = steps.groupBy("band", "step").agg(
        F.sum(F.when(F.col("score") <= F.col("step"), F.col("n")).otherwise(0)).alias("taken"),
        F.sum(F.when(F.col("decoy") <= F.col("step"), F.col("n")).otherwise(0)).alias("false"),
    )
    good = counted.filter((F.col("false") + 1) <= FALSE_SHARE * F.col("taken")).groupBy("band").agg(F.max("step").alias("step"))
    bands = [F.coalesce(F.max(F.when(F.col("band") == b, F.col("step"))), F.lit(-1)) for b in range(len(LENGTH_BANDS) + 1)]
    return good.agg(F.array(*bands).alias("limits"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every text of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_assign, n_access, n_hex, base_spans, spans``; the span lists are strings of
    ``kind:start:end``, comma-joined in order, in characters, end exclusive. ``spans`` adds kind ``random``. A missing
    text has none. Repeated rows are judged alike.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_enough = lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= ASSIGN_LEAST
    rows = rows.withColumns(
        {
            "assign": _of_kind(F.filter(found_spans(F.col("text"), ASSIGN), long_enough), "assign"),
            "access": _of_kind(found_spans(F.col("text"), ACCESS), "access"),
            "hex": _of_kind(found_spans(F.col("text"), HEX), "hex"),
        }
    ).withColumn("known", F.concat("assign", "access", "hex"))
    count = lambda c: F.size(c).cast("bigint").alias(f"n_{c}")
    found = _candidates(rows).select("doc_id", count("assign"), count("access"), count("hex"), "known", "candidates")
    found = persisted(docs.sparkSession, found, "secret_spans")
    limits = persisted(docs.sparkSession, _thresholds(found), "thresholds")
    more = F.filter("candidates", lambda c: c["score"] <= F.get("limits", c["band"]))
    spans = F.concat("known", _of_kind(more, "random"))
    joined = found.crossJoin(F.broadcast(limits))  # a single row
    return joined.select("doc_id", "n_assign", "n_access", "n_hex", _joined(F.col("known")).alias("base_spans"), _joined(spans).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, with a digest of those of known kinds."""
    found = secret_spans(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
