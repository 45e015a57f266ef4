"""Quality rules whose cutoffs are chosen with a guarantee on how many good documents they reject.

Each rule measures a share between 0 and 1 (symbols, capitals, repeated lines, repeated
words). Labelled documents say how many good ones a cutoff would reject. A cutoff is
*safe* in a stratum when the exact binomial test rules out, at the wanted confidence,
that the true share of rejected good documents exceeds the risk. The confidence is divided by the
number of strata, rules and cutoffs tried (Bonferroni), so it holds for all choices together.
Of the safe cutoffs the one that best separates bad from good labels is used; a stratum
with too few labels to prove anything gets no cutoff and keeps its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm.tables import persisted, read_table

RISK = 0.01
CONFIDENCE = 0.95
STEPS = 100
SPACE = r"[\x20\x09-\x0D]+"
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in runs of three that occur twice or more in their text."""
    runs = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - 2),
            lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i), F.get("words", i + 1)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    ranked = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))),
    )
    same = lambda x, i: F.coalesce(F.get("ranked", i)["run"] == x["run"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
    )["n"]
    staged = docs.withColumn("runs", runs).withColumn("ranked", ranked).withColumn("places", places)
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("runs", "ranked", "places")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every text: ``doc_id, stratum`` and one bigint column per count.

    Words are runs of characters other than ASCII white space. A missing text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "stratum", text.alias("text")).withColumns(
        {
            "words": F.array_remove(F.split("text", SPACE), ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": without(r"[#*$%&|<>]+"),
        "n_capitals": without(r"\p{Lu}+"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    counted = rows.withColumns({name: count.cast("bigint") for name, count in counts.items()}).drop("text", "lines")
    return _repeated_words(counted).drop("words")


def base_failed() -> Column:
    """Too short to judge, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _steps() -> list[Column]:
    """Each rule's share, in whole steps."""
    share = lambda part, whole: F.floor(F.coalesce(F.try_divide(part, whole), F.lit(0.0)) * STEPS).cast("int")
    return [share(F.col(part), F.col(whole)).alias(rule) for rule, (part, whole) in RULES.items()]


def _most_rejected(good: Column, tries: Column, risk: float, confidence: float) -> Column:
    """The largest number of rejected good documents that still proves the risk, or -1.

    Adds up binomial probabilities P(X = i), X ~ B(good, risk), for as long as their sum stays below the
    error allowed to one try. The sum runs to about ``good * risk`` terms at most.
    """
    start = good * F.log1p(F.lit(-risk))
    odds = F.log(F.lit(risk / (1 - risk)))
    allowed = F.lit(1 - confidence) / tries
    begin = F.struct(start.alias("log_p"), F.lit(0.0).alias("sum"), F.lit(-1).cast("bigint").alias("most"))

    def add(acc: Column, i: Column) -> Column:
        total = acc["sum"] + F.exp(acc["log_p"])
        following = acc["log_p"] + F.log((good - i + 1e-300) / (i + 1)) + odds
        return F.struct(following.alias("log_p"), total.alias("sum"), F.when(total <= allowed, i).otherwise(acc["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.floor(good * risk).cast("bigint")), begin, add)["most"]


def safe_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """Per stratum a struct column for each rule: the step from which it rejects, or null for never.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored). Documents that the fixed
    rules reject anyway take no part.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = measures.filter(~base_failed()).select("doc_id", "stratum", *_steps()).join(known, "doc_id")
    long = rows.unpivot(["stratum", "quality"], list(RULES), "rule", "step")
    counts = long.groupBy("stratum", "rule", "step").agg(
        F.sum("quality").cast("bigint").alias("good"), F.sum(1 - F.col("quality")).cast("bigint").alias("bad")
    )
    # At most STEPS + 1 rows per stratum and rule, so the lists below are short.
    listed = counts.groupBy("stratum", "rule").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"), F.collect_list(F.struct("step", "good", "bad")).alias("steps")
    )
    strata = listed.agg(F.count_distinct(F.coalesce("stratum", F.lit("")), "rule").alias("n"))
    listed = listed.crossJoin(F.broadcast(strata)).withColumn("most", _most_rejected(F.col("all_good"), F.col("n") * STEPS, risk, confidence))
    total = lambda name, step: F.aggregate(
        "steps", F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["step"] >= step, x[name]).otherwise(0)
    )
    tried = listed.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS)))).select(
        "stratum", "rule", "step", "most", "all_good", "all_bad", total("good", F.col("step")).alias("good"), total("bad", F.col("step")).alias("bad")
    )
    gain = F.col("bad") / F.col("all_bad") - F.col("good") / F.col("all_good")
    safe = tried.filter((F.col("good") <= F.col("most")) & (F.col("bad") > 0)).withColumn("gain", gain).filter("gain > 0")
    best = safe.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "step"))["step"].alias("step"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("step"))


def judged(docs: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> DataFrame:
    """``doc_id, stratum``, the counts, ``base_failed`` and ``kept`` of every document.

    ``docs`` has ``doc_id, text`` and ``stratum`` (a missing one is a stratum of its own). An empty label table
    leaves only the fixed rules.
    """
    measures = persisted(docs.sparkSession, text_measures(docs), "measures")
    cutoffs = safe_cutoffs(measures, labels, risk, confidence)
    cutoffs = cutoffs.select(F.col("stratum").alias("of"), *[F.col(rule).alias(f"{rule}_from") for rule in RULES])
    joined = measures.join(persisted(docs.sparkSession, cutoffs, "cutoffs"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    over = F.lit(False)
    for rule, step in zip(RULES, _steps()):
        over = over | F.coalesce(step >= F.col(f"{rule}_from"), F.lit(False))
    return joined.select(*measures.columns, base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs per language."""
    docs = read_table(spark, base, "documents").withColumn("stratum", F.col("lang"))
    verdicts = judged(docs, read_table(spark, base, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
