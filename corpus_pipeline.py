"""From raw documents to training files: filter, drop near copies and leaks, mix, encode.

Each stage takes what the one before kept, written as Parquet, and returns documents;
the last returns one row per document of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.llm import contamination, jaccard_join, mixing, quality, token_files
from placelens.llm.encoding import tokenizer_path
from placelens.llm.tables import persisted, read_table
from placelens.sources.sinks import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality.judged(docs.withColumn("stratum", F.col("lang")), read_table(spark, sf_dir, "labels"))
    return docs.join(persisted(spark, verdicts.filter("not kept").select("doc_id"), "rejected"), "doc_id", "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = jaccard_join.near_duplicate_groups(docs)
    return docs.join(persisted(spark, groups.filter("doc_id <> component_id").select("doc_id"), "copies"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(persisted(spark, found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; a repeat gets an id of its own behind all others.

    Copy ``k`` of a document has the id ``doc_id + k * (largest id - smallest id + 1)``.
    """
    mixed = mixing.mixture(mixing.weighted_documents(docs)).filter("copies > 0").select("doc_id", "copies")
    span = docs.agg((F.max("doc_id") - F.min("doc_id") + 1).alias("span")).first()["span"] or 1
    repeated = docs.join(persisted(spark, mixed, "mix"), "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return repeated.withColumn("doc_id", F.col("doc_id") + F.col("copy") * span).select(*docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and list them from there."""
    path = token_files.write_token_files(docs, work_dir(spark, "tokens"), tokenizer_path(token_files.TOKENIZER))
    return token_files.token_documents(spark, path, digest=True)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = persisted(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
