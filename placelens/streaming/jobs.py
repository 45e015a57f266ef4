"""Restartable jobs: new places as pages land, linkage as a checkpointed stream, and resuming linkage.

All stream state and progress live in a checkpoint folder; a restarted run reads
it back, so no place is emitted twice and finished batches are not redone.
Batch outputs are written per batch id with overwrite, which makes a replayed
batch idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.values import postal_code_text, whole_number
from placelens.operators import ingest, linkage
from placelens.plans import linkage as link_jobs
from placelens.sources import sinks
from placelens.sources.landed import NEARBY_BODY_SCHEMA, parse_body, parsed_nearby, read_table


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _written_once(spark: SparkSession, folder: str, name: str, make) -> str:
    """The table ``name`` of ``folder``, written by the first run that completes it and kept by later ones."""
    def complete() -> list[str]:
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])

    found = complete()
    return found[0] if found else sinks.write_table(make(), f"{folder}/{name}-{uuid.uuid4().hex[:12]}")


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A landed table read as a file stream (a folder of Parquet files, or one file)."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def new_place_hits(responses: DataFrame) -> DataFrame:
    """Hits with a place id from parseable nearby pages (works on streams and batches)."""
    doc = parse_body(F.col("body"), NEARBY_BODY_SCHEMA)
    pages = responses.select("cell_seq", "page_no", doc.alias("doc")).filter(F.col("doc._corrupt").isNull())
    hits = pages.select("cell_seq", "page_no", F.explode("doc.results").alias("r"))
    return hits.select(
        F.col("r.place_id").alias("place_id"),
        F.col("r.reference").alias("ref"),
        F.col("r.name").alias("name"),
        "cell_seq",
        "page_no",
    ).filter(F.col("place_id").isNotNull())


def new_places_stream(
    spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Emit each discovered place once as nearby pages land; survives restarts.

    The de-duplication state (one entry per place id) is kept in ``checkpoint``; new
    places are appended to ``output``. Runs until all landed input is processed.
    """
    output = output or sinks.work_dir(spark, "new_places")
    checkpoint = checkpoint or output.rstrip("/") + "_checkpoint"
    places = new_place_hits(stream_table(spark, base, "nearby_responses")).dropDuplicates(["place_id"])
    query = (
        places.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("place_id string, ref string, name string, cell_seq bigint, page_no int").parquet(output)


def page_yield_stream(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """The yield of every landed search page, judging only pages that landed since the last run.

    Each batch appends its pages and the places they brought up to ``output``; a later batch leaves out what earlier ones hold. When
    pages land in order, the result is that of judging all pages together. A repeated landing of a page that was judged before changes nothing.
    """
    output = output or sinks.work_dir(spark, "page_yield")
    checkpoint = checkpoint or output.rstrip("/") + "_checkpoint"
    page_layout = "cell_seq bigint, page_no int, new_places bigint, has_token boolean, next_due boolean"

    def judge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession

        def earlier(name: str, layout: str) -> DataFrame:
            folder = f"{output}/{name}"
            if not _is_dir(s, folder):
                return s.createDataFrame([], layout)
            # A batch that is done again after a failure must not see what it wrote itself.
            return s.read.schema(f"{layout}, batch_id bigint").parquet(folder).filter(F.col("batch_id") < batch_id).drop("batch_id")

        parsed = parsed_nearby(batch.join(earlier("pages", page_layout), ["cell_seq", "page_no"], "left_anti"))
        pages = ingest.standing_pages(parsed)
        found = ingest.new_places(pages, ingest.nearby_hits(parsed)).select("place_id", "cell_seq", "page_no")
        fresh = found.join(earlier("places", "place_id string"), "place_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{output}/places/batch_id={batch_id}")
        judged = ingest.page_yield(pages, s.read.parquet(f"{output}/places/batch_id={batch_id}"))
        judged.drop("next_page_token").write.mode("overwrite").parquet(f"{output}/pages/batch_id={batch_id}")

    stream = stream_table(spark, base, "nearby_responses", files_per_batch)
    stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(page_layout).parquet(f"{output}/pages").select("cell_seq", "page_no", "new_places", "has_token", "next_due")


def enrich_stream(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    checkpoint: str | None = None,
    threshold: float = 50,
    files_per_batch: int = 8,
) -> DataFrame:
    """Inspection linkage as a restartable stream over located places.

    The places, the stopwords and the registry tables are frozen beside the
    checkpoint by the first run, so results depend neither on batch boundaries nor on restarts;
    a restart with the same ``output`` and ``checkpoint`` goes on where the last run ended. Each micro-batch of places is linked and written under its batch id.
    Every batch joins its places with the whole candidate table, so ``files_per_batch``
    trades progress granularity against repeated candidate scans.
    """
    root = sinks.work_dir(spark, "enrich")
    output = output or f"{root}/linked"
    checkpoint = checkpoint or f"{root}/checkpoint"
    located = lambda: link_jobs.located_search_keys(spark, base).select(
        "place_id", "ref", "name", "address", "postal_code", "city_name"
    )
    frozen = checkpoint.rstrip("/") + "_tables"
    places_path = _written_once(spark, frozen, "places", located)
    places = spark.read.parquet(places_path)
    stopwords_path = _written_once(spark, frozen, "stopwords", lambda: linkage.stopwords(places))
    candidates_path = _written_once(spark, frozen, "candidates", lambda: link_jobs.registry_candidates(spark, base))
    inspections_path = _written_once(spark, frozen, "inspections", lambda: link_jobs.inspections(spark, base, spark.read.parquet(candidates_path)))

    def link_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        named = linkage.with_clean_names(batch, s.read.parquet(stopwords_path), s.read.parquet(places_path))
        keys = linkage.with_match_keys(named, "address", "postal_code", "city_name")
        best = link_jobs.best_candidates(keys, s.read.parquet(candidates_path), threshold)
        linked = link_jobs.link_places(keys, best, s.read.parquet(inspections_path))
        linked.select(
            "place_id", "ref", "name", "query_text", "url", "score", "smileys", "cvr_number",
            F.col("checked").cast("int"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    stream = spark.readStream.schema(spark.read.parquet(places_path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(places_path)
    query = stream.writeStream.foreachBatch(link_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(output)


def resume_enrichment(spark: SparkSession, base: str, threshold: float = 50) -> DataFrame:
    """Continue linkage from an earlier export: checked rows are kept as they are (a failed
    match is not retried) and only unchecked places are linked, then marked checked."""
    from placelens.plans.ranking import exported_places

    exports = exported_places(spark, base)
    done = exports.filter(whole_number("checked_registry") == 1).select(
        F.col("idx").alias("unnamed_0"), "ref", "name",
        F.col("grades").alias("smileys"), F.col("cvr_number_n").alias("cvr_number"),
        F.lit(1).alias("checked_registry"), F.lit(False).alias("linked_now"),
    )
    todo = exports.filter(F.coalesce(whole_number("checked_registry"), F.lit(0)) != 1)
    # Stopwords and cities come from the whole export, checked rows included.
    pc = postal_code_text("postal_code")
    named = linkage.with_clean_names(
        todo.select(F.col("idx").alias("place_id"), "ref", "name", "address", pc.alias("pc"), "city_name"),
        linkage.stopwords(exports),
        exports,
    )
    keys = linkage.with_match_keys(named, "address", "pc", "city_name")
    best = link_jobs.best_candidates(keys, link_jobs.registry_candidates(spark, base), threshold)
    linked = link_jobs.link_places(keys, best, link_jobs.inspections(spark, base, best))
    fresh = linked.select(
        F.col("place_id").alias("unnamed_0"), "ref", "name", "smileys", "cvr_number",
        F.lit(1).alias("checked_registry"), F.lit(True).alias("linked_now"),
    )
    return done.unionByName(fresh)
