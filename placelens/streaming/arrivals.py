"""Linking places to registry entries while both kinds of pages keep landing, in any order.

Place details and registry search pages are two streams, grouped by the searched reference. The state of a reference
holds its places and the entries found for it so far, so a place waits there until its page lands, and a page
that lands first is kept for its places. Every change of a place's standing is appended to a log with the number of the fetch it
comes from; the last entry of the last fetch counts. So neither the order of arrival nor a restart changes the links.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placelens.functions.similarity import ratio
from placelens.operators import ingest, pages
from placelens.runtime import ship_package
from placelens.sources import sinks
from placelens.sources.landed import parsed_details
from placelens.streaming.jobs import stream_table

LOG = "place_id string, fetch_seq bigint, change bigint, ref string, has_page boolean, url string, candidate_name string, score double"
STATE = "places string, entries string, has_page boolean, change bigint"


def best_entry(name: str | None, address: str | None, entries: list, threshold: float) -> tuple:
    """``url, candidate_name, score`` of the most similar entry, or nothing above the threshold; ties go to the first by position."""
    scored = [
        (-(ratio(name, lower_name) + ratio(address, lower_address)) / 2, pos, url or "", found or "", url, found)
        for pos, url, found, lower_name, lower_address in entries
    ]
    best = min(scored, default=(0,))
    return (best[4], best[5], -best[0]) if -best[0] > threshold else (None, None, None)


def _follow(threshold: float) -> object:
    """Rows come and go as one JSON text each: turning every column of every reference into a pandas one costs far more than the linking."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: object) -> Iterator[pd.DataFrame]:
        places, entries, has_page, change = state.get if state.exists else ("{}", "[]", False, 0)
        places, entries = json.loads(places), {tuple(e) for e in json.loads(entries)}
        known, paged, changed = len(entries), has_page, set()
        for batch in batches:
            for landed in map(json.loads, batch["landed"]):
                if isinstance(landed, list):
                    has_page = True
                    entries |= {tuple(e) for e in landed}
                elif landed["place_id"] not in places or places[landed["place_id"]][0] < landed["fetch_seq"]:
                    places[landed["place_id"]] = [landed["fetch_seq"], landed["name"], landed["address"]]
                    changed.add(landed["place_id"])
        if len(entries) > known or has_page != paged:
            changed = set(places)
        change += 1
        state.update((json.dumps(places), json.dumps(sorted(entries, key=str)), has_page, change))
        rows = []
        for place_id in sorted(changed):
            fetch_seq, name, address = places[place_id]
            standing = {"place_id": place_id, "fetch_seq": fetch_seq, "change": change, "ref": key[0], "has_page": has_page}
            rows.append(json.dumps(standing | dict(zip(("url", "candidate_name", "score"), best_entry(name, address, entries, threshold)))))
        if rows:
            yield pd.DataFrame({"standing": rows})

    return run


def start_linking(spark: SparkSession, base: str, output: str, checkpoint: str, threshold: float = 50, files_per_batch: int = 1000) -> StreamingQuery:
    """Start the stream over everything that has landed since the last run; it appends to the log in ``output``."""
    ship_package(spark)
    fetched = ingest.detail_results(parsed_details(stream_table(spark, base, "detail_responses", files_per_batch)))
    as_json = lambda c: F.to_json(c, {"ignoreNullFields": "false"}).alias("landed")
    name, address = F.lower("result.name").alias("name"), F.lower(ingest.without_country(F.col("result.formatted_address"))).alias("address")
    places = fetched.select("ref", as_json(F.struct("place_id", "fetch_seq", name, address)))
    landed = pages.registry_entries(stream_table(spark, base, "registry_search_pages", files_per_batch))
    entry = lambda e: F.array(e["pos"].cast("string"), e["url"], e["candidate_name"], F.lower(e["candidate_name"]), F.lower(e["candidate_address"]))
    found = landed.select("ref", as_json(F.transform("entries", entry)))
    standings = places.unionByName(found).groupBy("ref").applyInPandasWithState(_follow(threshold), "standing string", STATE, "append", "NoTimeout")
    log = standings.select(F.inline(F.array(F.from_json("standing", LOG))))
    writer = log.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def links(log: DataFrame) -> DataFrame:
    """The present links of a log: one row per place whose page has landed."""
    last = log.groupBy("place_id").agg(F.max(F.struct("fetch_seq", "change", "has_page", "ref", "url", "candidate_name", "score")).alias("last"))
    return last.filter("last.has_page").select("place_id", *[F.col(f"last.{c}").alias(c) for c in ("ref", "url", "candidate_name", "score")])


def link_arrivals(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None, threshold: float = 50) -> DataFrame:
    """Link what has landed since the last run with the same ``output`` and ``checkpoint``, and return all links so far.

    A place's last fetch counts. A place whose registry page hasn't landed has no row yet; one whose page holds no entry above
    ``threshold`` has a row with NULLs.
    """
    output = output or sinks.work_dir(spark, "arrivals")
    checkpoint = checkpoint or output.rstrip("/") + "_checkpoint"
    start_linking(spark, base, output, checkpoint, threshold).awaitTermination()
    return links(spark.read.schema(LOG).parquet(output))
