"""Restart behaviour of the new-places stream on built nearby-search pages.

The pages are made up for the test; some repeat places seen earlier and one body
is not valid JSON.
"""

import datetime
import json
import os

import pytest

from placelens.plans import discovery
from placelens.streaming import jobs


def _page(cell, page, ids):
    results = [{"place_id": f"id{i}", "reference": f"ref{i}", "name": f"Place {i}"} for i in ids]
    return (cell, page, datetime.datetime(2024, 1, 1, 0, cell, page), json.dumps({"status": "OK", "results": results}))


def _land(spark, base, rows):
    df = spark.createDataFrame(rows, "cell_seq bigint, page_no int, fetched_at timestamp, body string")
    df.coalesce(1).write.mode("append").parquet(os.path.join(base, "nearby_responses.parquet"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.mark.parametrize("provider", [None, ROCKSDB])
def test_new_places_stream_emits_each_place_once_across_restarts(spark, scratch_dir, provider):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if provider:
        spark.conf.set(key, provider)
    try:
        _restarts(spark, scratch_dir)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _restarts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "landed")
    out = os.path.join(scratch_dir, "new_places")
    ckpt = os.path.join(scratch_dir, "new_places_checkpoint")
    _land(spark, base, [_page(0, 0, [1, 2, 3]), _page(0, 1, [3, 4])])
    first = sorted(r.place_id for r in jobs.new_places_stream(spark, base, out, ckpt).collect())
    assert first == ["id1", "id2", "id3", "id4"]

    # More pages land: repeats of known places, new ones, and a broken body.
    _land(spark, base, [_page(1, 0, [2, 5, 5]), (1, 1, datetime.datetime(2024, 1, 2), "{not json")])
    _land(spark, base, [_page(2, 0, [6, 1])])
    second = sorted(r.place_id for r in jobs.new_places_stream(spark, base, out, ckpt).collect())
    assert second == ["id1", "id2", "id3", "id4", "id5", "id6"]

    # A restart with nothing new changes nothing.
    again = sorted(r.place_id for r in jobs.new_places_stream(spark, base, out, ckpt).collect())
    assert again == second


def test_page_yield_in_steps_equals_that_of_all_pages(spark, scratch_dir):
    base, where = f"{scratch_dir}/landed", {"output": f"{scratch_dir}/yield", "checkpoint": f"{scratch_dir}/progress"}
    for step in ([_page(0, 0, [1, 2, 3]), _page(0, 1, [3, 4])], [_page(0, 1, [7, 8, 9]), _page(1, 0, [2, 5, 5, 6])], [_page(2, 0, []), (2, 1, None, "{not json")]):
        _land(spark, base, step)
        got = sorted(jobs.page_yield_stream(spark, base, **where).collect())
        assert got == sorted(discovery.page_yield(spark, base).collect())
    assert [(r.cell_seq, r.page_no, r.new_places) for r in got] == [(0, 0, 3), (0, 1, 1), (1, 0, 2), (2, 0, 0), (2, 1, 0)]


def test_linkage_stream_restarts_without_repeating_places(spark, sf001, scratch_dir):
    where = {"output": f"{scratch_dir}/linked", "checkpoint": f"{scratch_dir}/progress"}
    first = sorted(r.place_id for r in jobs.enrich_stream(spark, sf001, **where).collect())
    again = sorted(r.place_id for r in jobs.enrich_stream(spark, sf001, **where).collect())
    assert first and again == first and len(set(first)) == len(first)
