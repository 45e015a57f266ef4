"""Properties of the jobs and their plans: read-back of sinks, idempotent removal of repeat
listings, results that do not depend on partitioning, and plan shapes that scale."""

import os
import random

import pytest
from pyspark.sql import functions as F

from placelens.operators import duplicates, geo
from placelens.operators.ordering import renumber
from placelens.plans import cleaning, density, discovery, geography, linkage, ranking, reviews
from placelens.sources import sinks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs whose plans run Python: page readers, the similarity ratio and kernel densities. Every other job stays in the JVM.
PYTHON_JOBS = {
    "point_density", "point_density_binned",
    "listing_hits", "first_listing", "registry_candidates", "inspection_grades", "company_numbers",
    "candidate_name_ratios", "best_match", "attach_inspections", "score_candidates", "review_languages",
}

JOBS = {
    "popular_places": ranking.popular_places,
    "place_rankings": ranking.place_rankings,
    "city_summary": ranking.city_summary,
    "city_ranking": ranking.city_ranking,
    "top_places": ranking.top_places,
    "describe_numeric": ranking.describe_numeric,
    "renumber_rows": ranking.renumber_rows,
    "restore_nested": ranking.restore_nested,
    "nearby_hits": discovery.nearby_hits,
    "page_yield": discovery.page_yield,
    "next_page_requests": discovery.next_page_requests,
    "place_details": discovery.place_details,
    "missing_details": discovery.missing_details,
    "export_areas": geography.export_areas,
    "occupied_areas": geography.occupied_areas,
    "area_metrics": geography.area_metrics,
    "token_counts": linkage.token_counts,
    "clean_names": linkage.clean_names,
    "match_keys": linkage.match_keys,
    "shared_addresses": cleaning.shared_addresses,
    "duplicate_pairs": cleaning.duplicate_pairs,
    "resolve_duplicates": cleaning.resolve_duplicates,
    "point_density": density.point_density,
    "point_density_binned": density.point_density_binned,
    "by_density": density.by_density,
    "listing_hits": reviews.listing_hits,
    "first_listing": reviews.first_listing,
    "registry_candidates": reviews.registry_candidates,
    "inspection_grades": reviews.inspection_grades,
    "company_numbers": reviews.company_numbers,
    "review_languages": reviews.review_languages,
    "candidate_name_ratios": linkage.candidate_name_ratios,
    "best_match": linkage.best_match,
    "score_candidates": linkage.score_candidates,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    # Row-at-a-time Python UDFs and Cartesian products never appear.
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    runs_python = any(node in plan for node in ("ArrowEvalPython", "MapInPandas", "MapInArrow"))
    assert runs_python == (name in PYTHON_JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [discovery.page_yield, discovery.next_page_requests, discovery.detail_requests, discovery.search_names])
def test_landed_responses_are_never_sorted_globally(spark, data_root, folder, job):
    # Repeated landings are ordered within each page; response bodies never pass through a range exchange.
    plan = _plan(job(spark, os.path.join(data_root, folder)))
    assert "rangepartitioning" not in plan.lower()


def test_scans_read_only_needed_columns(spark, data_root):
    df = ranking.places_without_grades(spark, os.path.join(data_root, "sf0.001"))
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("smileys" in s and "rating" not in s and "opening_hours" not in s for s in schema)


def test_written_tables_read_back(spark, scratch_dir):
    # Made-up rows with a line break, quotes, commas and non-ASCII text.
    rows = [(1, 'Bar "Nord", Øst\nline two', None), (2, "", 4.5), (3, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, name string, rating double")
    for fmt in ("parquet", "csv", "json"):
        path = sinks.write_table(df, os.path.join(scratch_dir, fmt), fmt)
        reader = spark.read.schema(df.schema)
        if fmt == "csv":
            back = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        else:
            back = getattr(reader, fmt)(path)
        got = sorted(tuple(r) for r in back.collect())
        want = sorted(rows) if fmt != "csv" else sorted((i, n or None, r) for i, n, r in rows)
        assert got == want, fmt
    with pytest.raises(Exception):
        sinks.write_table(df, os.path.join(scratch_dir, "parquet"))  # never overwrites by default


def _places(spark, rows):
    return spark.createDataFrame(rows, "unnamed_0 bigint, name string, address string, total_ratings_n bigint")


def _random_places(seed=4, n=400):
    rnd = random.Random(seed)
    names = ["Pizza Roma", "pizza", "Roma", "Sushi Bar", "Bar", "", None, "Kebab House", "kebab"]
    addrs = ["Main 1", "Main 2", "Side 3", None]
    return [(i, rnd.choice(names), rnd.choice(addrs), rnd.randint(0, 50)) for i in range(n)]


def test_removing_repeat_listings_is_idempotent(spark):
    order = [(-F.col("total_ratings_n")).alias("neg"), F.col("unnamed_0")]
    once = duplicates.resolve_duplicates(_places(spark, _random_places()), order)
    twice = duplicates.resolve_duplicates(once, order)
    assert sorted(r.unnamed_0 for r in once.collect()) == sorted(r.unnamed_0 for r in twice.collect())


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rows = _random_places()
    df = _places(spark, rows).repartition(parts)
    base = _places(spark, rows)
    assert sorted(duplicates.duplicate_pairs(df).collect()) == sorted(duplicates.duplicate_pairs(base).collect())
    numbered = {r.unnamed_0: r.row_no for r in renumber(df, "unnamed_0").collect()}
    assert numbered == {i: i for i in range(len(rows))}
    square = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    areas = spark.createDataFrame(
        [(0, "1", "A", [[square]]), (1, "2", "B", [[square]])],
        "area_seq int, postal_code string, city_name string, polygons array<array<array<array<double>>>>",
    )
    pts = spark.createDataFrame([(i, (i % 13) / 10.0, (i % 7) / 5.0) for i in range(100)], "id int, longitude double, latitude double")
    a = {r.id: r.area_seq for r in geo.last_containing_area(pts.repartition(parts), areas).collect()}
    b = {r.id: r.area_seq for r in geo.last_containing_area(pts, areas).collect()}
    assert a == b


def test_repeat_listings_are_found_without_sending_tables_to_every_task(spark):
    df = _places(spark, _random_places())
    found = duplicates.resolve_duplicates(df, [F.col("unnamed_0")])
    assert "Broadcast" not in _plan(found) and "Broadcast" not in _plan(duplicates.duplicate_pairs(df))


def test_names_without_neighbours_are_not_cut_into_grams(spark):
    rows = [(f"Street {i}", f"place number {i}") for i in range(50)] + [("Main 1", "pizza"), ("Main 1", "pizza roma")]
    pairs = duplicates.containment_pairs(spark.createDataFrame(rows, "address string, lname string"))
    assert [tuple(r) for r in pairs.collect()] == [("Main 1", "pizza roma", "pizza")]
    assert "LeftSemi" in _plan(pairs)


def test_decisions_on_places_are_not_sent_to_every_task(spark):
    df = _places(spark, _random_places()).withColumn("ref", F.col("unnamed_0").cast("string"))
    decisions = spark.range(400).select(F.col("id").cast("string").alias("ref"), (F.col("id") % 2 == 0).alias("keep"))
    found = duplicates.resolve_duplicates(df, [F.col("unnamed_0")], decisions)
    assert "Broadcast" not in _plan(found)
    assert sorted(r.unnamed_0 for r in found.collect()) == list(range(0, 400, 2))


def test_reviewed_places_send_only_decisions_to_every_task(spark):
    df = _places(spark, _random_places()).withColumn("ref", F.col("unnamed_0").cast("string"))
    decisions = spark.createDataFrame([("1", True), ("2", False)], "ref string, keep boolean")
    found = duplicates.resolve_duplicates(df, [F.col("unnamed_0")], F.broadcast(decisions))
    assert _plan(found).count("BroadcastHashJoin") <= 1
    assert {r.unnamed_0: r.keep for r in found.filter("unnamed_0 < 3").collect()}.items() >= {1: True}.items()
