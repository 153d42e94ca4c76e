"""Run numbers, deletions in bulk files, and jobs that mend the indexes; rows are made up for the tests."""

import glob
import json
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from nestsync import jobs
from nestsync.operators.sinks import bulk_batches, bulk_export, read_bulk_export, requests_in_place, send_bulk
from nestsync.plans.parts import positions
from nestsync.plans.service import follow
from nestsync.plans.store import IndexStore
from nestsync.plans.sync import micros
from nestsync.session import checkpoint_root
from nestsync.sources.ranges import key_ranges, range_predicates
from tests.catalogue import FILMS, catalogue, cursors, day

RUN = "run long, index string, started_at timestamp"


def titles(store):
    return {r["id"]: r["title"] for r in store.documents("movies").collect()}


def test_a_run_number_is_given_once(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="runs-"))
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda _: IndexStore(spark, store.root).runs.claim(-1, 2), range(12)))
    assert sorted(taken) == list(range(0, 24, 2))


def test_unfinished_runs_are_not_read_and_late_ones_join_a_snapshot(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="runs-")).initialise(cursors(spark))
    slow, quick = store.claim_run(), store.claim_run()
    docs = lambda *rows: spark.createDataFrame(rows, "id string, title string")
    store.write_documents("movies", docs(("a", "slow"), ("b", "slow")), slow)
    store.write_documents("movies", docs(("b", "quick")), quick)
    store.save_cursors(cursors(spark), quick)
    assert titles(store) == {"b": "quick"}
    store.compact("movies")
    store.runs.finish(slow)
    assert titles(store) == {"a": "slow", "b": "quick"}


def test_deletions_reach_bulk_files_and_clients(spark):
    folder = tempfile.mkdtemp(prefix="bulk-")
    rows = [("movies", "a", '{"id":"a"}'), ("movies", "b", None)]
    actions = bulk_batches(spark.createDataFrame(rows, "_index string, _id string, _source string"), {"movies": 100})
    bulk_export(actions, f"{folder}/files")
    assert sorted(map(tuple, read_bulk_export(spark, f"{folder}/files").collect())) == rows

    def send(index, lines):
        with open(f"{folder}/sent", "a") as file:
            file.write("\n".join(lines))

    send_bulk(actions, send)
    assert [next(iter(json.loads(line))) for line in open(f"{folder}/sent")] == ["index", "id", "delete"]


def test_following_takes_edits_in_steps_and_sees_new_ones(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="follow-")).initialise(cursors(spark, None))
    tables = [catalogue(spark)]
    runs = follow(spark, lambda: tables[-1], store, ("movies",), most_edits=6, interval=0)
    reached = [store.cursors()["movies", "film_work"] for _, _ in zip(range(2), runs)]
    assert reached[0] == micros(day("2021-05-01")) and reached[0] < reached[1] and len(titles(store)) == 4
    tables.append(catalogue(spark, films=[("f1", "Edited", "first", 8.5, day("2022-01-01")), *FILMS[1:]]))
    while titles(store)["f1"] != "Edited":
        next(runs)


def test_positions_are_gapless_in_a_hot_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 70).otherwise(-1).alias("g"), F.hash("id").alias("x"), "id")
    found = {}
    for r in positions(rows, "g", "x", "id").collect():
        found.setdefault(r["g"], []).append((r["x"], r["id"], r["position"], r["size"]))
    for group in found.values():
        assert [(p, n) for _, _, p, n in sorted(group)] == [(k + 1, len(group)) for k in range(len(group))]


def test_each_row_falls_into_one_range(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 1000, F.lit("it's")).otherwise(F.md5(F.col("id").cast("string"))).alias("k")).union(spark.range(3).select(F.lit(None)))
    ranges = key_ranges(rows, "k")
    counts = [r["row_count"] for r in ranges.collect()]
    assert sum(counts) == 4003 and len(counts) <= 16 and max(counts) <= 2 * 4003 / 16 + 1000
    assert [rows.where(p).count() for p in range_predicates(ranges, "k")] == counts
    assert [tuple(r) for r in key_ranges(rows.limit(0), "k").collect()] == [(0, None, None, 0)]


def test_delivery_writes_each_request_once_and_nothing_else(spark):
    folder = tempfile.mkdtemp(prefix="bulk-")
    others = lambda: {path for path in glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/actions-*")}
    before = others()
    jobs.bulk_files(spark, folder)(spark.range(250).selectExpr("'movies' AS index", "concat('f', id) AS id", "to_json(struct(concat('f', id) AS id)) AS doc"))
    assert len(glob.glob(f"{folder}/*/index=movies/request=*/*.txt")) == 3
    assert others() == before


def test_requests_are_cut_without_moving_documents(spark):
    rows = spark.range(0, 1050, 1, 8).selectExpr("if(id < 1000, 'movies', 'genres') AS _index", "concat('f', id) AS _id", "'{}' AS _source")
    requests = requests_in_place(rows, {"movies": 100, "genres": 20}, rows_per_task=400)
    assert "Exchange" not in requests._jdf.queryExecution().executedPlan().toString()
    sizes = {(r["_index"], r["batch"]): r["count"] for r in requests.groupBy("_index", "batch").count().collect()}
    assert sum(sizes.values()) == 1050 and requests.select("_id").distinct().count() == 1050
    assert max(n for (index, _), n in sizes.items() if index == "movies") <= 100 and max(n for (index, _), n in sizes.items() if index == "genres") <= 20
    assert len(sizes) <= 10 + 3 + 3
