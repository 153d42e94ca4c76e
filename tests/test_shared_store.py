"""Batch runs and streams that share one store, and runs that fail or are repeated."""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nestsync.__main__ import list_removals, sync_store
from nestsync.operators.changes import rank_changes
from nestsync.operators.sinks import bulk_batches, bulk_export, read_bulk_export
from nestsync.plans import history
from nestsync.plans.store import IndexStore
from nestsync.plans.sync import INDEXES, full_reindex, sync
from nestsync.sources.tables import INDEX_DOCUMENTS, SYNC_REJECTS, SYNC_RUNS
from tests.catalogue import FILMS, catalogue, cursors, day


def titles(store):
    return {r["id"]: r["title"] for r in store.documents("movies").collect()}


def test_failed_delivery_leaves_the_cursors_and_is_repeated(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="deliver-")).initialise(cursors(spark))
    before, delivered = store.cursors(), []

    def fail(rows):
        raise OSError("index unreachable")

    with pytest.raises(OSError):
        sync(spark, catalogue(spark), store, deliver=fail)
    assert store.cursors() == before
    sync(spark, catalogue(spark), store, deliver=lambda rows: delivered.extend(r["id"] for r in rows.collect()))
    assert {"f1", "p1", "g2"} <= set(delivered) and store.cursors() != before


def test_a_repeated_run_without_rows_removes_what_it_wrote(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="empty-"))
    docs = spark.createDataFrame([("a", "1")], "id string, title string")
    store.write_documents("movies", docs, 1)
    store.write_documents("movies", docs.limit(0), 1)
    assert store.documents("movies").count() == 0


def test_positions_stay_gapless_in_a_union(spark):
    rows = rank_changes(spark.range(5000).select(F.col("id").cast("string").alias("id"), F.timestamp_seconds(F.col("id") % 7).alias("updated_at")))
    both = rows.union(rows).groupBy("position").count()
    assert both.count() == 5000 and both.where("count <> 2").isEmpty()


def test_an_unpaired_bulk_line_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="bulk-") + "/files"
    actions = spark.createDataFrame([("movies", "a", '{"id":"a"}')], "_index string, _id string, _source string")
    bulk_export(bulk_batches(actions, {"movies": 100}), folder)
    spark.createDataFrame([('{"index":{"_index":"movies","_id":"b"}}',)], "value string").write.text(f"{folder}/index=movies/request=9")
    with pytest.raises(Exception, match="unpaired bulk line"):
        read_bulk_export(spark, folder).collect()


def test_listed_documents_leave_the_index_with_the_next_sync(spark):
    folder = tempfile.mkdtemp(prefix="removals-")
    full, films = f"{folder}/full", [f for f in FILMS if f[0] != "f1"]
    for name, cat in ((full, catalogue(spark)), (f"{folder}/less", catalogue(spark, films=films))):
        for table in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
            getattr(cat, table).write.parquet(f"{name}/{table}.parquet")
    root = f"{folder}/store"
    sync_store(spark, root, INDEXES, full)
    store = IndexStore(spark, root)
    before = titles(store)
    store.compact("movies")
    assert ("movies", "f1") in {tuple(r) for r in list_removals(spark, root, f"{folder}/less").collect()} and titles(store) == before
    sync_store(spark, root, ("persons",), f"{folder}/less")
    assert titles(store) == before
    sync_store(spark, root, INDEXES, f"{folder}/less")
    assert titles(store) == {k: v for k, v in before.items() if k != "f1"}
    store.compact("movies")
    assert "f1" not in titles(store)
    back = [("f1", "Back", "first", 8.5, day("2030-01-01")), *films]
    sync(spark, catalogue(spark, films=back), store)
    assert titles(store) == before | {"f1": "Back"}


def test_past_runs(spark):
    stored = spark.createDataFrame([("movies", "f1", 1), ("movies", "f1", 2), ("movies", "gone", 1), ("persons", "p9", 1)], INDEX_DOCUMENTS)
    counts = {r["index"]: tuple(r)[1:] for r in history.index_counts(catalogue(spark), stored).collect()}
    assert counts["movies"][0] == 2 and counts["movies"][1] - counts["movies"][2] == 1 and counts["genres"][0] == 0
    assert {tuple(r) for r in history.deleted_documents(catalogue(spark), stored).collect()} == {("movies", "gone"), ("persons", "p9")}
    runs = spark.createDataFrame([(1, "movies", day("2021-01-01"), 10), (2, "movies", day("2021-02-01"), 0), (3, "movies", day("2021-03-01"), 5)], SYNC_RUNS)
    rejects = spark.createDataFrame([(1, "movies", "a", "null_title")] * 2 + [(1, "movies", "b", "null_title")], SYNC_REJECTS)
    rows = {r["run"]: (r["documents"], r["share"], r["previous_share"]) for r in history.reject_history(runs, rejects).collect()}
    assert rows == {1: (2, 0.2, None), 3: (0, 0.0, 0.2)}


def test_streams_log_their_runs_at_the_same_time(spark):
    root = tempfile.mkdtemp(prefix="streams-")
    spark.createDataFrame([("old", 0, 3)], "stream string, batch long, run long").write.parquet(f"{root}/stream_runs")  # a log in one folder
    number = lambda k: IndexStore(spark, root).run_of_batch(f"stream-{k}", 0)
    with ThreadPoolExecutor(8) as pool:
        runs = list(pool.map(number, range(16)))
    assert sorted(runs) == list(range(4, 20))
    assert [number(k) for k in range(3)] == runs[:3] and IndexStore(spark, root).run_of_batch("old", 0) == 3
