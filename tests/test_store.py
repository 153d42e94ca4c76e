"""The index store: upserts by run, latest version per id, compaction, replayed runs."""

import tempfile

from pyspark.sql import functions as F

from nestsync.plans.store import IndexStore

SCHEMA = "id string, v string"
CURSORS = "index string, source string, cursor timestamp"


def current(store):
    return sorted(map(tuple, store.documents("movies").select("id", "v").collect()))


def test_latest_run_wins_and_compaction_keeps_the_view(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.initialise(spark.createDataFrame([("movies", "film_work", None)], CURSORS))
    commit = spark.createDataFrame([("movies", "film_work", None)], CURSORS)
    store.write_documents("movies", spark.createDataFrame([("a", "1"), ("b", "1")], SCHEMA), 1)
    store.save_cursors(commit, 1)
    store.write_documents("movies", spark.createDataFrame([("b", "2"), ("c", "2")], SCHEMA), 2)
    store.save_cursors(commit, 2)
    before = current(store)
    assert before == [("a", "1"), ("b", "2"), ("c", "2")]
    assert store.compact("movies") == 2
    assert current(store) == before
    store.write_documents("movies", spark.createDataFrame([("a", "3")], SCHEMA), 3)
    store.save_cursors(commit, 3)
    assert current(store) == [("a", "3"), ("b", "2"), ("c", "2")]
    # Rewriting a run replaces exactly what it wrote.
    store.write_documents("movies", spark.createDataFrame([("d", "3")], SCHEMA), 3)
    assert current(store) == [("a", "1"), ("b", "2"), ("c", "2"), ("d", "3")]
    assert store.last_run() == 3


def test_duplicate_ids_in_one_run_fail(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="store-"))
    dup = spark.createDataFrame([("a", "1"), ("a", "2")], SCHEMA)
    try:
        store.write_documents("movies", dup, 1)
    except Exception as err:
        assert "more than once" in str(err)
    else:
        raise AssertionError("a run holding one id twice was written")
    assert store.documents("movies") is None or store.documents("movies").where(F.col("id") == "a").count() == 0


def test_periodic_compaction_during_sync_keeps_documents(spark):
    from nestsync.plans.sync import sync
    from tests.catalogue import FILMS, catalogue, cursors, day
    store = IndexStore(spark, tempfile.mkdtemp(prefix="store-")).initialise(cursors(spark))
    sync(spark, catalogue(spark), store, compact_every=1)
    films = [(i, t, d, r, day("2021-06-10") if i == "f4" else u) for i, t, d, r, u in FILMS]
    sync(spark, catalogue(spark, films=films), store, compact_every=1)
    assert spark.read.parquet(f"{store.root}/snapshot_log").count() == 6
    assert sorted(r["id"] for r in store.documents("movies").collect()) == ["f1", "f2", "f4"]


def test_an_index_written_by_one_run_is_read_without_a_shuffle(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="store-"))
    docs = spark.createDataFrame([("f1", "A"), ("f2", "B")], "id string, title string")
    store.write_documents("movies", docs, 1)
    assert "Exchange" not in store.documents("movies")._jdf.queryExecution().executedPlan().toString()
    store.write_documents("movies", docs.where("id = 'f2'").withColumn("title", F.lit("C")), 2)
    assert {tuple(r) for r in store.documents("movies").collect()} == {("f1", "A"), ("f2", "C")}
