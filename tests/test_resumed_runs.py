"""Backfills that stop part-way, and command-line runs that continue on one store."""

import tempfile

import pytest

from nestsync.__main__ import main
from nestsync.plans import sync as plans
from nestsync.plans.store import IndexStore
from tests.catalogue import catalogue, day


def test_a_stopped_backfill_goes_on_at_the_first_unfinished_month(spark, monkeypatch):
    root, span = tempfile.mkdtemp(prefix="backfill-"), (day("2021-04-01"), day("2021-07-31"))
    whole = IndexStore(spark, f"{root}/whole")
    assert plans.windowed_backfill(spark, catalogue(spark), whole, *span) == 4
    stopped, save, calls = IndexStore(spark, f"{root}/stopped"), IndexStore.save_cursors, []

    def fail_later(store, *args):
        calls.append(args)
        if len(calls) == 3:
            raise OSError("stopped for the test")
        save(store, *args)

    monkeypatch.setattr(IndexStore, "save_cursors", fail_later)
    with pytest.raises(OSError):
        plans.windowed_backfill(spark, catalogue(spark), stopped, *span, months_per_commit=1)
    monkeypatch.setattr(plans, "candidates", None)  # what was built is not built again
    assert plans.windowed_backfill(spark, catalogue(spark), stopped, *span, months_per_commit=1) == 2
    assert plans.windowed_backfill(spark, catalogue(spark), stopped, *span) == 0
    assert stopped.cursors() == whole.cursors()
    ids = [sorted(r["id"] for r in store.documents("movies").collect()) for store in (stopped, whole)]
    assert ids[0] == ids[1] == ["f1", "f2", "f4", "f6"]


def test_a_backfill_builds_anew_after_another_run(spark):
    store = IndexStore(spark, tempfile.mkdtemp(prefix="backfill-"))
    store.record_backfill("movies", 100, 5, -1, store.new_stage())
    assert store.staged_backfill("movies", 100, 5, -1) and store.staged_backfill("movies", 100, 3, 1)
    assert store.staged_backfill("movies", 100, 3, 2) is None


def test_command_line_runs_continue_on_one_store(spark):
    root = tempfile.mkdtemp(prefix="command-")
    tables = catalogue(spark)
    for name in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
        getattr(tables, name).write.parquet(f"{root}/{name}.parquet")
    for output, empty in (("first", False), ("second", True)):
        main(["sync_all", root, "--store", f"{root}/store", "--output", f"{root}/{output}"])
        assert spark.read.parquet(f"{root}/{output}").isEmpty() == empty
    with pytest.raises(SystemExit):
        main(["movie_documents", root, "--store", f"{root}/store"])
