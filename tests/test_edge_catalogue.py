"""The synchronisation on a hand-made catalogue with every semantic trap, and follow-up runs."""

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nestsync.plans.store import IndexStore
from nestsync.plans.sync import sync, written_json
from tests.catalogue import (
    EXPECTED, EXPECTED_REJECTS, FILMS, GENRES, PEOPLE, catalogue, cursors, day)


def fresh_store(spark, at="2021-06-01"):
    return IndexStore(spark, tempfile.mkdtemp(prefix="store-")).initialise(cursors(spark, at))


def as_rows(df):
    return sorted((r["index"], r["id"], json.loads(r["doc"])) for r in df.collect())


def expected(rows):
    return sorted((i, k, json.loads(d)) for i, k, d in rows)


def stored_cursors(store):
    return {(r["index"], r["source"]): r["cursor"] for r in store.cursor_table().collect()}


def test_first_run_documents_rejects_and_cursors(spark):
    store = fresh_store(spark)
    result = sync(spark, catalogue(spark), store)
    assert as_rows(written_json(result)) == expected(EXPECTED)
    rejects = sorted(tuple(r) for r in store.rejects().select("index", "id", "error").collect())
    assert rejects == sorted(EXPECTED_REJECTS)
    moved = stored_cursors(store)
    assert moved[("movies", "film_work")] == datetime(2021, 6, 2)
    assert moved[("movies", "person")] == moved[("persons", "person")] == datetime(2021, 6, 3)
    assert moved[("movies", "genre")] == moved[("genres", "genre")] == datetime(2021, 6, 4)


def test_second_run_writes_nothing(spark):
    store = fresh_store(spark)
    cat = catalogue(spark)
    sync(spark, cat, store)
    before = stored_cursors(store), store.last_run()
    again = sync(spark, cat, store)
    assert not again.changed and (stored_cursors(store), store.last_run()) == before


def test_touching_one_person_rebuilds_its_film_and_itself(spark):
    store = fresh_store(spark)
    sync(spark, catalogue(spark), store)
    people = [(i, n, day("2021-06-10") if i == "p2" else t) for i, n, t in PEOPLE]
    result = sync(spark, catalogue(spark, people=people), store)
    written = {(i, k) for i, k, _ in as_rows(written_json(result))}
    assert written == {("movies", "f1"), ("persons", "p2")}
    rejects = {tuple(r) for r in store.rejects().where(F.col("run") == result.run)
               .select("index", "id", "error").collect()}
    assert rejects == set()


def test_no_cursor_means_full_load(spark):
    store = fresh_store(spark, at=None)
    result = sync(spark, catalogue(spark), store)
    written = {(i, k) for i, k, _ in as_rows(written_json(result))}
    assert {("movies", "f6"), ("genres", "g1")} <= written
    assert {("persons", "p2"), ("persons", "p3"), ("persons", "p4")} <= written


def test_lookback_rereads_a_late_commit(spark):
    store = fresh_store(spark)
    sync(spark, catalogue(spark), store)
    late = FILMS + [("f8", "Late", "l", 1.0, day("2021-06-01"))]
    links = [("f8", "g1")]
    from tests.catalogue import GENRE_LINKS
    cat = catalogue(spark, films=late, links=GENRE_LINKS + links)
    assert not sync(spark, cat, store, ("movies",)).changed
    result = sync(spark, cat, store, ("movies",), lookback_micros=3 * 86_400_000_000)
    assert "f8" in {r["id"] for r in result.documents["movies"].collect()}


def test_change_sets_of_size_zero_one_and_two(spark):
    for touched in ([], ["f4"], ["f4", "f2"]):
        films = [(i, t, d, r, day("2021-06-10") if i in touched else day("2021-05-01")) for i, t, d, r, _ in FILMS]
        people = [(i, n, day("2021-05-01")) for i, n, _ in PEOPLE]
        genres = [(i, n, d, day("2021-05-01")) for i, n, d, _ in GENRES]
        store = fresh_store(spark)
        result = sync(spark, catalogue(spark, films=films, people=people, genres=genres), store)
        got = set() if not result.changed else {r["id"] for r in result.documents["movies"].collect()}
        assert got == set(touched)
