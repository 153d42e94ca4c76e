"""Operators against brute-force versions, exact round trips and their stated limits."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestsync.functions.columns import format_cursor, long_id, pack_pair, parse_cursor, short_id, unpack_pairs
from nestsync.operators.changes import rank_changes
from nestsync.operators.cursors import advance_cursors
from nestsync.operators.nest import lookup_join
from nestsync.operators.sinks import bulk_batches, bulk_export, read_bulk_export, upsert
from nestsync.sources.tables import FILM_WORK, SchemaMismatch, read_table
from tests.conftest import data_dir


def test_read_table_fails_on_missing_or_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([("a", "t")], "id string, title string").write.parquet(f"{folder}/film_work.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "film_work")
    bad = tempfile.mkdtemp(prefix="schema-")
    spark.createDataFrame([("a", "t", "d", "high", datetime(2021, 1, 1))],
                          "id string, title string, description string, rating string, updated_at timestamp") \
        .write.parquet(f"{bad}/film_work.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "film_work")


def test_read_table_keeps_values_and_declared_order(spark):
    df = read_table(spark, data_dir("odd"), "film_work")
    assert df.schema == FILM_WORK
    assert df.count() == spark.read.parquet(os.path.join(data_dir("odd"), "film_work.parquet")).count()


def test_pack_and_unpack_round_trip(spark):
    rows = [("p1", "Ann Lee"), ("p2", "Bob Ray, Jr."), ("p3", None), ("p4", " blanks , and, commas "), ("p5", "")]
    df = spark.createDataFrame(rows, "id string, name string").select(
        "id", "name", pack_pair("id", "name").alias("packed"))
    out = df.select("id", "name", "packed", unpack_pairs("packed").alias("whole"),
                    unpack_pairs("packed", truncate=True).alias("cut")).collect()
    for r in out:
        assert r["packed"] == f"{r['id']},{r['name'] or ''}"
        assert (r["whole"]["id"], r["whole"]["name"]) == (r["id"], r["name"] or "")
        assert r["cut"]["name"] == (r["name"] or "").split(",")[0]


def test_cursor_text_truncates_to_whole_seconds(spark):
    ts = datetime(2026, 6, 1, 12, 34, 56, 999999)
    row = spark.createDataFrame([(ts,), (None,)], "cursor timestamp").select(
        format_cursor("cursor").alias("text"), parse_cursor(format_cursor("cursor")).alias("parsed")).collect()
    assert row[0]["text"] == "2026-06-01 12:34:56" and row[0]["parsed"] == ts.replace(microsecond=0)
    assert row[1]["text"] is None and row[1]["parsed"] is None


stamps = st.one_of(st.none(), st.integers(0, 5).map(lambda d: datetime(2021, 1, 1) + timedelta(days=d)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.text("abcé", min_size=1, max_size=3), stamps), max_size=40,
                     unique_by=lambda r: r[0]),
       parts=st.integers(1, 5))
def test_rank_changes_matches_a_sort(spark, rows, parts):
    df = spark.createDataFrame(rows, "id string, updated_at timestamp").repartition(parts)
    got = {r["id"]: r["position"] for r in rank_changes(df).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or datetime.min, r[0].encode()))
    assert got == {r[0]: n + 1 for n, r in enumerate(order)}


def test_salted_lookup_join_equals_plain_join(spark):
    # One hot key holding most link rows, a dangling key, and repeated rows.
    facts = spark.createDataFrame(
        [(f"f{i}", "hot") for i in range(200)] + [("f1", "hot"), ("f2", "cold"), ("f3", "missing")],
        "film string, person string")
    keyed = spark.createDataFrame([("hot", "Placeholder"), ("cold", "Someone")], "person string, name string")
    plain = sorted(tuple(r) for r in facts.join(keyed, "person", "left").collect())
    salted = lookup_join(facts, keyed, "person", "left", small_table_rows=0, hot_key_rows=10, salt_buckets=7)
    assert sorted(tuple(r) for r in salted.select("person", "film", "name").collect()) == plain
    assert "_salt" not in salted.columns


def test_advance_cursors_never_moves_back(spark):
    old = spark.createDataFrame([("m", "a", datetime(2021, 1, 5)), ("m", "b", None), ("m", "c", datetime(2021, 1, 5))],
                                "index string, source string, cursor timestamp")
    changes = spark.createDataFrame([("m", "a", "x", datetime(2021, 1, 7)), ("m", "b", "y", datetime(2021, 1, 2)),
                                     ("m", "b", "z", None)],
                                    "index string, source string, id string, updated_at timestamp")
    got = {(r["index"], r["source"]): r["cursor"] for r in advance_cursors(old, changes).collect()}
    assert got == {("m", "a"): datetime(2021, 1, 7), ("m", "b"): datetime(2021, 1, 2), ("m", "c"): datetime(2021, 1, 5)}


def test_bulk_batches_respect_sizes(spark):
    rows = ([("movies", f"m{i:04d}", "{}") for i in range(1234)] + [("persons", f"p{i}", "{}") for i in range(300)]
            + [("genres", "g1", "{}")])
    actions = spark.createDataFrame(rows, "_index string, _id string, _source string")
    out = bulk_batches(actions, {"movies": 100, "persons": None, "genres": None}, rows_per_bucket=400)
    counts = {(r["_index"], r["batch"]): r["n"] for r in out.groupBy("_index", "batch").agg(F.count("*").alias("n")).collect()}
    assert out.count() == len(rows) and out.select("_index", "_id").distinct().count() == len(rows)
    assert all(1 <= n <= 100 for (i, _), n in counts.items() if i == "movies")
    assert {b for (i, b) in counts if i == "persons"} == {0}
    assert all(b >= 0 for (_, b) in counts)


def test_upsert_replaces_inserts_and_never_deletes(spark):
    schema = "id string, v string"
    target = spark.createDataFrame([("a", "old"), ("b", "old")], schema)
    updates = spark.createDataFrame([("b", "new"), ("c", "new")], schema)
    once = upsert(target, updates)
    assert sorted(map(tuple, once.collect())) == [("a", "old"), ("b", "new"), ("c", "new")]
    assert sorted(map(tuple, upsert(once, updates).collect())) == sorted(map(tuple, once.collect()))
    twice = spark.createDataFrame([("b", "x"), ("b", "y")], schema)
    with pytest.raises(Exception, match="more than once"):
        upsert(target, twice).collect()


def test_bulk_files_pair_actions_with_documents(spark):
    docs = [("movies", f"m{i}", json.dumps({"id": f"m{i}", "title": 'Zürich, "quoted"\nline'}))
            for i in range(250)]
    docs += [("persons", f"p{i}", json.dumps({"id": f"p{i}"})) for i in range(120)]
    actions = spark.createDataFrame(docs, "_index string, _id string, _source string")
    batched = bulk_batches(actions, {"movies": 100, "persons": None}, rows_per_bucket=100)
    folder = os.path.join(tempfile.mkdtemp(prefix="bulk-"), "out")
    bulk_export(batched, folder)
    back = read_bulk_export(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(docs)
    for root, _, files in os.walk(folder):
        for name in files:
            if not name.endswith(".txt"):
                continue
            lines = open(os.path.join(root, name), encoding="utf-8").read().splitlines()
            assert len(lines) % 2 == 0
            pairs = list(zip(lines[::2], lines[1::2]))
            for action, doc in pairs:
                assert json.loads(action)["index"]["_id"] == json.loads(doc)["id"]
            if "index=movies" in root:
                assert len(pairs) <= 100
            if "index=persons" in root:
                assert len(pairs) == 120


def test_affected_films_estimate_within_five_percent(spark):
    from nestsync import jobs
    location = data_dir("sf0.01")
    row = jobs.affected_films_estimate(spark, location).first()
    exact = jobs.affected_films(spark, location).count()
    assert abs(row["estimate"] - exact) <= 0.05 * exact
    assert row["exact_changed"] == jobs.changed_films(spark, location).count()


def test_send_bulk_calls_the_client_once_per_request(spark):
    from nestsync.operators.sinks import send_bulk
    outbox = tempfile.mkdtemp(prefix="outbox-")

    def send(index, lines):
        # A stand-in client: each request becomes one file.
        import uuid
        with open(os.path.join(outbox, f"{index}-{uuid.uuid4().hex}.ndjson"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")

    docs = [("movies", f"m{i}", json.dumps({"id": f"m{i}"})) for i in range(230)]
    docs += [("genres", f"g{i}", json.dumps({"id": f"g{i}"})) for i in range(7)]
    actions = spark.createDataFrame(docs, "_index string, _id string, _source string")
    send_bulk(bulk_batches(actions, {"movies": 100, "genres": None}, rows_per_bucket=100), send)
    seen, requests = [], {"movies": 0, "genres": 0}
    for name in os.listdir(outbox):
        lines = open(os.path.join(outbox, name), encoding="utf-8").read().splitlines()
        index = name.split("-")[0]
        requests[index] += 1
        pairs = list(zip(lines[::2], lines[1::2]))
        assert 1 <= len(pairs) <= (100 if index == "movies" else 7)
        for action, doc in pairs:
            assert json.loads(action)["index"]["_index"] == index
            assert json.loads(action)["index"]["_id"] == json.loads(doc)["id"]
            seen.append((index, json.loads(doc)["id"]))
    assert sorted(seen) == sorted((i, k) for i, k, _ in docs)
    assert requests["genres"] == 1


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.text("aZé€😀,", max_size=3),
                               st.one_of(st.none(), st.text("ab ", max_size=2))), max_size=60))
def test_split_collection_equals_one_sort(spark, rows):
    from nestsync.operators.nest import collect_records, collect_records_split
    df = spark.createDataFrame(rows, "g string, id string, title string").repartition(3)
    fields = {"id": "id", "title": "title"}
    plain = {r["g"]: r["films"] for r in df.groupBy("g").agg(collect_records(fields).alias("films")).collect()}
    split = {r["g"]: r["films"] for r in collect_records_split(df, "g", fields, "films").collect()}
    assert split == plain


def test_feed_lag_against_exact_quantiles(spark):
    import numpy as np
    from nestsync import jobs
    location = data_dir("sf0.01")
    got = {r["source"]: r for r in jobs.feed_lag(spark, location).collect()}
    feed = spark.read.parquet(os.path.join(location, "content_changes.parquet")).where("updated_at IS NOT NULL") \
        .dropDuplicates(["change_id"]).select("source", ((F.unix_micros("ingested_at") - F.unix_micros("updated_at"))
                                                         / 1e6).alias("lag")).toPandas()
    for source, group in feed.groupby("source"):
        lags = np.sort(group["lag"].to_numpy())
        row = got[source]
        assert row["records"] == len(lags) and row["max_seconds"] == pytest.approx(lags[-1])
        for q, name in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
            rank = np.searchsorted(lags, row[name], side="right") / len(lags)
            assert abs(rank - q) <= 0.01 + 1 / len(lags)


def test_late_arrivals_against_brute_force(spark):
    from nestsync.plans.reports import late_arrivals
    from nestsync.sources.tables import CHANGE_FEED
    d = lambda day, hour=0: datetime(2021, 6, day, hour)
    feed = [
        (1, "film_work", "f1", d(1), d(3)),          # edited before the cursor, arrived after it: late
        (1, "film_work", "f1", d(1), d(3)),          # redelivered copy
        (2, "film_work", "f2", d(1), d(1, 5)),       # arrived before the cursor
        (3, "film_work", "f3", d(4), d(4, 1)),       # edited after the cursor: a scan finds it
        (4, "person", "p1", d(2), d(9)),             # late for one person cursor only
        (5, "person", "p2", None, d(9)),             # no edit time
        (6, "person_film_work", "f1", d(1), d(9)),   # link-table record
        (7, "genre", "g1", d(1), d(9)),              # its pair has no cursor
    ]
    cursors = {("movies", "film_work"): d(2), ("movies", "person"): d(3), ("persons", "person"): d(1),
               ("genres", "genre"): None}
    micros = {k: None if v is None else int((v - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
              for k, v in cursors.items()}
    got = sorted(tuple(r) for r in late_arrivals(spark, spark.createDataFrame(feed, CHANGE_FEED), micros)
                 .select("index", "source", "change_id").collect())
    want = sorted({(i, s, cid) for (i, s), c in cursors.items() if c is not None
                   for cid, src, _, upd, ing in feed if src == s and upd is not None and upd <= c < ing})
    assert got == want == [("movies", "film_work", 1), ("movies", "person", 4)]


def test_namesakes_against_brute_force(spark):
    from collections import defaultdict

    from nestsync.plans.reports import namesakes
    from nestsync.sources.tables import GENRE, GENRE_FILM_WORK, PERSON, PERSON_FILM_WORK, Catalog
    # Made-up names: exact repeats, case and blank variants, Cyrillic, NULL.
    names = ["Ann Lee", "Ann Lee", "ann lee", "Ann Lee ", "Юрий Ким", "Юрий Ким", "Юрий Ким", None, None, "Solo"]
    people = [(f"p{n:02d}", name, None) for n, name in enumerate(names)]
    empty = spark.createDataFrame([], FILM_WORK)
    cat = Catalog(empty, spark.createDataFrame(people, PERSON), spark.createDataFrame([], GENRE),
                  spark.createDataFrame([], PERSON_FILM_WORK), spark.createDataFrame([], GENRE_FILM_WORK))
    groups = defaultdict(list)
    for pid, name, _ in people:
        if name is not None:
            groups[name].append(pid)
    want = sorted((n, sorted(ids), len(ids)) for n, ids in groups.items() if len(ids) >= 2)
    got = sorted((r["full_name"], r["person_ids"], r["persons"]) for r in namesakes(cat).collect())
    assert got == want and len(want) == 2


def test_unpack_pair_array_round_trip(spark):
    from nestsync.functions.columns import unpack_pair_array
    df = spark.createDataFrame([(["p1,Ann Lee", "p2,Bob Ray, Jr.", "p3,"],), ([],)], "packed array<string>")
    rows = df.select(unpack_pair_array("packed").alias("whole"), unpack_pair_array("packed", truncate=True).alias("cut")).collect()
    assert [(r["id"], r["name"]) for r in rows[0]["whole"]] == [("p1", "Ann Lee"), ("p2", "Bob Ray, Jr."), ("p3", "")]
    assert [r["name"] for r in rows[0]["cut"]] == ["Ann Lee", "Bob Ray", ""]
    assert rows[1]["whole"] == [] and rows[1]["cut"] == []


def test_short_ids_take_little_room_and_give_every_id_back(spark):
    uuid = "66c5de44-dfa8-4d58-9fbc-ce70bf083d79"
    ids = [uuid, uuid.upper(), uuid.replace("-", ""), uuid[:-1] + "x", "-" * 36, "", " ", " " * 16, "sixteen letters!", "Юрий", "f1", None]
    rows = spark.createDataFrame([(i, i) for i in ids], "text string, id string").select("text", short_id("id"))
    back = {r["text"]: (r["n"], r["id"]) for r in rows.select("text", F.length("id").alias("n"), long_id(F.col("id")).alias("id")).collect()}
    assert {text: found for text, (_, found) in back.items()} == {i: i for i in ids}
    assert [text for text, (n, _) in back.items() if n == 16] == [uuid]
    assert rows.select("id").distinct().count() == len(ids)
