"""Reports over the hand-made catalogue, with expectations worked out by hand."""

from nestsync.operators.cursors import read_cursors
from nestsync.plans import reports
from nestsync.plans.documents import documents
from nestsync.plans.sync import as_of_cursors, document_drift, legacy_documents
from tests.catalogue import CREDITS, catalogue, cursors, day


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_entities_with_their_link_rows(spark):
    found = reports.group_by_entity(catalogue(spark))
    assert rows(found.select("entity", "id", "links")) == {
        ("film", "f1", 8), ("film", "f2", 3), ("film", "f3", 1), ("film", "f4", 1), ("film", "f5", 1), ("film", "f6", 2), ("film", "f7", 2),
        ("person", "p1", 4), ("person", "p2", 2), ("person", "p3", 1), ("person", "p4", 3), ("person", "p5", 0),
        ("genre", "g1", 4), ("genre", "g2", 4), ("genre", "g3", 0)}
    assert rows(found.where("id in ('f5', 'p5', 'g3')").select("id", "label")) == {("f5", None), ("p5", "Юрий Ким"), ("g3", "Noir")}


def test_fanout_counts_existing_films_once_and_every_link_row(spark):
    assert rows(reports.change_fanout(catalogue(spark))) == {
        ("person", "p1", 2, 4), ("person", "p2", 1, 2), ("person", "p3", 1, 1), ("person", "p4", 3, 3), ("person", "p5", 0, 0),
        ("genre", "g1", 4, 4), ("genre", "g2", 3, 4), ("genre", "g3", 0, 0)}


def test_dangling_links_name_the_missing_side(spark):
    assert rows(reports.dangling_links(catalogue(spark))) == {
        ("person_film_work", "f7", "p9", False, True, 1), ("genre_film_work", "f9", "g2", True, False, 1)}


def test_backlog_leaves_out_edits_at_the_cursor(spark):
    found = reports.sync_backlog(spark, catalogue(spark), read_cursors(cursors(spark)))
    assert rows(found.select("index", "source", "pending", "never")) == {
        ("movies", "film_work", 4, 0), ("movies", "person", 2, 0), ("movies", "genre", 2, 0), ("persons", "person", 2, 0), ("genres", "genre", 2, 0)}
    assert {r["newest"] for r in found.where("source = 'genre'").collect()} == {day("2021-06-04").replace(tzinfo=None)}


def test_persons_and_genres_with_each_linked_film(spark):
    cat = catalogue(spark)
    people = sorted((tuple(r) for r in reports.person_film_join(cat).collect()), key=str)
    assert people == sorted([
        ("p1", "Ann Lee", "actor", "f1", "Alpha"), ("p1", "Ann Lee", "actor", "f1", "Alpha"), ("p1", "Ann Lee", "writer", "f2", "Love, Again"),
        ("p1", "Ann Lee", "producer", "f2", "Love, Again"), ("p2", "Bob Ray, Jr.", "writer", "f1", "Alpha"), ("p2", "Bob Ray, Jr.", "director", "f1", "Alpha"),
        ("p3", "Ann Lee", "actor", "f1", "Alpha"), ("p4", "Zed Fox", "director", "f1", "Alpha"), ("p4", "Zed Fox", "actor", "f3", "No Genre"),
        ("p4", "Zed Fox", "actor", "f6", "Boundary"), ("p5", "Юрий Ким", None, None, None)], key=str)
    genres = reports.genre_film_join(cat).select("genre_id", "description", "film_id", "title")
    assert sorted((tuple(r) for r in genres.collect()), key=str) == sorted([
        ("g1", "Serious", "f1", "Alpha"), ("g1", "Serious", "f2", "Love, Again"), ("g1", "Serious", "f6", "Boundary"), ("g1", "Serious", "f7", "Dangling"),
        ("g2", None, "f1", "Alpha"), ("g2", None, "f4", "Empty Cast"), ("g2", None, "f5", None), ("g2", None, "f9", None), ("g3", "Unused", None, None)], key=str)


def test_drift_lists_documents_that_edits_after_the_cursors_touch(spark):
    cat = catalogue(spark, credits=[*CREDITS, ("f6", "p1", "director")])  # p1 was edited later, so the index has f6 without a director
    indexed = documents(as_of_cursors(cat, read_cursors(cursors(spark))), "movies")
    assert rows(indexed.select("id", "director")) == {("f6", None)}
    assert rows(document_drift(indexed, documents(cat, "movies"))) == {("f1", "missing"), ("f2", "missing"), ("f4", "missing"), ("f6", "changed")}
    assert rows(document_drift(documents(cat, "movies"), indexed)) == {("f1", "extra"), ("f2", "extra"), ("f4", "extra"), ("f6", "changed")}


def test_legacy_documents_cut_record_names_and_drop_a_doubtful_director(spark):
    cat = catalogue(spark, credits=[*CREDITS, ("f6", "p1", "director"), ("f6", "p9", "director")])
    ids = spark.createDataFrame([("f1",), ("f3",), ("f6",)], "id string")
    found = {r["id"]: r for r in legacy_documents(cat, ids).collect()}
    assert set(found) == {"f1", "f6"}
    assert (found["f1"]["director"], found["f6"]["director"]) == ("Zed Fox", None)
    assert [tuple(w) for w in found["f1"]["writers"]] == [("p2", "Bob Ray")] and found["f1"]["writers_names"] == ["Bob Ray, Jr."]
    assert {r["id"]: r["director"] for r in documents(cat, "movies", ids).collect()} == {"f1": "Zed Fox", "f6": "Ann Lee"}


def test_largest_documents_rank_valid_ones_and_break_ties_by_id(spark):
    found = reports.largest_documents(catalogue(spark), k=3).select("index", "id", "elements", "rank")
    assert rows(found) == {("movies", "f1", 3, 1), ("movies", "f2", 1, 2), ("movies", "f6", 1, 3), ("persons", "p4", 3, 1), ("persons", "p1", 2, 2),
                           ("persons", "p2", 1, 3), ("genres", "g1", 4, 1), ("genres", "g2", 3, 2), ("genres", "g3", 0, 3)}
