"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the catalogue (film_work, person, genre, person_film_work,
genre_film_work), the stored cursors (sync_state) and/or the change feed
(content_changes) from `location` and returns a DataFrame. Jobs that write
(synchronisation runs, rejects, bulk files, streams) write under a fresh folder
in the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestsync.functions import columns
from nestsync.operators.changes import changed_since, rank_changes, restrict
from nestsync.operators.cursors import advance_cursors, read_cursors
from nestsync.operators import sinks
from nestsync.plans import history, parts, related, reports, upkeep
from nestsync.plans.documents import FIELDS, SCHEMAS, as_json, documents
from nestsync.plans.store import IndexStore
from nestsync.plans.sync import (
    INDEXES, RunResult, affected_ids, as_of_cursors, change_set, document_drift, full_reindex as reindex_all,
    legacy_documents, reindex_ids, sync, windowed_backfill as backfill, written_json)
from nestsync.session import ensure_job_conf, materialise, new_work_folder
from nestsync.sources.ranges import RANGE_KEYS, key_ranges
from nestsync.sources.tables import ENTITY_SOURCES, Catalog, read_change_feed, read_cursor_table, read_table
from nestsync.streaming import feed as streams

DAY_MICROS = 86_400_000_000
# The two link tables; feed records naming them carry the film id and are ignored by cursor scans.
LINK_SOURCES = ("person_film_work", "genre_film_work")
# Documents per bulk request: at most 100 movies; persons and genres each in one request.
BATCH_SIZES = {"movies": 100, "persons": None, "genres": None}
# Bulk files are bounded for every index, so none grows with the catalogue.
EXPORT_SIZES = {"movies": 100, "persons": 5000, "genres": 500}


def _catalog(spark: SparkSession, location: str) -> Catalog:
    ensure_job_conf(spark)
    return Catalog.load(spark, location)


def _cursors(spark: SparkSession, location: str) -> dict[tuple[str, str], int | None]:
    return read_cursors(read_cursor_table(spark, location))


def _entity_pairs(cursors: dict) -> list[tuple[str, str]]:
    return sorted(pair for pair in cursors if pair[1] in ENTITY_SOURCES)


def _new_store(spark: SparkSession, location: str, name: str) -> IndexStore:
    store = IndexStore(spark, new_work_folder(spark, name))
    return store.initialise(read_cursor_table(spark, location))


def _json_rows(result: RunResult, spark: SparkSession) -> DataFrame:
    rows = written_json(result)
    return rows if rows is not None else spark.createDataFrame([], "index string, id string, doc string")


def _run_docs(result: RunResult, spark: SparkSession, index: str) -> DataFrame:
    docs = result.documents.get(index)
    if docs is None:
        return spark.createDataFrame([], SCHEMAS[index])
    return docs.select(*FIELDS[index])


def _all_json(cat: Catalog) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        as_json(documents(cat, index), index).select(F.lit(index).alias("index"), "id", "doc") for index in INDEXES])


# -- sources and change detection ------------------------------------------------
def source_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read and check all five source tables; return film_work as stored."""
    return _catalog(spark, location).film_work


def split_source_reads(spark: SparkSession, location: str) -> DataFrame:
    """Each source table in at most 16 key ranges of similar size, for reading it from a database in parallel."""
    cat = _catalog(spark, location)
    return reduce(DataFrame.union, [key_ranges(getattr(cat, name), key).select(F.lit(name).alias("source"), "part", "lower", "upper", "row_count")
                                    for name, key in RANGE_KEYS.items()])


def changed_films(spark: SparkSession, location: str) -> DataFrame:
    """Films edited since the (movies, film_work) cursor: id and updated_at."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return changed_since(cat.film_work, cursors.get(("movies", "film_work")))


def changed_persons(spark: SparkSession, location: str) -> DataFrame:
    """Persons edited since the (movies, person) cursor: id and updated_at."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return changed_since(cat.person, cursors.get(("movies", "person")))


def changed_genres(spark: SparkSession, location: str) -> DataFrame:
    """Genres edited since the (movies, genre) cursor: id and updated_at."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return changed_since(cat.genre, cursors.get(("movies", "genre")))


def changes_in_order(spark: SparkSession, location: str) -> DataFrame:
    """Changed films numbered oldest edit first (ties by id, NULL times last)."""
    return rank_changes(changed_films(spark, location))


def changed_with_lookback(spark: SparkSession, location: str, lookback_micros: int = DAY_MICROS) -> DataFrame:
    """Changed films with the cursor moved back by a margin (one day), re-reading ties and late commits."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return changed_since(cat.film_work, cursors.get(("movies", "film_work")), lookback_micros=lookback_micros)


def resume_from_cursor(spark: SparkSession, location: str) -> DataFrame:
    """Every stored (index, source) pair with the rows changed since its own cursor."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return change_set(cat, cursors, _entity_pairs(cursors))


def advance_cursor(spark: SparkSession, location: str) -> DataFrame:
    """The cursor each pair would move to after this run: newest edit read, or unchanged."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    changes = change_set(cat, cursors, _entity_pairs(cursors))
    stored = read_cursor_table(spark, location).dropDuplicates(["index", "source"])
    return advance_cursors(stored, changes)


def format_cursor(spark: SparkSession, location: str) -> DataFrame:
    """Stored cursors as whole-second text and that text read back."""
    ensure_job_conf(spark)
    text = columns.format_cursor("cursor")
    return (read_cursor_table(spark, location).dropDuplicates(["index", "source"])
            .select("index", "source", text.alias("cursor_text"), columns.parse_cursor(text).alias("parsed")))


def sync_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Per pair: rows waiting beyond the cursor, the newest of them, and rows no cursor scan can see."""
    return reports.sync_backlog(spark, _catalog(spark, location), _cursors(spark, location))


def unsyncable_rows(spark: SparkSession, location: str) -> DataFrame:
    """Entity rows without updated_at, which only a full load indexes."""
    return reports.unsyncable_rows(_catalog(spark, location))


def late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Change records that arrived after a cursor had passed their edit time."""
    ensure_job_conf(spark)
    return reports.late_arrivals(spark, read_change_feed(spark, location), _cursors(spark, location))


def latest_changes(spark: SparkSession, location: str) -> DataFrame:
    """The change feed reduced to the latest edit, record count and first arrival per row."""
    ensure_job_conf(spark)
    return reports.latest_changes(read_change_feed(spark, location))


# -- documents -------------------------------------------------------------------
def movie_documents(spark: SparkSession, location: str) -> DataFrame:
    """Valid movie documents of the whole catalogue."""
    return documents(_catalog(spark, location), "movies")


def person_documents(spark: SparkSession, location: str) -> DataFrame:
    """Valid person documents of the whole catalogue."""
    return documents(_catalog(spark, location), "persons")


def genre_documents(spark: SparkSession, location: str) -> DataFrame:
    """Valid genre documents of the whole catalogue."""
    return documents(_catalog(spark, location), "genres")


def validate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every candidate document of the three indexes with the rules it breaks."""
    return reports.validation(_catalog(spark, location))


def rejected_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write the rejects of the whole catalogue as a table and return it read back."""
    folder = new_work_folder(spark, "rejects")
    reports.all_rejects(_catalog(spark, location)).write.parquet(folder)
    return spark.read.parquet(folder)


def reject_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rejected documents per index and error, and their share of the index."""
    return reports.reject_counts(spark, _catalog(spark, location))


def documents_to_json(spark: SparkSession, location: str) -> DataFrame:
    """Every valid document of the three indexes as JSON."""
    return _all_json(_catalog(spark, location))


def coerce_types(spark: SparkSession, location: str) -> DataFrame:
    """Film fields cast to the movie document's types, flagging values that do not fit."""
    films = _catalog(spark, location).film_work
    rating, failed = columns.coerce("rating", T.DoubleType())
    return films.select(F.col("id").cast("string").alias("id"), rating.alias("imdb_rating"),
                        F.col("title").cast("string").alias("title"),
                        F.col("description").cast("string").alias("description"), failed.alias("cast_failed"))


def pick_director(spark: SparkSession, location: str) -> DataFrame:
    """The one director name a movie document shows, per film."""
    return reports.film_credit_arrays(_catalog(spark, location)).select("id", "director")


def default_empty_arrays(spark: SparkSession, location: str) -> DataFrame:
    """Per film, actor and writer names and records, [] rather than NULL."""
    return reports.film_credit_arrays(_catalog(spark, location)).select(
        "id", "actors_names", "writers_names", "actors", "writers")


def names_by_role(spark: SparkSession, location: str) -> DataFrame:
    """Per film, director, actor and writer names (namesakes collapsed)."""
    return reports.film_credit_arrays(_catalog(spark, location)).select(
        "id", "director_names", "actors_names", "writers_names")


def people_by_role(spark: SparkSession, location: str) -> DataFrame:
    """Per film, actor and writer (id, name) records (namesakes kept apart)."""
    return reports.film_credit_arrays(_catalog(spark, location)).select("id", "actors", "writers")


def person_film_join(spark: SparkSession, location: str) -> DataFrame:
    """Each person with each credit row and its film title; uncredited persons once."""
    return reports.person_film_join(_catalog(spark, location))


def genre_film_join(spark: SparkSession, location: str) -> DataFrame:
    """Each genre with each film link and its title; unlinked genres once."""
    return reports.genre_film_join(_catalog(spark, location))


def collect_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Distinct genre names per film and roles per person, with a NULL-or-missing flag."""
    return reports.collected_values(_catalog(spark, location))


def filmography(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (id, title) films of every person and genre."""
    return reports.filmographies(_catalog(spark, location))


def group_by_entity(spark: SparkSession, location: str) -> DataFrame:
    """One row per film, person and genre with its label, update time and link count."""
    return reports.group_by_entity(_catalog(spark, location))


def pack_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Each credit with `person_id,full_name` packed into one text."""
    return reports.packed_credits(_catalog(spark, location))


def unpack_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Packed credit texts unpacked into whole (id, name) records."""
    return reports.unpacked_credits(_catalog(spark, location))


def unpack_pairs_truncated(spark: SparkSession, location: str) -> DataFrame:
    """Packed credit texts unpacked with names cut at their first comma."""
    return reports.unpacked_credits(_catalog(spark, location), truncate=True)


# -- propagation -----------------------------------------------------------------
def films_of_changed_persons(spark: SparkSession, location: str) -> DataFrame:
    """Existing films linked to a person changed since the (movies, person) cursor."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return reports.films_of_changed(cat, "person", cursors.get(("movies", "person")))


def films_of_changed_genres(spark: SparkSession, location: str) -> DataFrame:
    """Existing films linked to a genre changed since the (movies, genre) cursor."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return reports.films_of_changed(cat, "genre", cursors.get(("movies", "genre")))


def _movie_changes(cat: Catalog, cursors: dict) -> DataFrame:
    return change_set(cat, cursors, [("movies", s) for s in ("film_work", "person", "genre")])


def affected_films(spark: SparkSession, location: str) -> DataFrame:
    """Every film whose movie document the stored cursors say must be rebuilt."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return affected_ids(cat, _movie_changes(cat, cursors), "movies")


def restrict_to_ids(spark: SparkSession, location: str) -> DataFrame:
    """Film rows named by film_work records of the change feed."""
    cat = _catalog(spark, location)
    ids = read_change_feed(spark, location).where(F.col("source") == "film_work").select("id")
    return restrict(cat.film_work, ids)


def affected_films_estimate(spark: SparkSession, location: str) -> DataFrame:
    """A cheap approximate count of affected films, and the exact count of changed films."""
    return reports.affected_films_estimate(_catalog(spark, location), _cursors(spark, location))


def change_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Per person and genre: films an edit would rebuild, and link rows."""
    return reports.change_fanout(_catalog(spark, location))


def movies_to_reindex(spark: SparkSession, location: str) -> DataFrame:
    """Valid movie documents, as JSON, of every film affected since the stored cursors; nothing written."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    ids = materialise(affected_ids(cat, _movie_changes(cat, cursors), "movies"))
    return as_json(documents(cat, "movies", ids), "movies")


def legacy_movie_documents(spark: SparkSession, location: str) -> DataFrame:
    """Movie documents of the affected films as the old comma-packed records built them, for migration comparisons."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    ids = materialise(affected_ids(cat, _movie_changes(cat, cursors), "movies"))
    return legacy_documents(cat, ids)


# -- synchronisation ---------------------------------------------------------------
def sync_movies(spark: SparkSession, location: str) -> DataFrame:
    """One incremental run of the movies index into a fresh store seeded with the stored cursors; the documents it wrote."""
    result = sync(spark, _catalog(spark, location), _new_store(spark, location, "sync-movies"), ("movies",))
    return _run_docs(result, spark, "movies")


def sync_persons(spark: SparkSession, location: str) -> DataFrame:
    """One incremental run of the persons index; the documents it wrote."""
    result = sync(spark, _catalog(spark, location), _new_store(spark, location, "sync-persons"), ("persons",))
    return _run_docs(result, spark, "persons")


def sync_genres(spark: SparkSession, location: str) -> DataFrame:
    """One incremental run of the genres index; the documents it wrote."""
    result = sync(spark, _catalog(spark, location), _new_store(spark, location, "sync-genres"), ("genres",))
    return _run_docs(result, spark, "genres")


def sync_all(spark: SparkSession, location: str) -> DataFrame:
    """One synchronisation tick of all three indexes; (index, id, doc) of what it wrote."""
    result = sync(spark, _catalog(spark, location), _new_store(spark, location, "sync-all"))
    return _json_rows(result, spark)


def full_reindex(spark: SparkSession, location: str) -> DataFrame:
    """All three indexes rebuilt from every row into a fresh store; (index, id, doc)."""
    store = IndexStore(spark, new_work_folder(spark, "full-reindex"))
    return _json_rows(reindex_all(spark, _catalog(spark, location), store), spark)


def reindex_by_ids(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the movie documents of films whose link rows changed, per the change feed."""
    cat = _catalog(spark, location)
    ids = read_change_feed(spark, location).where(F.col("source").isin(*LINK_SOURCES)).select("id").distinct()
    result = reindex_ids(spark, cat, _new_store(spark, location, "reindex"), ids)
    return _run_docs(result, spark, "movies")


def windowed_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill movies month by month, January 2020 to December 2026, from cursors at 2019-12-31."""
    cat = _catalog(spark, location)
    start = datetime(2019, 12, 31, tzinfo=timezone.utc)
    seed = spark.createDataFrame([("movies", s, start) for s in ("film_work", "person", "genre")],
                                 "index string, source string, cursor timestamp")
    store = IndexStore(spark, new_work_folder(spark, "backfill")).initialise(seed)
    backfill(spark, cat, store, datetime(2020, 1, 1, tzinfo=timezone.utc), datetime(2026, 12, 31, tzinfo=timezone.utc))
    return store.documents("movies").select(*FIELDS["movies"])


def index_drift(spark: SparkSession, location: str) -> DataFrame:
    """Movie documents whose content at the stored cursors differs from a full rebuild."""
    cat, cursors = _catalog(spark, location), _cursors(spark, location)
    return document_drift(documents(as_of_cursors(cat, cursors), "movies"), documents(cat, "movies"))


# -- delivery ----------------------------------------------------------------------
def _materialised_actions(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = new_work_folder(spark, "actions")
    rows.select(F.col("index").alias("_index"), F.col("id").alias("_id"), F.col("doc").alias("_source")) \
        .write.parquet(folder)
    return spark.read.parquet(folder)


def bulk_actions(spark: SparkSession, location: str) -> DataFrame:
    """Every valid document as a bulk index action (_index, _id, _source)."""
    return reduce(DataFrame.unionByName, [
        sinks.bulk_actions(as_json(documents(_catalog(spark, location), index), index), index) for index in INDEXES])


def bulk_batches(spark: SparkSession, location: str) -> DataFrame:
    """Every valid document with the bulk request it goes in (100 movies per request)."""
    actions = _materialised_actions(spark, _all_json(_catalog(spark, location)))
    return sinks.bulk_batches(actions, BATCH_SIZES).select("_index", "_id", "batch")


def bulk_files(spark: SparkSession, folder: str) -> Callable[[DataFrame], None]:
    """A delivery for synchronisation runs: each run's documents as bulk request files in a folder of its own."""
    def deliver(rows: DataFrame) -> None:
        actions = rows.select(F.col("index").alias("_index"), F.col("id").alias("_id"), F.col("doc").alias("_source"))
        sinks.bulk_export(sinks.requests_in_place(actions, EXPORT_SIZES), f"{folder}/{uuid.uuid4().hex}", placed=True)
    return deliver


def bulk_export(spark: SparkSession, location: str) -> DataFrame:
    """Run sync_all and deliver its documents as bulk request files; return the files read back."""
    folder = new_work_folder(spark, "bulk")
    result = sync(spark, _catalog(spark, location), _new_store(spark, location, "export"), deliver=bulk_files(spark, folder))
    if not any(docs is not None for docs in result.documents.values()):
        return spark.createDataFrame([], "_index string, _id string, _source string")
    return sinks.read_bulk_export(spark, f"{folder}/*")


def document_parts(spark: SparkSession, location: str) -> DataFrame:
    """Every valid person and genre document in parts of 100 films, so that no list of films is too long for a row."""
    return parts.document_parts(_catalog(spark, location))


# -- upkeep ------------------------------------------------------------------------
def sync_removals(spark: SparkSession, location: str) -> DataFrame:
    """Delete the rows named by the removal feed from the indexes and rebuild the documents that were linked to them."""
    store = _new_store(spark, location, "sync-removals")
    return upkeep.take_out_removed(spark, _catalog(spark, location), store, read_table(spark, location, "content_removals"))


def repair_indexes(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents that past runs left missing or outdated, and delete those whose row is gone."""
    stored, runs = (read_table(spark, location, name) for name in ("index_documents", "sync_runs"))
    return upkeep.repair(spark, _catalog(spark, location), _new_store(spark, location, "repair"), stored, runs)


def refresh_film_lists(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the person and genre documents that list a film edited or relinked since the (movies, film_work) cursor."""
    cursor = _cursors(spark, location).get(("movies", "film_work"))
    store = _new_store(spark, location, "film-lists")
    return upkeep.refresh_film_lists(spark, _catalog(spark, location), store, read_change_feed(spark, location), cursor)


# -- past runs ---------------------------------------------------------------------
def index_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per index: documents stored, documents valid now, and valid ones that are not stored."""
    return history.index_counts(_catalog(spark, location), read_table(spark, location, "index_documents"))


def deleted_documents(spark: SparkSession, location: str) -> DataFrame:
    """Stored documents whose source row is gone, written as the store's list of documents to remove."""
    store = _new_store(spark, location, "deletions")
    return store.write_removals(history.deleted_documents(_catalog(spark, location), read_table(spark, location, "index_documents")))


def compact_store(spark: SparkSession, location: str) -> DataFrame:
    """The stored documents reduced to the version that readers see, written whole beside the old ones."""
    ensure_job_conf(spark)
    return materialise(history.latest_versions(read_table(spark, location, "index_documents"), read_table(spark, location, "sync_runs")), "compacted")


def reject_history(spark: SparkSession, location: str) -> DataFrame:
    """Per past run, index and error code: documents rejected, their share of the run, and the share in the run before."""
    ensure_job_conf(spark)
    return history.reject_history(read_table(spark, location, "sync_runs"), read_table(spark, location, "sync_rejects"))


def search_delay(spark: SparkSession, location: str) -> DataFrame:
    """For every edit, the run that first brought it into its index, and how long that took."""
    ensure_job_conf(spark)
    return history.search_delay(read_change_feed(spark, location), read_table(spark, location, "index_documents"), read_table(spark, location, "sync_runs"))


# -- streaming ---------------------------------------------------------------------
def stream_change_keys(spark: SparkSession, location: str) -> DataFrame:
    """The change feed read as a stream until caught up: latest edit and record count per changed row."""
    ensure_job_conf(spark)
    folder = new_work_folder(spark, "change-keys")
    query = streams.stream_change_keys(streams.read_feed_table(spark, location), folder, f"{folder}/_checkpoint")
    query.awaitTermination()
    return streams.change_keys(spark, f"{folder}/_checkpoint")


def stream_affected_films(spark: SparkSession, location: str) -> DataFrame:
    """The change feed read as a stream until caught up: every film its records affect."""
    ensure_job_conf(spark)
    folder = new_work_folder(spark, "stream-affected")
    query = streams.stream_affected_films(lambda: Catalog.load(spark, location), streams.read_feed_table(spark, location), folder, f"{folder}/_checkpoint")
    query.awaitTermination()
    return streams.affected_films(spark, folder)


def continuous_sync(spark: SparkSession, location: str) -> DataFrame:
    """The streaming sync run until caught up with the feed; returns the resulting indexes."""
    cat = _catalog(spark, location)
    folder = new_work_folder(spark, "continuous")
    store = IndexStore(spark, f"{folder}/store")
    query = streams.sync_stream(lambda: Catalog.load(spark, location), streams.read_feed_table(spark, location), store, f"{folder}/_checkpoint",
                                available_now=True)
    query.awaitTermination()
    rows = streams.current_documents_json(store)
    return rows if rows is not None else spark.createDataFrame([], "index string, id string, doc string")


# -- catalogue health ----------------------------------------------------------------
def dangling_links(spark: SparkSession, location: str) -> DataFrame:
    """Link rows naming a missing film, person or genre, with their repeat count."""
    return reports.dangling_links(_catalog(spark, location))


def distinct_credits(spark: SparkSession, location: str) -> DataFrame:
    """Distinct credit rows with the number of identical copies."""
    return reports.distinct_credits(_catalog(spark, location))


def multi_director_films(spark: SparkSession, location: str) -> DataFrame:
    """Films with several director names, and the one their document keeps."""
    return reports.multi_director_films(_catalog(spark, location))


def namesakes(spark: SparkSession, location: str) -> DataFrame:
    """Names shared by several persons, with the persons' ids."""
    return reports.namesakes(_catalog(spark, location))


def largest_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents with most elements per index."""
    return reports.largest_documents(_catalog(spark, location))


def related_films(spark: SparkSession, location: str) -> DataFrame:
    """The ten films closest to each film by shared people and genres."""
    return related.related_films(_catalog(spark, location))


def role_variants(spark: SparkSession, location: str) -> DataFrame:
    """Credit roles that match a document role only after trimming blanks and case."""
    return reports.role_variants(_catalog(spark, location))


def genre_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Genre names that collide once case and surrounding blanks are ignored."""
    return reports.genre_name_variants(_catalog(spark, location))


def feed_lag(spark: SparkSession, location: str) -> DataFrame:
    """Per feed source, how long after the edit change records arrive."""
    ensure_job_conf(spark)
    return reports.feed_lag(read_change_feed(spark, location))
