"""Synchronisation runs: change sets, affected documents, rebuild, upsert, cursors.

A run reads the stored cursors once, scans each source once from the oldest
cursor on it, writes that change set, and derives both the rebuilt documents
and the new cursors from the written rows. It writes documents, then rejects,
then cursors; a failure before the cursors are saved leaves them unmoved and
hides what the run wrote, so the next run does the same work and nothing is lost or held twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestsync.operators.changes import after_cursor, propagate, union_keys
from nestsync.operators.cursors import advance_cursors, cursor_frame
from nestsync.operators.validate import rejects as reject_rows
from nestsync.plans.documents import FIELDS, as_json, candidates, movie_candidates
from nestsync.plans.store import IndexStore
from nestsync.session import ensure_job_conf, materialise
from nestsync.sources.tables import ENTITY_SOURCES, Catalog

# Sources whose edits change each index's documents.
INDEX_SOURCES = {"movies": ("film_work", "person", "genre"), "persons": ("person",), "genres": ("genre",)}
INDEXES = tuple(INDEX_SOURCES)
INDEX_ENTITY = {"movies": "film_work", "persons": "person", "genres": "genre"}  # the table with a row for each document


def index_pairs(indexes=INDEXES) -> list[tuple[str, str]]:
    return [(index, source) for index in indexes for source in INDEX_SOURCES[index]]


def change_set(cat: Catalog, cursors: dict[tuple[str, str], int | None], pairs: list[tuple[str, str]],
               lookback_micros: int = 0, through_micros: int | None = None) -> DataFrame:
    """(index, source, id, updated_at) of every row changed since its pair's cursor.

    Each source is scanned once, from the oldest cursor of the pairs on it (a
    pushed-down filter), and each row is then tagged with every pair it is new
    for. `through_micros` bounds the scan from above (windowed runs).
    """
    parts = []
    for source in ENTITY_SOURCES:
        on_source = [index for index, s in pairs if s == source]
        if not on_source:
            continue
        bounds = [cursors.get((index, source)) for index in on_source]
        scan = cat.entity(source).select("id", "updated_at")
        if all(b is not None for b in bounds):
            scan = scan.where(after_cursor("updated_at", min(bounds), lookback_micros))
        if through_micros is not None:
            scan = scan.where((F.col("updated_at") <= F.timestamp_micros(F.lit(through_micros))) | F.col("updated_at").isNull())
        tags = F.array_compact(F.array(*[
            F.when(after_cursor("updated_at", cursors.get((index, source)), lookback_micros), F.lit(index))
            for index in on_source]))
        parts.append(scan.select(F.explode(tags).alias("index"), F.lit(source).alias("source"), "id", "updated_at"))
    if not parts:
        return cat.film_work.sparkSession.createDataFrame([], "index string, source string, id string, updated_at timestamp")
    return reduce(DataFrame.unionByName, parts)


def changed_ids(changes: DataFrame, index: str, source: str) -> DataFrame:
    return changes.where((F.col("index") == index) & (F.col("source") == source)).select("id").distinct()


def affected_ids(cat: Catalog, changes: DataFrame, index: str) -> DataFrame:
    """Ids of the index's documents that the change set forces to be rebuilt."""
    if index == "movies":
        films = changed_ids(changes, "movies", "film_work")
        via_people = propagate(changed_ids(changes, "movies", "person"), cat.person_film_work,
                               "person_id", "film_work_id", cat.film_work)
        via_genres = propagate(changed_ids(changes, "movies", "genre"), cat.genre_film_work,
                               "genre_id", "film_work_id", cat.film_work)
        return union_keys(films, via_people, via_genres)
    return changed_ids(changes, index, INDEX_SOURCES[index][0])


@dataclass
class RunResult:
    """What one run wrote: its number and per-index documents (None when nothing changed)."""

    run: int
    changed: bool
    documents: dict[str, DataFrame] = field(default_factory=dict)


def rebuild(spark: SparkSession, cat: Catalog, store: IndexStore, run: int,
            ids: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """Rebuild and upsert the documents of the given ids, writing their rejects; returns the written documents.

    Per index, the affected ids and then the candidates are written once, so documents
    and rejects come from the same rows and a lost executor costs no rebuild.
    """
    written = {}
    for index, index_ids in ids.items():
        if index_ids is not None:
            index_ids = materialise(index_ids)
            if index_ids.limit(1).count() == 0:
                written[index] = None
                continue
        cand = materialise(candidates(cat, index, index_ids), "candidates")
        store.write_documents(index, cand.where(F.size("errors") == 0).select(*FIELDS[index]), run)
        store.write_rejects(reject_rows(cand, index), run, index)
        docs = store.run_documents(index, run)
        written[index] = docs.drop("run") if docs is not None else None
    return written


def remove_listed(cat: Catalog, store: IndexStore, run: int, indexes=INDEXES) -> bool:
    """Remove the documents listed for removal whose source row is still missing; whether there were any."""
    removed = False
    for index in indexes:
        listed = store.listed_removals(index, run)
        if listed is not None:
            gone = listed.join(cat.entity(INDEX_ENTITY[index]).select("id"), "id", "left_anti")
            removed |= store.remove_documents(index, gone, run)
    return removed


def sync(spark: SparkSession, cat: Catalog, store: IndexStore, indexes=INDEXES,
         lookback_micros: int = 0, through_micros: int | None = None,
         compact_every: int | None = None, deliver: Callable[[DataFrame], None] | None = None) -> RunResult:
    """One synchronisation run of the given indexes from their stored cursors.

    `deliver` gets the written documents as (index, id, doc), and removed ones with doc NULL, before the
    cursors are saved. If it fails, so does the run: the cursors stay and the next run delivers the same again.

    Documents that the store lists for removal leave its indexes, also if nothing else changed.

    With `compact_every=N`, every Nth committed run also snapshots the indexes
    it wrote, so reading an index never scans more than N runs of changes.
    """
    run = store.claim_run()
    cursors = store.cursors()
    pairs = index_pairs(indexes)
    changes = store.write_changes(change_set(cat, cursors, pairs, lookback_micros, through_micros), run)
    removed = remove_listed(cat, store, run, indexes)
    if changes is None and not removed:
        store.runs.finish(run)
        return RunResult(run, False, {})
    written = {} if changes is None else rebuild(spark, cat, store, run, {index: affected_ids(cat, changes, index) for index in indexes})
    if deliver:
        deliver_run(store, RunResult(run, True, written), indexes, deliver)
    if changes is None:
        store.save_cursors(cursor_frame(spark, {pair: cursors.get(pair) for pair in pairs}), run)
        return RunResult(run, True, {})
    old = cursor_frame(spark, {pair: cursors.get(pair) for pair in pairs})
    through = None if through_micros is None else datetime.fromtimestamp(through_micros / 1e6, timezone.utc)
    store.save_cursors(advance_cursors(old, changes), run, through)
    if compact_every and run % compact_every == 0:
        for index in indexes:
            store.compact(index)
    return RunResult(run, True, written)


class DeliveryFailed(OSError):
    """The search index did not take what a run had to deliver."""


def deliver_run(store: IndexStore, result: RunResult, indexes: tuple[str, ...], deliver: Callable[[DataFrame], None]) -> None:
    """Hand a run's documents and deletions over, and record those accepted."""
    rows, removed = written_json(result, indexes), store.removed_by(result.run)
    if removed is not None:
        removed = removed.select("index", "id", F.lit(None).cast("string").alias("doc"))
        rows = removed if rows is None else rows.union(removed)
    if rows is None:
        return
    try:
        deliver(rows)
    except Exception as refused:
        store.runs.fail(result.run)
        raise DeliveryFailed(f"run {result.run} was not delivered") from refused
    store.write_delivered(rows, result.run)


def written_json(result: RunResult, indexes=INDEXES) -> DataFrame | None:
    """(index, id, doc) of the documents a run wrote."""
    frames = [as_json(docs, index).select(F.lit(index).alias("index"), "id", "doc")
              for index, docs in result.documents.items() if docs is not None and index in indexes]
    return reduce(DataFrame.unionByName, frames) if frames else None


def full_reindex(spark: SparkSession, cat: Catalog, store: IndexStore) -> RunResult:
    """Rebuild every index from every source row into a fresh store, ignoring cursors.

    The cursors saved with it are each source's greatest non-NULL updated_at, read
    before the documents are built, so an edit made meanwhile is found by the next run.
    """
    if store.last_run() >= 0:
        raise ValueError(f"full reindex needs a fresh target, {store.root} is in use")
    run = store.claim_run()
    newest = reduce(DataFrame.unionByName, [
        cat.entity(source).agg(F.max("updated_at").alias("cursor")).select(F.lit(source).alias("source"), "cursor")
        for source in ENTITY_SOURCES])
    newest = materialise(newest, "newest")
    written = rebuild(spark, cat, store, run, {index: None for index in INDEXES})
    pairs = spark.createDataFrame(index_pairs(), "index string, source string")
    store.save_cursors(pairs.join(F.broadcast(newest), "source").select("index", "source", "cursor"), run)
    return RunResult(run, True, written)


def reindex_ids(spark: SparkSession, cat: Catalog, store: IndexStore, ids: DataFrame,
                index: str = "movies") -> RunResult:
    """Rebuild and upsert the documents of the given ids on demand; cursors keep their values."""
    run = store.claim_run()
    cursors = store.cursors()
    written = rebuild(spark, cat, store, run, {index: ids.select("id").distinct()})
    store.save_cursors(cursor_frame(spark, cursors), run)
    return RunResult(run, True, written)


def month_ends(first: datetime, last: datetime) -> list[datetime]:
    """The last microsecond of every calendar month from `first`'s month to `last`'s."""
    ends = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        year_next, month_next = (year + 1, 1) if month == 12 else (year, month + 1)
        ends.append(datetime(year_next, month_next, 1, tzinfo=timezone.utc) - timedelta(microseconds=1))
        year, month = year_next, month_next
    return ends


def micros(ts: datetime) -> int:
    return int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def windowed_backfill(spark: SparkSession, cat: Catalog, store: IndexStore, first: datetime, last: datetime,
                      index: str = "movies", months_per_commit: int = 12) -> int:
    """Backfill an index window by window, one window per calendar month of edits.

    Window k is the incremental run that sees edits up to the end of month k:
    it rebuilds the documents its edits affect, and its cursors are saved as
    run k. Rather than rescanning the tables once per month, one plan builds the
    documents of all windows (see `stage_backfill`). They are then committed
    `months_per_commit` months at a time: documents, rejects, then the cursors of
    each of these windows, with the window's end as `through`.

    A restarted backfill goes on at the first month whose cursors were not saved. It
    takes the documents already built, unless another run has followed since.

    Returns the number of windows run.
    """
    ensure_job_conf(spark)
    done = store.finished_through(index)
    ends = [end for end in month_ends(first, last) if done is None or micros(end) > done]
    if not ends:
        return 0
    cursors, last_run = store.state()
    pairs = index_pairs((index,))
    folder, base = store.staged_backfill(index, micros(ends[-1]), len(ends), last_run), last_run + 1
    if folder is None:
        base = store.claim_run(len(ends))
        folder = stage_backfill(cat, store, cursors, ends, base, index)
    cand = store.staged(folder, "candidates")

    # Cursors of every window: the newest edit seen up to it, carried forward.
    grid = spark.createDataFrame(
        [(i, s, base + w, micros(end), cursors.get((i, s))) for w, end in enumerate(ends) for i, s in pairs],
        "index string, source string, run long, through_micros long, start_micros long")
    newest = store.staged(folder, "changes").groupBy("index", "source", "run").agg(F.max("updated_at").alias("_newest"))
    upto = Window.partitionBy("index", "source").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    saved = materialise(grid.join(newest, ["index", "source", "run"], "left")
                        .withColumn("_seen", F.max("_newest").over(upto))
                        .select("index", "source",
                                F.greatest(F.timestamp_micros("start_micros"), F.col("_seen")).alias("cursor"),
                                F.timestamp_micros("through_micros").alias("through"), "run"), "cursors")
    for start in range(base, base + len(ends), months_per_commit):
        runs = F.col("run").between(start, start + months_per_commit - 1)
        if cand is not None:
            store.write_documents(index, cand.where(runs & (F.size("errors") == 0)).select(*FIELDS[index], "run"), None)
            store.write_rejects(reject_rows(cand.where(runs), index, carry=("run",)), None)
        store.save_cursors(saved.where(runs), None)
    return len(ends)


def stage_backfill(cat: Catalog, store: IndexStore, cursors: dict[tuple[str, str], int | None], ends: list[datetime],
                   base: int, index: str) -> str:
    """Build the documents of all windows in one plan, outside the index; returns the folder holding them.

    Every changed row is tagged with the run of the window that picks it up (its month, or
    the first one for older rows). A document is built once, for the last window that
    touches it; earlier versions would be superseded by it anyway.
    """
    folder = store.new_stage()
    month = F.greatest(F.lit(0), (F.year("updated_at") - ends[0].year) * 12 + F.month("updated_at") - ends[0].month)
    pending = change_set(cat, cursors, index_pairs((index,)), through_micros=micros(ends[-1]))
    pending.withColumn("run", (F.lit(base) + month).cast("bigint")).write.parquet(f"{folder}/changes")
    last_touch = materialise(affected_runs(cat, store.staged(folder, "changes"), index).groupBy("id").agg(F.max("run").alias("run")))
    cand = candidates(cat, index, last_touch.select("id")).join(last_touch, "id")
    cand.write.partitionBy("run").parquet(f"{folder}/candidates")
    store.record_backfill(index, micros(ends[-1]), len(ends), base - 1, folder)
    return folder


def affected_runs(cat: Catalog, changes: DataFrame, index: str = "movies") -> DataFrame:
    """(id, run) for every document a run's edits force to be rebuilt."""
    def tagged(source: str) -> DataFrame:
        return changes.where((F.col("index") == index) & (F.col("source") == source)).select("id", "run")
    if index != "movies":
        return tagged(INDEX_SOURCES[index][0]).distinct()
    films = tagged("film_work")
    parts = [films]
    for source, links, key in (("person", cat.person_film_work, "person_id"),
                               ("genre", cat.genre_film_work, "genre_id")):
        changed = tagged(source).distinct().withColumnRenamed("id", key)
        linked = links.select(key, "film_work_id").distinct().join(changed, key)
        parts.append(linked.select(F.col("film_work_id").alias("id"), "run")
                     .join(cat.film_work.select("id"), "id", "left_semi"))
    return reduce(DataFrame.unionByName, parts).distinct()


def as_of_cursors(cat: Catalog, cursors: dict[tuple[str, str], int | None], index: str = "movies") -> Catalog:
    """The catalogue as an index saw it at its cursors: entity rows edited after them are absent."""
    def seen(source: str):
        bound = cursors.get((index, source))
        if bound is None:
            return F.lit(False)
        return F.col("updated_at").isNotNull() & (F.col("updated_at") <= F.timestamp_micros(F.lit(bound)))
    return cat.where_entities(film_work=seen("film_work"), person=seen("person"), genre=seen("genre"))


def document_drift(indexed: DataFrame, rebuilt: DataFrame, index: str = "movies") -> DataFrame:
    """(id, status) where an indexed document is missing, extra or changed against a rebuild."""
    a = as_json(indexed, index).withColumnRenamed("doc", "_indexed")
    b = as_json(rebuilt, index).withColumnRenamed("doc", "_rebuilt")
    status = (F.when(F.col("_indexed").isNull(), F.lit("missing"))
              .when(F.col("_rebuilt").isNull(), F.lit("extra"))
              .when(F.col("_indexed") != F.col("_rebuilt"), F.lit("changed")))
    return a.join(b, "id", "full").select("id", status.alias("status")).where(F.col("status").isNotNull())


def legacy_documents(cat: Catalog, ids: DataFrame) -> DataFrame:
    """Movie documents as the comma-packed records produced them, for migration comparisons."""
    return movie_candidates(cat, ids, legacy=True).where(F.size("errors") == 0).select(*FIELDS["movies"])
