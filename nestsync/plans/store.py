"""Where synchronised indexes, rejects and cursors live between runs.

Layout under one root folder, every table partitioned by `run`:

- `documents/<index>/run=N/`: documents written by run N. The current index
  is, per id, the row of its latest run. An upsert appends the changed
  documents only; it never rewrites or deletes earlier runs, so a job never
  overwrites a location it reads, and rewriting run N again (a retried run or
  a replayed micro-batch) replaces exactly what that run wrote.
- `snapshots/<index>/upto=N/`: the current index as of run N, written by
  `compact` and trusted once `snapshot_log` records it. Reading the current index then combines the newest snapshot with
  the runs after it only, so the cost of a read stays bounded by the index
  size plus recent changes rather than growing with every run ever made.
- `rejects/run=N/index=I/`: (id, error) of the documents of index I run N rejected.
- `changes/run=N/`: the change set run N read, written once so the documents
  and the new cursors come from the same rows.
- `staged/`: documents a backfill has built and not yet committed; `backfill_log` records
  those that are complete.
- `runs/`: the numbers that batch runs and streams have claimed, from one sequence, so the
  newest version always wins, and which of these runs have finished (see `plans.runs`).
- `stream_runs/`: the run number of every micro-batch of every stream.
- `delivered/run=N/`: (index, id) of the documents that the search index accepted from run N.
- `removals/run=N/`: (index, id) of documents listed for removal before run N. They stay in
  the index until a run removes them, which `removed/run=N/index=I/` records; a document
  written by that run or a later one is current again.
- `source/<table>/run=N/`: the source tables as run N compared them; `source_log` lists the complete ones.
- `cursors/run=N/`: (index, source, cursor, through) saved as the last step of
  run N. What a run wrote that stopped before is never read; the next run starts from the same cursors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from nestsync.operators.cursors import MAX_CURSOR_ROWS
from nestsync.operators.sinks import check_unique, upsert
from nestsync.plans.runs import RunLog
from nestsync.session import COMPRESSION
from nestsync.sources.tables import Catalog

CURSOR_LOG = T.StructType([
    T.StructField("index", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("cursor", T.TimestampType()), T.StructField("through", T.TimestampType()),
])
SOURCE_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")
BACKFILLS = "index string, through long, final_run long, folder string"


class IndexStore:
    """Documents, rejects, change sets and cursors of one synchronisation target."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = RunLog(spark, self.path("runs"))

    # -- paths and raw reads -------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, *parts: str, nested: bool = False) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", nested).parquet(self.path(*parts))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _write_run(self, df: DataFrame, run: int | None, *parts: str, by: tuple[str, ...] = ()) -> None:
        """Write (or rewrite) partition run=N of a table; other runs are untouched.

        The partition is replaced as a whole, also by no rows at all.

        With run=None the rows carry their own `run` column and each run they
        name is rewritten. `by` adds partition columns below `run`.
        """
        if run is not None:
            df.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(*parts, f"run={run}"))
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy("run", *by).parquet(self.path(*parts)))

    # -- cursors -------------------------------------------------------------
    def initialise(self, cursors: DataFrame) -> "IndexStore":
        """Seed the cursor log with (index, source, cursor) rows as run 0, if it is empty."""
        if self._read("cursors") is None:
            seed = cursors.dropDuplicates(["index", "source"]).select(
                "index", "source", "cursor", F.lit(None).cast("timestamp").alias("through"))
            self._write_run(seed, 0, "cursors")
        return self

    def _latest_cursors(self) -> DataFrame | None:
        log = self._read("cursors")
        if log is None:
            return None
        latest = F.max_by(F.struct("cursor", "through"), "run")
        return (log.groupBy("index", "source").agg(latest.alias("_latest"), F.max("run").alias("_run"))
                .select("index", "source", "_latest.cursor", "_latest.through", "_run"))

    def cursor_table(self) -> DataFrame:
        """Latest committed (index, source, cursor, through) per pair."""
        latest = self._latest_cursors()
        if latest is None:
            return self.spark.createDataFrame([], CURSOR_LOG)
        return latest.drop("_run")

    def state(self) -> tuple[dict[tuple[str, str], int | None], int]:
        """Latest committed cursors, as {(index, source): microseconds or None}, and the last committed run.

        Both come from one read of the cursor log, which holds one row per pair and run.
        """
        latest = self._latest_cursors()
        batches = self._read("stream_runs", nested=True)
        streamed = -1 if batches is None else batches.agg(F.max("run")).first()[0]
        if latest is None:
            return {}, streamed
        rows = (latest.select("index", "source", F.unix_micros("cursor").alias("micros"), "_run")
                .limit(MAX_CURSOR_ROWS + 1).collect())
        if len(rows) > MAX_CURSOR_ROWS:
            raise ValueError(f"cursor log holds more than {MAX_CURSOR_ROWS} pairs")
        return {(r["index"], r["source"]): r["micros"] for r in rows}, max([streamed, *(r["_run"] for r in rows)])

    def cursors(self) -> dict[tuple[str, str], int | None]:
        """Latest committed cursors as {(index, source): microseconds or None}."""
        return self.state()[0]

    def last_run(self) -> int:
        return self.state()[1]

    def claim_run(self, count: int = 1) -> int:
        """A number for a new run, or the first of `count` successive ones; no other run can get them."""
        return self.runs.claim(self.last_run(), count)

    def run_of_batch(self, stream: str, batch: int) -> int:
        """The run number of a stream's micro-batch: a new one after all others, or its own if it is replayed."""
        log = self._read("stream_runs", nested=True)
        known = None if log is None else log.where((F.col("stream") == stream) & (F.col("batch") == batch)).agg(F.max("run")).first()[0]
        if known is not None:
            return known
        run = self.claim_run()
        # A folder for each run: of two jobs that append to one folder, the first to end takes the other's unfinished files away.
        self.spark.createDataFrame([(stream, batch, run)], "stream string, batch long, run long").write.parquet(self.path("stream_runs", str(run)))
        return run

    def finished_through(self, index: str) -> int | None:
        """The latest window end, in microseconds, that any run has saved for an index."""
        log = self._read("cursors")
        return None if log is None else log.where(F.col("index") == index).agg(F.max(F.unix_micros("through"))).first()[0]

    def save_cursors(self, cursors: DataFrame, run: int | None, through=None) -> None:
        """Commit run N: show what it wrote, then save its cursors; pairs not given keep their value.

        With run=None, `cursors` carries `run` and `through` columns and commits several runs.
        """
        for finished in [run] if run is not None else [row["run"] for row in cursors.select("run").distinct().collect()]:
            self.runs.finish(finished)
        if run is None:
            self._write_run(cursors.select("index", "source", "cursor", "through", "run"), None, "cursors")
            return
        rows = cursors.select("index", "source", "cursor",
                              (F.lit(through) if through is not None else F.lit(None)).cast("timestamp")
                              .alias("through"))
        self._write_run(rows, run, "cursors")

    # -- change sets ---------------------------------------------------------
    def write_changes(self, changes: DataFrame, run: int) -> DataFrame | None:
        """Materialise a run's change set and return it read back (None when it is empty)."""
        self._write_run(changes, run, "changes")
        written = self._read("changes", f"run={run}")
        return None if written is None or written.isEmpty() else written

    # -- backfills -----------------------------------------------------------
    def new_stage(self) -> str:
        """A new folder, named below the root, for what a backfill builds."""
        return self.path("staged", uuid.uuid4().hex)

    def staged(self, folder: str, name: str) -> DataFrame | None:
        return self._read(folder.removeprefix(f"{self.root}/"), name)

    def record_backfill(self, index: str, through: int, months: int, last_run: int, folder: str) -> None:
        """Record that all documents of a backfill of `months` runs after `last_run` are staged."""
        row = (index, through, last_run + months, folder.removeprefix(f"{self.root}/"))
        self.spark.createDataFrame([row], BACKFILLS).write.mode("append").parquet(self.path("backfill_log"))

    def staged_backfill(self, index: str, through: int, months: int, last_run: int) -> str | None:
        """What an unfinished backfill with `months` runs to go has staged; None if another run has followed it.

        Runs are numbered without gaps, so its final run keeps its number only while no other run intervenes.
        """
        log = self._read("backfill_log")
        if log is None:
            return None
        same = (F.col("index") == index) & (F.col("through") == through) & (F.col("final_run") == last_run + months)
        return log.where(same).agg(F.max("folder")).first()[0]

    # -- documents and rejects ----------------------------------------------
    def write_documents(self, index: str, docs: DataFrame, run: int | None) -> None:
        """Upsert: append run N's documents; ids must be unique within a run.

        With run=None the documents carry a `run` column naming the run of each.
        """
        if run is None:
            check_unique(docs, "run", "id")
        else:
            check_unique(docs, "id")
        self._write_run(docs, run, "documents", index)

    def write_rejects(self, rejects: DataFrame, run: int | None, index: str | None = None) -> None:
        """Write (index, id, error) rows; the (run, index) partition is replaced as a whole.

        Without a run or an index the rows name them.
        """
        if run is not None and index is not None:
            rejects.select("id", "error").write.mode("overwrite").parquet(self.path("rejects", f"run={run}", f"index={index}"))
            return
        if run is not None:
            rejects, run = rejects.withColumn("run", F.lit(run).cast("bigint")), None
        columns = ["index", "id", "error"] + (["run"] if run is None else [])
        self._write_run(rejects.select(*columns), run, "rejects", by=("index",))

    def run_documents(self, index: str, run: int) -> DataFrame | None:
        return self._read("documents", index, f"run={run}")

    def documents(self, index: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Current documents of an index: the newest snapshot upserted with each id's latest later run."""
        current = self.versions(index)
        if current is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return current.drop("run")

    def versions(self, index: str, unfinished: list[int] | None = None) -> DataFrame | None:
        """Current documents of an index with the `run` that wrote each; what unfinished runs wrote doesn't count."""
        unfinished = self.runs.unfinished() if unfinished is None else unfinished
        base, pending, snapshot = self._snapshot(index)
        since = F.lit(True) if base is None else (F.col("run") > base) | F.col("run").isin(pending)
        log = self._read("documents", index)
        if log is not None:
            log = log.where(since & ~F.col("run").isin(unfinished))
        gone = self._removed(index, since & ~F.col("run").isin(unfinished))
        if log is None and snapshot is None:
            return None
        if log is None:
            current = snapshot
        else:
            if snapshot is None and log.select("run").distinct().limit(2).count() < 2:
                current = log  # ids are unique within a run, so there is nothing to choose from
            else:
                current = self._newest(log, snapshot, pending)
        if gone is None:
            return current
        gone = gone.withColumnRenamed("id", "_id")
        return current.join(gone, (F.col("id") == F.col("_id")) & (F.col("run") < F.col("_removed")), "left_anti")

    def without_written(self, index: str, ids: DataFrame, runs: list[int]) -> DataFrame:
        """The ids whose current document is not from one of these runs."""
        current = self.versions(index)
        return ids if current is None else ids.join(current.where(F.col("run").isin(runs)).select("id"), "id", "left_anti")

    @staticmethod
    def _newest(log: DataFrame, snapshot: DataFrame | None, pending: list[int]) -> DataFrame:
        """Each id's document of the latest run, from the log of runs and the snapshot before them."""
        latest = F.row_number().over(Window.partitionBy("id").orderBy(F.col("run").desc()))
        if snapshot is not None and pending:  # such a run may have finished with older versions than the snapshot's
            log, snapshot = snapshot.unionByName(log.select(*snapshot.columns)), None
        current = log.withColumn("_latest", latest).where(F.col("_latest") == 1).drop("_latest")
        return current if snapshot is None else upsert(snapshot, current.select(*snapshot.columns))

    def stored_ids(self, indexes: tuple[str, ...]) -> DataFrame:
        """(index, id) of the current documents of these indexes."""
        rows = self.spark.createDataFrame([], "index string, id string")
        for index in indexes:
            docs = self.documents(index)
            if docs is not None:
                rows = rows.union(docs.select(F.lit(index), "id"))
        return rows

    def _snapshot(self, index: str) -> tuple[int | None, list[int], DataFrame | None]:
        """The newest snapshot recorded as complete: its run, earlier runs that it lacks, and its documents."""
        log = self._read("snapshot_log")
        newest = None if log is None else log.where(F.col("index") == index).orderBy(F.desc("upto")).first()
        if newest is None:
            return None, [], None
        return newest["upto"], list(newest["pending"]), self._read("snapshots", index, f"upto={newest['upto']}")

    def compact(self, index: str) -> int | None:
        """Write the current index as a snapshot at the last committed run; returns that run.

        The snapshot goes to a new folder, so nothing being read is overwritten;
        later reads skip every run at or before it.
        """
        return self.compact_at(index, self.last_run())

    def compact_at(self, index: str, run: int) -> int | None:
        """Snapshot the index as of `run` (the newest run written, e.g. a micro-batch id)."""
        unfinished = self.runs.unfinished()
        current = self.versions(index, unfinished)
        if current is None or run < 0:
            return None
        base, _, _ = self._snapshot(index)
        if base is not None and base >= run:
            return base
        # The snapshot folder is only trusted once the log records it, so a retry
        # may overwrite a folder left by an attempt that stopped half way.
        current.write.mode("overwrite").parquet(self.path("snapshots", index, f"upto={run}"))
        marker = self.spark.createDataFrame([(index, run, [r for r in unfinished if r <= run])], "index string, upto bigint, pending array<bigint>")
        marker.write.mode("append").parquet(self.path("snapshot_log"))
        return run

    def write_removals(self, removals: DataFrame) -> DataFrame:
        """Save (index, id) of documents to remove where the next synchronisation finds them; returns the list read back."""
        run = self.claim_run()
        self._write_run(removals, run, "removals")
        return self._read("removals", f"run={run}")

    def _removed(self, index: str, runs: Column) -> DataFrame | None:
        """(id, _removed): the last run, of those given by a condition, that removed each document of an index."""
        log = self._read("removed")
        return None if log is None else log.where((F.col("index") == index) & runs).groupBy("id").agg(F.max("run").alias("_removed"))

    def listed_removals(self, index: str, run: int) -> DataFrame | None:
        """Ids of an index that are listed for removal and that no run before N has removed since.

        What run N itself removed is not read, so a repeated run can replace it.
        """
        log = self._read("removals")
        if log is None:
            return None
        listed = log.where(F.col("index") == index).groupBy("id").agg(F.max("run").alias("_listed"))
        gone = self._removed(index, (F.col("run") < run) & ~F.col("run").isin(self.runs.unfinished()))
        if gone is not None:
            listed = listed.join(gone, "id", "left").where(F.col("_removed").isNull() | (F.col("_removed") < F.col("_listed")))
        return listed.select("id")

    def remove_documents(self, index: str, ids: DataFrame, run: int) -> bool:
        """Remove documents from an index as part of run N; whether there were any."""
        folder = ("removed", f"run={run}", f"index={index}")
        ids.select("id").write.mode("overwrite").parquet(self.path(*folder))
        written = self._read(*folder)
        return written is not None and not written.isEmpty()

    def removed_by(self, run: int) -> DataFrame | None:
        """(id, index) of the documents that run N removed; None if it removed none."""
        removed = self._read("removed", f"run={run}")
        return None if removed is None or removed.isEmpty() else removed

    def rejects(self) -> DataFrame | None:
        return self._read("rejects")

    # -- snapshots of the source ----------------------------------------------
    def keep_source(self, cat: Catalog, run: int) -> Catalog:
        """Keep the source tables as run N sees them; returns the kept tables."""
        for name in SOURCE_TABLES:
            self._write_run(getattr(cat, name), run, "source", name)
        self.spark.createDataFrame([(run,)], "run long").write.mode("append").parquet(self.path("source_log"))
        return self._source_of(run)

    def _source_of(self, run: int) -> Catalog:
        return Catalog(*(self.spark.read.parquet(self.path("source", name, f"run={run}")) for name in SOURCE_TABLES))

    def source_snapshot(self) -> Catalog | None:
        """The source tables that the last finished run has kept."""
        log = self._read("source_log")
        run = None if log is None else log.where(~F.col("run").isin(self.runs.unfinished())).agg(F.max("run")).first()[0]
        return None if run is None else self._source_of(run)

    # -- delivery ------------------------------------------------------------
    def write_delivered(self, accepted: DataFrame, run: int) -> None:
        """Record (index, id) of the documents that the search index accepted from run N."""
        self._write_run(accepted.select("index", "id"), run, "delivered")

    def delivered(self) -> DataFrame:
        """(index, id, run) of every document that the search index has accepted."""
        log = self._read("delivered")
        return self.spark.createDataFrame([], "index string, id string, run int") if log is None else log
