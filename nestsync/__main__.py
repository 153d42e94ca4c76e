"""Run one job from the command line.

    python -m nestsync movie_documents /data/catalogue --output /data/out/movies
    python -m nestsync sync_all /data/catalogue --store /shared/search-index
    python -m nestsync sync_all --store /shared/search-index --format jdbc \\
        --option url=jdbc:postgresql://host/films --option dbtable=content.{name}

Without --output the first rows are shown; with it the result is written as parquet.
With --every, it looks for new edits until it is stopped, as a service does.
With --store, a synchronisation goes on from where the last one on that store stopped, and
deleted_documents lists that store's documents without a source row, which its next synchronisation removes.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from nestsync import jobs
from nestsync.plans import history
from nestsync.plans.service import follow
from nestsync.plans.store import IndexStore
from nestsync.plans.sync import INDEXES, sync, written_json
from nestsync.session import build_session, ensure_job_conf
from nestsync.sources.tables import Catalog

SYNC_JOBS = {"sync_all": INDEXES, "sync_movies": ("movies",), "sync_persons": ("persons",), "sync_genres": ("genres",)}
STORE_JOBS = (*SYNC_JOBS, "deleted_documents")


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"])


def load_tables(spark: SparkSession, location: str | None, fmt: str, options: dict[str, str] | None) -> Catalog:
    """The source tables; those of a database are read in parallel."""
    return Catalog.load_in_ranges(spark, options or {}) if fmt == "jdbc" else Catalog.load(spark, location, fmt, options)


def sync_store(spark: SparkSession, folder: str, indexes: tuple[str, ...], location: str | None, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Bring the indexes kept in `folder` up to date; (index, id, doc) of what changed."""
    ensure_job_conf(spark)
    result = sync(spark, load_tables(spark, location, fmt, options), IndexStore(spark, folder), indexes)
    rows = written_json(result, indexes)
    return spark.createDataFrame([], "index string, id string, doc string") if rows is None else rows


def list_removals(spark: SparkSession, folder: str, location: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """(index, id) of documents kept in `folder` whose source row is gone, saved there for the next synchronisation."""
    ensure_job_conf(spark)
    store = IndexStore(spark, folder)
    return store.write_removals(history.deleted_documents(load_tables(spark, location, fmt, options), store.stored_ids(INDEXES)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nestsync", description="Run one nestsync job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("location", nargs="?", help="folder holding the source tables as <table>.<format>; not needed for jdbc")
    parser.add_argument("--store", help="folder that keeps indexes and cursors between runs; for " + ", ".join(STORE_JOBS))
    parser.add_argument("--every", type=float, metavar="SECONDS", help="with --store, keep synchronising and look for new edits this often")
    parser.add_argument("--deliver", metavar="FOLDER", help="with --every, write each run's bulk request files to a new folder in this one")
    parser.add_argument("--format", default="parquet", help="format of the source tables, or jdbc; needs --store")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="reader option, where {name} stands for the table's name; needs --store")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for written tables and checkpoints")
    parser.add_argument("--output", default=None, help="write the result here as parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    if args.store and args.job not in STORE_JOBS:
        parser.error(f"--store is for {', '.join(STORE_JOBS)}")
    if not args.store and (args.option or args.format != "parquet"):
        parser.error("--format and --option need --store")
    if args.location is None and args.format != "jdbc":
        parser.error("the folder of source tables is missing")
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"nestsync-{args.job}", extra=extra)
    if args.store:
        options = dict(option.split("=", 1) for option in args.option)
        if args.job in SYNC_JOBS and args.every is not None:
            ensure_job_conf(spark)
            deliver = jobs.bulk_files(spark, args.deliver.rstrip("/")) if args.deliver else None
            for run in follow(spark, lambda: load_tables(spark, args.location, args.format, options), IndexStore(spark, args.store), SYNC_JOBS[args.job],
                              interval=args.every, deliver=deliver):
                print(f"run {run.run} is done", flush=True)
        if args.job in SYNC_JOBS:
            result = sync_store(spark, args.store, SYNC_JOBS[args.job], args.location, args.format, options)
        else:
            result = list_removals(spark, args.store, args.location, args.format, options)
    else:
        result = getattr(jobs, args.job)(spark, args.location)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=120)


if __name__ == "__main__":
    main()
