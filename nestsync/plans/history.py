"""What past runs left: stored documents against the catalogue, and rejects over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestsync.plans.documents import documents
from nestsync.plans.sync import INDEX_ENTITY, INDEXES
from nestsync.sources.tables import Catalog


def index_counts(cat: Catalog, stored: DataFrame) -> DataFrame:
    """(index, stored, valid, missing) for every index; missing are valid documents that aren't stored."""
    held = stored.select("index", "id").distinct().withColumn("held", F.lit(1))
    valid = reduce(DataFrame.unionByName, [documents(cat, i).select(F.lit(i).alias("index"), "id") for i in INDEXES])
    both = held.join(valid.withColumn("valid", F.lit(1)), ["index", "id"], "full")
    counts = both.groupBy("index").agg(F.count("held").alias("stored"), F.count("valid").alias("valid"),
                                       F.count_if(F.col("held").isNull()).alias("missing"))
    every = cat.film_work.sparkSession.createDataFrame([(i,) for i in INDEXES], "index string")
    return every.join(counts, "index", "left").na.fill(0)


def deleted_documents(cat: Catalog, stored: DataFrame) -> DataFrame:
    """(index, id) of stored documents whose row is no longer in the index's source table."""
    held = stored.select("index", "id").distinct()
    return reduce(DataFrame.unionByName, [
        held.where(F.col("index") == index).join(cat.entity(source).select("id"), "id", "left_anti").select("index", "id")
        for index, source in INDEX_ENTITY.items()])


def reject_history(runs: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rejects of each run by error code, also where a run had none of a code that its index knows."""
    rejected = rejects.groupBy("run", "index", "error").agg(F.count_distinct("id").alias("documents"))
    codes = rejects.select("index", "error").distinct()
    rows = (runs.where("candidates > 0").join(codes, "index").join(rejected, ["run", "index", "error"], "left")
            .withColumn("documents", F.coalesce("documents", F.lit(0).cast("bigint")))
            .withColumn("share", F.col("documents") / F.col("candidates")))
    before = Window.partitionBy("index", "error").orderBy("started_at", "run")
    return rows.select("run", "index", "error", "started_at", "documents", "share", F.lag("share").over(before).alias("previous_share"))


def search_delay(feed: DataFrame, stored: DataFrame, runs: DataFrame) -> DataFrame:
    """(change_id, index, id, updated_at, run, delay_seconds) of every edit of a row; run is NULL if none has written it since.

    Edits and writes of a document are put in one order, latest first, so each edit meets the
    first write at or after it without being paired with all of them.
    """
    index = F.create_map(*(F.lit(x) for i, source in INDEX_ENTITY.items() for x in (source, i)))[F.col("source")]
    edits = (feed.where("updated_at is not null").select("change_id", index.alias("index"), "id", F.col("updated_at").alias("at"))
             .where("index is not null").dropDuplicates(["change_id"]).withColumn("run", F.lit(None).cast("long")))
    writes = stored.join(runs, ["run", "index"]).select(F.lit(None).cast("long").alias("change_id"), "index", "id", F.col("started_at").alias("at"), "run")
    latest_first = Window.partitionBy("index", "id").orderBy(F.desc("at"), F.col("change_id").asc_nulls_first(), F.desc("run"))
    write = F.last(F.when(F.col("run").isNotNull(), F.struct("run", "at")), ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    delay = (F.unix_micros("write.at") - F.unix_micros("at")) / 1_000_000
    return (edits.unionByName(writes).withColumn("write", write).where("change_id is not null")
            .select("change_id", "index", "id", F.col("at").alias("updated_at"), "write.run", delay.alias("delay_seconds")))


def latest_versions(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """(index, id, run, removed): the version of each document that readers see, and how many older ones can go.

    The latest version is that of the run that started last. Runs without a known start count as the oldest;
    of runs that started together the greatest number wins.
    """
    started = runs.groupBy("run", "index").agg(F.max("started_at").alias("started_at"))
    newest = F.max(F.struct("started_at", "run"))["run"]
    return (stored.join(started, ["run", "index"], "left").groupBy("index", "id")
            .agg(newest.alias("run"), (F.count("*") - 1).alias("removed")))
