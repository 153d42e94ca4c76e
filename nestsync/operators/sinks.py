"""Delivering documents: bulk actions, request batches, keyed upserts and bulk files."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows per hash bucket when numbering documents into requests: each bucket is
# sorted by one task, so this bounds a task's sort.
ROWS_PER_BUCKET = 200_000


def bulk_actions(docs: DataFrame, index: str, key: str = "id", doc: str = "doc") -> DataFrame:
    """(_index, _id, _source) per document: the bulk action and its JSON body."""
    return docs.select(F.lit(index).alias("_index"), F.col(key).alias("_id"), F.col(doc).alias("_source"))


def bulk_batches(actions: DataFrame, batch_sizes: dict[str, int | None],
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `batch`: which bulk request of its index a document goes in.

    Indexes with a size get requests of at most that many documents; indexes
    mapped to None get one request. Documents are hashed into buckets of about
    `rows_per_bucket`, numbered by id inside each bucket, and cut into runs of
    `size`; batch = bucket + buckets * run keeps numbers unique per index. No
    step orders the whole index in one task.
    """
    counts = {r["_index"]: r["n"] for r in actions.groupBy("_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    buckets = {i: max(1, math.ceil(n / rows_per_bucket)) for i, n in counts.items()}
    n_buckets = F.lit(1)
    size = F.lit(None).cast("bigint")
    for index, b in buckets.items():
        n_buckets = F.when(F.col("_index") == index, F.lit(b)).otherwise(n_buckets)
        if batch_sizes.get(index) is not None:
            size = F.when(F.col("_index") == index, F.lit(batch_sizes[index])).otherwise(size)
    staged = (actions.withColumn("_buckets", n_buckets.cast("bigint"))
              .withColumn("_bucket", F.pmod(F.xxhash64("_id"), F.col("_buckets")))
              .withColumn("_size", size))
    rank = F.row_number().over(Window.partitionBy("_index", "_bucket").orderBy("_id"))
    batch = F.when(F.col("_size").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.col("_bucket") + F.col("_buckets") * F.floor((rank - 1) / F.col("_size")))
    return staged.withColumn("batch", batch.cast("bigint")).drop("_buckets", "_bucket", "_size")


def requests_in_place(actions: DataFrame, batch_sizes: dict[str, int], rows_per_task: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `batch` as `bulk_batches` does, cutting requests from the rows as they lie, so that no document is moved.

    Each index is read by as many tasks as hold about `rows_per_task` of its documents, and a request never
    takes documents of two tasks. Which documents share a request depends on how they are stored.
    """
    counts = {r["_index"]: r["n"] for r in actions.groupBy("_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = [actions.limit(0).withColumn("batch", F.lit(0).cast("bigint"))]
    for index, n in counts.items():
        tasks = math.ceil(n / rows_per_task)
        place = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
        rows = actions.where(F.col("_index") == index).coalesce(tasks).withColumn("_place", place)
        task, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
        parts.append(rows.withColumn("batch", task + tasks * F.floor(row / batch_sizes[index])).drop("_place"))
    return reduce(DataFrame.unionByName, parts)


def assert_unique(df: DataFrame, key: str = "id") -> DataFrame:
    """Fail the job if any key occurs twice; otherwise pass the rows through.

    The count is a window over the key, so a following join on the same key
    reuses its partitioning.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    broken = F.when(F.col("_copies") > 1,
                    F.raise_error(F.concat(F.lit("key occurs more than once: "), F.col(key).cast("string"))))
    return df.withColumn("_copies", copies).where(broken.isNull()).drop("_copies")


def check_unique(df: DataFrame, *keys: str) -> None:
    """Fail if any key occurs twice. Only the keys are read and shuffled, so wide rows cost no more than narrow ones."""
    copies = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(F.concat_ws("/", *(F.col(key).cast("string") for key in keys))).first()
    if copies is not None:
        raise ValueError(f"key occurs more than once: {copies[0]}")


def upsert(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Target after inserting or wholly replacing the update rows by key; nothing deleted."""
    checked = assert_unique(updates, key)
    kept = target.join(checked.select(key), key, "left_anti")
    return kept.unionByName(checked.select(*target.columns))


def action_line() -> Column:
    """The action of a row of (_index, _id, _source): delete where there is no document, else index."""
    target = F.struct("_index", "_id")
    return F.when(F.col("_source").isNull(), F.to_json(F.struct(target.alias("delete")))).otherwise(F.to_json(F.struct(target.alias("index"))))


def bulk_export(actions: DataFrame, folder: str, placed: bool = False) -> None:
    """Write newline-delimited bulk request files: one file per (index, batch).

    Each document is two adjacent lines, the action {"index": {"_index", "_id"}}
    and then the document. A row without a document is one line, {"delete": {"_index", "_id"}}.
    Rows are hash-partitioned on (index, batch), so each
    request lands in exactly one task and one file under index=/request=. With `placed`
    they lie so already, as `requests_in_place` leaves them.
    """
    lines = F.concat_ws("\n", action_line(), "_source")
    requests = actions.select(F.col("_index").alias("index"), F.col("batch").alias("request"), lines.alias("value"))
    ((requests if placed else requests.repartition("index", "request"))
     .write.mode("errorifexists").partitionBy("index", "request").text(folder))


def read_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read bulk files back as (_index, _id, _source), pairing each action with its document; a deletion has none.

    An action without a document, or a document without an action, fails the read.
    """
    lines = spark.read.text(folder).select(
        "value", F.col("_metadata.file_path").alias("_file"), *(F.get_json_object("value", f"$.{action}._id").alias(action) for action in ("index", "delete")))
    of = lambda action: F.get_json_object("value", f"$.{action}._index").alias("_index")
    actions = lines.where(F.col("index").isNotNull()).select("_file", of("index"), F.col("index").alias("_id"))
    docs = (lines.where(F.col("index").isNull() & F.col("delete").isNull())
            .select("_file", F.get_json_object("value", "$.id").alias("_id"), F.col("value").alias("_source")))
    paired = actions.join(docs, ["_file", "_id"], "full")
    broken = F.raise_error(F.concat(F.lit("unpaired bulk line for id "), F.coalesce("_id", F.lit("?"))))
    whole = F.col("_index").isNotNull() & F.col("_source").isNotNull()
    deletions = lines.where(F.col("delete").isNotNull()).select(of("delete"), F.col("delete").alias("_id"), F.lit(None).cast("string").alias("_source"))
    return paired.select(F.when(whole, F.col("_index")).otherwise(broken.cast("string")).alias("_index"), "_id", "_source").union(deletions)


def send_bulk(actions: DataFrame, send) -> None:
    """Deliver documents to a live index as bulk requests through a caller-supplied client.

    `actions` holds (_index, _id, _source, batch), as `bulk_batches` gives it.
    `send(index, lines)` is called on the executors once per request with the
    request's newline-delimited lines (action, then document, per document; a deletion is its action alone);
    it should raise on failure so that Spark retries the task. Each request
    lands in exactly one task, and requests are keyed by id, so a retried task
    resends whole requests and the index is unchanged by the repeat.
    """
    rows = (actions.select("_index", "batch", action_line().alias("_action"), "_source")
            .repartition("_index", "batch").sortWithinPartitions("_index", "batch"))

    def deliver(partition) -> None:
        current, lines = None, []
        for row in partition:
            key = (row["_index"], row["batch"])
            if key != current and lines:
                send(current[0], lines)
                lines = []
            current = key
            lines += [row["_action"]] if row["_source"] is None else [row["_action"], row["_source"]]
        if lines:
            send(current[0], lines)

    rows.foreachPartition(deliver)
