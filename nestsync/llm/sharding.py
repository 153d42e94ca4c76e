"""Assign documents to shards by descending a tree of weighted hash draws.

Capacity is described as regions that hold racks that hold shards. At each level
every child draws a number from the document's id, its own name and its weight (the
sum of the shard weights below it), and the document follows the lowest draw. Draws
of one child don't depend on its siblings, so when a weight changes, rows move only
into or out of the subtree that holds it, and a new region takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestsync.llm.ranks import RunningRanks, first_ranks
from nestsync.session import materialise

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def even_tree(shards: int, racks: int = 2, shards_in_rack: int = 2) -> Tree:
    """Shards 0 .. n-1 of equal weight in racks and regions that are filled in turn."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_in_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, name: str, racks: dict[str, dict[int, float]]) -> Tree:
    """The tree with one more region; rows move only into the new one."""
    if name in tree:
        raise ValueError(f"region {name} exists already")
    return {**tree, name: racks}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node, path: str = "") -> Column:
    """The shard that the lowest draws lead to."""
    options = []
    for name, child in node.items():
        if not _weight(child):
            continue  # a child without weight gets no rows
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draw = -F.log(uniform) / F.lit(float(_weight(child)))
        options.append((draw, _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))))
    if not options:
        raise ValueError("no shard has a weight")
    lowest = F.least(*(draw for draw, _ in options)) if len(options) > 1 else options[0][0]
    return reduce(lambda rest, x: F.when(x[0] == lowest, x[1]).otherwise(rest), options[:-1], options[-1][1])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key: it depends on the key and the tree alone. A null key is a key like others."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), tree)


def _numbered(shards: int, at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), RunningRanks(shards)
        for batch in batches:
            rank = ranks(batch.column(at).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(batch), pa.int64()), pa.array(rank)],
                                             names=[*batch.schema.names, "task", "task_rank"])

    return run


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Give every document its shard and a gapless position in it.

    `docs` needs doc_id and text; other columns are ignored. Returns one row for each
    input row: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law (`key`:
    the id and the tree alone decide), shard, slot (from 0 in each shard) and
    grown_shard (its shard in the tree `grown`, or null if none is given).

    A null text has no bytes and checksum 0. Rows without a doc_id share one shard, as
    do repeated rows. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"))
    shards = 1 + max(shard for region in tree.values() for rack in region.values() for shard in rack)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows = materialise(rows.mapInArrow(_numbered(shards, rows.columns.index("shard")), f"{fields}, task long, task_rank long"), "sharded")
    placed = rows.join(first_ranks(rows, "shard"), ["task", "shard"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("first_rank") + F.col("task_rank")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, tree: Tree, folder: str) -> None:
    """Write whole documents as one folder for each shard under a new `folder`."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), tree)).write.partitionBy("shard").parquet(folder)
