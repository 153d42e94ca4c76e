"""Change detection: rows edited since a cursor, and their propagation over links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestsync.session import materialise


def after_cursor(ts: Column | str, cursor_micros: int | None, lookback_micros: int = 0) -> Column:
    """Condition 'strictly after the cursor minus the look-back', compared in microseconds.

    A missing cursor (None) means nothing was loaded yet, so every row matches,
    including rows whose timestamp is NULL. With a cursor, NULL never matches.
    The bound is a literal, so the comparison is pushed into the scan.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if cursor_micros is None:
        return F.lit(True)
    return col > F.timestamp_micros(F.lit(cursor_micros - lookback_micros))


def changed_since(df: DataFrame, cursor_micros: int | None, ts_col: str = "updated_at",
                  lookback_micros: int = 0, key: str = "id") -> DataFrame:
    """`key` and `ts_col` of the rows changed since the cursor."""
    return df.where(after_cursor(ts_col, cursor_micros, lookback_micros)).select(key, ts_col)


def rank_changes(changed: DataFrame, ts_col: str = "updated_at", key: str = "id",
                 name: str = "position") -> DataFrame:
    """Number changed rows oldest edit first (NULL times last, ties by key), 1..n.

    The order is global, so the rows are range-partitioned on the sort keys and
    sorted within each range. A row's position is its index inside its range
    plus the sizes of all earlier ranges; the size table has one row per
    partition, so it is safe to broadcast. The sorted rows are written once, since
    a second evaluation may cut the ranges elsewhere.
    """
    order = [F.col(ts_col).asc_nulls_last(), F.col(key).asc()]
    numbered = (changed.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    numbered = materialise(numbered, "ranked")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def propagate(changed_keys: DataFrame, links: DataFrame, link_key: str, target_key: str,
              targets: DataFrame | None = None, target_id: str = "id", key: str = "id") -> DataFrame:
    """Distinct targets linked to any changed key.

    Semi joins throughout: the links are first narrowed to the changed keys,
    then the linked targets are kept only if they exist in `targets`.
    """
    touched = links.join(changed_keys.select(F.col(key).alias(link_key)), link_key, "left_semi")
    ids = touched.select(F.col(target_key).alias(key))
    if targets is not None:
        ids = ids.join(targets.select(F.col(target_id).alias(key)), key, "left_semi")
    return ids.distinct()


def union_keys(*frames: DataFrame, key: str = "id") -> DataFrame:
    """Distinct union of the key column of several frames."""
    return reduce(DataFrame.unionByName, [f.select(key) for f in frames]).distinct()


def restrict(df: DataFrame, ids: DataFrame, key: str = "id", ids_key: str | None = None) -> DataFrame:
    """Rows of `df` whose key is in `ids`; repeated or unknown ids add nothing."""
    keys = ids.select(F.col(ids_key or key).alias(key))
    return df.join(keys, key, "left_semi")
