"""Following links and collecting nested arrays.

`lookup_join` attaches a keyed table (persons, genres, films) to link rows. Spark
broadcasts the keyed side where its size in bytes allows. For a large one, keys that hold very
many link rows (a placeholder person credited on a tenth of all films) are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keyed tables up to this many rows are joined without looking for hot keys first.
SMALL_TABLE_ROWS = 1_000_000
# A key with at least this many link rows is hot and is split over tasks.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are broadcast; beyond, adaptive skew handling splits them.
MAX_HOT_KEYS = 100_000
# Number of tasks one hot key is spread over.
SALT_BUCKETS = 64


def bounded_count(df: DataFrame, bound: int) -> int:
    """Row count, but stops counting past `bound` (returns bound + 1)."""
    return df.limit(bound + 1).count()


def lookup_join(facts: DataFrame, keyed: DataFrame, key: str, how: str = "left",
                small_table_rows: int = SMALL_TABLE_ROWS, hot_key_rows: int | None = HOT_KEY_ROWS,
                max_hot_keys: int = MAX_HOT_KEYS, salt_buckets: int = SALT_BUCKETS,
                keyed_rows: int | None = None) -> DataFrame:
    """Join link rows `facts` to `keyed`, a table with at most one row per `key`.

    1. If `keyed` has at most `small_table_rows` rows it is left to Spark, which
       broadcasts it if its bytes are few enough and splits skewed partitions otherwise.
    2. Otherwise keys holding at least `hot_key_rows` fact rows are found with
       a map-side combined count. Their fact rows get a salt from a hash of the
       row (deterministic, so a retried task sees the same salt), and their
       keyed rows are replicated once per salt, so one hot key is spread over
       `salt_buckets` tasks. The hot-key list is broadcast only when it has at
       most `max_hot_keys` entries.
    3. Otherwise a plain shuffle join, which adaptive execution splits where a
       partition is skewed.

    `keyed_rows`, when the caller already knows it, saves counting `keyed`.
    """
    if keyed_rows is None:
        keyed_rows = bounded_count(keyed, small_table_rows)
    if keyed_rows <= small_table_rows:
        return facts.join(keyed, key, how)
    if hot_key_rows is None:
        return facts.join(keyed, key, how)
    hot = (facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") >= hot_key_rows).select(key, F.lit(True).alias("_hot")))
    hot_keys = bounded_count(hot, max_hot_keys)
    if hot_keys == 0 or hot_keys > max_hot_keys:
        return facts.join(keyed, key, how)
    hot = F.broadcast(hot)
    salted_facts = (facts.join(hot, key, "left")
                    .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*facts.columns),
                                                                      F.lit(salt_buckets)))
                                .otherwise(F.lit(0)).cast("int"))
                    .drop("_hot"))
    replicated = (keyed.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                                 .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    return salted_facts.join(replicated, [key, "_salt"], how).drop("_salt")


def collect_distinct(value: Column | str, where: Column | None = None) -> Column:
    """Sorted distinct non-NULL values (binary order), optionally only where `where` holds.

    Aggregates over no matching row give an empty array; after a left join a
    missing group is NULL, which `or_empty` turns into [].
    """
    col = F.col(value) if isinstance(value, str) else value
    if where is not None:
        col = F.when(where, col)
    return F.array_sort(F.collect_set(col))


def has_null(value: Column | str, where: Column | None = None) -> Column:
    """Whether any row (where `where` holds) has a NULL value; NULL when no row."""
    col = F.col(value) if isinstance(value, str) else value
    test = col.isNull() if where is None else (where & col.isNull())
    return F.bool_or(test)


def collect_records(fields: dict[str, Column | str], where: Column | None = None) -> Column:
    """Sorted distinct records of the given fields, in field order.

    Only rows where `where` holds are collected. The record itself is never
    NULL when collected, even if all its fields are, so `where` is how rows are
    excluded.
    """
    record = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    if where is not None:
        record = F.when(where, record)
    return F.array_sort(F.collect_set(record))


def collect_records_split(rows: DataFrame, group_key: str, fields: dict[str, Column | str], name: str,
                          where: Column | None = None) -> DataFrame:
    """(group_key, name): sorted distinct records per group, with the heavy work split.

    One group may hold a large share of all rows (a genre listing a fifth of
    all films). Repeated records are dropped first, which spreads a hot group over many
    tasks, and without moving rows that a join on one of the fields has brought together;
    the last step sorts what is left of each group.
    """
    if where is not None:
        rows = rows.where(where)
    distinct = rows.select(group_key, *[(F.col(v) if isinstance(v, str) else v).alias(f"_{k}") for k, v in fields.items()]).distinct()
    record = F.struct(*[F.col(f"_{k}").alias(k) for k in fields])
    return distinct.groupBy(group_key).agg(F.array_sort(F.collect_list(record)).alias(name))
