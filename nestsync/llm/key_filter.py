"""Tell rows that can't be in a long list of keys, so that only the others are joined with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19  # 64-bit words of the bitmap, the most rows it can have


def split_by_key(rows: DataFrame, key: Column, keys: DataFrame, listed: Column) -> tuple[DataFrame, DataFrame]:
    """`rows` as (those whose `key` may be among `listed` of `keys`, those whose key is not).

    Keys are longs. A bitmap of at most WORDS rows is broadcast, whatever the length of the
    list; the longer it is, the more rows may be in it. Neither part is shuffled.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(64 * WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    bitmap = keys.select(place(listed).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.select(F.struct("*").alias("row"), place(key).alias("place")).join(F.broadcast(bitmap), F.shiftright("place", 6) == F.col("word"), "left")
    may_be = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(may_be).select("row.*"), marked.where(~may_be).select("row.*")
