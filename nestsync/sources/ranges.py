"""Dividing a table into key ranges of similar size, to read it from a database in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestsync.session import materialise

# The column by which each source table is divided.
RANGE_KEYS = {"film_work": "id", "person": "id", "genre": "id", "person_film_work": "film_work_id", "genre_film_work": "film_work_id"}


def key_ranges(rows: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """(part, lower, upper, row_count) of at most `parts` ranges of a text key, in binary order.

    `lower` belongs to its range and `upper` to the next; the first and the last range are open. All rows of
    one key fall into one range. Rows are dealt out by sampled keys, so ranges are about even.
    """
    dealt = rows.select(F.col(key).alias("key")).repartitionByRange(parts, "key")
    found = materialise(dealt.groupBy(F.spark_partition_id().alias("place")).agg(F.min("key").alias("first"), F.count("*").alias("row_count")), "ranges")
    if found.isEmpty():
        return rows.sparkSession.createDataFrame([(0, None, None, 0)], "part long, lower string, upper string, row_count long")
    order = Window.orderBy("place")  # over `parts` rows at most
    part = F.row_number().over(order) - 1
    return found.select(part.cast("long").alias("part"), F.when(part > 0, F.col("first")).alias("lower"), F.lead("first").over(order).alias("upper"), "row_count")


def range_predicates(ranges: DataFrame, key: str) -> list[str]:
    """One SQL condition for each range; every row, also one without a key, meets exactly one."""
    quoted = lambda value: "'" + value.replace("'", "''") + "'"
    conditions = []
    for row in ranges.orderBy("part").collect():
        bounds = [f"{key} {sign} {quoted(row[side])}" for sign, side in ((">=", "lower"), ("<", "upper")) if row[side] is not None]
        condition = " AND ".join(bounds) or "1 = 1"
        conditions.append(f"({condition}) OR {key} IS NULL" if row["lower"] is None and bounds else condition)
    return conditions
