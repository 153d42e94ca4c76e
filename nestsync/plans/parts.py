"""Person and genre documents in numbered parts, so that a list of films may have any length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestsync.functions.columns import or_empty
from nestsync.plans.documents import FILM_RECORD, as_json, film_records, genre_candidates, person_candidates
from nestsync.session import materialise
from nestsync.sources.tables import Catalog

LISTS = {"persons": ("person_film_work", "person_id", person_candidates), "genres": ("genre_film_work", "genre_id", genre_candidates)}


def positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add `position`, 1 and up without gaps in each group by the given order, and `size`, the group's rows.

    No group comes together: rows are cut into sorted ranges across all groups, numbered per range and
    group, and moved on by the counts of the group's earlier ranges. The ranges are written
    once, since a second evaluation may cut them elsewhere.
    """
    ranges = materialise(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(group, "_range", F.coalesce(earlier, F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("size"))
    here = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return ranges.withColumn("_here", here).join(counts, [group, "_range"]).withColumn("position", F.col("_before") + F.col("_here")).drop("_range", "_before", "_here")


def document_parts(cat: Catalog, films_per_part: int = 100) -> DataFrame:
    """(index, id, part, parts, doc) of all valid person and genre documents, each part with its share of the films."""
    found = []
    for index, (table, key, candidates) in LISTS.items():
        films = film_records(cat, getattr(cat, table), keep_unmatched=False).select(F.col(key).alias("id"), F.col("film_work_id").alias("film"), F.col("_title").alias("title")).distinct()
        placed = positions(films, "id", "film", "title").withColumn("part", F.expr(f"(position - 1) div {films_per_part} + 1"))
        lists = placed.groupBy("id", "part").agg(F.array_sort(F.collect_list(F.struct(F.col("film").alias("id"), "title"))).alias("films"),
                                                 F.ceil(F.max("size") / films_per_part).alias("parts"))
        heads = candidates(cat, with_films=False).where(F.size("errors") == 0).drop("films", "errors")
        docs = heads.join(lists, "id", "left").withColumn("films", or_empty("films", FILM_RECORD))
        one = F.lit(1).cast("long")
        found.append(as_json(docs, index, F.coalesce("part", one).alias("part"), F.coalesce("parts", one).alias("parts"))
                     .select(F.lit(index).alias("index"), "id", "part", "parts", "doc"))
    return reduce(DataFrame.union, found)
