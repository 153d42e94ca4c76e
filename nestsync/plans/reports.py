"""Inspection jobs over the catalogue, the cursors and the change feed.

They answer operational questions (what waits beyond a cursor, what a cursor
scan can never see, which edits arrived late, which links dangle, which
documents are largest) with the same operators the synchronisation uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nestsync.functions.columns import or_empty, pack_pair, unpack_pairs
from nestsync.operators.changes import after_cursor, propagate
from nestsync.operators.cursors import cursor_frame
from nestsync.operators.nest import collect_distinct, collect_records_split, lookup_join
from nestsync.operators.validate import rejects as reject_rows
from nestsync.plans.documents import (
    ACTOR, FIELDS, FILM_RECORD, PERSON_RECORD, STRINGS, WRITER, candidates, credit_aggregates, credits,
    genre_aggregates, genre_aggregates_films, genre_candidates, lookup, person_aggregates, person_candidates)
from nestsync.sources.tables import ENTITY_SOURCES, Catalog

ENTITY_LABEL = {"film_work": "title", "person": "full_name", "genre": "name"}


def sync_backlog(spark: SparkSession, cat: Catalog, cursors: dict[tuple[str, str], int | None]) -> DataFrame:
    """Per (index, source): rows waiting beyond the cursor, the newest of them, and rows never picked up.

    One scan per source table computes the counts of every pair on it.
    """
    parts = []
    for source in ENTITY_SOURCES:
        pairs = sorted(p for p in cursors if p[1] == source)
        if not pairs:
            continue
        aggs = [F.count(F.when(F.col("updated_at").isNull(), F.lit(1))).alias("never")]
        for n, pair in enumerate(pairs):
            hit = after_cursor("updated_at", cursors[pair])
            aggs += [F.count(F.when(hit, F.lit(1))).alias(f"p{n}"),
                     F.max(F.when(hit, F.col("updated_at"))).alias(f"m{n}")]
        row = cat.entity(source).agg(*aggs)
        rows = F.inline(F.array(*[F.struct(
            F.lit(index).alias("index"), F.lit(source).alias("source"),
            F.timestamp_micros(F.lit(cursors[(index, source)]).cast("bigint")).alias("cursor"),
            F.col(f"p{n}").cast("bigint").alias("pending"), F.col(f"m{n}").alias("newest"),
            F.col("never").cast("bigint").alias("never")) for n, (index, _) in enumerate(pairs)]))
        parts.append(row.select(rows))
    return reduce(DataFrame.unionByName, parts)


def unsyncable_rows(cat: Catalog) -> DataFrame:
    """(source, id) of entity rows with no updated_at, which no cursor scan ever picks up."""
    return reduce(DataFrame.unionByName, [
        cat.entity(source).where(F.col("updated_at").isNull()).select(F.lit(source).alias("source"), "id")
        for source in ENTITY_SOURCES])


def late_arrivals(spark: SparkSession, feed: DataFrame, cursors: dict[tuple[str, str], int | None]) -> DataFrame:
    """Change records that arrived after a cursor had passed their edit time.

    The cursor table is collected and bounded, so joining it by broadcast is safe.
    """
    known = {pair: value for pair, value in cursors.items() if value is not None}
    if not known:
        return feed.limit(0).select(F.lit(None).cast("string").alias("index"), "source", "change_id", "id",
                                    "updated_at", "ingested_at")
    table = F.broadcast(cursor_frame(spark, known))
    late = (feed.join(table, "source")
            .where((F.col("updated_at") <= F.col("cursor")) & (F.col("ingested_at") > F.col("cursor"))))
    return (late.select("index", "source", "change_id", "id", "updated_at", "ingested_at")
            .dropDuplicates(["index", "source", "change_id"]))


def latest_changes(feed: DataFrame) -> DataFrame:
    """Per changed (source, id): latest edit, number of distinct change records, first arrival."""
    return feed.groupBy("source", "id").agg(
        F.max("updated_at").alias("updated_at"),
        F.count_distinct("change_id").alias("changes"),
        F.min("ingested_at").alias("first_seen"))


def dangling_links(cat: Catalog) -> DataFrame:
    """Distinct link rows whose film or target row does not exist, with their repeat count."""
    def report(links: DataFrame, link: str, target_key: str, targets: DataFrame) -> DataFrame:
        grouped = links.groupBy("film_work_id", target_key).agg(F.count(F.lit(1)).alias("rows"))
        with_film = lookup(cat, grouped, "film_work", "film_work_id").withColumnRenamed("_present", "_film")
        with_target = lookup(cat, with_film, targets, target_key)
        return (with_target.where(F.col("_film").isNull() | F.col("_present").isNull())
                .select(F.lit(link).alias("link"), "film_work_id", F.col(target_key).alias("target_id"),
                        F.col("_film").isNull().alias("film_missing"),
                        F.col("_present").isNull().alias("target_missing"), "rows"))
    return report(cat.person_film_work, "person_film_work", "person_id", "person").unionByName(
        report(cat.genre_film_work, "genre_film_work", "genre_id", "genre"))


def distinct_credits(cat: Catalog) -> DataFrame:
    """Distinct credit rows with the number of identical copies (a NULL role is a value)."""
    return cat.person_film_work.groupBy("film_work_id", "person_id", "role").agg(
        F.count(F.lit(1)).alias("copies"))


def multi_director_films(cat: Catalog) -> DataFrame:
    """Films whose director credits carry two or more distinct names, and the one kept."""
    rows = credits(cat, roles=("director",)).where(F.col("_present") & F.col("full_name").isNotNull())
    grouped = (rows.groupBy("film_work_id").agg(collect_distinct("full_name").alias("directors"))
               .where(F.size("directors") >= 2).withColumnRenamed("film_work_id", "id"))
    return (grouped.join(cat.film_work.select("id"), "id", "left_semi")
            .select("id", "directors", F.array_max("directors").alias("kept")))


def namesakes(cat: Catalog) -> DataFrame:
    """Names held by two or more persons, compared exactly, with their sorted ids.

    The ids of one name are collected with the work split, so a name shared
    by very many persons is not sorted in one task.
    """
    named = cat.person.where(F.col("full_name").isNotNull())
    ids = collect_records_split(named, "full_name", {"id": "id"}, "_ids")
    return (ids.select("full_name", F.transform("_ids", lambda r: r["id"]).alias("person_ids"))
            .withColumn("persons", F.size("person_ids").cast("bigint"))
            .where(F.col("persons") >= 2))


def document_sizes(cat: Catalog) -> DataFrame:
    """(index, id, elements) of every valid document: actors plus writers, or films.

    Distinct linked rows are counted; the arrays themselves are never built.
    """
    cast = cat.person_film_work.where(F.col("role").isin(ACTOR, WRITER)).distinct()
    filmographies = cat.person_film_work.select("person_id", "film_work_id").distinct()
    members = {"movies": ("film_work_id", lookup(cat, cast, "person", "person_id", "inner")),
               "persons": ("person_id", lookup(cat, filmographies, "film_work", "film_work_id", "inner")),
               "genres": ("genre_id", lookup(cat, cat.genre_film_work.distinct(), "film_work", "film_work_id", "inner"))}
    valid = {"movies": candidates(cat, "movies"), "persons": person_candidates(cat, with_films=False), "genres": genre_candidates(cat, with_films=False)}

    def sizes(index: str) -> DataFrame:
        key, linked = members[index]
        counts = linked.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("elements"))
        return (valid[index].where(F.size("errors") == 0).select("id").join(counts, "id", "left")
                .select(F.lit(index).alias("index"), "id", F.coalesce("elements", F.lit(0).cast("bigint")).alias("elements")))

    return reduce(DataFrame.unionByName, map(sizes, FIELDS))


def largest_documents(cat: Catalog, k: int = 10) -> DataFrame:
    """The k documents with most elements per index, ties by id; ranked 1..k.

    The rank filter is planned as a window group limit, so each task keeps only
    its own top k before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("index").orderBy(F.col("elements").desc(), F.col("id").asc()))
    return (document_sizes(cat).withColumn("rank", rank).where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("bigint")))


def change_fanout(cat: Catalog) -> DataFrame:
    """Per person and genre: distinct existing films an edit would rebuild, and link rows."""
    def fanout(entity: str, table: DataFrame, links: DataFrame, key: str) -> DataFrame:
        joined = lookup(cat, links, "film_work", "film_work_id")
        agg = joined.groupBy(key).agg(
            F.count_distinct(F.when(F.col("_present"), F.col("film_work_id"))).alias("films"),
            F.count(F.lit(1)).alias("links")).withColumnRenamed(key, "id")
        return (table.select("id").join(agg, "id", "left")
                .select(F.lit(entity).alias("entity"), "id", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                        F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
    return fanout("person", cat.person, cat.person_film_work, "person_id").unionByName(
        fanout("genre", cat.genre, cat.genre_film_work, "genre_id"))


def validation(cat: Catalog) -> DataFrame:
    """(index, id, valid, errors) for every candidate document of the three indexes."""
    return reduce(DataFrame.unionByName, [
        candidates(cat, index).select(F.lit(index).alias("index"), "id",
                                      (F.size("errors") == 0).alias("valid"), "errors")
        for index in FIELDS])


def all_rejects(cat: Catalog) -> DataFrame:
    """(index, id, error) for every broken rule of every candidate document."""
    return reduce(DataFrame.unionByName, [reject_rows(candidates(cat, index), index) for index in FIELDS])


def reject_counts(spark: SparkSession, cat: Catalog) -> DataFrame:
    """Rejected documents per (index, error) and their share of the index's candidates."""
    counts = all_rejects(cat).groupBy("index", "error").agg(F.count_distinct("id").alias("documents"))
    totals = reduce(DataFrame.unionByName, [
        cat.entity(source).agg(F.count(F.lit(1)).alias("_total")).select(F.lit(index).alias("index"), "_total")
        for index, source in (("movies", "film_work"), ("persons", "person"), ("genres", "genre"))])
    return (counts.join(F.broadcast(totals), "index")
            .select("index", "error", "documents", (F.col("documents") / F.col("_total")).alias("share")))


def affected_films_estimate(cat: Catalog, cursors: dict[tuple[str, str], int | None]) -> DataFrame:
    """One row: an approximate count of distinct affected films (HyperLogLog, 1% error) and
    the exact count of directly changed films. No distinct shuffle of the ids is needed."""
    films = cat.film_work.where(after_cursor("updated_at", cursors.get(("movies", "film_work")))).select(
        "id", F.lit(True).alias("_direct"))
    people = cat.person.where(after_cursor("updated_at", cursors.get(("movies", "person")))).select("id")
    genres = cat.genre.where(after_cursor("updated_at", cursors.get(("movies", "genre")))).select("id")
    linked = (cat.person_film_work.join(people.select(F.col("id").alias("person_id")), "person_id", "left_semi")
              .select(F.col("film_work_id").alias("id"))
              .unionByName(cat.genre_film_work.join(genres.select(F.col("id").alias("genre_id")), "genre_id",
                                                    "left_semi").select(F.col("film_work_id").alias("id"))))
    linked = linked.join(cat.film_work.select("id"), "id", "left_semi").select("id", F.lit(False).alias("_direct"))
    both = films.unionByName(linked)
    return both.agg(F.approx_count_distinct("id", 0.01).cast("double").alias("estimate"),
                    F.count(F.when(F.col("_direct"), F.lit(1))).alias("exact_changed"))


def group_by_entity(cat: Catalog) -> DataFrame:
    """One row per film, person and genre: its own label and update time plus its number of link rows.

    Link rows are counted per key first, then joined back to the entity, so the
    entity's own columns never need grouping.
    """
    def counts(links: DataFrame, key: str) -> DataFrame:
        return links.groupBy(key).agg(F.count(F.lit(1)).alias("_links")).withColumnRenamed(key, "id")
    film_links = counts(cat.person_film_work, "film_work_id").unionByName(
        counts(cat.genre_film_work, "film_work_id")).groupBy("id").agg(F.sum("_links").alias("_links"))
    per_entity = {"film_work": film_links, "person": counts(cat.person_film_work, "person_id"),
                  "genre": counts(cat.genre_film_work, "genre_id")}
    entity_name = {"film_work": "film", "person": "person", "genre": "genre"}
    return reduce(DataFrame.unionByName, [
        cat.entity(source).join(per_entity[source], "id", "left").select(
            F.lit(entity_name[source]).alias("entity"), "id", F.col(ENTITY_LABEL[source]).alias("label"),
            "updated_at", F.coalesce("_links", F.lit(0)).cast("bigint").alias("links"))
        for source in ENTITY_SOURCES])


def collected_values(cat: Catalog) -> DataFrame:
    """Distinct genre names per film and roles per person, with a flag for any NULL or missing one."""
    genres = genre_aggregates(cat).withColumnRenamed("film_work_id", "id").withColumn("_linked", F.lit(True))
    films = cat.film_work.select("id").join(genres, "id", "left").select(
        F.lit("film").alias("entity"), "id", or_empty("genre", STRINGS).alias("values"),
        (F.col("_linked").isNull() | F.coalesce("_bad_genre", F.lit(False))).alias("has_null"))
    roles = person_aggregates(cat).withColumnRenamed("person_id", "id").withColumn("_linked", F.lit(True))
    people = cat.person.select("id").join(roles, "id", "left").select(
        F.lit("person").alias("entity"), "id", or_empty("roles", STRINGS).alias("values"),
        (F.col("_linked").isNull() | F.coalesce("_null_role", F.lit(False))).alias("has_null"))
    return films.unionByName(people)


def film_credit_arrays(cat: Catalog) -> DataFrame:
    """Every film with its director, role name arrays and person records ([] when none)."""
    agg = credit_aggregates(cat).withColumnRenamed("film_work_id", "id")
    return cat.film_work.select("id").join(agg, "id", "left").select(
        "id", "director",
        or_empty("director_names", STRINGS).alias("director_names"),
        or_empty("actors_names", STRINGS).alias("actors_names"),
        or_empty("writers_names", STRINGS).alias("writers_names"),
        or_empty("actors", PERSON_RECORD).alias("actors"),
        or_empty("writers", PERSON_RECORD).alias("writers"))


def filmographies(cat: Catalog) -> DataFrame:
    """Distinct (id, title) films of every person and every genre ([] when none)."""
    people = person_aggregates(cat).withColumnRenamed("person_id", "id")
    genres = genre_aggregates_films(cat).withColumnRenamed("genre_id", "id")
    return (cat.person.select("id").join(people, "id", "left")
            .select(F.lit("person").alias("entity"), "id", or_empty("films", FILM_RECORD).alias("films"))
            .unionByName(cat.genre.select("id").join(genres, "id", "left")
                         .select(F.lit("genre").alias("entity"), "id", or_empty("films", FILM_RECORD).alias("films"))))


def packed_credits(cat: Catalog) -> DataFrame:
    """Every credit row with `person_id,full_name` packed into one text (NULL name as '')."""
    rows = lookup(cat, cat.person_film_work, "person", "person_id", full_name="full_name")
    return rows.select("film_work_id", "person_id", "role", pack_pair("person_id", "full_name").alias("packed"))


def unpacked_credits(cat: Catalog, truncate: bool = False) -> DataFrame:
    """Packed credit texts unpacked into (id, name); `truncate` cuts names at their first comma."""
    record = unpack_pairs("packed", truncate=truncate)
    return packed_credits(cat).select("packed", record["id"].alias("id"), record["name"].alias("name"))


def entity_link_join(cat: Catalog, source: str, links: DataFrame, key: str,
                     entity_columns: dict[str, str], link_columns: dict[str, str]) -> DataFrame:
    """Each entity row with each of its link rows and the linked film's title; entities without links once.

    Links are the fact side of the joins, so a key holding many links is split
    by the lookup join rather than landing in one task.
    """
    keyed = cat.entity(source).select(F.col("id").alias(key), *[F.col(c).alias(f"_e_{c}") for c in entity_columns])
    linked = lookup_join(links, keyed, key, "inner", keyed_rows=cat.rows(source))
    with_title = lookup(cat, linked, "film_work", "film_work_id", _title="title")
    out_entity = [F.col(f"_e_{c}").alias(a) for c, a in entity_columns.items()]
    out_link = [F.col(c).alias(a) for c, a in link_columns.items()]
    credited = with_title.select(F.col(key).alias(f"{key}_out"), *out_entity, *out_link,
                                 F.col("film_work_id").alias("film_id"), F.col("_title").alias("title"))
    lonely = keyed.join(links.select(key).distinct(), key, "left_anti").select(
        F.col(key).alias(f"{key}_out"), *out_entity, *[F.lit(None).cast("string").alias(a) for a in link_columns.values()],
        F.lit(None).cast("string").alias("film_id"), F.lit(None).cast("string").alias("title"))
    return credited.unionByName(lonely)


def person_film_join(cat: Catalog) -> DataFrame:
    """(person_id, full_name, role, film_id, title) per person and credit row; uncredited persons once."""
    out = entity_link_join(cat, "person", cat.person_film_work, "person_id", {"full_name": "full_name"},
                           {"role": "role"})
    return out.select(F.col("person_id_out").alias("person_id"), "full_name", "role", "film_id", "title")


def genre_film_join(cat: Catalog) -> DataFrame:
    """(genre_id, name, description, film_id, title) per genre and film link; unlinked genres once."""
    out = entity_link_join(cat, "genre", cat.genre_film_work, "genre_id",
                           {"name": "name", "description": "description"}, {})
    return out.select(F.col("genre_id_out").alias("genre_id"), "name", "description", "film_id", "title")


def films_of_changed(cat: Catalog, source: str, cursor_micros: int | None) -> DataFrame:
    """Distinct existing films linked to persons or genres changed since the cursor."""
    changed = cat.entity(source).where(after_cursor("updated_at", cursor_micros)).select("id")
    links, key = ((cat.person_film_work, "person_id") if source == "person" else (cat.genre_film_work, "genre_id"))
    return propagate(changed, links, key, "film_work_id", cat.film_work)


def role_variants(cat: Catalog) -> DataFrame:
    """Credit roles that match a document role only after trimming blanks and case.

    Movie documents take roles exactly, so such credits ('Actor', 'director ')
    are ignored; the report counts them and their films so they can be fixed at
    the source.
    """
    from nestsync.plans.documents import MOVIE_ROLES
    canonical = F.lower(F.trim("role"))
    return (cat.person_film_work
            .where(canonical.isin(*MOVIE_ROLES) & ~F.col("role").isin(*MOVIE_ROLES))
            .groupBy("role").agg(F.first(canonical).alias("meant"), F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct("film_work_id").alias("films")))


def genre_name_variants(cat: Catalog) -> DataFrame:
    """Genre names that collide once case and surrounding blanks are ignored, with their genre ids.

    Each variant is a separate entry in a film's genre array ('Comedy' and
    'comedy '), so these are candidates for merging at the source.
    """
    key = F.lower(F.trim("name"))
    named = cat.genre.where(F.col("name").isNotNull()).select(key.alias("key"), "name", "id")
    return (named.groupBy("key")
            .agg(F.array_sort(F.collect_set("name")).alias("names"), F.array_sort(F.collect_list("id")).alias("genre_ids"))
            .where(F.size("names") >= 2))


def feed_lag(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: distinct change records, and how long after their edit they arrived (seconds).

    Percentiles are approximate (a mergeable sketch, relative rank error about
    1/accuracy); the maximum is exact. Records without an edit time are not
    counted. The tail tells how large a cursor look-back must be to catch late
    commits.
    """
    records = feed.where(F.col("updated_at").isNotNull()).dropDuplicates(["change_id"])
    lag = (F.unix_micros("ingested_at") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (records.groupBy("source").agg(F.count(F.lit(1)).alias("records"), quantiles.alias("_q"),
                                          F.max(lag).alias("max_seconds"))
            .select("source", "records", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"),
                    F.col("_q")[2].alias("p99_seconds"), "max_seconds"))
