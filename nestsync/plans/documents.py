"""The three document types built from the catalogue: movies, persons and genres.

Each builder takes an optional set of ids and returns candidate documents with
an `errors` array; valid documents are those with no error. Every branch is
aggregated per entity before it is joined back, so a film with many credits
and many genres never expands into their product.

Orders are binary UTF-8 for strings and (id, label) for records. A repeated
link row changes nothing, because every array is a distinct set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestsync.functions.columns import long_id, or_empty, short_id, to_document_json
from nestsync.operators.changes import restrict
from nestsync.operators.nest import (
    collect_distinct, collect_records, collect_records_split, has_null, lookup_join)
from nestsync.operators.validate import check
from nestsync.sources.tables import Catalog

# Credit roles a movie document shows; any other role text (other case, blanks) is ignored.
DIRECTOR, ACTOR, WRITER = "director", "actor", "writer"
MOVIE_ROLES = (DIRECTOR, ACTOR, WRITER)

PERSON_RECORD = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
FILM_RECORD = T.StructType([T.StructField("id", T.StringType()), T.StructField("title", T.StringType())])
STRINGS = T.StringType()

MOVIE_FIELDS = ["id", "imdb_rating", "genre", "title", "description", "director",
                "actors_names", "writers_names", "actors", "writers"]
PERSON_FIELDS = ["id", "full_name", "roles", "films"]
GENRE_FIELDS = ["id", "name", "description", "films"]
FIELDS = {"movies": MOVIE_FIELDS, "persons": PERSON_FIELDS, "genres": GENRE_FIELDS}


def _document(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


SCHEMAS = {
    "movies": _document(id=STRINGS, imdb_rating=T.DoubleType(), genre=T.ArrayType(STRINGS), title=STRINGS,
                        description=STRINGS, director=STRINGS, actors_names=T.ArrayType(STRINGS),
                        writers_names=T.ArrayType(STRINGS), actors=T.ArrayType(PERSON_RECORD),
                        writers=T.ArrayType(PERSON_RECORD)),
    "persons": _document(id=STRINGS, full_name=STRINGS, roles=T.ArrayType(STRINGS), films=T.ArrayType(FILM_RECORD)),
    "genres": _document(id=STRINGS, name=STRINGS, description=STRINGS, films=T.ArrayType(FILM_RECORD)),
}

# Error codes of broken rules, per index.
NULL_TITLE, INVALID_GENRE = "null_title", "invalid_genre"
INVALID_ACTORS, INVALID_WRITERS = "invalid_actors_names", "invalid_writers_names"
NULL_FULL_NAME, INVALID_ROLES = "null_full_name", "invalid_roles"
NULL_NAME = "null_name"


def _known(df: DataFrame, key: str, **columns: str) -> DataFrame:
    """A keyed lookup table: `id` renamed to `key`, chosen columns, and a presence flag."""
    return df.select(F.col("id").alias(key), *[F.col(src).alias(dst) for dst, src in columns.items()],
                     F.lit(True).alias("_present"))


def lookup(cat: Catalog, facts: DataFrame, source: str, key: str, how: str = "left", **columns: str) -> DataFrame:
    """Join link rows to an entity table of the catalogue (see `lookup_join`)."""
    keyed = _known(cat.entity(source), key, **columns)
    return lookup_join(facts, keyed, key, how, keyed_rows=cat.rows(source))


def _with_short_ids(cat: Catalog, ids: DataFrame | None) -> tuple[Catalog, DataFrame | None]:
    """The catalogue and a set of ids with every id as `short_id` gives it."""
    def shorten(table: DataFrame) -> DataFrame:
        return table.select(*(short_id(c) if c == "id" or c.endswith("_id") else c for c in table.columns))
    tables = (cat.film_work, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    return Catalog(*map(shorten, tables), cat._row_bounds), None if ids is None else ids.select(short_id("id"))


def _long_records(records: str, label: str) -> Column:
    """Records of (id, label) with their ids as text again, in the order of that text."""
    return F.array_sort(F.transform(records, lambda r: F.struct(long_id(r["id"]).alias("id"), r[label].alias(label))))


def _is(role: str) -> Column:
    return F.col("role") == F.lit(role)


def credits(cat: Catalog, film_ids: DataFrame | None = None, roles: tuple[str, ...] | None = MOVIE_ROLES) -> DataFrame:
    """Credit rows (optionally of the given films and roles) with the credited person's name.

    Columns: film_work_id, person_id, role, full_name, _present (NULL if dangling).
    """
    links = cat.person_film_work
    if roles is not None:
        links = links.where(F.col("role").isin(*roles))
    if film_ids is not None:
        links = restrict(links, film_ids, "film_work_id", "id")
    return lookup(cat, links, "person", "person_id", full_name="full_name")


def credit_aggregates(cat: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """Per film: director, role name arrays, person records and the broken-credit flags."""
    rows = credits(cat, film_ids)
    dangling = F.col("_present").isNull() | F.col("full_name").isNull()
    record = {"id": "person_id", "name": "full_name"}
    # Names come from the collected records, so that each is shuffled once.
    names = lambda records: F.array_sort(F.array_distinct(F.array_compact(F.col(records)["name"])))
    grouped = rows.groupBy("film_work_id").agg(
        F.max(F.when(_is(DIRECTOR), F.col("full_name"))).alias("director"),
        collect_distinct("full_name", _is(DIRECTOR)).alias("director_names"),
        collect_records(record, _is(ACTOR) & F.col("_present")).alias("actors"),
        collect_records(record, _is(WRITER) & F.col("_present")).alias("writers"),
        F.bool_or(_is(DIRECTOR) & dangling).alias("_bad_director"),
        F.bool_or(_is(ACTOR) & dangling).alias("_bad_actor"),
        F.bool_or(_is(WRITER) & dangling).alias("_bad_writer"),
    )
    return grouped.withColumns({"actors_names": names("actors"), "writers_names": names("writers")})


def genre_aggregates(cat: Catalog, film_ids: DataFrame | None = None) -> DataFrame:
    """Per film with a genre link: distinct genre names and whether a link is dangling or unnamed."""
    links = cat.genre_film_work
    if film_ids is not None:
        links = restrict(links, film_ids, "film_work_id", "id")
    rows = lookup(cat, links, "genre", "genre_id", name="name")
    return rows.groupBy("film_work_id").agg(
        collect_distinct("name").alias("genre"),
        F.bool_or(F.col("_present").isNull() | F.col("name").isNull()).alias("_bad_genre"),
    )


def _truncate_labels(records: Column) -> Column:
    """Cut each record's name at its first comma."""
    return F.transform(records, lambda r: F.struct(
        r["id"].alias("id"), F.substring_index(r["name"], ",", 1).alias("name")))


def movie_candidates(cat: Catalog, film_ids: DataFrame | None = None, legacy: bool = False) -> DataFrame:
    """Every film (or the given ones) as a movie document plus its `errors`.

    With `legacy=True` the record names are cut at their first comma and the
    director is NULL when any director credit is dangling or unnamed, as the
    documents were built when records were packed as comma-separated text.
    """
    cat, film_ids = _with_short_ids(cat, film_ids)
    films = cat.film_work if film_ids is None else restrict(cat.film_work, film_ids)
    people = credit_aggregates(cat, film_ids).withColumnRenamed("film_work_id", "id")
    genres = (genre_aggregates(cat, film_ids).withColumnRenamed("film_work_id", "id")
              .withColumn("_has_genre", F.lit(True)))
    joined = films.join(people, "id", "left").join(genres, "id", "left")
    actors = or_empty(_long_records("actors", "name"), PERSON_RECORD)
    writers = or_empty(_long_records("writers", "name"), PERSON_RECORD)
    director = F.col("director")
    if legacy:
        actors, writers = _truncate_labels(actors), _truncate_labels(writers)
        director = F.when(F.coalesce(F.col("_bad_director"), F.lit(False)), F.lit(None)).otherwise(director)
    docs = joined.select(
        long_id(F.col("id")).alias("id"), F.col("rating").alias("imdb_rating"), or_empty("genre", STRINGS).alias("genre"),
        "title", "description", director.alias("director"),
        or_empty("actors_names", STRINGS).alias("actors_names"),
        or_empty("writers_names", STRINGS).alias("writers_names"),
        actors.alias("actors"), writers.alias("writers"),
        "_has_genre", "_bad_genre", "_bad_actor", "_bad_writer")
    return check(docs, [
        (NULL_TITLE, F.col("title").isNull()),
        (INVALID_GENRE, F.col("_has_genre").isNull() | F.col("_bad_genre")),
        (INVALID_ACTORS, F.col("_bad_actor")),
        (INVALID_WRITERS, F.col("_bad_writer")),
    ]).drop("_has_genre", "_bad_genre", "_bad_actor", "_bad_writer")


def film_records(cat: Catalog, links: DataFrame, keep_unmatched: bool) -> DataFrame:
    """Links (film_work_id, ...) joined to existing films as (id, title) records.

    A NULL title becomes ''. With `keep_unmatched`, links to missing films stay
    with `_film` NULL (their other columns still count).
    """
    joined = lookup(cat, links, "film_work", "film_work_id", "left" if keep_unmatched else "inner", _title="title")
    return joined.withColumn("_title", F.coalesce("_title", F.lit("")))


def person_aggregates(cat: Catalog, person_ids: DataFrame | None = None, with_films: bool = True) -> DataFrame:
    """Per credited person: distinct roles, NULL-role flag and filmography.

    Roles come from every credit row; the filmography only from credits of
    existing films, collected with the work split so a person credited on a
    large share of all films is not sorted in one task.
    """
    links = cat.person_film_work
    if person_ids is not None:
        links = restrict(links, person_ids, "person_id", "id")
    roles = links.groupBy("person_id").agg(
        collect_distinct("role").alias("roles"), has_null("role").alias("_null_role"))
    if not with_films:
        return roles.withColumn("films", F.lit(None).cast(T.ArrayType(FILM_RECORD)))
    films = collect_records_split(film_records(cat, links, keep_unmatched=False), "person_id",
                                  {"id": "film_work_id", "title": "_title"}, "films")
    return roles.join(films, "person_id", "left")


def person_candidates(cat: Catalog, person_ids: DataFrame | None = None, with_films: bool = True) -> DataFrame:
    """Every person (or the given ones) as a person document plus its `errors`; without films the list is empty."""
    cat, person_ids = _with_short_ids(cat, person_ids)
    people = cat.person if person_ids is None else restrict(cat.person, person_ids)
    agg = person_aggregates(cat, person_ids, with_films).withColumnRenamed("person_id", "id").withColumn("_credited", F.lit(True))
    films = _long_records("films", "title") if with_films else "films"
    docs = people.join(agg, "id", "left").select(
        long_id(F.col("id")).alias("id"), "full_name", or_empty("roles", STRINGS).alias("roles"),
        or_empty(films, FILM_RECORD).alias("films"), "_credited", "_null_role")
    return check(docs, [
        (NULL_FULL_NAME, F.col("full_name").isNull()),
        (INVALID_ROLES, F.col("_credited").isNull() | F.col("_null_role")),
    ]).drop("_credited", "_null_role")


def genre_aggregates_films(cat: Catalog, genre_ids: DataFrame | None = None) -> DataFrame:
    """Per genre with an existing linked film: its distinct (id, title) films, the work split by film id."""
    links = cat.genre_film_work
    if genre_ids is not None:
        links = restrict(links, genre_ids, "genre_id", "id")
    rows = film_records(cat, links, keep_unmatched=False)
    return collect_records_split(rows, "genre_id", {"id": "film_work_id", "title": "_title"}, "films")


def genre_candidates(cat: Catalog, genre_ids: DataFrame | None = None, with_films: bool = True) -> DataFrame:
    """Every genre (or the given ones) as a genre document plus its `errors`; without films the list is empty."""
    cat, genre_ids = _with_short_ids(cat, genre_ids)
    genres = cat.genre if genre_ids is None else restrict(cat.genre, genre_ids)
    if with_films:
        genres = genres.join(genre_aggregates_films(cat, genre_ids).withColumnRenamed("genre_id", "id"), "id", "left")
    else:
        genres = genres.withColumn("films", F.lit(None).cast(T.ArrayType(FILM_RECORD)))
    films = _long_records("films", "title") if with_films else "films"
    docs = genres.select(
        long_id(F.col("id")).alias("id"), "name", "description", or_empty(films, FILM_RECORD).alias("films"))
    return check(docs, [(NULL_NAME, F.col("name").isNull())])


CANDIDATES = {"movies": movie_candidates, "persons": person_candidates, "genres": genre_candidates}


def candidates(cat: Catalog, index: str, ids: DataFrame | None = None) -> DataFrame:
    """Candidate documents of one index."""
    return CANDIDATES[index](cat, ids)


def documents(cat: Catalog, index: str, ids: DataFrame | None = None) -> DataFrame:
    """Valid documents of one index, in the index's field order."""
    return candidates(cat, index, ids).where(F.size("errors") == 0).select(*FIELDS[index])


def as_json(docs: DataFrame, index: str, *carry: Column) -> DataFrame:
    """(id, doc) with doc the document as a JSON object, explicit nulls, field order kept; and any `carry` columns."""
    return docs.select("id", to_document_json(*FIELDS[index]).alias("doc"), *carry)
