"""Declared schemas of the catalogue and strict readers for them.

A source is read with its declared schema: every declared column must be
present with a compatible type, extra columns are dropped, values are returned
as stored (nothing trimmed or de-duplicated). Any file format or JDBC source
that Spark reads works; parquet is the default.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestsync.sources.ranges import RANGE_KEYS, key_ranges, range_predicates

S, D, TS, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILM_WORK = _schema(("id", S), ("title", S), ("description", S), ("rating", D), ("updated_at", TS))
PERSON = _schema(("id", S), ("full_name", S), ("updated_at", TS))
GENRE = _schema(("id", S), ("name", S), ("description", S), ("updated_at", TS))
PERSON_FILM_WORK = _schema(("film_work_id", S), ("person_id", S), ("role", S))
GENRE_FILM_WORK = _schema(("film_work_id", S), ("genre_id", S))
CURSORS = _schema(("index", S), ("source", S), ("cursor", TS))
SYNC_RUNS = _schema(("run", L), ("index", S), ("started_at", TS), ("candidates", L))
INDEX_DOCUMENTS = _schema(("index", S), ("id", S), ("run", L))
SYNC_REJECTS = _schema(("run", L), ("index", S), ("id", S), ("error", S))
CHANGE_FEED = _schema(("change_id", L), ("source", S), ("id", S), ("updated_at", TS), ("ingested_at", TS))

REMOVALS = _schema(("source", S), ("id", S), ("removed_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "sync_state": CURSORS,
    "content_changes": CHANGE_FEED,
    "content_removals": REMOVALS,
    "sync_runs": SYNC_RUNS,
    "index_documents": INDEX_DOCUMENTS,
    "sync_rejects": SYNC_REJECTS,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with an incompatible type."""


def _widening(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.DoubleType):
        return isinstance(actual, _NUMERIC)
    if isinstance(declared, T.LongType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, T.TimestampNTZType)
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or mistyped one."""
    present = {f.name: f.dataType for f in df.schema.fields}
    columns: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{name}: missing declared column {field.name!r}")
        actual = present[field.name]
        if actual == field.dataType:
            columns.append(F.col(field.name))
        elif _widening(actual, field.dataType):
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {actual.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(*columns)


def table_path(location: str, name: str) -> str:
    """Path of table `name` in a folder holding one `<name>.parquet` per table."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str | None, name: str, fmt: str = "parquet",
               options: dict | None = None, schema: T.StructType | None = None,
               predicates: list[str] | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    For file formats, `location` is the folder holding `<name>.<fmt>`. For JDBC,
    pass `fmt="jdbc"` and the connection in `options` (url, dbtable, and for
    parallel reads partitionColumn/lowerBound/upperBound/numPartitions); a
    `{name}` in an option value is replaced by the table name, so one set of
    options serves every table of a catalogue. A table without a numeric or time
    column is read in parallel with `predicates`: conditions that split its rows,
    one for each partition. JSON and CSV are parsed with the declared schema.
    """
    declared = schema or SCHEMAS[name]
    resolved = {key: str(value).replace("{name}", name) for key, value in (options or {}).items()}
    reader = spark.read.format(fmt).options(**resolved)
    if fmt == "jdbc" and predicates:
        url, source = resolved.pop("url"), resolved.pop("dbtable")
        df = spark.read.jdbc(url, source, predicates=predicates, properties=resolved)
    elif fmt == "jdbc":
        df = reader.load()
    elif fmt in ("json", "csv"):
        df = reader.schema(declared).load(f"{location.rstrip('/')}/{name}.{fmt}")
    else:
        df = reader.load(f"{location.rstrip('/')}/{name}.{fmt}")
    return conform(df, declared, name)


def read_cursor_table(spark: SparkSession, location: str, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """The stored cursors: one (index, source, cursor) row per synchronised pair."""
    return read_table(spark, location, "sync_state", fmt, options)


def read_change_feed(spark: SparkSession, location: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """The change feed as a batch: (change_id, source, id, updated_at, ingested_at)."""
    return read_table(spark, location, "content_changes", fmt, options)


@dataclass(frozen=True)
class Catalog:
    """The five relational tables a synchronisation reads."""

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame
    _row_bounds: dict = field(default_factory=dict, compare=False, repr=False)

    def rows(self, source: str) -> int:
        """Row count of an entity table, counted once per catalogue.

        Parquet answers it from row-group metadata and JDBC with one COUNT, so
        it costs no scan of the data.
        """
        if source not in self._row_bounds:
            self._row_bounds[source] = self.entity(source).count()
        return self._row_bounds[source]

    @classmethod
    def load(cls, spark: SparkSession, location: str, fmt: str = "parquet",
             options: dict | None = None, predicates: dict[str, list[str]] | None = None) -> "Catalog":
        """Read all five tables; `predicates` splits JDBC tables, by table name."""
        def read(name: str) -> DataFrame:
            return read_table(spark, location, name, fmt, options, predicates=(predicates or {}).get(name))
        return cls(read("film_work"), read("person"), read("genre"),
                   read("person_film_work"), read("genre_film_work"))

    @classmethod
    def load_in_ranges(cls, spark: SparkSession, options: dict, parts: int = 16) -> "Catalog":
        """Read all five tables from a database in parallel, each in ranges of its key found by reading the keys first."""
        predicates = {}
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options["url"])
        for name, key in RANGE_KEYS.items():
            keys = read_table(spark, None, name, "jdbc", options, schema=_schema((key, S)))
            predicates[name] = range_predicates(key_ranges(keys, key, parts), dialect.quoteIdentifier(key))
        return cls.load(spark, None, "jdbc", options, predicates)

    def entity(self, source: str) -> DataFrame:
        """The entity table named by a cursor's source: film_work, person or genre."""
        if source not in ENTITY_SOURCES:
            raise ValueError(f"not an entity source: {source!r}")
        return getattr(self, source)

    def where_entities(self, film_work=None, person=None, genre=None) -> "Catalog":
        """A catalogue whose entity tables are narrowed by the given column conditions."""
        return Catalog(
            self.film_work if film_work is None else self.film_work.where(film_work),
            self.person if person is None else self.person.where(person),
            self.genre if genre is None else self.genre.where(genre),
            self.person_film_work, self.genre_film_work)


# The three entity tables that carry updated_at and feed the indexes.
ENTITY_SOURCES = ("film_work", "person", "genre")
