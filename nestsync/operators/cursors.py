"""Stored cursors: reading them at run start and computing their successors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One cursor per (index, source); the table is small by construction.
MAX_CURSOR_ROWS = 10_000


@dataclass(frozen=True)
class Cursor:
    index: str
    source: str
    micros: int | None

    @property
    def pair(self) -> tuple[str, str]:
        return (self.index, self.source)


def read_cursors(cursors: DataFrame) -> dict[tuple[str, str], int | None]:
    """Collect the cursor table as {(index, source): microseconds or None}.

    Read on every run, never cached. Rows repeated for one pair are copies.
    """
    rows = (cursors.select("index", "source", F.unix_micros("cursor").alias("micros"))
            .dropDuplicates(["index", "source"]).limit(MAX_CURSOR_ROWS + 1).collect())
    if len(rows) > MAX_CURSOR_ROWS:
        raise ValueError(f"cursor table holds more than {MAX_CURSOR_ROWS} pairs")
    return {(r["index"], r["source"]): r["micros"] for r in rows}


def cursor_frame(spark: SparkSession, cursors: dict[tuple[str, str], int | None]) -> DataFrame:
    """The cursor dictionary back as an (index, source, cursor) DataFrame."""
    schema = T.StructType([T.StructField("index", T.StringType()), T.StructField("source", T.StringType()),
                           T.StructField("micros", T.LongType())])
    rows = [(i, s, m) for (i, s), m in sorted(cursors.items())]
    return (spark.createDataFrame(rows, schema)
            .select("index", "source", F.timestamp_micros("micros").alias("cursor")))


def advance_cursors(cursors: DataFrame, changes: DataFrame) -> DataFrame:
    """New cursor per pair: the newest non-NULL updated_at among its changed rows, else the old one.

    `changes` holds (index, source, id, updated_at) as read in this run, so the
    new cursor comes from the data, never from a clock, and never moves back.
    """
    newest = changes.groupBy("index", "source").agg(F.max("updated_at").alias("_newest"))
    return (cursors.join(newest, ["index", "source"], "left")
            .select("index", "source",
                    F.when(F.col("_newest").isNull(), F.col("cursor"))
                    .otherwise(F.greatest("cursor", "_newest")).alias("cursor")))
