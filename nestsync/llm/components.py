"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestsync.session import materialise


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link and no smaller node hangs on another."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; component is the smallest node reachable.

    `links` has two columns of comparable, non-null nodes. Each pass hangs every
    node's larger neighbours, then its smaller ones, on the smallest node beside
    it, so paths shorten until each component is one star; the number of passes
    grows with the logarithm of the longest path. Neighbours are only ever
    reduced to a minimum, never gathered, so a node may have any number of them.
    Passes are written to the shared checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = materialise(links, "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = materialise(small.select("x.*").where("a > b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
