"""Find benchmark passages in documents with a prefix-filtered set join.

Every run of ten words of a benchmark item is a window. A window is seen as the set of
its three-word shingles with their places. A document that contains the window contains
all of them, hence also the rarest: only that one, the prefix, is joined with the
documents. Its place tells where the window would have to begin; windows that would
stick out of the text are dropped, and the rest are compared word by word.
Rarity is counted over the whole corpus first, each task adding up its own texts. A window
with a shingle that no document has is dropped there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestsync.llm.columns import NOT_ALPHANUMERIC, ascii_lower, run_hashes, words
from nestsync.llm.key_filter import split_by_key
from nestsync.session import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(window, n, items): each distinct run of `window_words` item words, and the items that have it.

    An item with fewer words, but not none, is one window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    items = items.withColumn("n", F.size("words")).where("n > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - window_words + 1, F.lit(1))))
    windows = items.select("item_id", "words", starts.alias("start")).select("item_id", F.slice("words", F.col("start"), window_words).alias("words"))
    return (windows.groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.monotonically_increasing_id().alias("window"), "words", F.size("words").alias("n"), "items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of every document that lie in an occurrence of a benchmark window.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are ignored.
    Words are runs of letters and digits, with all characters beyond ASCII as letters, and
    A-Z count as a-z. Returns one row for each input row: doc_id, text_key (a hash that tells
    apart rows of one doc_id), n_words, n_hit (words hit), n_items, items (sorted ids as
    text) and contaminated (n_hit > 0).

    A null text has no words. Items without text match nothing; an item without an id
    marks words but isn't listed. Repeated rows are answered alike. Without items nothing is hit.
    """
    windows = materialise(benchmark_windows(benchmark, window_words), "windows")
    size = F.least(F.col("n"), F.lit(SHINGLE_WORDS))
    sizes = sorted(r.size for r in windows.select(size.alias("size")).distinct().collect())  # 1 to 3
    parts = materialise(windows.select("window", "n", F.posexplode(_by_size("words", "n", sizes)).alias("place", "shingle")), "window-shingles")

    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    text_words = words(ascii_lower(F.col("text")), NOT_ALPHANUMERIC)
    texts = docs.select("doc_id", "text_key", text_words.alias("words")).withColumn("n_words", F.size("words"))
    shingles = reduce(DataFrame.union, [
        texts.select("doc_id", "text_key", "n_words", F.posexplode(run_hashes(F.col("words"), F.col("n_words"), s)).alias("at", "shingle"))
        for s in sizes or [SHINGLE_WORDS]])

    wanted = materialise(parts.select("shingle").distinct(), "wanted")  # its size is known once written, so a small one is broadcast
    seen = shingles.join(wanted, "shingle").groupBy("shingle").agg(F.count("*").alias("seen"))
    prefixes = (parts.join(seen, "shingle", "left").groupBy("window", "n")
                .agg(F.min(F.struct("seen", "shingle", "place")).alias("rarest"), F.every(F.col("seen").isNotNull()).alias("possible"))
                .where("possible").select("window", "n", "rarest.shingle", "rarest.place"))
    begun = (shingles.join(materialise(prefixes, "prefixes"), "shingle").withColumn("start", F.col("at") - F.col("place"))
             .where("start >= 0 and start + n <= n_words").select("doc_id", "text_key", "window", "start"))
    begun = materialise(begun.join(windows.select("window", F.struct("words", "items").alias("passage")), "window").groupBy("doc_id", "text_key")
                        .agg(F.collect_set(F.struct("start", "passage.words", "passage.items")).alias("begun")), "begun")

    key = F.xxhash64("doc_id", "text_key")
    listed, others = split_by_key(docs, key, begun, key)
    same = F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.text_key") == F.col("b.text_key"))
    there = F.filter("begun", lambda x: F.slice("words", x["start"] + 1, F.size(x["words"])) == x["words"])
    hit = F.transform("there", lambda x: F.sequence(x["start"], x["start"] + F.size(x["words"]) - 1))
    listed = (listed.alias("d").join(begun.alias("b"), same, "left").select("d.doc_id", "d.text_key", text_words.alias("words"), F.coalesce("begun", F.array()).alias("begun"))
              .select("doc_id", "text_key", F.size("words").alias("n_words"), there.alias("there"))
              .select("doc_id", "text_key", "n_words", F.size(F.array_distinct(F.flatten(hit))).alias("n_hit"),
                      F.array_sort(F.array_distinct(F.flatten("there.items"))).alias("items")))
    others = others.select("doc_id", "text_key", F.size(words(F.col("text"), NOT_ALPHANUMERIC)), F.lit(0), F.array().cast("array<string>"))
    return listed.union(others).select("doc_id", "text_key", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                                       F.size("items").cast("long").alias("n_items"), "items", (F.col("n_hit") > 0).alias("contaminated"))


def _by_size(column: str, n: str, sizes: list[int]):
    """The shingles of a window: runs of three words, or the whole window if it is shorter."""
    hashes = run_hashes(F.col(column), F.col(n), SHINGLE_WORDS)
    for s in sizes:
        if s < SHINGLE_WORDS:
            hashes = F.when(F.col(n) == s, run_hashes(F.col(column), F.col(n), s)).otherwise(hashes)
    return hashes
