"""Quality rules for documents: text statistics, and lines that a host repeats across documents.

Menus, notices and other boilerplate recur on many pages of one host. Every line is
normalised and hashed, the distinct texts that have it are counted for each host, lines
above the limit are taken off, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestsync.llm.columns import WHITE_SPACE, run_hashes, words
from nestsync.session import materialise

SYMBOLS = "[#*$%&|<>]"
A_WORD = r"[^\x20\x09-\x0D]"


def repeated_words(hashes: Column, n: Column) -> Column:
    """How many of n words lie in a run of three words that the text has twice or more.

    `hashes` has one hash for each run. The run's place replaces the hash's highest bits
    that a text of this length doesn't need, so one sort of plain numbers brings equal runs together.
    """
    bits = F.length(F.bin(n))

    def counted(packed: Column) -> Column:
        run = lambda x: F.call_function("shiftright", x, bits)
        again = F.filter(packed, lambda x, k: (run(x) == run(F.get(packed, k - 1))) | (run(x) == run(F.get(packed, k + 1))))
        return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))

    def covered(places: Column) -> Column:
        each = F.transform(places, lambda p, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, k + 1) - p, F.lit(3).cast("long"))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x)

    packed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))
    return bound(packed, lambda p: bound(counted(p), covered))


def bound(value: Column, use) -> Column:
    """use(value), with the value computed once for each row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places (from 0); all other lines stay as they are, in order."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return bound(F.split(text, "\n"), rest)


def text_statistics(docs: DataFrame, host: str) -> DataFrame:
    """Each whole text with its statistics, and its lines that have words as (hash of the normalised line, words, place)."""
    text = F.coalesce("text", F.lit(""))
    line = F.transform(F.split(text, "\n"), lambda x, i: F.struct(x.alias("text"), i.alias("place")))
    normal = lambda x: F.xxhash64(F.regexp_replace(F.lower(x), r"[\x00-\x20\d]+", " "))
    rows = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("text_key"),
                       words(text).alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                       F.filter(line, lambda x: x["text"].rlike(A_WORD)).alias("lines"), F.char_length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"))
    n = F.size("words")
    return rows.select(
        "doc_id", "text", "host", "text_key", n.cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines.text"))).cast("long").alias("n_dup_lines"),
        F.when(n < 4, F.lit(0)).otherwise(repeated_words(run_hashes(F.col("words"), n, 3), n)).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(normal(x["text"]).alias("line"), F.size(words(x["text"])).alias("words"), x["place"].alias("place"))).alias("lines"))


def apply_quality_rules(docs: DataFrame, host: str = "source", least_texts: int = 20, least_left: float = 0.3, with_text: bool = True) -> DataFrame:
    """Every text without its host's boilerplate, with statistics and a verdict.

    `docs` needs doc_id, text and the column `host`; other columns are ignored. A line is
    boilerplate if more than `least_texts` distinct texts of its host have it, however many
    texts the host has. Copies of one text count once, so a copied document doesn't turn
    its own lines into boilerplate. Returns one row for each input row: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 50 words, or over
    half of them in repeated three-word runs), n_boilerplate_words, kept (not
    base_failed, and at least `least_left` of the words are left without boilerplate) and
    text: the whole text without its boilerplate lines, all else as it was. The statistics
    up to base_failed are those of the text before that. Without `with_text`, the column text is
    left out, and no text is written on the way.

    A null or empty text has no words, fails and stays as it is. A null host is a host of its own. Repeated
    rows are judged alike. No rows give no rows.
    """
    rows = text_statistics(docs, host).withColumn("row", F.monotonically_increasing_id())
    rows = materialise(rows if with_text else rows.drop("text"), "statistics")
    lines = rows.select("row", "host", "text_key", F.explode("lines").alias("x")).select("row", "host", "text_key", "x.*")
    common = lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    common = materialise(common.where(F.col("texts") > least_texts).select("host", "line"), "common-lines")
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_boilerplate_words"), F.collect_list("place").alias("places"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    gone = F.coalesce("n_boilerplate_words", F.lit(0)).cast("long")
    text = [F.when(F.col("places").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("places"))).alias("text")] if with_text else []
    return rows.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), gone.alias("n_boilerplate_words"),
        (~failed & (F.col("n_words") - gone >= least_left * F.col("n_words"))).alias("kept"), *text)
