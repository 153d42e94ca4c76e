"""Identify languages with n-gram filters that hold a bit for each language.

Learning counts the four-byte n-grams of each language and puts those that are
typical of it into its Bloom filter. The filters of all languages are bit-sliced: they
share one array whose entries have a bit for each language, so one look-up tells every
language that contains an n-gram. A text's n-grams are counted per language, the hits
that the filter's filling explains by chance are taken off, and the most hits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestsync.llm.words import IS_LETTER_OR_DIGIT, limit_batches, mix, slices, text_bytes

UNKNOWN = "und"
WORD = 64  # bits of each number in a filter entry
HASHES = 2
FOLD = np.where(IS_LETTER_OR_DIGIT, np.arange(256), 32).astype(np.uint32)
FOLD[65:91] += 32
FOLD[48:58] = 32


def grams(data: np.ndarray) -> np.ndarray:
    """The n-gram at each byte: that byte and the three after it, case folded and all but letters as blanks."""
    folded = np.r_[FOLD[data], np.full(3, 32, np.uint32)]
    return folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)


@dataclass
class LanguageFilters:
    """languages[i] owns bit i % 64 of `slots[i // 64]`; `chance` is how often each filter answers yes to an unknown n-gram."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(typical: dict[str, np.ndarray], slots: int) -> LanguageFilters:
        table = np.zeros((-(-len(typical) // WORD), slots), np.uint64)
        for k, values in enumerate(typical.values()):
            for at in places(values, slots):
                np.bitwise_or.at(table[k // WORD], at, np.uint64(1 << k % WORD))
        filled = [float((table[k // WORD] >> np.uint64(k % WORD) & np.uint64(1)).mean()) for k in range(len(typical))]
        return LanguageFilters(list(typical), table, np.array(filled) ** HASHES)

    def containing(self, values: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that contain each n-gram, a row for every 64 languages."""
        first, second = places(values, self.slots.shape[1])
        return np.stack([part[first] & part[second] for part in self.slots])

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many n-grams of each text each language contains, and how many there are."""
        data, offsets = text_bytes(column)
        hits = np.zeros((len(column), len(self.languages)))
        for first, last in slices(offsets):
            found = self.containing(grams(data[offsets[first]:offsets[last]]))
            at = offsets[first:last + 1] - offsets[first]
            for k in range(len(self.languages)):
                total = np.r_[0, np.cumsum((found[k // WORD] >> np.uint64(k % WORD) & np.uint64(1)).astype(np.int64))]
                hits[first:last, k] = np.diff(total[at])
        return hits, np.diff(offsets)

    def decide(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and its share of the corrected hits."""
        hits, n = self.hits(column)
        corrected = np.maximum(hits - n[:, None] * self.chance, 0) / np.maximum(1 - self.chance, 1e-9)
        best = corrected.argmax(axis=1)
        return best, corrected[np.arange(len(best)), best] / np.maximum(corrected.sum(axis=1), 1e-9)

    def familiar(self, column: pa.Array, least_share: float) -> np.ndarray:
        """Whether some language contains at least this share of a text's n-grams, give or take two of them."""
        hits, n = self.hits(column)
        return hits.max(axis=1, initial=0) + 2 >= least_share * n


def places(values: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter entries of each n-gram; `slots` is a power of two."""
    mixed = mix(values.astype(np.uint64) + np.uint64(1))
    return mixed & np.uint64(slots - 1), mixed >> np.uint64(40) & np.uint64(slots - 1)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in dict.fromkeys(languages):
            rows = np.flatnonzero(languages == language)
            values, counts = np.unique(np.concatenate([grams(data[offsets[i]:offsets[i + 1]]) for i in rows]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts)],
                                             names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, texts_per_language: int = 3000, grams_per_language: int = 50_000,
                    typical_share: float = 0.3, slots: int = 1 << 21, rare_below: int = 20_000) -> LanguageFilters:
    """Fit the filters on rows of (doc_id, text, lang), of which null ones are ignored.

    Of each language about `texts_per_language` texts are used, whole ones, chosen by a
    hash of doc_id; a language with fewer gives all. An n-gram is typical of a language
    that uses it at least `typical_share` times as often as the language that uses it
    most; the `grams_per_language` most frequent are kept. N-grams seen once or twice are
    left out where the language gives many: all count below `rare_below` n-grams, those seen
    twice below the double.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()}
    if not sizes:
        return LanguageFilters.build({}, slots)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n)))), F.col("lang"))
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) / F.lit(float(1 << 53))) < share
    counts = (labelled.where(drawn).select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("size", F.sum("n").over(Window.partitionBy("lang")))
              .where(F.col("n") >= F.least(F.lit(3), 1 + F.col("size") / rare_below)))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = (counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
               .where(F.col("rate") >= typical_share * F.col("most"))
               .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
               .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas())
    of = {lang: found.to_numpy(np.int64) for lang, found in typical.groupby("lang").gram}
    return LanguageFilters.build({lang: of.get(lang, np.zeros(0, np.int64)) for lang in sizes}, slots)


def _identified(filters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filters.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool)
            if known.languages:
                best, score = known.decide(batch.column("text"))
            else:
                best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            columns = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[np.where(readable, best, len(names) - 1)], pa.string()),
                                              pa.array(np.where(readable, score, 0.0))], names=[*batch.schema.names[:-2], "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, filters: LanguageFilters, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every row with lang_pred and score (0 to 1), from its whole text alone.

    A text that is null or has no letter gets `und` and 0, as does every text if no language
    was learned. A text none of whose n-grams is known gets the most frequent learned
    language with score 0. Repeated rows are answered alike. No rows give no rows.
    """
    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable")
    rows = docs.select(*keep, "text", readable)
    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema[:-2])
    return rows.mapInArrow(_identified(docs.sparkSession.sparkContext.broadcast(filters)), f"{fields}lang_pred string, score double")


def keep_known_languages(docs: DataFrame, filters: LanguageFilters, least_share: float = 0.1) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text is in a learned language.

    Null texts and those without a letter go, and so do those of which every learned language
    contains less than `least_share` of the n-grams: noise, and languages that were not
    learned. Texts of up to 20 bytes always stay, as do all if no language was learned.
    """
    if not filters.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    limit_batches(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def familiar(text: pa.Array) -> pa.Array:
        return pa.array(known.value.familiar(text, least_share))

    return docs.where(F.col("text").rlike("\\p{L}")).where(F.arrow_udf(familiar, "boolean")("text"))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, told by their id, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learned from those not held out.

    `docs` needs doc_id, text and lang; rows without a doc_id are answered but not learned from.
    """
    filters = learn_languages(docs.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))))
    return identify_language(docs, filters).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
