"""Audit how far the vocabularies of a corpus's sources lie apart.

For each language, every source's word counts form a column over the language's terms.
Terms with the same counts everywhere are put side by side, so the columns consist of
long runs. Two columns are compared run by run: where the runs of both overlap, the
divergence is worked out once and multiplied by the overlap's length.

All arithmetic is on whole numbers, so results are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestsync.llm.words import slices, text_bytes, word_bounds
from nestsync.session import materialise

UNIT = 1_000_000_000  # shares are given in billionths
SLICE_BYTES = 32 << 20  # counted at once, so that fewer rows leave a task
IS_TERM = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, with A-Z as a-z, and the text that each is from."""
    starts, ends, rows = word_bounds(data, offsets, IS_TERM)
    letters = LOWER[data[IS_TERM[data]]]
    bounds = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    return terms.dictionary_encode(), np.repeat(np.arange(len(offsets) - 1), np.diff(rows))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], names=["lang", "source"])
        number: dict[tuple[str, str], int] = {}
        group = np.array([number.setdefault((g["lang"], g["source"]), len(number)) for g in groups.to_pylist()], np.int64)
        names = [pa.array(column, pa.string()) for column in zip(*number)]
        for first, last in slices(offsets, SLICE_BYTES):
            start = offsets[first]
            terms, row = terms_of(data[start:offsets[last]], offsets[first:last + 1] - start)
            size = max(len(terms.dictionary), 1)
            pairs, n = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)  # one for each text and term
            places, which = np.unique(group[first + pairs // size] * size + pairs % size, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [names[0].take(pa.array(places // size)), names[1].take(pa.array(places // size)), terms.dictionary.take(pa.array(places % size)),
                 pa.array(np.bincount(which, n, len(places)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(places)))],
                names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, n, counts) of terms in at least `least_docs` texts of a language; counts lists (source, n) by source."""
    found = docs.select("lang", "source", "text").mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    by_source = found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(n: str, of: str) -> Column:
    """1 + floor(UNIT * (n + 1) / of), exact for all counts."""
    return F.expr(f"1 + if({n} < {2**63 // UNIT - 1}, {UNIT}L * ({n} + 1) div {of}, (cast({UNIT} as decimal(10)) * cast({n} + 1 as decimal(19))) div {of})")


def shares(n: np.ndarray, of: int) -> np.ndarray:
    """The same for an array, by long division in steps of 1000, so that no product leaves 64 bits."""
    whole, rest = np.divmod(n + 1, of)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, of)
        whole = whole * 1000 + digits
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_values(table: np.ndarray, lengths: np.ndarray, of: list[int]) -> np.ndarray:
    """The divergence of each column of counts from each other one, summed over rows that stand for `lengths` terms.

    `of[k]` is what the shares of column k are taken of. A cell (a, b) uses the shares of b as the measure.
    """
    at = np.r_[0, np.cumsum(lengths)]
    edges = np.vstack([np.ones((1, table.shape[1]), bool), table[1:] != table[:-1]])  # where runs begin
    runs = np.cumsum(edges, axis=0) - 1
    columns = [shares(table[edges[:, k], k], of[k]) for k in range(table.shape[1])]
    values = np.zeros((len(of), len(of)), np.int64)
    for a in range(len(of)):
        for b in range(a):
            cuts = np.flatnonzero(edges[:, a] | edges[:, b])
            overlap = np.diff(np.r_[at[cuts], at[-1]])
            p, q = columns[a][runs[cuts, a]], columns[b][runs[cuts, b]]
            values[a, b], values[b, a] = (divergence(p, q) * overlap).sum(), (divergence(q, p) * overlap).sum()
    return values


def _compared(groups):
    """Sums for each pair of sources over the task's terms, which come sorted by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                sources, of = groups.value[lang]
                counts = rows.column("counts")
                row = np.repeat(np.arange(len(rows)), counts.value_lengths().to_numpy())
                entries = counts.flatten()
                table = np.zeros((len(rows), len(sources)), np.int64)
                table[row, pc.index_in(entries.field("source"), pa.array(sources, pa.string())).to_numpy()] = entries.field("n").to_numpy()
                if lang != current:
                    yield from _pairs(current, total, groups)
                    current, total = lang, 0
                total = total + pair_values(table, rows.column("length").to_numpy(), of)
        yield from _pairs(current, total, groups)

    return run


def _pairs(lang: str | None, total: np.ndarray, groups) -> Iterator[pa.RecordBatch]:
    if lang is not None:
        names = pa.array(groups.value[lang][0], pa.string())
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])],
                                         names=["lang", "source", "item", "value"])


def compare_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source's terms diverge from those of each other source of its language.

    The list of sources goes to every task. It is short beside the result, which has a row
    for each pair of them.
    """
    known: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("total > 0").orderBy("lang", "source").collect():
        sources, of = known.setdefault(row["lang"], ([], []))
        sources.append(row["source"])
        of.append(row["total"])
    runs = terms.groupBy("lang", "counts").agg(F.count("*").alias("length"))  # terms with the same counts in every source
    ordered = runs.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    sums = (ordered.mapInArrow(_compared(terms.sparkSession.sparkContext.broadcast(known)), "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    return (groups.select("lang", "source").join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
            .withColumn("value", F.coalesce("value", F.lit(0))))


def typical_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the terms that a source uses more than its language does, and by how much."""
    languages = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.max("terms").alias("lang_terms"))
    measured = groups.join(languages, "lang").select("lang", "source", "total", (F.col("lang_n") + F.col("lang_terms")).alias("lang_total"))
    each = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts")).join(measured, ["lang", "source"])
    return (each.select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
            .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's vocabulary departs from others.

    Part `pair` ranks all other sources of the language by divergence from them, part `term` the
    `most_terms` terms that set the source apart from its language. Terms count if they are
    in at least `least_docs` texts of the language.

    `docs` needs text, lang and source, null ones being read as ''; other columns are ignored. Repeated rows count
    each time. A source without terms still has its pairs, and one alone in its language has none. No rows give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = materialise(term_counts(docs, least_docs), "terms")
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
              .withColumn("total", F.col("n") + F.col("terms")))
    groups = materialise(groups, "sources")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = compare_sources(terms, groups).withColumn("rank", place).withColumn("part", F.lit("pair"))
    own = typical_terms(terms, groups).withColumn("rank", place).where(F.col("rank") <= most_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(own).select("lang", "source", "part", "item", "value", "rank")
