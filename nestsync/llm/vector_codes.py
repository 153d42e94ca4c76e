"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without comparing all of them. For each dimension the
entries' coordinates are sorted, and a mask for each prefix of that order tells which
entries it holds. The distance to any one entry is a radius that the nearest can't
exceed, so two prefix masks give the entries within it in one dimension, and the masks
of all dimensions ANDed give the few candidates whose distances are computed.

Components become whole numbers first, so that sums don't depend on the order of rows
and every run gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestsync.session import materialise

MOST_ENTRIES = 64  # a mask has a bit for each entry


@dataclass
class SlicedCodebook:
    """The entries of one part's codebook, sorted in each dimension, with a mask for each prefix."""

    entries: np.ndarray
    ordered: np.ndarray
    prefixes: np.ndarray

    @staticmethod
    def build(entries: np.ndarray) -> SlicedCodebook:
        order = np.argsort(entries, axis=0, kind="stable")
        bits = np.uint64(1) << order.astype(np.uint64)
        prefixes = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        return SlicedCodebook(entries, np.take_along_axis(entries, order, axis=0), prefixes)

    def candidates(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask for each row of the entries that no dimension puts farther away than `radius`."""
        mask = np.full(len(rows), np.iinfo(np.uint64).max, np.uint64)
        for k in range(rows.shape[1]):
            first = np.searchsorted(self.ordered[:, k], rows[:, k] - radius, "left")
            last = np.searchsorted(self.ordered[:, k], rows[:, k] + radius, "right")
            mask &= self.prefixes[last, k] & ~self.prefixes[first, k]
        return mask

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, of equally near ones the first, and its squared distance."""
        widest = int(np.ptp(self.entries, axis=0).argmax())
        guess = np.searchsorted(self.ordered[:, widest], rows[:, widest]).clip(0, len(self.entries) - 1)
        guess = np.argsort(self.entries[:, widest], kind="stable")[guess]
        radius = np.sqrt(((rows - self.entries[guess]) ** 2).sum(axis=1)).astype(np.int64) + 1
        mask = self.candidates(rows, radius)
        best, distance = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            near = np.flatnonzero(mask >> np.uint64(entry) & np.uint64(1))
            found = ((rows[near] - self.entries[entry]) ** 2).sum(axis=1)
            closer = found < distance[near]
            best[near[closer]], distance[near[closer]] = entry, found[closer]
        return best, distance


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector of `size` components, and these as whole numbers floor(scale * x)."""
    right = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & (column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size))
    values = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) * scale
    usable = (np.abs(values) <= (2.0**62 / size) ** 0.5 / 2).all(axis=1)  # false for nan too
    return right[usable], np.floor(values[usable]).astype(np.int64)


def _whole(size: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), size, scale)
            kept = batch.take(pa.array(rows))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * size, values.ravel())
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), lists], names=["vec_id", "label", "vector"])

    return run


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a column as an array of (part, row, position)."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).transpose(1, 0, 2) if len(column) else np.zeros((parts, 0, 1), np.int64)


def _entry_sums(books: np.ndarray):
    """The task's sum and number of rows for each (part, entry, position)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedCodebook.build(book) for book in books]
        total, rows = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, values in enumerate(_parts(batch.column("vector"), len(books))):
                entry = sliced[part].nearest(values)[0]
                np.add.at(total[part], entry, values)
                rows[part] += np.bincount(entry, minlength=books.shape[1])[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(rows.ravel())], names=["place", "total", "n"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of (part, entry, position) for written rows of (vec_id, vector of whole numbers).

    They start as the parts of the vectors with the smallest ids and move to the mean of
    the parts nearest to them in each round. Each round reads all vectors; only the sums,
    one for each component of the codebooks and task, are brought together.
    """
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(_entry_sums(books), "place long, total long, n long")
                .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow().sort_by("place"))
        total, n = (sums.column(c).to_numpy().reshape(books.shape) for c in ("total", "n"))
        books = np.where(n > 0, total // np.maximum(n, 1), books)
    return books


def _coded(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedCodebook.build(book) for book in books]
        for batch in batches:
            found = [sliced[part].nearest(values) for part, values in enumerate(_parts(batch.column("vector"), len(books)))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                                              pa.array(error, pa.int64())], names=["vec_id", "label", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks that the codes refer to.

    `vectors` has vec_id, vector and label; other columns are ignored. `code` has two hex digits for
    each part, and `error` is the squared distance between a vector and what its code stands for.

    Left out are null vectors, those with a component that is null, not finite or so large that
    squared distances exceed 64 bits, and those of another length than most, where only lengths that can be
    cut into equal parts count. Repeated rows are coded alike. A null vec_id or label is
    no obstacle. With fewer vectors than entries each vector is an entry. No rows give no rows.
    """
    if not 1 <= entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries, not {entries}")
    size = F.size("vector")
    usual = vectors.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    kinds = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    whole = materialise(vectors.select("vec_id", "label", "vector").mapInArrow(_whole(usual["size"] if usual else parts, scale), f"{kinds}, vector array<long>"), "vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    return whole.mapInArrow(_coded(books), f"{kinds}, code string, error long"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add `label_error`, the errors of all vectors with the same label summed; null labels count as one."""
    coded = materialise(coded, "codes")
    totals = materialise(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same")), "left").drop("same")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
