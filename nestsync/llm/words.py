"""Hash the words of whole Arrow text columns at once, in bounded slices.

A word is a run of bytes that are not ASCII white space; A-Z count as a-z. The
hash of a word depends on its bytes alone, so it is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 1 << 20  # texts are hashed this many bytes at a time (a longer text alone)
WHITE_SPACE = b" \t\n\r\v\f"
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_random = np.random.Generator(np.random.PCG64(7))
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[list(WHITE_SPACE)] = False
IS_LETTER_OR_DIGIT = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])  # ASCII ones, and all other characters
_powers: dict[np.uint64, np.ndarray] = {}


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python about `size` at a time from now on, unless the session has a limit of its own.

    Ten thousand texts, the usual batch, can be any number of bytes, and both sides hold several copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if n > len(_powers.get(base, ())):
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n > 8 * SLICE_BYTES:  # not kept: only a very long text needs it
            return table
        _powers[base] = table
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; a null has no bytes."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at.astype(np.int64)


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `limit` bytes each, and one row at least."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in `data`, and where each row's words begin among them."""
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running sum over all of them."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(STEP, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(STEP_INVERSE, len(data) + 1)[starts])


def hashed_words(column: pa.Array, word_bytes: np.ndarray = IS_WORD) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, word hashes, offsets of the rows' words) for each slice of a column."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first]:offsets[last]]
        at = offsets[first:last + 1] - offsets[first]
        starts, ends, rows = word_bounds(part, at, word_bytes)
        yield first, last, hash_spans(part, starts, ends), rows


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the rows' offsets among them.

    A row with fewer words, but not none, gives its whole sequence as one shingle.
    """
    n = np.diff(rows)
    row = np.repeat(np.arange(len(n)), n)
    left = rows[1:][row] - np.arange(len(words))  # words from here to the row's end
    keep = (left >= size) | ((left == n[row]) & (left < size))
    at, left = np.flatnonzero(keep), left[keep]
    value = np.minimum(left, size).astype(np.uint64) * STEP
    for k in range(size):
        more = left > k
        value[more] += words[at[more] + k] * powers(STEP_INVERSE, size + 2)[k + 1]
    return mix(value), np.concatenate([[0], np.cumsum(np.where(n == 0, 0, np.maximum(n - size + 1, 1)))])
