"""Fingerprint whole texts so that alike texts get alike fingerprints.

Every triplet of neighbouring bytes is hashed into a bucket and the buckets are counted.
A fingerprint tells for each bucket in which quarter of all counts its own lies, so
it depends on how a text is made up and little on how long it is; the length comes
first, on a logarithmic scale. Two fingerprints are compared without their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestsync.llm.words import slices, text_bytes

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
SPREAD = np.uint32(2654435761)  # 2^32 divided by the golden ratio
LENGTH_STEP = 1.1  # a length code stands for lengths up to 10 % apart
LENGTH_SPAN = 24  # codes this far apart, a tenfold length, differ as much as lengths can
LENGTH_SHARE = 0.1  # how much of a difference lies in the lengths


def triplet_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: how many of its byte triplets fall into each bucket."""
    counts = np.zeros((len(offsets) - 1, BUCKETS), np.int64)
    if len(data) < 3:
        return counts
    wide = data.astype(np.uint32)
    bucket = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * SPREAD >> np.uint32(32 - BUCKET_BITS)
    lengths = np.maximum(np.diff(offsets) - 2, 0)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(offsets[:-1], lengths)
    return np.bincount(row * BUCKETS + bucket[at], minlength=counts.size).reshape(counts.shape)


def digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of bytes for each text: its length code, then two bits for each bucket."""
    counts = triplet_counts(data, offsets)
    cuts = [BUCKETS * k // 4 - 1 for k in (1, 2, 3)]
    quartiles = np.partition(counts, cuts, axis=1)[:, cuts]
    quarter = sum((counts > quartiles[:, [k]]).astype(np.uint8) for k in range(3))
    length = np.ceil(np.log1p(np.diff(offsets)) / np.log(LENGTH_STEP)).clip(0, 255).astype(np.uint8)
    return np.column_stack([length, np.packbits(np.stack([quarter >> 1, quarter & 1], axis=2).reshape(len(counts), -1), axis=1)])


def fingerprint_column(texts: pa.Array) -> pa.Array:
    """Fingerprints of an Arrow column of texts, as hex digits; a null text counts as empty."""
    data, offsets = text_bytes(texts)
    found: list[str] = []
    for first, last in slices(offsets):
        start = offsets[first]
        found += (row.tobytes().hex() for row in digests(data[start:offsets[last]], offsets[first:last + 1] - start))
    return pa.array(found, pa.string())


def likeness_column(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike the fingerprints in two Arrow columns are, 0 to 1; null where one is null."""
    known = np.flatnonzero(left.is_valid().to_numpy(zero_copy_only=False) & right.is_valid().to_numpy(zero_copy_only=False))
    a, b = (_codes(column.take(pa.array(known))) for column in (left, right))
    apart = np.abs(a[1] - b[1]).sum(axis=1) / np.maximum(np.maximum(a[1], b[1]).sum(axis=1), 1)
    longer = np.minimum(np.abs(a[0] - b[0]), LENGTH_SPAN) / LENGTH_SPAN
    score = np.full(len(left), np.nan)
    score[known] = (1 - LENGTH_SHARE) * (1 - apart) + LENGTH_SHARE * (1 - longer)
    return pa.array(score, pa.float64(), mask=np.isnan(score))


def _codes(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length codes, and a row of bucket quarters for each fingerprint."""
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8).reshape(len(fingerprints), 1 + BUCKETS // 4)
    bits = np.unpackbits(raw[:, 1:], axis=1).astype(np.int16)
    return raw[:, 0].astype(np.int16), 2 * bits[:, ::2] + bits[:, 1::2]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each whole text: 258 hex digits that depend on the text alone.

    A null text counts as empty. Texts of fewer than three bytes have no triplets, so those
    of one length share a fingerprint.
    """
    return F.arrow_udf(fingerprint_column, "string")(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 if all they hold differs; null if one is null.

    Texts that share three quarters of their content mostly get over 0.6, others in one language 0.4 to 0.7.
    """
    return F.arrow_udf(likeness_column, "double")(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row's whole text; repeated rows give equal ones, no rows give none."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))
