"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII that is no letter or digit


def words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The array of a text's words; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def run_hashes(items: Column, n: Column, size: int) -> Column:
    """A hash of each run of `size` successive items of an array that has n of them."""
    starts = F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(items, i + k) for k in range(size))))
