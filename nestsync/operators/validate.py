"""Validation of candidate documents: every rule is checked for every row.

Rules are (code, condition) pairs; a condition that is true marks the document
broken. Conditions must be two-valued: NULL inputs are coalesced by the caller,
because a NULL condition would silently pass a broken document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def error_codes(rules: Sequence[Rule]) -> Column:
    """Sorted distinct codes of the broken rules; [] when none is broken."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def check(df: DataFrame, rules: Sequence[Rule], name: str = "errors") -> DataFrame:
    """Add the `errors` array column."""
    return df.withColumn(name, error_codes(rules))


def valid(df: DataFrame, errors: str = "errors") -> DataFrame:
    """Rows that break no rule, without the errors column."""
    return df.where(F.size(errors) == 0).drop(errors)


def rejects(df: DataFrame, index: str, key: str = "id", errors: str = "errors",
            carry: tuple[str, ...] = ()) -> DataFrame:
    """One (index, id, error) row per broken rule, plus any `carry` columns."""
    return (df.where(F.size(errors) > 0)
            .select(F.lit(index).alias("index"), F.col(key).alias("id"), F.explode(errors).alias("error"), *carry))
