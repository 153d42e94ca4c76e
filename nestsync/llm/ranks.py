"""Gapless positions within small-numbered groups, without bringing a group together.

Each task numbers its own rows per group while they stream by; the counts of all
tasks, one row for each task and group, then tell where each task's numbers begin.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class RunningRanks:
    """Counts the rows of each group that one task has seen."""

    def __init__(self, groups: int) -> None:
        self.seen = np.zeros(groups, np.int64)

    def __call__(self, group: np.ndarray) -> np.ndarray:
        order = np.argsort(group, kind="stable")
        ordered = group[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(group) else np.zeros(0, np.int64)
        size = np.diff(np.r_[first, len(group)])
        rank = np.empty(len(group), np.int64)
        rank[order] = np.arange(len(group)) - np.repeat(first, size) + self.seen[ordered]
        self.seen[ordered[first]] += size
        return rank


def first_ranks(rows: DataFrame, group: str) -> DataFrame:
    """(task, group, first_rank): where the numbering of each task's rows of a group begins.

    `rows` must be read from a written table, since a task that is run anew may see other rows.
    """
    counts = rows.groupBy("task", group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("task", group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_rank"))
