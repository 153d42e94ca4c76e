"""Following edits in the source tables themselves, run after run, without a change feed."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestsync.plans.store import IndexStore
from nestsync.plans.sync import INDEXES, DeliveryFailed, RunResult, change_set, index_pairs, sync
from nestsync.sources.tables import Catalog

log = logging.getLogger(__name__)


def next_bound(pending: DataFrame, most_edits: int) -> int | None:
    """The edit time, in microseconds, up to which about `most_edits` edits wait; None if all can be taken at once.

    Rows edited at the same time always fall on the same side.
    """
    waiting = pending.count()
    if waiting <= most_edits:
        return None
    return pending.agg(F.percentile_approx(F.unix_micros("updated_at"), most_edits / waiting, 10_000)).first()[0]


def follow(spark: SparkSession, load: Callable[[], Catalog], store: IndexStore, indexes: tuple[str, ...] = INDEXES, most_edits: int = 5_000_000,
           interval: float | None = 1.0, deliver: Callable[[DataFrame], None] | None = None) -> Iterator[RunResult]:
    """Bring the indexes up to date run by run, and yield each run that found edits.

    The tables are loaded anew for each run, which takes the oldest edits beyond the stored cursors, about
    `most_edits` of them. The cursors are all the progress there is, so whoever follows the same store
    later goes on where the last finished run ended. After catching up, the tables are looked at
    every `interval` seconds; with None, following ends there. A failed delivery is tried again.
    """
    while True:
        before = store.cursors()
        cat = load()
        through = next_bound(change_set(cat, before, index_pairs(indexes)), most_edits)
        try:
            result = sync(spark, cat, store, indexes, through_micros=through, deliver=deliver)
        except DeliveryFailed as failure:
            if interval is None:
                raise
            log.warning("%s; trying again in %s s", failure, interval)
            time.sleep(interval)
            continue
        if result.changed:
            yield result
        if through is None and (not result.changed or store.cursors() == before):
            if interval is None:
                return
            time.sleep(interval)
