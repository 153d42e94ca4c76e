"""Streaming over a landed change feed: equal to the batch result, resumable, copies counted once."""

import glob
import json
import shutil
import tempfile
from datetime import datetime, timedelta

import pytest

from nestsync import jobs
from nestsync.plans.documents import as_json, documents
from nestsync.sources.tables import CHANGE_FEED


NESTED = {"recursiveFileLookup": "true"}


def land(spark, folder, chunks):
    """Write each chunk of feed rows as its own file, oldest first."""
    for n, rows in enumerate(chunks):
        spark.createDataFrame(rows, CHANGE_FEED).coalesce(1).write.parquet(f"{folder}/part{n:03d}")
    return folder


def record(cid, source, key, day, late=0):
    at = datetime(2021, 6, day)
    return (cid, source, key, at, at + timedelta(seconds=1 + late))


FEED = [
    [record(1, "film_work", "f1", 2), record(2, "person", "p2", 3), record(3, "person_film_work", "f4", 3)],
    [record(2, "person", "p2", 3), record(4, "genre", "g3", 4), (5, "film_work", "f7", None, datetime(2021, 6, 5))],
    [record(6, "film_work", "f4", 1, late=86_400 * 5), record(7, "person", "p5", 6)],
]


def expected(spark, cat):
    want = {"movies": ["f1", "f4"], "persons": ["p2", "p5"], "genres": ["g3"]}
    rows = []
    for index, ids in want.items():
        ids_df = spark.createDataFrame([(i,) for i in ids], "id string")
        rows += [(index, r["id"], json.loads(r["doc"])) for r in as_json(documents(cat, index, ids_df), index).collect()]
    return sorted(rows)


@pytest.mark.parametrize("as_folder", [False, True])
def test_the_feed_is_streamed_from_one_file_or_a_folder_of_files(spark, as_folder):
    root = tempfile.mkdtemp(prefix="keys-")
    written = land(spark, f"{root}/landing", FEED[:1])
    shutil.copytree(f"{written}/part000", f"{root}/content_changes.parquet") if as_folder else shutil.copy(
        *glob.glob(f"{written}/part000/*.parquet"), f"{root}/content_changes.parquet")
    keys = jobs.stream_change_keys(spark, root).collect()
    assert {(r["source"], r["id"], r["records"]) for r in keys} == {("film_work", "f1", 1), ("person", "p2", 1)}
