"""Properties: documents do not depend on partitioning or row order; valid and rejected ids split the candidates."""

import json

from pyspark.sql import functions as F

from nestsync.plans.documents import as_json, documents
from nestsync.plans.reports import all_rejects, validation
from nestsync.sources.tables import Catalog
from tests.conftest import data_dir

TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")


def docs(cat, index):
    return sorted((r["id"], json.loads(r["doc"])) for r in as_json(documents(cat, index), index).collect())


def test_documents_do_not_depend_on_partitioning_or_order(spark):
    base = Catalog.load(spark, data_dir("odd"))
    one = Catalog(*[getattr(base, t).coalesce(1) for t in TABLES])
    shuffled = Catalog(*[getattr(base, t).orderBy(F.xxhash64(*getattr(base, t).columns)).repartition(7)
                         for t in TABLES])
    for index in ("movies", "persons", "genres"):
        assert docs(one, index) == docs(shuffled, index)


def test_valid_and_rejected_ids_partition_the_candidates(spark):
    cat = Catalog.load(spark, data_dir("odd"))
    checked = validation(cat)
    rejected = {(r["index"], r["id"]) for r in all_rejects(cat).select("index", "id").distinct().collect()}
    valid = {(r["index"], r["id"]) for r in checked.where("valid").collect()}
    candidates = {(r["index"], r["id"]) for r in checked.collect()}
    assert not (valid & rejected) and valid | rejected == candidates
    for index in ("movies", "persons", "genres"):
        assert {k for i, k in valid if i == index} == {k for k, _ in docs(cat, index)}
