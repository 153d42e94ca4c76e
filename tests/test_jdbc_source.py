"""The catalogue read over JDBC (an in-memory embedded Derby database) gives the same documents."""

import json
import uuid

from nestsync.plans.documents import as_json, documents
from nestsync.sources.ranges import RANGE_KEYS
from nestsync.sources.tables import Catalog
from tests.conftest import data_dir

TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")
DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_documents_from_jdbc_equal_documents_from_parquet(spark):
    url = f"jdbc:derby:memory:catalogue{uuid.uuid4().hex[:8]};create=true"
    parquet = Catalog.load(spark, data_dir("odd"))
    for name in TABLES:
        table = getattr(parquet, name)
        table.write.format("jdbc").option("url", url).option("driver", DRIVER).option("dbtable", name).save()
    # Spark stores text in Derby as CLOB, which Derby cannot compare, so filters stay in Spark.
    options = {"url": url, "driver": DRIVER, "dbtable": "{name}", "pushDownPredicate": "false"}
    jdbc = Catalog.load(spark, None, fmt="jdbc", options=options)
    for index in ("movies", "persons", "genres"):
        got = sorted((r["id"], json.loads(r["doc"])) for r in as_json(documents(jdbc, index), index).collect())
        want = sorted((r["id"], json.loads(r["doc"])) for r in as_json(documents(parquet, index), index).collect())
        assert got == want, index


def test_tables_are_read_in_key_ranges_each_row_once(spark):
    url = f"jdbc:derby:memory:ranges{uuid.uuid4().hex[:8]};create=true"
    parquet = Catalog.load(spark, data_dir("odd"))
    for name, key in RANGE_KEYS.items():
        (getattr(parquet, name).write.format("jdbc").option("url", url).option("driver", DRIVER).option("dbtable", name)
         .option("createTableColumnTypes", f"{key} VARCHAR(64)").save())
    jdbc = Catalog.load_in_ranges(spark, {"url": url, "driver": DRIVER, "dbtable": "{name}", "pushDownPredicate": "false"}, parts=4)
    for name in RANGE_KEYS:
        got, want = getattr(jdbc, name), getattr(parquet, name)
        assert got.rdd.getNumPartitions() == 4
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
