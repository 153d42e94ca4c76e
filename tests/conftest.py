import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work", "sync_state", "content_changes",
          "content_removals", "index_documents", "sync_runs")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from nestsync.session import build_session
    scratch = tempfile.mkdtemp(prefix="nestsync-tests-")
    session = build_session("local[4]", app_name="nestsync-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
