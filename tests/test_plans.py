"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian stages."""

import pytest

from nestsync import jobs
from nestsync.plans.documents import credit_aggregates, documents
from tests.catalogue import catalogue
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_into_the_film_scan(spark):
    plan = physical(jobs.changed_films(spark, data_dir("sf0.001")))
    assert "GreaterThan(updated_at," in plan
    assert "ReadSchema: struct<id:string,updated_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["movie_documents", "person_documents", "genre_documents", "affected_films",
                                  "change_fanout", "validate_documents", "largest_documents"])
def test_no_python_or_cartesian_stage(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_top_k_is_limited_before_the_shuffle(spark):
    df = jobs.largest_documents(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in physical(df)


def test_movie_branches_are_aggregated_before_joining_the_film(spark):
    plan = physical(jobs.movie_documents(spark, data_dir("sf0.001")))
    assert plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_names_of_a_film_are_shuffled_once(spark):
    plan = credit_aggregates(catalogue(spark)).select("actors", "actors_names")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_collect_set") == 1


def test_records_are_ordered_by_the_text_of_their_ids(spark):
    people = ["66c5de44-dfa8-4d58-9fbc-ce70bf083d79", "06c5de44-dfa8-4d58-9fbc-ce70bf083d79", "1", "7", "Z", "-"]
    made_up = catalogue(spark, people=[(p, "Ann Lee", None) for p in people], credits=[("f1", p, "actor") for p in people * 2])
    film = documents(made_up, "movies").where("id = 'f1'").first()
    assert [a["id"] for a in film["actors"]] == sorted(people)


def test_films_of_a_genre_are_shuffled_once_after_their_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        plan = physical(documents(catalogue(spark), "genres"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 4  # links, films, film lists, genres
