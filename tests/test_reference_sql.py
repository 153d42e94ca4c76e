"""Every job against its reference SQL, on the odd-rows tables and at the smallest scale."""

import pytest

from nestsync import jobs
from nestsync.reference_sql import BY_QUERY
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

JOBS = {
    "source_scan": jobs.source_scan, "changed_films": jobs.changed_films, "changed_persons": jobs.changed_persons,
    "changed_genres": jobs.changed_genres, "changes_in_order": jobs.changes_in_order,
    "changed_with_lookback": jobs.changed_with_lookback, "resume_from_cursor": jobs.resume_from_cursor,
    "advance_cursor": jobs.advance_cursor, "format_cursor": jobs.format_cursor, "sync_backlog": jobs.sync_backlog,
    "movie_documents": jobs.movie_documents, "person_documents": jobs.person_documents,
    "genre_documents": jobs.genre_documents, "validate_documents": jobs.validate_documents,
    "rejected_documents": jobs.rejected_documents, "reject_counts": jobs.reject_counts,
    "documents_to_json": jobs.documents_to_json, "coerce_types": jobs.coerce_types,
    "pick_director": jobs.pick_director, "default_empty_arrays": jobs.default_empty_arrays,
    "person_film_join": jobs.person_film_join, "genre_film_join": jobs.genre_film_join,
    "collect_distinct": jobs.collect_distinct, "names_by_role": jobs.names_by_role,
    "people_by_role": jobs.people_by_role, "filmography": jobs.filmography, "pack_pairs": jobs.pack_pairs,
    "unpack_pairs": jobs.unpack_pairs, "unpack_pairs_truncated": jobs.unpack_pairs_truncated,
    "films_of_changed_persons": jobs.films_of_changed_persons,
    "films_of_changed_genres": jobs.films_of_changed_genres, "affected_films": jobs.affected_films,
    "restrict_to_ids": jobs.restrict_to_ids, "reindex_by_ids": jobs.reindex_by_ids,
    "change_fanout": jobs.change_fanout, "unsyncable_rows": jobs.unsyncable_rows,
    "late_arrivals": jobs.late_arrivals, "latest_changes": jobs.latest_changes,
    "bulk_actions": jobs.bulk_actions, "windowed_backfill": jobs.windowed_backfill,
    "index_drift": jobs.index_drift,
    "legacy_movie_documents": jobs.legacy_movie_documents, "stream_change_keys": jobs.stream_change_keys,
    "stream_affected_films": jobs.stream_affected_films, "dangling_links": jobs.dangling_links,
    "distinct_credits": jobs.distinct_credits, "multi_director_films": jobs.multi_director_films,
    "namesakes": jobs.namesakes, "largest_documents": jobs.largest_documents, "sync_movies": jobs.sync_movies,
    "sync_persons": jobs.sync_persons, "sync_genres": jobs.sync_genres, "sync_all": jobs.sync_all,
    "full_reindex": jobs.full_reindex, "continuous_sync": jobs.continuous_sync,
    "movies_to_reindex": jobs.movies_to_reindex, "bulk_export": jobs.bulk_export,
    "role_variants": jobs.role_variants, "genre_name_variants": jobs.genre_name_variants,
    "document_parts": jobs.document_parts, "sync_removals": jobs.sync_removals, "repair_indexes": jobs.repair_indexes,
    "refresh_film_lists": jobs.refresh_film_lists, "search_delay": jobs.search_delay,
    "compact_store": jobs.compact_store,
}


def test_every_reference_has_a_job():
    assert set(BY_QUERY) <= set(JOBS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference(spark, folder, name):
    location = data_dir(folder)
    names, got = rows_of_spark(JOBS[name](spark, location))
    ref_names, want = rows_of_duck(duck(location), BY_QUERY[name])
    assert names == ref_names
    assert_same_rows(got, want, f"{name} on {folder}")
