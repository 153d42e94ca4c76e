"""Reference SQL (DuckDB dialect) stating what each job returns.

These statements run over the source tables registered as views under their
own names (film_work, person, genre, person_film_work, genre_film_work,
sync_state, content_changes). They are written independently of the Spark
plans, in plain joins and grouped aggregates, and the test suite compares each
job's rows with them.
"""

# -- shared fragments -------------------------------------------------------------
_MOVIE_CURSORS = """
mc AS (SELECT
  (SELECT max(cursor) FROM sync_state WHERE "index" = 'movies' AND source = 'film_work') AS film_c,
  (SELECT max(cursor) FROM sync_state WHERE "index" = 'movies' AND source = 'person') AS person_c,
  (SELECT max(cursor) FROM sync_state WHERE "index" = 'movies' AND source = 'genre') AS genre_c),
changed_film AS (SELECT f.id, f.updated_at FROM film_work f, mc WHERE mc.film_c IS NULL OR f.updated_at > mc.film_c),
changed_person AS (SELECT p.id, p.updated_at FROM person p, mc WHERE mc.person_c IS NULL OR p.updated_at > mc.person_c),
changed_genre AS (SELECT g.id, g.updated_at FROM genre g, mc WHERE mc.genre_c IS NULL OR g.updated_at > mc.genre_c),
films_of_changed_person AS (
  SELECT DISTINCT c.film_work_id AS id FROM person_film_work c
  JOIN changed_person p ON p.id = c.person_id JOIN film_work f ON f.id = c.film_work_id),
films_of_changed_genre AS (
  SELECT DISTINCT t.film_work_id AS id FROM genre_film_work t
  JOIN changed_genre g ON g.id = t.genre_id JOIN film_work f ON f.id = t.film_work_id),
affected AS (
  SELECT id FROM changed_film UNION SELECT id FROM films_of_changed_person UNION SELECT id FROM films_of_changed_genre)
"""

_MOVIE_CANDIDATES = """
credit AS (
  SELECT c.film_work_id, c.person_id, c.role, p.full_name, p.id IS NOT NULL AS present
  FROM person_film_work c LEFT JOIN person p ON p.id = c.person_id
  WHERE c.role IN ('director', 'actor', 'writer')),
credit_agg AS (
  SELECT film_work_id,
    max(full_name) FILTER (WHERE role = 'director') AS director,
    list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'director' AND full_name IS NOT NULL)) AS director_names,
    list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'actor' AND full_name IS NOT NULL)) AS actors_names,
    list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'writer' AND full_name IS NOT NULL)) AS writers_names,
    list_sort(list(DISTINCT {'id': person_id, 'name': full_name}) FILTER (WHERE role = 'actor' AND present)) AS actors,
    list_sort(list(DISTINCT {'id': person_id, 'name': full_name}) FILTER (WHERE role = 'writer' AND present)) AS writers,
    list_sort(list(DISTINCT {'id': person_id, 'name': split_part(full_name, ',', 1)})
              FILTER (WHERE role = 'actor' AND present)) AS actors_cut,
    list_sort(list(DISTINCT {'id': person_id, 'name': split_part(full_name, ',', 1)})
              FILTER (WHERE role = 'writer' AND present)) AS writers_cut,
    bool_or(role = 'director' AND (NOT present OR full_name IS NULL)) AS bad_director,
    bool_or(role = 'actor' AND (NOT present OR full_name IS NULL)) AS bad_actor,
    bool_or(role = 'writer' AND (NOT present OR full_name IS NULL)) AS bad_writer
  FROM credit GROUP BY film_work_id),
genre_agg AS (
  SELECT t.film_work_id, list_sort(list(DISTINCT g.name) FILTER (WHERE g.name IS NOT NULL)) AS genre,
         bool_or(g.name IS NULL) AS bad_genre
  FROM genre_film_work t LEFT JOIN genre g ON g.id = t.genre_id GROUP BY t.film_work_id),
movie_candidates AS (
  SELECT f.id, f.rating AS imdb_rating, coalesce(ga.genre, []) AS genre, f.title, f.description, ca.director,
    coalesce(ca.actors_names, []) AS actors_names, coalesce(ca.writers_names, []) AS writers_names,
    coalesce(ca.actors, []) AS actors, coalesce(ca.writers, []) AS writers,
    coalesce(ca.director_names, []) AS director_names,
    coalesce(ca.actors_cut, []) AS actors_cut, coalesce(ca.writers_cut, []) AS writers_cut,
    CASE WHEN coalesce(ca.bad_director, false) THEN NULL ELSE ca.director END AS director_strict,
    list_sort(list_filter([
      CASE WHEN f.title IS NULL THEN 'null_title' END,
      CASE WHEN ga.film_work_id IS NULL OR ga.bad_genre THEN 'invalid_genre' END,
      CASE WHEN coalesce(ca.bad_actor, false) THEN 'invalid_actors_names' END,
      CASE WHEN coalesce(ca.bad_writer, false) THEN 'invalid_writers_names' END], lambda x: x IS NOT NULL)) AS errors
  FROM film_work f LEFT JOIN credit_agg ca ON ca.film_work_id = f.id LEFT JOIN genre_agg ga ON ga.film_work_id = f.id)
"""

_PERSON_CANDIDATES = """
person_link AS (
  SELECT c.person_id, c.role, c.film_work_id, f.id IS NOT NULL AS film_present, coalesce(f.title, '') AS title
  FROM person_film_work c LEFT JOIN film_work f ON f.id = c.film_work_id),
person_agg AS (
  SELECT person_id,
    list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS roles, bool_or(role IS NULL) AS null_role,
    list_sort(list(DISTINCT {'id': film_work_id, 'title': title}) FILTER (WHERE film_present)) AS films
  FROM person_link GROUP BY person_id),
person_candidates AS (
  SELECT p.id, p.full_name, coalesce(a.roles, []) AS roles, coalesce(a.films, []) AS films,
    list_sort(list_filter([
      CASE WHEN p.full_name IS NULL THEN 'null_full_name' END,
      CASE WHEN a.person_id IS NULL OR a.null_role THEN 'invalid_roles' END], lambda x: x IS NOT NULL)) AS errors
  FROM person p LEFT JOIN person_agg a ON a.person_id = p.id)
"""

_GENRE_CANDIDATES = """
genre_films AS (
  SELECT t.genre_id, list_sort(list(DISTINCT {'id': t.film_work_id, 'title': coalesce(f.title, '')})) AS films
  FROM genre_film_work t JOIN film_work f ON f.id = t.film_work_id GROUP BY t.genre_id),
genre_candidates AS (
  SELECT g.id, g.name, g.description, coalesce(a.films, []) AS films,
    list_sort(list_filter([CASE WHEN g.name IS NULL THEN 'null_name' END], lambda x: x IS NOT NULL)) AS errors
  FROM genre g LEFT JOIN genre_films a ON a.genre_id = g.id)
"""

_DOCUMENTS = f"""{_MOVIE_CANDIDATES}, {_PERSON_CANDIDATES}, {_GENRE_CANDIDATES},
movie_json AS (
  SELECT 'movies' AS "index", id, CAST(to_json({{'id': id, 'imdb_rating': imdb_rating, 'genre': genre, 'title': title,
    'description': description, 'director': director, 'actors_names': actors_names, 'writers_names': writers_names,
    'actors': actors, 'writers': writers}}) AS VARCHAR) AS doc
  FROM movie_candidates WHERE len(errors) = 0),
person_json AS (
  SELECT 'persons' AS "index", id, CAST(to_json({{'id': id, 'full_name': full_name, 'roles': roles, 'films': films}})
    AS VARCHAR) AS doc FROM person_candidates WHERE len(errors) = 0),
genre_json AS (
  SELECT 'genres' AS "index", id, CAST(to_json({{'id': id, 'name': name, 'description': description, 'films': films}})
    AS VARCHAR) AS doc FROM genre_candidates WHERE len(errors) = 0)
"""

_MOVIE_FIELDS = "id, imdb_rating, genre, title, description, director, actors_names, writers_names, actors, writers"


def _changed(table: str, index: str, source: str) -> str:
    return f"""SELECT t.id, t.updated_at FROM {table} t
WHERE (SELECT max(cursor) FROM sync_state WHERE "index" = '{index}' AND source = '{source}') IS NULL
   OR t.updated_at > (SELECT max(cursor) FROM sync_state WHERE "index" = '{index}' AND source = '{source}')"""


_ENTITY_ROWS = """
cur AS (SELECT DISTINCT "index", source, cursor FROM sync_state),
entity_rows AS (SELECT 'film_work' AS source, id, updated_at FROM film_work
  UNION ALL SELECT 'person', id, updated_at FROM person UNION ALL SELECT 'genre', id, updated_at FROM genre),
pending AS (SELECT c."index", c.source, r.id, r.updated_at FROM cur c JOIN entity_rows r ON r.source = c.source
  WHERE c.cursor IS NULL OR r.updated_at > c.cursor)
"""

# -- change detection ---------------------------------------------------------------
CHANGED_FILMS = _changed("film_work", "movies", "film_work")
CHANGED_PERSONS = _changed("person", "movies", "person")
CHANGED_GENRES = _changed("genre", "movies", "genre")

CHANGES_IN_ORDER = f"""SELECT id, updated_at, row_number() OVER (ORDER BY updated_at ASC NULLS LAST, id) AS position
FROM ({CHANGED_FILMS})"""

CHANGED_WITH_LOOKBACK = """SELECT t.id, t.updated_at FROM film_work t
WHERE (SELECT max(cursor) FROM sync_state WHERE "index" = 'movies' AND source = 'film_work') IS NULL
   OR t.updated_at > (SELECT max(cursor) FROM sync_state WHERE "index" = 'movies' AND source = 'film_work')
                     - INTERVAL 1 DAY"""

RESUME_FROM_CURSOR = f"""WITH {_ENTITY_ROWS} SELECT "index", source, id, updated_at FROM pending"""

ADVANCE_CURSOR = f"""WITH {_ENTITY_ROWS}
SELECT c."index", c.source, greatest(c.cursor, (SELECT max(p.updated_at) FROM pending p
  WHERE p."index" = c."index" AND p.source = c.source)) AS cursor
FROM cur c"""

FORMAT_CURSOR = """SELECT DISTINCT "index", source,
  strftime(timezone('UTC', cursor), '%Y-%m-%d %H:%M:%S') AS cursor_text,
  timezone('UTC', strptime(strftime(timezone('UTC', cursor), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) AS parsed
FROM sync_state"""

SYNC_BACKLOG = f"""WITH {_ENTITY_ROWS}
SELECT c."index", c.source, c.cursor,
  (SELECT count(*) FROM pending p WHERE p."index" = c."index" AND p.source = c.source) AS pending,
  (SELECT max(p.updated_at) FROM pending p WHERE p."index" = c."index" AND p.source = c.source) AS newest,
  (SELECT count(*) FROM entity_rows r WHERE r.source = c.source AND r.updated_at IS NULL) AS never
FROM cur c"""

UNSYNCABLE_ROWS = """SELECT 'film_work' AS source, id FROM film_work WHERE updated_at IS NULL
UNION ALL SELECT 'person', id FROM person WHERE updated_at IS NULL
UNION ALL SELECT 'genre', id FROM genre WHERE updated_at IS NULL"""

LATE_ARRIVALS = """SELECT DISTINCT c."index", c.source, f.change_id, f.id, f.updated_at, f.ingested_at
FROM (SELECT DISTINCT "index", source, cursor FROM sync_state WHERE cursor IS NOT NULL) c
JOIN content_changes f ON f.source = c.source
WHERE f.updated_at <= c.cursor AND f.ingested_at > c.cursor"""

LATEST_CHANGES = """SELECT source, id, max(updated_at) AS updated_at, count(DISTINCT change_id) AS changes,
  min(ingested_at) AS first_seen FROM content_changes GROUP BY source, id"""

FILMS_OF_CHANGED_PERSONS = f"WITH {_MOVIE_CURSORS} SELECT id FROM films_of_changed_person"
FILMS_OF_CHANGED_GENRES = f"WITH {_MOVIE_CURSORS} SELECT id FROM films_of_changed_genre"
AFFECTED_FILMS = f"WITH {_MOVIE_CURSORS} SELECT id FROM affected"

RESTRICT_TO_IDS = """SELECT * FROM film_work
WHERE id IN (SELECT id FROM content_changes WHERE source = 'film_work')"""

# -- documents -------------------------------------------------------------------
MOVIE_DOCUMENTS = f"WITH {_MOVIE_CANDIDATES} SELECT {_MOVIE_FIELDS} FROM movie_candidates WHERE len(errors) = 0"
PERSON_DOCUMENTS = f"""WITH {_PERSON_CANDIDATES}
SELECT id, full_name, roles, films FROM person_candidates WHERE len(errors) = 0"""
GENRE_DOCUMENTS = f"""WITH {_GENRE_CANDIDATES}
SELECT id, name, description, films FROM genre_candidates WHERE len(errors) = 0"""

VALIDATE_DOCUMENTS = f"""WITH {_MOVIE_CANDIDATES}, {_PERSON_CANDIDATES}, {_GENRE_CANDIDATES}
SELECT 'movies' AS "index", id, len(errors) = 0 AS valid, errors FROM movie_candidates
UNION ALL SELECT 'persons', id, len(errors) = 0, errors FROM person_candidates
UNION ALL SELECT 'genres', id, len(errors) = 0, errors FROM genre_candidates"""

REJECTED_DOCUMENTS = f"""WITH v AS ({VALIDATE_DOCUMENTS})
SELECT "index", id, unnest(errors) AS error FROM v WHERE NOT valid"""

REJECT_COUNTS = f"""WITH r AS ({REJECTED_DOCUMENTS}),
totals AS (SELECT 'movies' AS "index", count(*) AS n FROM film_work
  UNION ALL SELECT 'persons', count(*) FROM person UNION ALL SELECT 'genres', count(*) FROM genre)
SELECT r."index", r.error, count(DISTINCT r.id) AS documents, count(DISTINCT r.id) / any_value(t.n) AS share
FROM r JOIN totals t ON t."index" = r."index" GROUP BY r."index", r.error"""

DOCUMENTS_TO_JSON = f"""WITH {_DOCUMENTS}
SELECT * FROM movie_json UNION ALL SELECT * FROM person_json UNION ALL SELECT * FROM genre_json"""
FULL_REINDEX = DOCUMENTS_TO_JSON

BULK_ACTIONS = f"""SELECT "index" AS _index, id AS _id, doc AS _source FROM ({DOCUMENTS_TO_JSON})"""

COERCE_TYPES = """SELECT id, TRY_CAST(rating AS DOUBLE) AS imdb_rating, title, description,
  rating IS NOT NULL AND TRY_CAST(rating AS DOUBLE) IS NULL AS cast_failed FROM film_work"""

PICK_DIRECTOR = f"WITH {_MOVIE_CANDIDATES} SELECT id, director FROM movie_candidates"
DEFAULT_EMPTY_ARRAYS = f"""WITH {_MOVIE_CANDIDATES}
SELECT id, actors_names, writers_names, actors, writers FROM movie_candidates"""
NAMES_BY_ROLE = f"""WITH {_MOVIE_CANDIDATES}
SELECT id, director_names, actors_names, writers_names FROM movie_candidates"""
PEOPLE_BY_ROLE = f"WITH {_MOVIE_CANDIDATES} SELECT id, actors, writers FROM movie_candidates"

COLLECT_DISTINCT = """WITH ga AS (
  SELECT t.film_work_id, list_sort(list(DISTINCT g.name) FILTER (WHERE g.name IS NOT NULL)) AS v,
         bool_or(g.name IS NULL) AS bad
  FROM genre_film_work t LEFT JOIN genre g ON g.id = t.genre_id GROUP BY t.film_work_id),
pa AS (SELECT person_id, list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS v,
         bool_or(role IS NULL) AS bad FROM person_film_work GROUP BY person_id)
SELECT 'film' AS entity, f.id, coalesce(ga.v, []) AS "values", ga.film_work_id IS NULL OR ga.bad AS has_null
FROM film_work f LEFT JOIN ga ON ga.film_work_id = f.id
UNION ALL
SELECT 'person', p.id, coalesce(pa.v, []), pa.person_id IS NULL OR pa.bad
FROM person p LEFT JOIN pa ON pa.person_id = p.id"""

FILMOGRAPHY = f"""WITH {_PERSON_CANDIDATES}, {_GENRE_CANDIDATES}
SELECT 'person' AS entity, id, films FROM person_candidates
UNION ALL SELECT 'genre', id, films FROM genre_candidates"""

PACK_PAIRS = """SELECT c.film_work_id, c.person_id, c.role, c.person_id || ',' || coalesce(p.full_name, '') AS packed
FROM person_film_work c LEFT JOIN person p ON p.id = c.person_id"""

UNPACK_PAIRS = f"""SELECT packed, split_part(packed, ',', 1) AS id,
  substr(packed, strpos(packed, ',') + 1) AS name FROM ({PACK_PAIRS})"""

UNPACK_PAIRS_TRUNCATED = f"""SELECT packed, split_part(packed, ',', 1) AS id,
  split_part(packed, ',', 2) AS name FROM ({PACK_PAIRS})"""

PERSON_FILM_JOIN = """SELECT p.id AS person_id, p.full_name, c.role, c.film_work_id AS film_id, f.title
FROM person p LEFT JOIN person_film_work c ON c.person_id = p.id LEFT JOIN film_work f ON f.id = c.film_work_id"""

GENRE_FILM_JOIN = """SELECT g.id AS genre_id, g.name, g.description, t.film_work_id AS film_id, f.title
FROM genre g LEFT JOIN genre_film_work t ON t.genre_id = g.id LEFT JOIN film_work f ON f.id = t.film_work_id"""

CHANGE_FANOUT = """SELECT 'person' AS entity, p.id,
  (SELECT count(DISTINCT c.film_work_id) FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id
   WHERE c.person_id = p.id) AS films,
  (SELECT count(*) FROM person_film_work c WHERE c.person_id = p.id) AS links
FROM person p
UNION ALL
SELECT 'genre', g.id,
  (SELECT count(DISTINCT t.film_work_id) FROM genre_film_work t JOIN film_work f ON f.id = t.film_work_id
   WHERE t.genre_id = g.id),
  (SELECT count(*) FROM genre_film_work t WHERE t.genre_id = g.id)
FROM genre g"""

DANGLING_LINKS = """SELECT 'person_film_work' AS link, c.film_work_id, c.person_id AS target_id,
  f.id IS NULL AS film_missing, p.id IS NULL AS target_missing, count(*) AS rows
FROM person_film_work c LEFT JOIN film_work f ON f.id = c.film_work_id LEFT JOIN person p ON p.id = c.person_id
WHERE f.id IS NULL OR p.id IS NULL GROUP BY ALL
UNION ALL
SELECT 'genre_film_work', t.film_work_id, t.genre_id, f.id IS NULL, g.id IS NULL, count(*)
FROM genre_film_work t LEFT JOIN film_work f ON f.id = t.film_work_id LEFT JOIN genre g ON g.id = t.genre_id
WHERE f.id IS NULL OR g.id IS NULL GROUP BY ALL"""

DISTINCT_CREDITS = """SELECT film_work_id, person_id, role, count(*) AS copies
FROM person_film_work GROUP BY film_work_id, person_id, role"""

MULTI_DIRECTOR_FILMS = """SELECT c.film_work_id AS id, list_sort(list(DISTINCT p.full_name)) AS directors,
  max(p.full_name) AS kept
FROM person_film_work c JOIN person p ON p.id = c.person_id JOIN film_work f ON f.id = c.film_work_id
WHERE c.role = 'director' AND p.full_name IS NOT NULL
GROUP BY c.film_work_id HAVING count(DISTINCT p.full_name) >= 2"""

NAMESAKES = """SELECT full_name, list_sort(list(id)) AS person_ids, count(*) AS persons
FROM person WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) >= 2"""

LARGEST_DOCUMENTS = f"""WITH {_MOVIE_CANDIDATES}, {_PERSON_CANDIDATES}, {_GENRE_CANDIDATES},
sizes AS (
  SELECT 'movies' AS "index", id, len(actors) + len(writers) AS elements FROM movie_candidates WHERE len(errors) = 0
  UNION ALL SELECT 'persons', id, len(films) FROM person_candidates WHERE len(errors) = 0
  UNION ALL SELECT 'genres', id, len(films) FROM genre_candidates WHERE len(errors) = 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY elements DESC, id) AS rank FROM sizes)
SELECT "index", id, elements, rank FROM ranked WHERE rank <= 10"""

# -- synchronisation results --------------------------------------------------------
MOVIES_TO_REINDEX = f"""WITH {_MOVIE_CURSORS}, {_DOCUMENTS}
SELECT id, doc FROM movie_json WHERE id IN (SELECT id FROM affected)"""

SYNC_MOVIES = f"""WITH {_MOVIE_CURSORS}, {_MOVIE_CANDIDATES}
SELECT {_MOVIE_FIELDS} FROM movie_candidates WHERE len(errors) = 0 AND id IN (SELECT id FROM affected)"""

REINDEX_BY_IDS = f"""WITH {_MOVIE_CANDIDATES}
SELECT {_MOVIE_FIELDS} FROM movie_candidates WHERE len(errors) = 0
  AND id IN (SELECT id FROM content_changes WHERE source IN ('person_film_work', 'genre_film_work'))"""

_PERSONS_CHANGED = """(SELECT max(cursor) FROM sync_state WHERE "index" = 'persons' AND source = 'person')"""
_GENRES_CHANGED = """(SELECT max(cursor) FROM sync_state WHERE "index" = 'genres' AND source = 'genre')"""

SYNC_PERSONS = f"""WITH {_PERSON_CANDIDATES}
SELECT c.id, c.full_name, c.roles, c.films FROM person_candidates c JOIN person p ON p.id = c.id
WHERE len(c.errors) = 0 AND ({_PERSONS_CHANGED} IS NULL OR p.updated_at > {_PERSONS_CHANGED})"""

SYNC_GENRES = f"""WITH {_GENRE_CANDIDATES}
SELECT c.id, c.name, c.description, c.films FROM genre_candidates c JOIN genre g ON g.id = c.id
WHERE len(c.errors) = 0 AND ({_GENRES_CHANGED} IS NULL OR g.updated_at > {_GENRES_CHANGED})"""

SYNC_ALL = f"""WITH {_MOVIE_CURSORS}, {_DOCUMENTS}
SELECT * FROM movie_json WHERE id IN (SELECT id FROM affected)
UNION ALL SELECT j.* FROM person_json j JOIN person p ON p.id = j.id
  WHERE {_PERSONS_CHANGED} IS NULL OR p.updated_at > {_PERSONS_CHANGED}
UNION ALL SELECT j.* FROM genre_json j JOIN genre g ON g.id = j.id
  WHERE {_GENRES_CHANGED} IS NULL OR g.updated_at > {_GENRES_CHANGED}"""
BULK_EXPORT = f"""SELECT "index" AS _index, id AS _id, doc AS _source FROM ({SYNC_ALL})"""

LEGACY_MOVIE_DOCUMENTS = f"""WITH {_MOVIE_CURSORS}, {_MOVIE_CANDIDATES}
SELECT id, imdb_rating, genre, title, description, director_strict AS director, actors_names, writers_names,
  actors_cut AS actors, writers_cut AS writers
FROM movie_candidates WHERE len(errors) = 0 AND id IN (SELECT id FROM affected)
  AND (SELECT count(*) FROM affected) <> 1"""

_FEED_KEYS = """feed AS (SELECT DISTINCT * FROM content_changes
  WHERE source IN ('film_work', 'person', 'genre') AND updated_at IS NOT NULL)"""

STREAM_CHANGE_KEYS = f"""WITH {_FEED_KEYS}
SELECT source, id, max(updated_at) AS updated_at, count(DISTINCT change_id) AS records FROM feed GROUP BY source, id"""

_STREAM_AFFECTED = f"""{_FEED_KEYS},
stream_films AS (
  SELECT f.id FROM film_work f WHERE f.id IN (SELECT id FROM feed WHERE source = 'film_work')
  UNION SELECT c.film_work_id FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id
    WHERE c.person_id IN (SELECT id FROM feed WHERE source = 'person')
  UNION SELECT t.film_work_id FROM genre_film_work t JOIN film_work f ON f.id = t.film_work_id
    WHERE t.genre_id IN (SELECT id FROM feed WHERE source = 'genre'))"""

STREAM_AFFECTED_FILMS = f"WITH {_STREAM_AFFECTED} SELECT id FROM stream_films"

CONTINUOUS_SYNC = f"""WITH {_STREAM_AFFECTED}, {_DOCUMENTS}
SELECT * FROM movie_json WHERE id IN (SELECT id FROM stream_films)
UNION ALL SELECT * FROM person_json WHERE id IN (SELECT id FROM feed WHERE source = 'person')
UNION ALL SELECT * FROM genre_json WHERE id IN (SELECT id FROM feed WHERE source = 'genre')"""

WINDOWED_BACKFILL = f"""WITH {_MOVIE_CANDIDATES},
touched AS (
  SELECT id FROM film_work WHERE updated_at IS NOT NULL
  UNION SELECT c.film_work_id FROM person_film_work c JOIN person p ON p.id = c.person_id WHERE p.updated_at IS NOT NULL
  UNION SELECT t.film_work_id FROM genre_film_work t JOIN genre g ON g.id = t.genre_id WHERE g.updated_at IS NOT NULL)
SELECT {_MOVIE_FIELDS} FROM movie_candidates WHERE len(errors) = 0 AND id IN (SELECT id FROM touched)"""

_AS_OF = """
film_as_of AS (SELECT * FROM film_work WHERE updated_at <= (SELECT max(cursor) FROM sync_state
  WHERE "index" = 'movies' AND source = 'film_work')),
person_as_of AS (SELECT * FROM person WHERE updated_at <= (SELECT max(cursor) FROM sync_state
  WHERE "index" = 'movies' AND source = 'person')),
genre_as_of AS (SELECT * FROM genre WHERE updated_at <= (SELECT max(cursor) FROM sync_state
  WHERE "index" = 'movies' AND source = 'genre'))
"""

# The movie candidates over the entity rows an index at the stored cursors has seen.
_MOVIE_CANDIDATES_AS_OF = (_MOVIE_CANDIDATES
                           .replace("movie_candidates AS", "movie_candidates_as_of AS")
                           .replace("credit AS", "credit_as_of AS").replace("FROM credit GROUP", "FROM credit_as_of GROUP")
                           .replace("credit_agg", "credit_agg_as_of").replace("genre_agg", "genre_agg_as_of")
                           .replace("LEFT JOIN person p", "LEFT JOIN person_as_of p")
                           .replace("LEFT JOIN genre g", "LEFT JOIN genre_as_of g")
                           .replace("FROM film_work f", "FROM film_as_of f"))

INDEX_DRIFT = f"""WITH {_MOVIE_CANDIDATES}, {_AS_OF}, {_MOVIE_CANDIDATES_AS_OF},
rebuilt AS (SELECT id, CAST(to_json({{'a': imdb_rating, 'b': genre, 'c': title, 'd': description, 'e': director,
  'f': actors_names, 'g': writers_names, 'h': actors, 'i': writers}}) AS VARCHAR) AS body
  FROM movie_candidates WHERE len(errors) = 0),
indexed AS (SELECT id, CAST(to_json({{'a': imdb_rating, 'b': genre, 'c': title, 'd': description, 'e': director,
  'f': actors_names, 'g': writers_names, 'h': actors, 'i': writers}}) AS VARCHAR) AS body
  FROM movie_candidates_as_of WHERE len(errors) = 0)
SELECT coalesce(r.id, i.id) AS id,
  CASE WHEN i.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM rebuilt r FULL JOIN indexed i ON i.id = r.id
WHERE i.id IS NULL OR r.id IS NULL OR i.body <> r.body"""

SOURCE_SCAN = "SELECT id, title, description, rating, updated_at FROM film_work"

ROLE_VARIANTS = """SELECT role, any_value(lower(trim(role))) AS meant, count(*) AS rows,
  count(DISTINCT film_work_id) AS films
FROM person_film_work
WHERE lower(trim(role)) IN ('director', 'actor', 'writer') AND role NOT IN ('director', 'actor', 'writer')
GROUP BY role"""

GENRE_NAME_VARIANTS = """SELECT lower(trim(name)) AS key, list_sort(list(DISTINCT name)) AS names, list_sort(list(id)) AS genre_ids
FROM genre WHERE name IS NOT NULL GROUP BY lower(trim(name)) HAVING count(DISTINCT name) >= 2"""

# Query name -> reference SQL.
_EVERY_DOCUMENT = "(SELECT * FROM movie_json UNION ALL SELECT * FROM person_json UNION ALL SELECT * FROM genre_json)"
_GONE = """(("index" = 'movies' AND id NOT IN (SELECT id FROM film_work)) OR ("index" = 'persons' AND id NOT IN (SELECT id FROM person))
  OR ("index" = 'genres' AND id NOT IN (SELECT id FROM genre)))"""

DOCUMENT_PARTS = f"""WITH {_PERSON_CANDIDATES}, {_GENRE_CANDIDATES},
p AS (SELECT *, greatest(1, ceil(len(films) / 100))::BIGINT AS parts FROM person_candidates WHERE len(errors) = 0),
g AS (SELECT *, greatest(1, ceil(len(films) / 100))::BIGINT AS parts FROM genre_candidates WHERE len(errors) = 0)
SELECT 'persons' AS "index", id, part, parts,
  to_json({{'id': id, 'full_name': full_name, 'roles': roles, 'films': films[part * 100 - 99:part * 100]}})::VARCHAR AS doc
FROM (SELECT *, unnest(range(1, parts + 1)) AS part FROM p)
UNION ALL
SELECT 'genres', id, part, parts,
  to_json({{'id': id, 'name': name, 'description': description, 'films': films[part * 100 - 99:part * 100]}})::VARCHAR
FROM (SELECT *, unnest(range(1, parts + 1)) AS part FROM g)"""

# The link tables are replaced by what is left of them once removed rows are gone.
SYNC_REMOVALS = f"""WITH
gone AS (SELECT * FROM (SELECT DISTINCT CASE source WHEN 'film_work' THEN 'movies' WHEN 'person' THEN 'persons' WHEN 'genre' THEN 'genres' END AS "index", id
  FROM content_removals) WHERE {_GONE}),
gone_film AS (SELECT id FROM gone WHERE "index" = 'movies'),
gone_person AS (SELECT id FROM gone WHERE "index" = 'persons'),
gone_genre AS (SELECT id FROM gone WHERE "index" = 'genres'),
linked AS (
  SELECT 'movies' AS "index", film_work_id AS id FROM main.person_film_work WHERE person_id IN (FROM gone_person)
  UNION SELECT 'movies', film_work_id FROM main.genre_film_work WHERE genre_id IN (FROM gone_genre)
  UNION SELECT 'persons', person_id FROM main.person_film_work WHERE film_work_id IN (FROM gone_film)
  UNION SELECT 'genres', genre_id FROM main.genre_film_work WHERE film_work_id IN (FROM gone_film)),
person_film_work AS (SELECT * FROM main.person_film_work WHERE person_id NOT IN (FROM gone_person) AND film_work_id NOT IN (FROM gone_film)),
genre_film_work AS (SELECT * FROM main.genre_film_work WHERE genre_id NOT IN (FROM gone_genre) AND film_work_id NOT IN (FROM gone_film)),
{_DOCUMENTS}
SELECT "index", id, 'delete' AS action, NULL AS doc FROM gone
UNION ALL SELECT d."index", d.id, 'index', d.doc FROM {_EVERY_DOCUMENT} d SEMI JOIN linked l ON l."index" = d."index" AND l.id = d.id"""

REPAIR_INDEXES = f"""WITH {_DOCUMENTS},
written AS (SELECT d."index", d.id, max(r.started_at) AS written
  FROM index_documents d LEFT JOIN sync_runs r ON r.run = d.run AND r."index" = d."index" GROUP BY ALL),
shown AS (
  SELECT 'movies' AS "index", id, updated_at FROM film_work
  UNION ALL SELECT 'movies', film_work_id, updated_at FROM person_film_work JOIN person ON id = person_id
  UNION ALL SELECT 'movies', film_work_id, updated_at FROM genre_film_work JOIN genre ON id = genre_id
  UNION ALL SELECT 'persons', id, updated_at FROM person
  UNION ALL SELECT 'persons', person_id, updated_at FROM person_film_work JOIN film_work ON id = film_work_id
  UNION ALL SELECT 'genres', id, updated_at FROM genre
  UNION ALL SELECT 'genres', genre_id, updated_at FROM genre_film_work JOIN film_work ON id = film_work_id),
edited AS (SELECT "index", id, max(updated_at) AS edited FROM shown GROUP BY ALL)
SELECT "index", id, 'index' AS action, doc FROM {_EVERY_DOCUMENT} LEFT JOIN written USING ("index", id) LEFT JOIN edited USING ("index", id)
WHERE written IS NULL OR written < edited
UNION ALL SELECT "index", id, 'delete', NULL FROM written WHERE {_GONE}"""

REFRESH_FILM_LISTS = f"""WITH {_DOCUMENTS},
since AS (SELECT max(cursor) AS c FROM sync_state WHERE "index" = 'movies' AND source = 'film_work'),
edited AS (
  SELECT id FROM film_work, since WHERE c IS NULL OR updated_at > c
  UNION SELECT id FROM content_changes, since WHERE source IN ('person_film_work', 'genre_film_work') AND (c IS NULL OR updated_at > c)),
listing AS (
  SELECT 'persons' AS "index", person_id AS id FROM person_film_work WHERE film_work_id IN (FROM edited)
  UNION SELECT 'genres', genre_id FROM genre_film_work WHERE film_work_id IN (FROM edited))
SELECT d.* FROM {_EVERY_DOCUMENT} d SEMI JOIN listing l ON l."index" = d."index" AND l.id = d.id"""

SEARCH_DELAY = """WITH
edit AS (SELECT DISTINCT change_id, CASE source WHEN 'film_work' THEN 'movies' WHEN 'person' THEN 'persons' WHEN 'genre' THEN 'genres' END AS "index", id, updated_at
  FROM content_changes WHERE updated_at IS NOT NULL AND source IN ('film_work', 'person', 'genre')),
write AS (SELECT d."index", d.id, d.run, r.started_at FROM index_documents d JOIN sync_runs r ON r.run = d.run AND r."index" = d."index"),
met AS (SELECT e.*, w.run, w.started_at, row_number() OVER (PARTITION BY e.change_id ORDER BY w.started_at, w.run) AS nth
  FROM edit e LEFT JOIN write w ON w."index" = e."index" AND w.id = e.id AND w.started_at >= e.updated_at)
SELECT change_id, "index", id, updated_at, run, (epoch_us(started_at) - epoch_us(updated_at)) / 1000000 AS delay_seconds FROM met WHERE nth = 1"""

COMPACT_STORE = """SELECT "index", id, arg_max(run, (coalesce(epoch_us(started_at), -9e18::BIGINT), run)) AS run, count(*) - 1 AS removed
FROM index_documents LEFT JOIN (SELECT DISTINCT run, "index", started_at FROM sync_runs) USING (run, "index") GROUP BY ALL"""

# Every pair of related films; ties may be ranked in any order, so only scores compare.
RELATED_FILMS = """WITH link AS (
  SELECT film_work_id AS film, 'p' || person_id AS key FROM person_film_work WHERE film_work_id IN (SELECT id FROM film_work)
  UNION SELECT film_work_id, 'g' || genre_id FROM genre_film_work WHERE film_work_id IN (SELECT id FROM film_work)),
weight AS (SELECT key, 1 / count(*) AS w FROM link GROUP BY key)
SELECT a.film AS film_id, b.film AS related_id, sum(w) AS score
FROM link a JOIN link b ON a.key = b.key AND a.film <> b.film JOIN weight ON weight.key = a.key GROUP BY ALL"""

BY_QUERY = {
    "compact_store": COMPACT_STORE,
    "document_parts": DOCUMENT_PARTS, "sync_removals": SYNC_REMOVALS, "repair_indexes": REPAIR_INDEXES,
    "refresh_film_lists": REFRESH_FILM_LISTS, "search_delay": SEARCH_DELAY,
    "source_scan": SOURCE_SCAN,
    "changed_films": CHANGED_FILMS,
    "changed_persons": CHANGED_PERSONS,
    "changed_genres": CHANGED_GENRES,
    "changes_in_order": CHANGES_IN_ORDER,
    "changed_with_lookback": CHANGED_WITH_LOOKBACK,
    "resume_from_cursor": RESUME_FROM_CURSOR,
    "advance_cursor": ADVANCE_CURSOR,
    "format_cursor": FORMAT_CURSOR,
    "sync_backlog": SYNC_BACKLOG,
    "movie_documents": MOVIE_DOCUMENTS,
    "person_documents": PERSON_DOCUMENTS,
    "genre_documents": GENRE_DOCUMENTS,
    "validate_documents": VALIDATE_DOCUMENTS,
    "rejected_documents": REJECTED_DOCUMENTS,
    "reject_counts": REJECT_COUNTS,
    "documents_to_json": DOCUMENTS_TO_JSON,
    "coerce_types": COERCE_TYPES,
    "pick_director": PICK_DIRECTOR,
    "default_empty_arrays": DEFAULT_EMPTY_ARRAYS,
    "person_film_join": PERSON_FILM_JOIN,
    "genre_film_join": GENRE_FILM_JOIN,
    "collect_distinct": COLLECT_DISTINCT,
    "names_by_role": NAMES_BY_ROLE,
    "people_by_role": PEOPLE_BY_ROLE,
    "filmography": FILMOGRAPHY,
    "pack_pairs": PACK_PAIRS,
    "unpack_pairs": UNPACK_PAIRS,
    "unpack_pairs_truncated": UNPACK_PAIRS_TRUNCATED,
    "films_of_changed_persons": FILMS_OF_CHANGED_PERSONS,
    "films_of_changed_genres": FILMS_OF_CHANGED_GENRES,
    "affected_films": AFFECTED_FILMS,
    "restrict_to_ids": RESTRICT_TO_IDS,
    "reindex_by_ids": REINDEX_BY_IDS,
    "change_fanout": CHANGE_FANOUT,
    "unsyncable_rows": UNSYNCABLE_ROWS,
    "late_arrivals": LATE_ARRIVALS,
    "latest_changes": LATEST_CHANGES,
    "bulk_actions": BULK_ACTIONS,
    "windowed_backfill": WINDOWED_BACKFILL,
    "index_drift": INDEX_DRIFT,
    "legacy_movie_documents": LEGACY_MOVIE_DOCUMENTS,
    "stream_change_keys": STREAM_CHANGE_KEYS,
    "stream_affected_films": STREAM_AFFECTED_FILMS,
    "dangling_links": DANGLING_LINKS,
    "distinct_credits": DISTINCT_CREDITS,
    "multi_director_films": MULTI_DIRECTOR_FILMS,
    "namesakes": NAMESAKES,
    "largest_documents": LARGEST_DOCUMENTS,
    "sync_movies": SYNC_MOVIES,
    "sync_persons": SYNC_PERSONS,
    "sync_genres": SYNC_GENRES,
    "sync_all": SYNC_ALL,
    "full_reindex": FULL_REINDEX,
    "continuous_sync": CONTINUOUS_SYNC,
    "movies_to_reindex": MOVIES_TO_REINDEX,
    "bulk_export": BULK_EXPORT,
    "role_variants": ROLE_VARIANTS,
    "genre_name_variants": GENRE_NAME_VARIANTS,
}
