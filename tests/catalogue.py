"""A small hand-made catalogue whose documents are known; names and titles are made up for the tests."""

from datetime import datetime, timezone

from nestsync.sources.tables import CURSORS, FILM_WORK, GENRE, GENRE_FILM_WORK, PERSON, PERSON_FILM_WORK, Catalog


def day(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


FILMS = [
    ("f1", "Alpha", "first", 8.5, day("2021-06-02")),
    ("f2", "Love, Again", None, None, day("2021-05-01")),
    ("f3", "No Genre", "x", 5.0, day("2021-06-02")),
    ("f4", "Empty Cast", "y", 7.0, day("2021-05-01")),
    ("f5", None, "z", 6.0, day("2021-06-02")),
    ("f6", "Boundary", "b", 4.0, day("2021-06-01")),
    ("f7", "Dangling", "d", 3.0, day("2021-06-02")),
]
PEOPLE = [
    ("p1", "Ann Lee", day("2021-06-03")),
    ("p2", "Bob Ray, Jr.", day("2021-05-01")),
    ("p3", "Ann Lee", day("2021-05-01")),
    ("p4", "Zed Fox", day("2021-05-01")),
    ("p5", "Юрий Ким", day("2021-06-03")),
]
GENRES = [
    ("g1", "Drama", "Serious", day("2021-05-01")),
    ("g2", "Comedy", None, day("2021-06-04")),
    ("g3", "Noir", "Unused", day("2021-06-04")),
]
CREDITS = [
    ("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p3", "actor"), ("f1", "p2", "writer"),
    ("f1", "p2", "director"), ("f1", "p4", "director"), ("f2", "p1", "writer"), ("f2", "p1", "producer"),
    ("f3", "p4", "actor"), ("f6", "p4", "actor"), ("f7", "p9", "actor"),
]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f2", "g1"), ("f4", "g2"), ("f5", "g2"), ("f6", "g1"), ("f7", "g1"),
               ("f9", "g2")]
PAIRS = [("movies", "film_work"), ("movies", "person"), ("movies", "genre"), ("persons", "person"),
         ("genres", "genre")]


def catalogue(spark, films=FILMS, people=PEOPLE, genres=GENRES, credits=CREDITS, links=GENRE_LINKS) -> Catalog:
    return Catalog(spark.createDataFrame(films, FILM_WORK), spark.createDataFrame(people, PERSON),
                   spark.createDataFrame(genres, GENRE), spark.createDataFrame(credits, PERSON_FILM_WORK),
                   spark.createDataFrame(links, GENRE_FILM_WORK))


def cursors(spark, at="2021-06-01"):
    return spark.createDataFrame([(i, s, None if at is None else day(at)) for i, s in PAIRS], CURSORS)


EXPECTED = [
    ("movies", "f1", '{"id":"f1","imdb_rating":8.5,"genre":["Comedy","Drama"],"title":"Alpha","description":"first",'
     '"director":"Zed Fox","actors_names":["Ann Lee"],"writers_names":["Bob Ray, Jr."],'
     '"actors":[{"id":"p1","name":"Ann Lee"},{"id":"p3","name":"Ann Lee"}],'
     '"writers":[{"id":"p2","name":"Bob Ray, Jr."}]}'),
    ("movies", "f2", '{"id":"f2","imdb_rating":null,"genre":["Drama"],"title":"Love, Again","description":null,'
     '"director":null,"actors_names":[],"writers_names":["Ann Lee"],"actors":[],'
     '"writers":[{"id":"p1","name":"Ann Lee"}]}'),
    ("movies", "f4", '{"id":"f4","imdb_rating":7.0,"genre":["Comedy"],"title":"Empty Cast","description":"y",'
     '"director":null,"actors_names":[],"writers_names":[],"actors":[],"writers":[]}'),
    ("persons", "p1", '{"id":"p1","full_name":"Ann Lee","roles":["actor","producer","writer"],'
     '"films":[{"id":"f1","title":"Alpha"},{"id":"f2","title":"Love, Again"}]}'),
    ("genres", "g2", '{"id":"g2","name":"Comedy","description":null,'
     '"films":[{"id":"f1","title":"Alpha"},{"id":"f4","title":"Empty Cast"},{"id":"f5","title":""}]}'),
    ("genres", "g3", '{"id":"g3","name":"Noir","description":"Unused","films":[]}'),
]
EXPECTED_REJECTS = [("movies", "f3", "invalid_genre"), ("movies", "f5", "null_title"),
                    ("movies", "f7", "invalid_actors_names"), ("persons", "p5", "invalid_roles")]
