"""nestsync: incremental denormalisation of relational tables into nested documents on Spark.

The engine keeps search-ready documents (movies, persons, genres) in step with the
relational catalogue they come from: it finds rows changed since stored cursors,
follows many-to-many links to every document they affect, rebuilds those documents
with joins and de-duplicated array aggregates, routes invalid ones to a rejects
table and upserts the rest by key, as a restartable batch job or a streaming query.
"""

__version__ = "0.1.0"
