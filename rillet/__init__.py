"""rillet: batch and streaming analytics over ratings, text, graphs and points, built on Spark.

Every operator is a ``DataFrame -> DataFrame`` function expressed with Spark's DataFrame and SQL
APIs, so Catalyst plans the work and it runs unchanged from a laptop to a large cluster.

Layout:
    sources    fixed-schema table readers and ingest jobs (validate, quarantine, write)
    functions  column expressions shared by operators (tokenising, formatting, key-hash splits)
    operators  reusable relational building blocks (statistics, ranking, similarity, graph,
               regression, sketches)
    plans      the named jobs: each reads a folder of tables and returns its result DataFrame
    streaming  Structured Streaming versions of the running aggregates, restart-safe
"""

__version__ = "0.1.0"
