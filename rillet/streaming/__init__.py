"""Structured Streaming versions of the running aggregates.

Sources are Parquet folders read as streams with fixed schemas. Running state lives in Spark's
state store under a checkpoint folder, so a stopped query resumes exactly where it stopped. Each
micro-batch publishes its changed rows through an idempotent ``foreachBatch`` sink (see
``sinks``), and the current table is the latest published row per key.
"""
