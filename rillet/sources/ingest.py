"""Ingest jobs: read a raw table with its fixed schema, set invalid rows aside, store the rest.

Every job writes into an output folder it is given (``valid`` and ``quarantine`` sub-folders, or
one table) and returns the stored table read back. Valid and quarantined rows partition the
input: nothing is dropped silently, and repeats are kept because downstream jobs count rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import graph, keyed_table, storage
from rillet.sources import tables
from rillet.sources.parsing import catalog_line_used, catalog_titles, rating_fields, vertex_names


@dataclass(frozen=True)
class Stored:
    valid: DataFrame
    quarantine: DataFrame | None
    path: str


def split_and_store(rows: DataFrame, ok: Column, out: str, keep: list[str],
                    quarantine_cols: list[str] | None = None) -> Stored:
    """Store the rows where ``ok`` holds (columns ``keep``) under ``out/valid`` and all other
    rows (``ok`` false or null) under ``out/quarantine``; return both stored tables.

    Works on any DataFrame, such as rows parsed by the raw-text readers.
    """
    spark = rows.sparkSession
    valid_path = storage.write_step(rows.where(ok).select(*keep), f"{out}/valid")
    bad = rows.where(~ok | ok.isNull()).select(*(quarantine_cols or rows.columns))
    bad_path = storage.write_step(bad, f"{out}/quarantine")
    return Stored(spark.read.parquet(valid_path), spark.read.parquet(bad_path), valid_path)


def ingest_ratings(spark: SparkSession, folder: str, out: str) -> Stored:
    """Rating rows with a readable rating; rows with a null rating are quarantined."""
    rows = tables.read_ratings(spark, folder)
    return split_and_store(rows, F.col("rating").isNotNull(), out, rows.columns)


def ingest_people(spark: SparkSession, folder: str, out: str) -> Stored:
    """People with both numbers present (a blank or null name is fine)."""
    rows = tables.read_people(spark, folder)
    ok = F.col("age").isNotNull() & F.col("num_friends").isNotNull()
    return split_and_store(rows, ok, out, rows.columns)


def ingest_readings(spark: SparkSession, folder: str, out: str) -> Stored:
    """The first four fields of each reading; rows without a value are quarantined."""
    rows = tables.read_readings(spark, folder)
    return split_and_store(rows, F.col("tenths_c").isNotNull(), out, rows.columns)


def ingest_purchases(spark: SparkSession, folder: str, out: str) -> Stored:
    """Customer and exact decimal amount; rows without an amount are quarantined whole."""
    rows = tables.read_purchases(spark, folder)
    return split_and_store(rows, F.col("amount").isNotNull(), out, ["customer_id", "amount"])


def ingest_points(spark: SparkSession, folder: str, out: str) -> Stored:
    """Labelled points (label first); a non-finite value fails the job."""
    from rillet.plans.regression import finite_points

    path = storage.write_step(finite_points(tables.read_points(spark, folder)), f"{out}/valid")
    return Stored(spark.read.parquet(path), None, path)


def ingest_adjacency(spark: SparkSession, folder: str, out: str) -> Stored:
    """The directed edge table, one ``(src, dst)`` per neighbor entry."""
    edge_df = graph.edges(tables.read_adjacency(spark, folder))
    path = storage.write_step(edge_df, f"{out}/edges")
    return Stored(spark.read.parquet(path), None, path)


def ingest_catalog(spark: SparkSession, folder: str, out: str) -> Stored:
    """The item-to-title table; unusable catalogue lines are kept aside with their line number."""
    lines = tables.read_catalog_lines(spark, folder)
    path = storage.write_step(catalog_titles(lines), f"{out}/titles")
    skipped = lines.where(~catalog_line_used())
    bad_path = storage.write_step(skipped, f"{out}/skipped")
    return Stored(spark.read.parquet(path), spark.read.parquet(bad_path), path)


def ingest_vertex_names(spark: SparkSession, folder: str, out: str) -> Stored:
    """The vertex id-to-name table (first usable line per id wins)."""
    path = storage.write_step(vertex_names(tables.read_name_lines(spark, folder)), f"{out}/names")
    return Stored(spark.read.parquet(path), None, path)


def upsert_titles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored titles, replaced or extended by fresh ones."""
    return fresh.unionByName(stored.join(fresh.select("item_id"), "item_id", "left_anti"))


def catalog_title_upsert(spark: SparkSession, folder: str, out: str, batches: int = 4, parts: int = 16) -> DataFrame:
    """Bring the stored title table up to date with the catalogue, in ``batches`` runs of lines.

    Within a batch the latest used line of an id wins. Each version of the table is named after the last
    ``line_no`` it covers. A run starts behind the latest committed one, so it picks up lines that arrived
    since, whatever the batch count was, and a stop at any point leaves the same final table. The table is
    dealt into ``parts`` by id, and a batch rewrites those that its ids fall into.
    """
    lines = tables.read_catalog_lines(spark, folder)
    covered = keyed_table.latest_version(spark, out)
    new = lines if covered is None else lines.where(F.col("line_no") > covered)
    span = new.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    if span["lo"] is not None:
        width = -(-(span["hi"] - span["lo"] + 1) // max(1, batches))
        for start in range(span["lo"], span["hi"] + 1, width):
            end = min(start + width - 1, span["hi"])
            keyed_table.merge(out, end, catalog_titles(lines.where(F.col("line_no").between(start, end))), ["item_id"], upsert_titles, parts)
    return keyed_table.read(spark, out, "item_id long, title string")


def _current(stored: DataFrame, new: DataFrame) -> DataFrame:
    """For each user and item the rating of the latest time, then the highest; no time counts as the oldest."""
    best = stored.unionByName(new).groupBy("user_id", "item_id").agg(F.max(F.struct("epoch_s", "rating")).alias("best"))
    return best.select("user_id", "item_id", "best.rating", "best.epoch_s")


def current_ratings_from_files(spark: SparkSession, files: str, out: str, parts: int = 16) -> DataFrame:
    """Merge the text files in ``files`` that earlier runs have not seen into a table of current ratings.

    A stream notes which files are done, also across a stop. Unreadable lines are kept whole under
    ``out/lines``. The result depends on the lines alone, not on files, their order or the number of runs.
    """
    def take(lines: DataFrame, batch_id: int) -> None:
        valid = ingest_rating_lines(lines, f"{out}/lines/batch={batch_id:09d}").valid
        keyed_table.merge(f"{out}/table", batch_id, _current(valid.limit(0), valid), ["user_id", "item_id"], _current, parts)

    query = (spark.readStream.text(files).writeStream.foreachBatch(take).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return keyed_table.read(spark, f"{out}/table", tables.RATINGS_SCHEMA)


def ingest_rating_lines(lines: DataFrame, out: str) -> Stored:
    """Ratings from raw text lines (column ``value``), in either source layout.

    Lines without a readable user, item and rating are quarantined whole; an unreadable time is null.
    """
    parsed = lines.select("*", rating_fields(F.col("value")).alias("fields")).select("*", "fields.*").drop("fields")
    return split_and_store(parsed, F.col("rating").isNotNull() & F.col("user_id").isNotNull() & F.col("item_id").isNotNull(),
                           out, ["user_id", "item_id", "rating", "epoch_s"], lines.columns)
