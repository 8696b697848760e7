"""Ingest jobs bound to a run folder: each stores its table and returns the stored valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import run_folder
from rillet.sources import ingest, tables


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_folder(spark, name)


def ingest_ratings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_ratings(spark, folder, _out(spark, "ingest_ratings", out)).valid


def ingest_people_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_people(spark, folder, _out(spark, "ingest_people", out)).valid


def ingest_readings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_readings(spark, folder, _out(spark, "ingest_readings", out)).valid


def ingest_purchases_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_purchases(spark, folder, _out(spark, "ingest_purchases", out)).valid


def ingest_points_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_points(spark, folder, _out(spark, "ingest_points", out)).valid


def ingest_adjacency_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_adjacency(spark, folder, _out(spark, "ingest_adjacency", out)).valid


def ingest_catalog_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_catalog(spark, folder, _out(spark, "ingest_catalog", out)).valid


def ingest_vertex_names_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_vertex_names(spark, folder, _out(spark, "ingest_vertex_names", out)).valid


def catalog_title_upsert_job(spark: SparkSession, folder: str, batches: int = 4,
                             out: str | None = None) -> DataFrame:
    return ingest.catalog_title_upsert(spark, folder, _out(spark, "catalog_title_upsert", out),
                                       batches)


def ingest_rating_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The valid ratings of the raw lines in ``rating_lines``."""
    return ingest.ingest_rating_lines(tables.read_rating_lines(spark, folder), _out(spark, "ingest_rating_lines", out)).valid


def ingest_rating_files_job(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The valid ratings of plain text files in either layout."""
    return ingest.ingest_rating_lines(spark.read.option("lineSep", "\n").text(path), out).valid


EXPECTED_SQL_JOBS = [
    ("ingest_ratings", ingest_ratings_job, False),
    ("ingest_rating_lines", ingest_rating_lines_job, False),
    ("ingest_people", ingest_people_job, False),
    ("ingest_readings", ingest_readings_job, False),
    ("ingest_purchases", ingest_purchases_job, False),
    ("ingest_points", ingest_points_job, False),
    ("ingest_adjacency", ingest_adjacency_job, False),
    ("ingest_catalog", ingest_catalog_job, False),
    ("ingest_vertex_names", ingest_vertex_names_job, False),
    ("catalog_title_upsert", catalog_title_upsert_job, False),
]
