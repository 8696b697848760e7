"""Fixed-schema readers for the tables the jobs consume.

Each table lives in a folder as ``<folder>/<name>.parquet`` (a file or a folder of part files).
Readers pass the schema explicitly, so no job depends on inference, and they project only the
columns a job asks for, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, epoch_s bigint"
CATALOG_LINES_SCHEMA = "line_no bigint, raw binary"
PEOPLE_SCHEMA = "id bigint, name string, age int, num_friends int"
READINGS_SCHEMA = (
    "station_id string, obs_date string, kind string, tenths_c double, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)
PURCHASES_SCHEMA = "customer_id bigint, product_id string, amount decimal(18,2)"
BOOK_LINES_SCHEMA = "line_no bigint, value string"
ADJACENCY_SCHEMA = "id bigint, neighbors array<bigint>"
NAME_LINES_SCHEMA = "line_no bigint, value string"
POINTS_SCHEMA = "line_no bigint, label double, x double"
RATING_DELIVERIES_SCHEMA = "delivery_no bigint, user_id bigint, item_id bigint, rating double, epoch_s bigint"
RATING_LINES_SCHEMA = "line_no bigint, value string"
FEATURE_POINTS_SCHEMA = "line_no bigint, label double, x1 double, x2 double, x3 double, x4 double"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "catalog_lines": CATALOG_LINES_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "readings": READINGS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "book_lines": BOOK_LINES_SCHEMA,
    "adjacency": ADJACENCY_SCHEMA,
    "name_lines": NAME_LINES_SCHEMA,
    "points": POINTS_SCHEMA,
    "rating_deliveries": RATING_DELIVERIES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "feature_points": FEATURE_POINTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def read_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_lines")


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station readings by position: the first four fields are station, date, kind and value.

    Flag and time fields that follow are ignored, however many there are.
    """
    raw = spark.read.parquet(table_path(folder, "readings"))
    first_four = raw.columns[:4]
    names = ["station_id", "obs_date", "kind", "tenths_c"]
    types = ["string", "string", "string", "double"]
    return raw.select(*[raw[c].cast(t).alias(n) for c, n, t in zip(first_four, names, types)])


def read_flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Station readings with their quality flag, ``q_flag``."""
    return read_table(spark, folder, "readings").select("station_id", "obs_date", "kind", "tenths_c", "q_flag")


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with money as exact ``decimal(18,2)``, never binary floating point."""
    return read_table(spark, folder, "purchases")


def read_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_lines")


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency")


def read_name_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_lines")


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled points: the label comes first, then the single feature ``x``."""
    return read_table(spark, folder, "points")


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def read_feature_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled points with the features ``x1`` to ``x4``."""
    return read_table(spark, folder, "feature_points")
