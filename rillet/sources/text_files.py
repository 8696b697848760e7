"""Readers for the original delimited-text layouts, producing the same tables as the Parquet
readers, so every job runs on raw files too.

Lines are read with ``\\n`` as the only separator, so a carriage return stays at the end of its
line, as the parsers expect. Fields are split with built-in expressions; extra fields are ignored
and an unreadable number becomes null (the ingest jobs then quarantine the row). Tables that need
a line position (catalogue, names, book, points) get exact 1-based line numbers in file order
(files ordered by path), computed with the distributed numbering operator, never by collecting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import numbering


def read_lines(spark: SparkSession, path: str, step: str) -> DataFrame:
    """``(line_no, value)`` for every line of the text file(s) at ``path``.

    ``step`` is a folder for the numbered copy (the numbering stores its sorted input once).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    order = [F.col("_file"), F.col("_block"), F.col("_row")]
    lines = numbering.numbered(raw, order, step, pos_col="line_no")
    return lines.select("line_no", "value")


def _fields(sep: str):
    pattern = {"|": "\\|", "\t": "\t", "::": "::", ",": ","}.get(sep, sep)
    return F.split(F.col("value"), pattern, -1)


def _field(parts, i: int):
    return F.get(parts, i)


def read_ratings_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``user item rating [time]`` lines (tab-separated, or ``::`` for the larger layout)."""
    parts = _fields(sep)
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    return lines.select(
        _field(parts, 0).cast("bigint").alias("user_id"),
        _field(parts, 1).cast("bigint").alias("item_id"),
        _field(parts, 2).try_cast("double").alias("rating"),
        _field(parts, 3).try_cast("bigint").alias("epoch_s"),
    )


def read_people_text(spark: SparkSession, path: str) -> DataFrame:
    """``id,name,age,friends`` lines."""
    parts = _fields(",")
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    return lines.select(
        _field(parts, 0).cast("bigint").alias("id"),
        _field(parts, 1).alias("name"),
        F.trim(_field(parts, 2)).try_cast("int").alias("age"),
        F.trim(_field(parts, 3)).try_cast("int").alias("num_friends"),
    )


def read_readings_text(spark: SparkSession, path: str) -> DataFrame:
    """``station,date,kind,value,...`` lines; only the first four fields are read."""
    parts = _fields(",")
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    return lines.select(
        _field(parts, 0).alias("station_id"),
        _field(parts, 1).alias("obs_date"),
        _field(parts, 2).alias("kind"),
        F.trim(_field(parts, 3)).try_cast("double").alias("tenths_c"),
    )


def read_purchases_text(spark: SparkSession, path: str) -> DataFrame:
    """``customer,product,amount`` lines, the amount as an exact ``decimal(18,2)``."""
    parts = _fields(",")
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    return lines.select(
        _field(parts, 0).cast("bigint").alias("customer_id"),
        _field(parts, 1).alias("product_id"),
        F.trim(_field(parts, 2)).try_cast("decimal(18,2)").alias("amount"),
    )


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Whitespace-separated ``id neighbor neighbor ...`` lines; blank lines are skipped."""
    tokens = F.regexp_extract_all(F.col("value"), F.lit("\\S+"), 0)
    lines = spark.read.option("lineSep", "\n").text(path).select(tokens.alias("t"))
    return lines.where(F.size("t") > 0).select(
        F.get("t", 0).cast("bigint").alias("id"),
        F.transform(F.slice("t", 2, F.size("t")), lambda x: x.cast("bigint")).alias("neighbors"),
    )


def read_book_text(spark: SparkSession, path: str, step: str) -> DataFrame:
    """Every line of a text, with its line number."""
    return read_lines(spark, path, step)


def read_name_lines_text(spark: SparkSession, path: str, step: str) -> DataFrame:
    """``id "NAME"`` lines with their line numbers (parsed by the vertex-name job)."""
    return read_lines(spark, path, step)


def read_catalog_text(spark: SparkSession, path: str, step: str) -> DataFrame:
    """Catalogue lines as raw bytes with line numbers; decoding happens in the parser."""
    lines = read_lines(spark, path, step)
    return lines.select("line_no", F.col("value").cast("binary").alias("raw"))


def read_points_text(spark: SparkSession, path: str, step: str) -> DataFrame:
    """``label,x`` lines (label first), keyed by line number."""
    lines = read_lines(spark, path, step)
    parts = _fields(",")
    return lines.select(
        "line_no",
        F.trim(_field(parts, 0)).cast("double").alias("label"),
        F.trim(_field(parts, 1)).cast("double").alias("x"),
    )
