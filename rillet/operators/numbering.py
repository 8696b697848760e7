"""Consecutive 1-based positions for a globally ordered result, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task. Instead the rows are
range-sorted across partitions and written once with ``monotonically_increasing_id`` (partition
index in the high bits, row index in the low bits). Per-partition row counts (one row per
partition) give each partition's starting offset, which a broadcast join of that tiny table adds
back. Writing first fixes the partitioning, so both reads see the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators import storage

_ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], step: str, pos_col: str = "pos") -> DataFrame:
    """``df`` with a ``pos`` column numbering its rows 1, 2, ... in ``order`` (a total order)."""
    spark = df.sparkSession
    staged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    stored = spark.read.parquet(storage.write_step(staged, step))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        stored.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + row_in_part + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )


def write_lines(numbered_lines: DataFrame, folder: str, pos_col: str = "pos",
                line_col: str = "line") -> str:
    """Write the lines as text files whose concatenation in file-name order is in ``pos`` order."""
    path = storage.write_step_text(numbered_lines.orderBy(pos_col).select(line_col), folder)
    return path


def report_lines(df: DataFrame, template: str, columns: list[str], order: list[Column],
                 step: str) -> DataFrame:
    """``(pos, line)`` with ``line = format_string(template, *columns)`` numbered in ``order``."""
    line = F.format_string(template, *[F.col(c) for c in columns]).alias("line")
    return numbered(df.select(*df.columns, line), order, step).select("pos", "line")


def store_and_write_lines(lines: DataFrame, folder: str, pos_col: str = "pos",
                          line_col: str = "line") -> DataFrame:
    """Store already numbered ``(pos, line)`` rows once, write them as ordered text from the
    stored copy, and return the stored copy (so the lines are computed a single time)."""
    spark = lines.sparkSession
    stored = spark.read.parquet(storage.write_step(lines, f"{folder}/numbered"))
    write_lines(stored, f"{folder}/lines", pos_col, line_col)
    return stored.orderBy(pos_col)
