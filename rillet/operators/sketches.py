"""Fixed-size summaries: distinct counts, quantiles, count-min frequencies and heavy hitters.

* Distinct counts use HyperLogLog. A single large count uses Spark's DataSketches HLL
  (``hll_sketch_agg``, one compact binary buffer, 2^16 registers for about 0.4% error); per-group
  counts use HyperLogLog++ (``approx_count_distinct``), whose small-cardinality mode is exact-ish
  and whose partial states are a few kilobytes per group.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary); the answer is always one of
  the input values.
* The count-min sketch is a ``depth x width`` table of counters. Every row adds one to one cell
  per sketch row, chosen by a seeded hash of its key; the estimate of a key is the least of its
  cells. It never undercounts, and with ``width = 2^14`` overcounts by more than ``0.001 * N``
  with probability below ``(1000/16384)^depth`` per key. The sketch is built by one aggregation
  whose output is bounded by ``depth * width`` rows, so it is safe to broadcast.
* The most frequent values come from Spark's frequent-items sketch (``approx_top_k``), which tracks a
  fixed number of values and merges across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CMS_WIDTH = 1 << 14
CMS_DEPTH = 6
CMS_SEED = 20240601


def distinct_count(df: DataFrame, col: str, lg_config_k: int = 16) -> DataFrame:
    """One row: estimated number of distinct values of ``col`` (error about 1.04/2^(lgK/2))."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).alias("distinct"))


def distinct_per_group(df: DataFrame, key: str, col: str, rsd: float = 0.02,
                       out: str = "distinct") -> DataFrame:
    """Estimated distinct non-null values of ``col`` per ``key`` (0 when all are null)."""
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).alias(out))


def median_per_group(df: DataFrame, key: str, col: str, accuracy: int = 10000,
                     out: str = "median") -> DataFrame:
    """An input value of ``col`` near the median per ``key`` (rank error about 1/accuracy)."""
    return df.groupBy(key).agg(F.percentile_approx(col, 0.5, accuracy).alias(out))


def _cms_cells(df: DataFrame, key: str, depth: int, width: int, seed: int) -> DataFrame:
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("cms_row")
    return df.select(key, row).withColumn(
        "cms_col", F.pmod(F.xxhash64(F.col(key), F.col("cms_row"), F.lit(seed)), F.lit(width))
    )


def count_min_sketch(df: DataFrame, key: str, depth: int = CMS_DEPTH, width: int = CMS_WIDTH,
                     seed: int = CMS_SEED) -> DataFrame:
    """The sketch as ``(cms_row, cms_col, count)``: at most ``depth * width`` rows."""
    return (
        _cms_cells(df.select(key), key, depth, width, seed)
        .groupBy("cms_row", "cms_col")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_min_estimates(keys: DataFrame, sketch: DataFrame, key: str, depth: int = CMS_DEPTH,
                        width: int = CMS_WIDTH, seed: int = CMS_SEED) -> DataFrame:
    """Estimated count of each key of ``keys`` from a sketch built with the same parameters."""
    cells = _cms_cells(keys.select(key), key, depth, width, seed)
    return (
        cells.join(F.broadcast(sketch), ["cms_row", "cms_col"], "left")
        .groupBy(key)
        .agg(F.min(F.coalesce(F.col("count"), F.lit(0))).alias("n"))
    )


def top_values(df: DataFrame, col: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values with estimated counts, from a summary of ``tracked`` values."""
    top = df.agg(F.expr(f"approx_top_k({col}, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(col), F.col("t.count").alias("n"))
