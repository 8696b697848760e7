"""Grouped statistics: histograms, totals, means and extremes.

All of them are single hash aggregations. Spark aggregates partially on the map side before the
shuffle, so a key holding a large share of the rows (one wholesale customer, one popular item)
costs one pre-aggregated row per map task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, key: str, count_col: str = "n", drop_null_key: bool = False,
              nulls_first: bool = True) -> DataFrame:
    """Rows per distinct value of ``key``, ordered by ``key`` (nulls form one group)."""
    src = df.where(F.col(key).isNotNull()) if drop_null_key else df
    order = F.asc_nulls_first(key) if nulls_first else F.asc_nulls_last(key)
    return src.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).orderBy(order)


def counts_by(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Unordered rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def total_by(df: DataFrame, key: str, amount: str, total_col: str = "total") -> DataFrame:
    """Exact sum of the non-null ``amount`` values per ``key``, ordered by total then key.

    Decimal inputs keep an exact decimal sum; keys with only null amounts are absent.
    """
    return (
        df.where(F.col(amount).isNotNull())
        .groupBy(key)
        .agg(F.sum(amount).alias(total_col))
        .orderBy(total_col, key)
    )


def mean_by(df: DataFrame, key: str, value: str, mean_col: str = "mean",
            with_parts: bool = False) -> DataFrame:
    """Mean of the non-null ``value`` per non-null ``key``, ordered by key.

    ``with_parts`` also returns the exact integer sum and count behind each mean, which report
    rendering uses to round without binary floating point.
    """
    aggs = [F.avg(value).alias(mean_col)]
    if with_parts:
        aggs += [F.sum(value).alias("value_sum"), F.count(value).alias("value_count")]
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(*aggs)
        .orderBy(key)
    )


def tenths_c_to_f(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths * F.lit(0.18) + F.lit(32.0)


def station_extreme(readings: DataFrame, mode: str) -> DataFrame:
    """Per station, the lowest ``TMIN`` (mode ``min``) or highest ``TMAX`` (mode ``max``), in °F.

    The conversion is monotone, so it is applied once per station after the aggregate.
    """
    if mode not in ("min", "max"):
        raise ValueError("mode must be 'min' or 'max'")
    kind, agg = ("TMIN", F.min) if mode == "min" else ("TMAX", F.max)
    return (
        readings.where((F.col("kind") == kind) & F.col("tenths_c").isNotNull())
        .groupBy("station_id")
        .agg(agg("tenths_c").alias("tenths_c"))
        .select("station_id", tenths_c_to_f(F.col("tenths_c")).alias("temp_f"))
        .orderBy("station_id")
    )


def station_range(readings: DataFrame) -> DataFrame:
    """Per station, lowest ``TMIN`` and highest ``TMAX`` side by side, in °F, in one pass."""
    kind = F.col("kind")
    return (
        readings.where(kind.isin("TMIN", "TMAX") & F.col("tenths_c").isNotNull())
        .groupBy("station_id")
        .agg(
            F.min(F.when(kind == "TMIN", F.col("tenths_c"))).alias("lo"),
            F.max(F.when(kind == "TMAX", F.col("tenths_c"))).alias("hi"),
        )
        .select(
            "station_id",
            tenths_c_to_f(F.col("lo")).alias("min_f"),
            tenths_c_to_f(F.col("hi")).alias("max_f"),
        )
    )
