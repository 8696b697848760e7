"""Reproducible train/test membership from a hash of a key, or of the whole row where there is none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of ``key``: the first 8 hex digits of md5("<seed>:<key>") mod buckets.

    The bucket depends on the key alone, so every engine, run and partitioning agrees.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def is_train(key: Column, train_percent: int = 80, seed: int = 42) -> Column:
    """True for keys whose hash bucket falls below ``train_percent``."""
    return key_hash_bucket(key, seed) < F.lit(train_percent)


#: Copies of a row that are written out at once.
RUN = 1 << 16


def random_split(rows: DataFrame, share: float = 0.8, seed: int = 42) -> DataFrame:
    """``rows`` with ``is_train``, true for a random ``share`` of them; they need no key.

    Equal rows are counted and numbered, and each is drawn by a hash of its values and number. So copies are
    drawn one by one, and the draw doesn't depend on the order or the partitions of the rows.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # The transformation keeps Spark from fusing both steps, which would hold all copies of a row at once.
    runs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / RUN)), lambda r: r * RUN))
    numbers = F.explode(F.sequence(F.col("_run"), F.least(F.col("_run") + RUN, F.col("_copies")) - 1))
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values, F.col("_number")), 11) / F.lit(float(1 << 53))
    return counted.withColumn("_run", runs).withColumn("_number", numbers).select(*columns, (drawn < share).alias("is_train"))
