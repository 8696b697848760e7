"""Popularity counts and top-k rankings.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by
one merge of at most k rows per partition (``TakeOrderedAndProject``): no full sort, no shuffle of
the data. The k winners are a result of bounded size, so they may be broadcast into later joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def popularity(df: DataFrame, key: str = "item_id", count_col: str = "n") -> DataFrame:
    """Rows per ``key`` (every row counts), ordered from least to most frequent, then by key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).orderBy(count_col, key)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column in front.

    ``order`` must be a total order (end it with a unique key) so the result is deterministic.
    The window that numbers the rows sees only the k survivors.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every ``group`` under ``order``, ranked 1..k within the group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a group
    with very many candidates sends at most k rows per map task to its reducer.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_lookup(df: DataFrame, lookup: DataFrame, key: str, broadcast_lookup: bool = False) -> DataFrame:
    """Left join of a many-to-one lookup (names, titles); missing keys give nulls.

    Adaptive execution turns the join into a broadcast when the lookup's measured size is small,
    and keeps a shuffle join otherwise. ``broadcast_lookup`` forces the broadcast and is only for
    lookups whose size is bounded by construction.
    """
    side = F.broadcast(lookup) if broadcast_lookup else lookup
    return df.join(side, key, "left")
