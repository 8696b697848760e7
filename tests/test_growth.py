"""Plans whose tasks, shuffles and broadcasts must not outgrow the input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rillet.operators import graph, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """The plans of all steps that are written during a test."""
    plans, write = [], storage.write_step

    def noting(df, *rest):
        plans.append(_plan(df))
        return write(df, *rest)

    monkeypatch.setattr(storage, "write_step", noting)
    return plans


def _crowd(spark):
    """Made-up ratings: 400 users rate item 1 and nine of 40 other items."""
    users = spark.range(400).withColumnRenamed("id", "user_id")
    return users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("i")).select(
        "user_id", F.when(F.col("i") == 0, 1).otherwise(2 + (F.col("user_id") * 7 + F.col("i") * 3) % 40).cast("long").alias("item_id"),
        (1 + (F.col("user_id") + F.col("i")) % 5).cast("double").alias("rating"))


def test_influence_broadcasts_no_vertices(spark, tmp_path, written):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 4)], "src long, dst long")
    graph.influence(edges, str(tmp_path), tolerance=0.1)
    assert len(written) > 1 and not [plan for plan in written if "Broadcast" in plan]
