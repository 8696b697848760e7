"""Laws the results must obey, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rillet.plans import  ratings, text, weather
from rillet.sources import tables
from tests.compare import same_rows
from tests.conftest import data_dir


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_repartitioning_changes_nothing(spark, tmp_path):
    src = data_dir("odd")
    shuffled = tmp_path / "tables"
    for t in ["ratings", "book_lines", "readings"]:
        spark.read.parquet(f"{src}/{t}.parquet").repartition(7).write.parquet(str(shuffled / f"{t}.parquet"))
    for job in (ratings.item_popularity_job, text.word_count_sorted_job,
                weather.station_temp_range_job):
        a = [tuple(x) for x in job(spark, src).collect()]
        b = [tuple(x) for x in job(spark, str(shuffled)).collect()]
        ok, why = same_rows(a, b)
        assert ok, (job.__name__, why)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_top_k_is_a_partial_top_k_not_a_full_sort(spark):
    plan = _plan(ratings.top_rated_titles_job(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
