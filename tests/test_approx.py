"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rillet.functions.text import words
from rillet.plans import approx
from rillet.sources import tables
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_users_within_two_percent(spark, name):
    folder = data_dir(name)
    exact = tables.read_ratings(spark, folder).select("user_id").distinct().count()
    est = approx.approx_distinct_users_job(spark, folder).first()["users"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_raters_per_item(spark, name):
    folder = data_dir(name)
    r = tables.read_ratings(spark, folder)
    exact = r.groupBy("item_id").agg(F.countDistinct("user_id").alias("exact"))
    est = approx.approx_distinct_raters_per_item_job(spark, folder)
    joined = exact.join(est, "item_id", "full").collect()
    assert joined and all(x["raters"] is not None and x["exact"] is not None for x in joined)
    assert all(abs(x["raters"] - x["exact"]) <= max(2, 0.1 * x["exact"]) for x in joined)


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_neighbors(spark, name):
    folder = data_dir(name)
    adj = tables.read_adjacency(spark, folder)
    exact = (adj.select("id", F.explode_outer("neighbors").alias("d")).groupBy("id")
             .agg(F.countDistinct("d").alias("exact")))
    joined = exact.join(approx.approx_distinct_neighbors_job(spark, folder), "id", "full").collect()
    assert all(abs(x["neighbors"] - x["exact"]) <= max(2, 0.1 * x["exact"]) for x in joined)


@pytest.mark.parametrize("name", FOLDERS)
def test_station_median_is_a_reading_near_the_middle(spark, name):
    folder = data_dir(name)
    r = tables.read_readings(spark, folder)
    temps = (r.where((F.col("kind") == "TMAX") & F.col("tenths_c").isNotNull())
             .select("station_id", (F.col("tenths_c") * 0.18 + 32).alias("t")))
    per_station = {}
    for row in temps.collect():
        per_station.setdefault(row.station_id, []).append(row.t)
    got = {row.station_id: row.median_f for row in approx.approx_station_median_max_job(
        spark, folder).collect()}
    assert set(got) == set(per_station)
    for station, values in per_station.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[station]]
        assert ranks, station
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_count_min_never_under_and_rarely_over(spark, name):
    folder = data_dir(name)
    r = tables.read_ratings(spark, folder)
    total = r.count()
    exact = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("exact"))
    joined = exact.join(approx.approx_item_popularity_job(spark, folder), "item_id", "full").collect()
    assert all(x["exact"] <= x["n"] <= x["exact"] + 0.001 * total for x in joined)


@pytest.mark.parametrize("name", FOLDERS)
def test_top_words_bounds(spark, name):
    folder = data_dir(name)
    lines = tables.read_book_lines(spark, folder)
    exact = {r.word: r.n for r in lines.select(F.explode(words(F.col("value"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = approx.approx_top_words_job(spark, folder).collect()
    assert len(got) == min(20, len(exact))
    assert len({r.word for r in got}) == len(got)
    assert all(abs(r.n - exact[r.word]) <= 0.001 * total for r in got)
    c20 = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > c20 + 0.002 * total}
    assert must <= {r.word for r in got}
