"""Approximate jobs: bounded-memory summaries that trade a stated error for much less state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import words
from rillet.operators import ranking, similarity, sketches, stats
from rillet.sources import tables

DEFAULT_ANCHOR = 11
#: Raters of the anchor that judge which items are scored, and how far their estimates may be low.
RATERS = 20_000
SLACK = 0.8


def approx_distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters (HyperLogLog with 2^16 registers, about 0.4% error)."""
    est = sketches.distinct_count(tables.read_ratings(spark, folder).select("user_id"), "user_id")
    return est.select(F.col("distinct").cast("long").alias("users"))


def approx_distinct_raters_per_item_job(spark: SparkSession, folder: str) -> DataFrame:
    r = tables.read_ratings(spark, folder).select("item_id", "user_id")
    return sketches.distinct_per_group(r, "item_id", "user_id", out="raters")


def approx_distinct_neighbors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct neighbors per id with a line (0 when all its lines are empty)."""
    adj = tables.read_adjacency(spark, folder)
    entries = adj.select("id", F.explode_outer("neighbors").alias("dst"))
    return sketches.distinct_per_group(entries, "id", "dst", out="neighbors")


def approx_station_median_max_job(spark: SparkSession, folder: str) -> DataFrame:
    """A value near the median TMAX per station, in °F (an actual reading of the station)."""
    r = tables.read_readings(spark, folder)
    tmax = r.where((F.col("kind") == "TMAX") & F.col("tenths_c").isNotNull())
    med = sketches.median_per_group(tmax, "station_id", "tenths_c", out="tenths_c")
    return med.select("station_id", stats.tenths_c_to_f(F.col("tenths_c")).alias("median_f"))


def approx_item_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per item from a count-min sketch: never under, rarely over by 0.1% of all rows."""
    r = tables.read_ratings(spark, folder).select("item_id")
    sketch = sketches.count_min_sketch(r, "item_id")
    return sketches.count_min_estimates(r.distinct(), sketch, "item_id")


def approx_top_words_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with counts from a bounded summary."""
    lines = tables.read_book_lines(spark, folder)
    occurrences = lines.select(F.explode(words(F.col("value"))).alias("word"))
    return sketches.top_values(occurrences, "word", k)


def likely_neighbours(ratings: DataFrame, anchor: int, min_score: float, min_strength: int,
                      raters: int = RATERS) -> DataFrame:
    """Items that probably are neighbours of ``anchor``, judged by a sample of the anchor's raters.

    About ``raters`` users are chosen by hash, so their number is bounded and they can be broadcast.
    With fewer raters all take part. The thresholds are lowered by what a sample may be off.
    """
    mine = similarity.usable(ratings).where(F.col("item_id") == anchor)
    share = min(1.0, raters / max(1, mine.count()))
    chosen = F.pmod(F.xxhash64("user_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = mine.where(chosen).groupBy("user_id", F.col("rating").alias("rating_a")).agg(F.count(F.lit(1)).alias("weight"))
    pairs = (similarity.usable(ratings).where(chosen & (F.col("item_id") != anchor)).withColumnRenamed("rating", "rating_b")
             .join(F.broadcast(sample), "user_id"))
    found = similarity.scores_from_sums(similarity.pair_sums(pairs, ["item_id"]), ["item_id"])
    return found.where((F.col("strength") > SLACK * share * min_strength) & (F.col("score") > min_score - (1 - SLACK) / 10)).select("item_id")


def approx_similar_items(ratings: DataFrame, anchor: int, min_score: float, min_strength: int, k: int,
                         raters: int = RATERS) -> DataFrame:
    """The ``k`` best neighbours of ``anchor`` among the likely ones, with exact scores."""
    anchors = ratings.sparkSession.createDataFrame([(int(anchor),)], "item_id long")
    few = likely_neighbours(ratings, anchor, min_score, min_strength, raters).union(anchors)
    scored = similarity.anchored_similarities(ratings.join(few, "item_id", "left_semi"), anchors, similarity.user_tasks(ratings))
    best = ranking.top_k(similarity.qualified(scored, min_score, min_strength).drop("anchor_id"), similarity.best_first(), k)
    return best.select(F.col("rank").cast("int").alias("rank"), "item_id", "score", "strength")


def approx_similar_items_job(spark: SparkSession, folder: str, anchor: int = DEFAULT_ANCHOR, min_score: float = 0.97,
                             min_strength: int = 1000, k: int = 50) -> DataFrame:
    return approx_similar_items(tables.read_ratings(spark, folder), anchor, min_score, min_strength, k)
