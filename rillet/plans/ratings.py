"""Jobs over rating rows and the item catalogue: histograms, popularity, top titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.splitting import random_split
from rillet.operators import ranking, stats
from rillet.sources import tables
from rillet.sources.parsing import catalog_genres, catalog_titles


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per non-null star value, ordered by value (numerically)."""
    return stats.histogram(ratings.select("rating"), "rating", drop_null_key=True)


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(tables.read_ratings(spark, folder))


def item_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per item (repeats and null ratings count), least rated first."""
    return ranking.popularity(tables.read_ratings(spark, folder).select("item_id"))


def item_popularity_titled(ratings: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Popularity per item with its catalogue title (null when the catalogue lacks the id).

    Both sides are aggregated by ``item_id`` before the join, so they arrive hash-partitioned on
    the join key and the join adds no exchange of its own.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    titles = catalog_titles(catalog_lines)
    return (
        ranking.with_lookup(counts, titles, "item_id")
        .select("item_id", "title", "n")
        .orderBy("n", "item_id")
    )


def item_popularity_titled_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_popularity_titled(
        tables.read_ratings(spark, folder), tables.read_catalog_lines(spark, folder)
    )


def top_rated_titles(ratings: DataFrame, catalog_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most rating rows (ties to the lower id), ranked, with titles.

    The catalogue is narrowed to the k winning ids (a broadcast semi-join of bounded size) before
    titles are deduplicated, so only a handful of catalogue rows reach the final aggregate.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    best = ranking.top_k(counts, [F.desc("n"), F.asc("item_id")], k)
    titles = catalog_titles(
        catalog_lines_for_ids(catalog_lines, best.select("item_id"))
    )
    return (
        best.join(F.broadcast(titles), "item_id", "left")
        .select("rank", "item_id", "title", "n")
        .orderBy("rank")
    )


def catalog_lines_for_ids(catalog_lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalogue lines that can only matter for ``ids`` (a small bounded set).

    A used line starts with its decimal id, so lines are kept when their text up to the first
    separator parses to one of the ids; all other parsing happens afterwards on the few survivors.
    """
    head = F.split(F.col("raw").cast("string"), "::", 2).getItem(0).try_cast("bigint")
    keyed = catalog_lines.withColumn("item_id", head)
    return keyed.join(F.broadcast(ids), "item_id", "left_semi").drop("item_id")


def top_rated_titles_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_titles(
        tables.read_ratings(spark, folder), tables.read_catalog_lines(spark, folder), k
    )


def item_mean_rating(ratings: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Mean and count of the non-null ratings per item, with its title."""
    per_item = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    )
    return ranking.with_lookup(per_item, catalog_titles(catalog_lines), "item_id").select(
        "item_id", "title", "n", "mean_rating"
    )


def item_mean_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_mean_rating(
        tables.read_ratings(spark, folder), tables.read_catalog_lines(spark, folder)
    )


def item_rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (item, non-null star value)."""
    ratings = tables.read_ratings(spark, folder).where(F.col("rating").isNotNull())
    return stats.counts_by(ratings, ["item_id", "rating"])


def ratings_per_user_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many users gave each number of rating rows (two aggregations, both pre-aggregated)."""
    per_user = stats.counts_by(tables.read_ratings(spark, folder).select("user_id"),
                               ["user_id"], "ratings_per_user")
    return (
        per_user.groupBy("ratings_per_user")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("ratings_per_user")
    )




def best_rated_items(ratings: DataFrame, catalog_lines: DataFrame, min_ratings: int = 100,
                     k: int = 10) -> DataFrame:
    """The ``k`` items with the highest mean rating among those with at least ``min_ratings``
    non-null ratings (ties by more ratings, then lower id), ranked, with titles."""
    per_item = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
        .where(F.col("n") >= min_ratings)
    )
    best = ranking.top_k(per_item, [F.desc("mean_rating"), F.desc("n"), F.asc("item_id")], k)
    titles = catalog_titles(catalog_lines_for_ids(catalog_lines, best.select("item_id")))
    return (
        best.join(F.broadcast(titles), "item_id", "left")
        .select(F.col("rank").cast("int").alias("rank"), "item_id", "title", "n", "mean_rating")
        .orderBy("rank")
    )


def best_rated_items_job(spark: SparkSession, folder: str, min_ratings: int = 100,
                         k: int = 10) -> DataFrame:
    return best_rated_items(tables.read_ratings(spark, folder),
                            tables.read_catalog_lines(spark, folder), min_ratings, k)


def genre_ratings_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and their mean for each genre and UTC year; a rating counts for each genre of its item.

    Ratings are first summed by item and year, so few rows meet the genres.
    """
    rows = tables.read_ratings(spark, folder).where("rating is not null and epoch_s is not null")
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("epoch_s") / 86400).cast("int")))
    sums = rows.groupBy("item_id", year.alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return (sums.join(catalog_genres(tables.read_catalog_lines(spark, folder)), "item_id").groupBy("genre", "year")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")))


EXPECTED_SQL_JOBS = [("best_rated_items", best_rated_items_job, True),
                     ("genre_ratings_by_year", genre_ratings_by_year_job, False)]


def ratings_random_split_job(spark: SparkSession, folder: str, share: float = 0.8, seed: int = 42) -> DataFrame:
    """Rating rows, drawn at random for training or testing; they have no key."""
    return random_split(tables.read_ratings(spark, folder), share, seed)
