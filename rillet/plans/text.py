"""Jobs over lines of text: tokens, word frequencies and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import tokens_keep_empty, words
from rillet.operators import ranking
from rillet.sources import tables


def word_tokens(lines: DataFrame) -> DataFrame:
    """One ``(line_no, word)`` row per word occurrence."""
    return lines.select("line_no", F.explode(words(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Occurrences per word, unordered. Tokenising and the partial count fuse into one stage."""
    tok = tokens_keep_empty if keep_empty else words
    return (
        lines.select(F.explode(tok(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_tokens(tables.read_book_lines(spark, folder))


def word_count_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies, rarest first, ties by word."""
    return word_counts(tables.read_book_lines(spark, folder)).orderBy("n", "word")


def word_counts_keep_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies that also count the empty token of blank or punctuation-led lines."""
    lines = tables.read_book_lines(spark, folder)
    return word_counts(lines, keep_empty=True).orderBy("n", "word")


def top_words_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word, ranked."""
    counts = word_counts(tables.read_book_lines(spark, folder))
    return ranking.top_k(counts, [F.desc("n"), F.asc("word")], k)
