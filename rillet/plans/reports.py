"""Report jobs: render results as printable lines numbered in report order, and write them.

Each ``*_lines`` function returns ``(pos, line)``. The ``*_job`` functions also write the lines as
text in ``pos`` order into a run folder (``write_to``), because the report is the deliverable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.formatting import fixed_decimals, half_up_ratio, or_null_text
from rillet.operators import numbering, stats
from rillet.plans import people as people_plans
from rillet.plans import purchases as purchase_plans
from rillet.plans import ratings as rating_plans
from rillet.plans import text as text_plans
from rillet.session import run_folder
from rillet.sources import tables


def _report(spark: SparkSession, rows: DataFrame, order: list[Column], line: Column,
            name: str, write_to: str | None) -> DataFrame:
    folder = write_to or run_folder(spark, name)
    lines = numbering.numbered(rows.select(*[c for c in rows.columns], line.alias("line")),
                               order, f"{folder}/numbered").select("pos", "line")
    numbering.write_lines(lines, f"{folder}/lines")
    return lines


def spend_report_lines_job(spark: SparkSession, folder: str,
                           write_to: str | None = None) -> DataFrame:
    """``00009 => $0.05`` per customer, smallest total first."""
    spend = purchase_plans.customer_spend(tables.read_purchases(spark, folder))
    line = F.concat(F.format_string("%05d", F.col("customer_id")), F.lit(" => $"),
                    F.col("total").cast("string"))
    return _report(spark, spend, [F.col("total"), F.col("customer_id")], line,
                   "spend_report", write_to)


def temperature_report_lines_job(spark: SparkSession, folder: str, mode: str = "min",
                                 write_to: str | None = None) -> DataFrame:
    """``<station> minimum temperature: 6.62 F`` per station, by station id."""
    extremes = stats.station_extreme(tables.read_readings(spark, folder), mode)
    word = "minimum" if mode == "min" else "maximum"
    line = F.concat(F.col("station_id"), F.lit(f" {word} temperature: "),
                    fixed_decimals(F.col("temp_f"), 2), F.lit(" F"))
    return _report(spark, extremes, [F.col("station_id")], line, "temperature_report", write_to)


def word_report_lines_job(spark: SparkSession, folder: str,
                          write_to: str | None = None) -> DataFrame:
    """``word: n`` per word, rarest first."""
    counts = text_plans.word_counts(tables.read_book_lines(spark, folder))
    line = F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string"))
    return _report(spark, counts, [F.col("n"), F.col("word")], line, "word_report", write_to)


def friends_report_lines_job(spark: SparkSession, folder: str,
                             write_to: str | None = None) -> DataFrame:
    """``(age,mean)`` per age with the mean rounded half up to one decimal, exactly."""
    means = people_plans.friends_by_age(tables.read_people(spark, folder), with_parts=True)
    line = F.concat(F.lit("("), F.col("age").cast("string"), F.lit(","),
                    half_up_ratio(F.col("value_sum"), F.col("value_count"), 1), F.lit(")"))
    return _report(spark, means, [F.col("age")], line, "friends_report", write_to)


def age_count_report_lines_job(spark: SparkSession, folder: str,
                               write_to: str | None = None) -> DataFrame:
    """``age n`` per age (``null`` for the null age, which comes first)."""
    counts = tables.read_people(spark, folder).groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    line = F.concat(or_null_text(F.col("age")), F.lit(" "), F.col("n").cast("string"))
    return _report(spark, counts, [F.asc_nulls_first("age")], line, "age_count_report", write_to)


def top_titles_report_lines_job(spark: SparkSession, folder: str, k: int = 10,
                                write_to: str | None = None) -> DataFrame:
    """``title: n`` for the ``k`` most-rated items, in rank order."""
    best = rating_plans.top_rated_titles_job(spark, folder, k)
    lines = best.select(
        F.col("rank").cast("long").alias("pos"),
        F.concat(or_null_text(F.col("title")), F.lit(": "), F.col("n").cast("string")).alias("line"),
    )
    return numbering.store_and_write_lines(lines, write_to or run_folder(spark, "top_titles_report"))


EXPECTED_SQL_JOBS = [
    ("spend_report_lines", spend_report_lines_job, True),
    ("temperature_report_lines", temperature_report_lines_job, True),
    ("word_report_lines", word_report_lines_job, True),
    ("friends_report_lines", friends_report_lines_job, True),
    ("age_count_report_lines", age_count_report_lines_job, True),
    ("top_titles_report_lines", top_titles_report_lines_job, True),
]
