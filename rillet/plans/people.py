"""Jobs over the people roster: projections, filters, per-age counts and means, and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import stats
from rillet.operators.sql import run_sql
from rillet.sources import tables

# The selection of teenagers, written as SQL over a view named ``people``.
TEENAGERS_QUERY = "SELECT id, name, age, num_friends FROM people WHERE age >= 13 AND age <= 19"


def people_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_people(spark, folder).select("name")


def people_under_21_job(spark: SparkSession, folder: str, limit_age: int = 21) -> DataFrame:
    """People strictly younger than ``limit_age``; a null age is left out."""
    return tables.read_people(spark, folder).where(F.col("age") < limit_age)


def people_age_plus_10_job(spark: SparkSession, folder: str) -> DataFrame:
    people = tables.read_people(spark, folder)
    return people.select("name", (F.col("age") + F.lit(10)).alias("age_plus_10"))


def people_count_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """People rows per age, the null age first."""
    return stats.histogram(tables.read_people(spark, folder).select("age"), "age")


def friends_by_age(people: DataFrame, with_parts: bool = False) -> DataFrame:
    """Mean friend count per age, ordered by age."""
    return stats.mean_by(people, "age", "num_friends", "mean_friends", with_parts=with_parts)


def friends_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return friends_by_age(tables.read_people(spark, folder))


def teenagers_sql(spark: SparkSession, people: DataFrame) -> DataFrame:
    """People aged 13 to 19, selected by a SQL statement over a view named ``people``."""
    return run_sql(spark, TEENAGERS_QUERY, people=people)


def teenagers_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return teenagers_sql(spark, tables.read_people(spark, folder))
