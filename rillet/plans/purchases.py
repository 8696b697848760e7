"""Jobs over purchase lines: exact per-customer spend and the biggest spenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import ranking, stats
from rillet.sources import tables


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact decimal total of the non-null amounts per customer, smallest total first."""
    return stats.total_by(purchases.select("customer_id", "amount"), "customer_id", "amount")


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend(tables.read_purchases(spark, folder))


def top_customers_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest totals, ties to the lower id."""
    totals = (
        tables.read_purchases(spark, folder)
        .where(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total"))
    )
    return ranking.top_k(totals, [F.desc("total"), F.asc("customer_id")], k)
