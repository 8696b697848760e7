"""SQL over DataFrames: register them as temporary views and run one statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, **views: DataFrame) -> DataFrame:
    """Run ``statement`` with each keyword DataFrame registered as a view of that name.

    The views live in the session, so the statement is planned by Catalyst like any DataFrame
    query (filters and projections still reach the scans).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
