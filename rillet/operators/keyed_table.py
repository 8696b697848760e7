"""A stored table with one row for each key, of which a merge rewrites only the parts it touches.

Keys are dealt into ``parts`` by their hash. Each version holds new copies of the parts that its rows fall
into; all others stay where earlier versions wrote them. A version is committed as a whole, so a stopped
merge leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import storage

VERSION_PREFIX = "version="


def _versions(spark: SparkSession, store: str) -> dict[int, str]:
    """The committed versions, newest first."""
    found = {int(name.removeprefix(VERSION_PREFIX)): storage.committed_attempt(spark, f"{store}/{name}") for name in storage.subfolders(spark, store) if name.startswith(VERSION_PREFIX)}
    return {number: found[number] for number in sorted(found, reverse=True) if found[number]}


def latest_version(spark: SparkSession, store: str) -> int | None:
    return next(iter(_versions(spark, store)), None)


def part_paths(spark: SparkSession, store: str) -> dict[int, str]:
    """Where the current copy of each part lies."""
    paths: dict[int, str] = {}
    for path in _versions(spark, store).values():
        for name in storage.subfolders(spark, path):
            paths.setdefault(int(name.split("=")[1]), f"{path}/{name}")
    return paths


def read(spark: SparkSession, store: str, schema: str, parts: set[int] | None = None) -> DataFrame:
    """The current rows, of all parts or of some."""
    paths = [path for part, path in part_paths(spark, store).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge(store: str, version: int, rows: DataFrame, keys: list[str], merged: Callable[[DataFrame, DataFrame], DataFrame], parts: int) -> None:
    """Write ``version``: ``merged(stored rows, new rows)`` for the parts that ``rows`` fall into.

    ``rows`` has the columns of the table. ``parts`` must stay the same for all versions. A version that is
    committed already stays as it is.
    """
    spark = rows.sparkSession
    step = f"{store}/{VERSION_PREFIX}{version:019d}"
    if storage.committed_attempt(spark, step) is not None:
        return
    part: Column = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
    touched = {r.part for r in rows.select(part).distinct().collect()}  # at most ``parts`` numbers
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    new = merged(read(spark, store, schema, touched), rows).select(*rows.columns)
    storage.write_step(new.withColumn("part", part).repartition("part"), step, ["part"])
