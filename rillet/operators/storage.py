"""Helpers for jobs that keep intermediate tables in a shared folder.

Writing a finished step as Parquet cuts the lineage (a lost executor recomputes one step, not
the whole history) and lets a stopped run resume from the last completed step.

Nothing is ever overwritten or deleted: every attempt at a step writes a fresh sub-folder
``<step>/attempt-<id>``, and readers use the first attempt whose write committed (Spark leaves a
``_SUCCESS`` marker). A step rerun after a stop therefore never disturbs earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_PREFIX = "attempt-"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the immediate sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_attempt(spark: SparkSession, step: str) -> str | None:
    """Path of the first committed attempt of ``step``, or None if no attempt finished."""
    for name in subfolders(spark, step):
        if name.startswith(ATTEMPT_PREFIX) and exists(spark, f"{step}/{name}/_SUCCESS"):
            return f"{step}/{name}"
    return None


def write_step(df: DataFrame, step: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of ``step`` and return the attempt's path."""
    path = f"{step.rstrip('/')}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_step_text(df: DataFrame, step: str) -> str:
    """Write a one-column string DataFrame as a new text attempt of ``step``."""
    path = f"{step.rstrip('/')}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    df.write.mode("errorifexists").text(path)
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
