"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "rillet", cores: int | None = None,
                  shuffle_partitions: int | None = None, memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster the caller builds the session; every job here only needs an existing one.
    """
    n = cores or os.cpu_count() or 4
    builder = (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, taken from the session.

    A cluster must name it in ``spark.checkpoint.dir`` (a folder every executor can reach). Only a
    local session without one gets a fresh private folder, so tests can run anywhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rillet-checkpoints-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/rillet/{job}/{uuid.uuid4().hex}"
