"""Hop distances from one vertex, kept current as adjacency lines arrive.

New edges can only lower distances. So a batch starts from the ends of its own edges and goes on from the
vertices that came closer, until none does. The edges that arrive over shortest paths are then counted anew
where they may have changed: at vertices that came closer, at those they lead to, and at the ends of new
edges. Only these rows are published, and a later row of a vertex replaces an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators import graph, storage
from rillet.streaming import sinks

LINKS = "src long, dst long, copies long"
FOUND = "id long, distance int, hits long"


class Distances:
    """The state of one search under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str, source: int, max_depth: int, compact_every: int = sinks.COMPACT_EVERY):
        self.spark, self.source, self.max_depth, self.compact_every = spark, source, max_depth, compact_every
        self.links, self.published, self.work = f"{run_dir}/links", f"{run_dir}/published", f"{run_dir}/work"
        self.publish = sinks.publish(self.published, ["id"], ["distance", "hits"], compact_every)

    def current(self, before: int | None = None) -> DataFrame:
        """``id, distance, hits`` of every vertex reached so far, or by the batches before one."""
        return sinks.latest_rows(self.spark, self.published, ["id"], ["distance", "hits"], FOUND, before)

    def _closer(self, links: DataFrame, new: DataFrame, known: DataFrame, folder: str) -> DataFrame:
        """``id`` and ``distance`` of the vertices that the new edges bring closer."""
        steps = []
        ends = new.join(known.select(F.col("id").alias("src"), "distance"), "src")
        while True:
            lowest = known.select("id", F.col("distance").alias("old"))
            for step in steps:
                lowest = lowest.unionByName(step.withColumnRenamed("distance", "old"))
            lowest = lowest.groupBy("id").agg(F.min("old").alias("old"))
            reached = ends.groupBy(F.col("dst").alias("id")).agg((F.min("distance") + 1).alias("distance")).where(F.col("distance") <= self.max_depth)
            watch = Observation(f"closer-{uuid.uuid4().hex}")
            closer = reached.join(lowest, "id", "left").where("old is null or distance < old").select("id", "distance").observe(watch, F.count(F.lit(1)).alias("n"))
            steps.append(self.spark.read.parquet(storage.write_step(closer, f"{folder}/step={len(steps)}")))
            if not watch.get["n"]:
                break
            ends = steps[-1].withColumnRenamed("id", "src").join(links, "src")
        every = steps[0]
        for step in steps[1:]:
            every = every.unionByName(step)
        return every.groupBy("id").agg(F.min("distance").alias("distance"))

    def take(self, lines: DataFrame, batch_id: int) -> None:
        """Add the edges of a batch of adjacency lines and publish the vertices that they change."""
        step = sinks.batch_step(self.links, batch_id)
        if storage.committed_attempt(self.spark, step) is None:
            storage.write_step(graph.edges(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies")), step)
        if storage.committed_attempt(self.spark, sinks.batch_step(self.published, batch_id)) is None:
            new = self.spark.read.schema(LINKS).parquet(storage.committed_attempt(self.spark, step))
            links = self.spark.read.schema(LINKS).parquet(*sinks.current_paths(self.spark, self.links, before=batch_id + 1))
            start = self.spark.createDataFrame([(self.source, 0, 0)], FOUND)
            known = self.current(before=batch_id).unionByName(start).groupBy("id").agg(F.min("distance").alias("distance"))
            closer = self._closer(links, new, known, f"{self.work}/{batch_id:09d}-{uuid.uuid4().hex}")
            now = known.unionByName(closer).groupBy("id").agg(F.min("distance").alias("distance"))
            led_to = closer.select(F.col("id").alias("src")).join(links, "src")
            touched = closer.select("id").union(led_to.select("dst")).union(new.select("dst")).union(start.select("id")).distinct()
            arriving = (links.join(touched.withColumnRenamed("id", "dst"), "dst", "left_semi")
                        .join(now.select(F.col("id").alias("src"), F.col("distance").alias("before")), "src")
                        .join(now.withColumnRenamed("id", "dst"), "dst").where("before = distance - 1")
                        .groupBy(F.col("dst").alias("id")).agg(F.sum("copies").alias("hits")))
            rows = now.join(touched, "id", "left_semi").join(arriving, "id", "left")
            self.publish(rows.select("id", "distance", F.coalesce("hits", F.lit(0)).alias("hits")), batch_id)
        sinks.compact(self.spark, self.links, batch_id, self.compact_every, lambda rows: rows.groupBy("src", "dst").agg(F.sum("copies").alias("copies")))


def run_distances(spark: SparkSession, adjacency: DataFrame, run_dir: str, source: int, max_depth: int, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Take all available adjacency lines of a stream and return the current distances."""
    state = Distances(spark, run_dir, source, max_depth, compact_every)
    query = (adjacency.writeStream.foreachBatch(state.take).option("checkpointLocation", f"{run_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state.current()
