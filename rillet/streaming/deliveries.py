"""Jobs that take a table of deliveries one delivery at a time, in order.

A stream brings what has arrived since the last run, which may be many deliveries. One pass sorts them into
a folder for each, and the result of each is stored under its number before the next one is taken. A
delivery that has a stored result is never taken again, so a stopped job goes on with the first one that
has none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators import storage
from rillet.sources import tables
from rillet.streaming import jobs, sinks

HOUR_S = 3600
RATING = ["user_id", "item_id", "rating", "epoch_s"]
HOURS_SCHEMA = "hour long, item_id long, n long, latest long"


def sorted_in(deliveries: DataFrame, store: str) -> dict[int, str]:
    """Write deliveries that ``store`` lacks to a folder each, and return the folders of all by number."""
    spark = deliveries.sparkSession

    def known() -> dict[int, str]:
        runs = [storage.committed_attempt(spark, f"{store}/{run}") for run in storage.subfolders(spark, store)]  # each run adds one
        return {int(name.split("=")[1]): f"{run}/{name}" for run in runs if run for name in storage.subfolders(spark, run)}

    before = known()
    new = deliveries.where(F.col("delivery_no") > max(before)) if before else deliveries.where("delivery_no is not null")
    rows = new.withColumn("delivery", F.col("delivery_no")).repartitionByRange("delivery", "user_id", "item_id")
    storage.write_step(rows, f"{store}/run-{len(storage.subfolders(spark, store)):06d}", ["delivery"])
    return dict(sorted(known().items()))


def take_each(spark: SparkSession, folder: str, run_dir: str, take: Callable[[DataFrame, int], None]) -> None:
    """Call ``take`` with the rows and the number of each delivery of ``folder``, one after the other.

    ``take`` must store its result under the number and do nothing where there is one.
    """
    def batch(rows: DataFrame, _: int) -> None:
        for number, path in sorted_in(rows, f"{run_dir}/arrivals").items():
            take(rows.sparkSession.read.schema(tables.SCHEMAS["rating_deliveries"]).parquet(path), number)

    query = (jobs.stream_table(spark, folder, "rating_deliveries").writeStream.foreachBatch(batch)
             .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def closed_hours(spark: SparkSession, folder: str, run_dir: str, delay_s: int, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Rows per item and hour of rating, each hour counted until it closes.

    After a delivery, every hour closes that ends ``delay_s`` or more before the latest rating so far. Rows of
    hours that earlier deliveries closed are dropped. Only open hours are kept for the next delivery; among them
    is always that of the latest rating, which tells what is closed.
    """
    counts, published = f"{run_dir}/counts", f"{run_dir}/published"
    publish = sinks.publish(published, compact_every=compact_every)

    latest: dict[int, int | None] = {}  # by delivery, as far as this run has seen it
    ends = F.col("hour") + HOUR_S

    def counted(number: int | None) -> tuple[DataFrame, int | None]:
        """What was counted up to a delivery, and the second up to which hours have closed."""
        if number is None:
            return spark.createDataFrame([], HOURS_SCHEMA), None
        rows = spark.read.schema(HOURS_SCHEMA).parquet(storage.committed_attempt(spark, sinks.batch_step(counts, number)))
        if number not in latest:
            latest[number] = rows.agg(F.max("latest")).first()[0]
        return rows, None if latest[number] is None else latest[number] - delay_s

    def take(rows: DataFrame, number: int) -> None:
        step = sinks.batch_step(counts, number)
        if storage.committed_attempt(spark, step) is None:
            numbers = [int(name.split("-")[1]) for name in storage.subfolders(spark, counts)]
            before, closed = counted(max((n for n in numbers if n < number), default=None))
            new = rows.where("epoch_s is not null").select((F.col("epoch_s") - F.pmod("epoch_s", F.lit(HOUR_S))).alias("hour"), "item_id", F.lit(1).cast("long").alias("n"), F.col("epoch_s").alias("latest"))
            still_open = before.unionByName(new) if closed is None else before.unionByName(new).where(ends > closed)
            watch = Observation(f"latest-{uuid.uuid4().hex}")
            storage.write_step(still_open.groupBy("hour", "item_id").agg(F.sum("n").alias("n"), F.max("latest").alias("latest")).observe(watch, F.max("latest").alias("latest")), step)
            latest[number] = watch.get["latest"]
        hours, closed = counted(number)
        due = hours.where(F.lit(False) if closed is None else ends <= closed)
        publish(due.select(F.timestamp_seconds("hour").alias("window_start"), F.timestamp_seconds(ends).alias("window_end"), "item_id", "n"), number)

    take_each(spark, folder, run_dir, take)
    return sinks.all_rows(spark, published, "window_start timestamp, window_end timestamp, item_id long, n long")


def without_close_copies(spark: SparkSession, folder: str, run_dir: str, span: int, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Each rating once, if its copies arrive at most ``span`` deliveries after the first one.

    What the last ``span`` deliveries published is all that a new one is compared with; nulls equal nulls.
    """
    published = f"{run_dir}/published"
    publish = sinks.publish(published, compact_every=compact_every)

    def take(rows: DataFrame, number: int) -> None:
        new = rows.select(*RATING).distinct()
        near = [p for n in range(max(number - span, 0), number) if (p := storage.committed_attempt(spark, sinks.batch_step(published, n)))]
        if near:
            old = spark.read.parquet(*near).select(*[F.col(c).alias(f"old_{c}") for c in RATING])
            # Deliveries have no size bound, so none is gathered and sent to every task.
            new = new.join(old.hint("shuffle_merge"), [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in RATING], "left_anti")
        publish(new, number)

    take_each(spark, folder, run_dir, take)
    return sinks.all_rows(spark, published, tables.RATINGS_SCHEMA)
