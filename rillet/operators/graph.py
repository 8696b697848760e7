"""Graph operators over adjacency lists: edges, degrees and breadth-first search.

An adjacency line is ``(id, neighbors)``; every neighbor entry is a directed edge from ``id``.
Repeated entries, repeated lines and self references are separate edges, and edges are never
reversed.

Breadth-first search runs as a loop of DataFrame joins, one per level. The level's frontier is
joined to the edges (collapsed to distinct edges with copy counts and cached once; adaptive
execution broadcasts a small frontier), arrivals are counted per vertex, and
vertices seen at an earlier level are removed with an anti join. Each finished level is written
to a store folder, which cuts the lineage and lets a stopped search resume from its last level.
Several sources are searched at once by carrying the source id through every step.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators import storage

LEVEL_PREFIX = "level="
LEVEL_SCHEMA = "source long, id long, distance int, hits long"


def edges(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per neighbor entry; empty lines give none."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def degrees(adjacency: DataFrame) -> DataFrame:
    """Total neighbor entries per id over all its lines (0 for ids whose lines are empty)."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("long").alias("degree"))


def degree_histogram(adjacency: DataFrame) -> DataFrame:
    """How many ids have each degree, ordered by degree."""
    return (
        degrees(adjacency)
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
        .orderBy("degree")
    )


def _level_path(store: str, d: int) -> str:
    return f"{store.rstrip('/')}/{LEVEL_PREFIX}{d:04d}"


def _committed_levels(spark: SparkSession, store: str) -> list[str]:
    """Paths of the committed levels 0, 1, ... up to the first missing one."""
    paths = []
    while True:
        path = storage.committed_attempt(spark, _level_path(store, len(paths)))
        if path is None:
            return paths
        paths.append(path)


def _bind_store(spark: SparkSession, store: str, sources: list[int], edge_df: DataFrame) -> None:
    """Note in ``store`` which search it belongs to; a store of another search raises an error."""
    graph = edge_df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    mine = f"sources {sources}, edges {graph[0]}, digest {graph[1]}"
    step = f"{store.rstrip('/')}/search"
    known = storage.committed_attempt(spark, step)
    if known is None:
        storage.write_step(spark.createDataFrame([(mine,)], "search string"), step)
    elif (other := spark.read.parquet(known).first()[0]) != mine:
        raise ValueError(f"{store} holds another search ({other}), not this one ({mine})")


def breadth_first(spark: SparkSession, edge_df: DataFrame, sources: list[int], max_depth: int,
                  store: str, targets: list[tuple[int, int]] | None = None, resume: bool = True) -> DataFrame:
    """Least hop distance from each source to every vertex it reaches within ``max_depth``.

    Returns ``(source, id, distance, hits)``: ``hits`` counts the edges from vertices at
    ``distance - 1`` into the vertex (0 for the source itself). The search stops at an empty
    frontier or after ``max_depth`` levels. With ``targets`` (``(source, target)`` pairs), a source
    goes no further once all its targets are reached. Levels already committed in ``store`` are
    reused; a store that belongs to other sources or another graph raises an error. With ``resume`` off,
    ``store`` must be a new folder, and the graph isn't digested for later runs.

    The size of each new level is observed while it is written, so deciding whether to go on costs
    no extra pass over the data.
    """
    if max_depth < 0:
        raise ValueError("max_depth must be non-negative")
    source_ids = sorted(set(int(s) for s in sources))
    wanted = spark.createDataFrame(sorted(set((int(s), int(t)) for s, t in targets)), "source long, id long") if targets else None

    # Repeated edges collapse to one row with a copy count (a map-side combined aggregation), and
    # the result is cached in its own partitioning: hashing by source would pin a hub vertex's
    # whole out-list to one partition. A small frontier is broadcast against it; a large one is
    # sort-merge joined, with adaptive skew splitting for hubs.
    cached_edges = (
        edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        if resume:
            _bind_store(spark, store, source_ids, cached_edges)
        levels = _committed_levels(spark, store)
        if not levels:
            seed = spark.createDataFrame([(s, s, 0, 0) for s in source_ids], LEVEL_SCHEMA)
            levels = [storage.write_step(seed, _level_path(store, 0))]
        rows = spark.read.schema(LEVEL_SCHEMA).parquet(levels[-1]).count()
        while rows and len(levels) <= max_depth:
            d = len(levels)
            seen = spark.read.schema(LEVEL_SCHEMA).parquet(*levels).select("source", "id")
            frontier = spark.read.schema(LEVEL_SCHEMA).parquet(levels[-1]).select("source", F.col("id").alias("src"))
            if wanted is not None:
                open_sources = wanted.join(seen, ["source", "id"], "left_anti").select("source").distinct()
                frontier = frontier.join(open_sources, "source", "left_semi")
            arrivals = (
                frontier.join(cached_edges, "src")
                .groupBy("source", F.col("dst").alias("id"))
                .agg(F.sum("copies").cast("long").alias("hits"))
            )
            new = arrivals.join(seen, ["source", "id"], "left_anti").select(
                "source", "id", F.lit(d).alias("distance"), "hits"
            )
            watch = Observation(f"bfs-level-{d}-{uuid.uuid4().hex}")
            levels.append(storage.write_step(new.observe(watch, F.count(F.lit(1)).alias("rows")), _level_path(store, d)))
            rows = watch.get["rows"]
        return spark.read.schema(LEVEL_SCHEMA).parquet(*levels[: max_depth + 1])
    finally:
        cached_edges.unpersist()


def separation(edge_df: DataFrame, source: int, target: int, max_depth: int, store: str) -> DataFrame:
    """``source``, ``target``, the least ``distance`` between them, and ``hits``, the edges by which shortest paths reach the target.

    Two searches run towards each other, from the source along the edges and from the target against them.
    Each step extends the one with fewer vertices at its end, so neither grows as wide as a search that
    covers the whole distance. They meet in vertices halfway, from which the shortest paths are followed to
    the target's last edges. Beyond ``max_depth`` hops the distance is null and there are no hits. Steps are
    written to ``store``, a new folder.
    """
    spark, row = edge_df.sparkSession, "source long, target long, distance int, hits long"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], row)
    links = edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies")).persist(StorageLevel.MEMORY_AND_DISK)
    sides = {"from": ("src", "dst"), "to": ("dst", "src")}
    levels = {side: [spark.createDataFrame([(start,)], "id long")] for side, start in (("from", source), ("to", target))}
    sizes, met = {"from": 1, "to": 1}, 0

    def step(ids: DataFrame, side: str) -> DataFrame:
        near, far = sides[side]
        return ids.withColumnRenamed("id", near).join(links, near).select(F.col(far).alias("id")).distinct()

    try:
        for depth in range(max_depth):
            side = min(sizes, key=sizes.get)
            other = levels["to" if side == "from" else "from"][-1]
            new = step(levels[side][-1], side)
            for level in levels[side]:
                new = new.join(level, "id", "left_anti")
            watch = Observation(f"separation-{depth}-{uuid.uuid4().hex}")
            flagged = new.join(other.withColumn("met", F.lit(1)), "id", "left").observe(watch, F.count(F.lit(1)).alias("size"), F.count("met").alias("met"))
            levels[side].append(spark.read.parquet(storage.write_step(flagged.select("id"), f"{store}/{side}={len(levels[side])}")))
            sizes[side], met = watch.get["size"], watch.get["met"]
            if met or not sizes[side]:
                break
        if not met:
            return spark.createDataFrame([(source, target, None, 0)], row)
        ahead, back = levels["from"], levels["to"]
        on_path = ahead[-1].join(back[-1], "id", "left_semi") if len(back) > 1 else ahead[-2]
        for level in back[-2:0:-1]:
            on_path = step(on_path, "from").join(level, "id", "left_semi")
        hits = links.where(F.col("dst") == target).join(on_path.withColumnRenamed("id", "src"), "src").agg(F.sum("copies")).first()[0]
        return spark.createDataFrame([(source, target, len(ahead) + len(back) - 2, hits)], row)
    finally:
        links.unpersist()


def shortest_path(edge_df: DataFrame, levels: DataFrame, source: int, target: int, store: str) -> DataFrame:
    """``step`` and ``id`` of the vertices on the path from ``source`` to ``target`` with the fewest hops.

    ``levels`` is a search from ``source``. Of several paths, the one with the lowest id where they
    first differ wins. First the vertices that lie on any such path are marked from the target back;
    then the lowest marked neighbor is taken at each step. Marked vertices are written to ``store``, and
    only the path itself reaches the driver.
    """
    spark = edge_df.sparkSession
    end = levels.where(F.col("id") == target).select("distance").first()
    if end is None:
        return spark.createDataFrame([], "step int, id long")
    marked = [spark.createDataFrame([(target,)], "id long")]
    for d in range(end.distance - 1, 0, -1):
        before = edge_df.join(marked[0].withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id")).distinct()
        on_path = before.join(levels.where(F.col("distance") == d), "id", "left_semi")
        marked.insert(0, spark.read.parquet(storage.write_step(on_path, f"{store}/marked={d}")))
    path = [source]
    for on_path in marked[:end.distance]:
        step = edge_df.where(F.col("src") == path[-1]).join(on_path.withColumnRenamed("id", "dst"), "dst").agg(F.min("dst"))
        path.append(step.first()[0])
    return spark.createDataFrame(list(enumerate(path)), "step int, id long")


def influence(edge_df: DataFrame, store: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``id`` and ``influence``: the share of time a reader spends at a vertex who follows edges at
    random and, with probability ``1 - damping`` or where no edge leads on, starts anywhere.

    Repeated edges count each time. Every round is stored, so a lost executor repeats one round. The
    last one changes no vertex by more than ``tolerance`` of its influence.
    """
    spark = edge_df.sparkSession
    # Edges stay where their source is, and each round brings only the vertices' influence to them.
    links = (edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        out = links.groupBy(F.col("src").alias("id")).agg(F.sum("copies").alias("out"))
        vertices = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(out.hint("shuffle_merge"), "id", "left")
        n = vertices.count()
        ranks = spark.read.parquet(storage.write_step(vertices.withColumn("influence", F.lit(1.0 / max(n, 1))), f"{store}/round=0"))
        number, change = 0, 1.0
        while n and change > tolerance:
            number += 1
            lost = ranks.agg(F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("influence"))), F.lit(0.0))).first()[0]
            # Vertices have no size bound, so they are never gathered and sent to every task.
            given = (links.join(ranks.hint("shuffle_merge").select(F.col("id").alias("src"), (F.col("influence") / F.col("out")).alias("each")), "src")
                     .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("each") * F.col("copies")).alias("given")))
            new = F.lit((1 - damping + damping * lost) / n) + damping * F.coalesce(F.col("given"), F.lit(0.0))
            watch = Observation(f"influence-{number}-{uuid.uuid4().hex}")
            step = (ranks.join(given.hint("shuffle_merge"), "id", "left").select("id", "out", new.alias("influence"), F.abs(1 - F.col("influence") / new).alias("moved"))
                    .observe(watch, F.max("moved").alias("change")).drop("moved"))
            ranks = spark.read.parquet(storage.write_step(step, f"{store}/round={number}"))
            change = watch.get["change"]
        return ranks.select("id", "influence")
    finally:
        links.unpersist()
