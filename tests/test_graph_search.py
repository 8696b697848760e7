"""Searches from both ends and over arriving lines, against a plain search of the whole graph."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.operators import graph
from rillet.sources import tables
from tests.conftest import data_dir


def plain_search(edges, source, max_depth=10):
    """Distance and arriving edges of every vertex within reach."""
    out, found, level = defaultdict(list), {source: (0, 0)}, [source]
    for a, b in edges:
        out[a].append(b)
    for depth in range(1, max_depth + 1):
        hits = defaultdict(int)
        for a in level:
            for b in out[a]:
                if b not in found:
                    hits[b] += 1
        found.update({b: (depth, n) for b, n in hits.items()})
        level = list(hits)
    return found


def test_search_from_both_ends(spark, tmp_path):
    rng = random.Random(4)
    for case, (n, degree, depth) in enumerate([(12, 1, 10), (60, 1.5, 3), (200, 3, 10)]):
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(int(n * degree))]
        edge_df = spark.createDataFrame(edges, "src long, dst long")
        for pair in range(2):
            source, target = rng.randrange(n), rng.randrange(n) if pair else 0
            want = plain_search(edges, source, depth).get(target, (None, 0))
            row = graph.separation(edge_df, source, target, depth, str(tmp_path / f"{case}-{pair}")).first()
            assert tuple(row) == (source, target, *want)


def test_search_from_both_ends_visits_fewer_edges(spark, tmp_path):
    edge_df = graph.edges(tables.read_adjacency(spark, data_dir("sf0.1")))
    out = edge_df.groupBy(F.col("src").alias("id")).count().cache()
    into = edge_df.groupBy(F.col("dst").alias("id")).count().cache()
    edges_of = lambda levels, ends: sum(x.join(ends, "id").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0] for x in levels)
    far = graph.breadth_first(spark, edge_df, [5306], 10, str(tmp_path / "one"), resume=False).orderBy(F.desc("distance"), "id").first()
    row = graph.separation(edge_df, 5306, far.id, 10, str(tmp_path / "two")).first()
    assert (row.distance, row.hits) == (far.distance, far.hits)
    one = graph.breadth_first(spark, edge_df, [5306], 10, str(tmp_path / "three"), targets=[(5306, far.id)], resume=False).where(F.col("distance") < far.distance)
    sides = {side: [spark.read.parquet(str(p)) for p in sorted((tmp_path / "two").glob(f"{side}=*/*"))[:-1]] for side in ("from", "to")}
    two = edges_of(sides["from"], out) + edges_of(sides["to"], into) + edges_of([spark.createDataFrame([(5306,)], "id long")], out) + edges_of([spark.createDataFrame([(far.id,)], "id long")], into)
    assert two < edges_of([one], out) / 2
