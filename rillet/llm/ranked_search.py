"""Find the documents that match each query text best, by weighted terms and exactly.

A first pass counts documents and terms, a second one scores. Each task keeps the ``k`` best documents of
every query and searches two trees at once: one over the queries, one over a slice of documents. A node
holds the largest value of each term below it, so the product of two nodes bounds every score between
them. Where it stays below the weakest ``k``-th score of the node's queries, the pair is skipped whole.
The best of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.words import read_table

#: Queries searched in one pass over the documents, and values in a slice of documents.
QUERIES_AT_ONCE = 1 << 10
SLICE_VALUES = 1 << 22
#: Nodes below a node.
FAN = 8
#: Saturation and length share of the term frequency, in thousandths and hundredths: 8 * m = 1000 * 0.8 * m / 100.
LENGTH_SHARE = 75
#: Rows without an id count as having the smallest.
NO_ID = -(1 << 63)

#: ASCII letters in lower case and digits; other ASCII characters separate terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The maximal runs of ASCII letters, digits and other characters than ASCII ones, A to Z lower-cased."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split() if text else []


def _counts(vocabulary: dict[bytes, int]):
    """How many documents hold each term; under -1 those with any term, under -2 all their terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                words = terms(text.as_py())
                documents, length = documents + bool(words), length + len(words)
                known = set(map(vocabulary.get, words)) - {None}
                held[np.fromiter(known, np.int64, len(known))] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, -2, some]), pa.array(np.r_[documents, length, held[some]])], names=["term", "n"])
    return run


class Tree:
    """Rows and, level by level, the maxima of ``FAN`` neighbours; columns of ``levels[k]`` are nodes.

    Neighbours share the term of their largest value, which keeps the maxima tight.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray | float = 1.0):
        self.order = np.lexsort((rows.sum(1), (rows * weights).argmax(1))) if rows.size else np.arange(len(rows))
        self.levels = [np.ascontiguousarray(rows[self.order].T)]
        while self.levels[-1].shape[1] > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FAN), axis=1))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level down."""
        found = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return found[found < self.levels[level - 1].shape[1]]


class Search:
    """The ``k`` best documents so far of each query, a list of term numbers."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, k: int):
        rows = np.zeros((len(queries), len(weights)))
        for row, query in zip(rows, queries):
            np.add.at(row, query, 1)
        self.k, self.tree = k, Tree(rows, weights)
        self.nodes = [[(at := np.flatnonzero(node), node[at]) for node in level.T] for level in self.tree.levels]
        self.scores = [np.empty(0, np.int64) for _ in queries]
        self.ids = [np.empty(0, np.int64) for _ in queries]
        self.weakest = np.ones(len(queries))  # a score of 0 is no match

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search a slice of documents, given the value of each term (columns) in each."""
        documents = Tree(values)
        self._visit(len(self.tree.levels) - 1, 0, documents, len(documents.levels) - 1, np.zeros(1, np.int64), ids[documents.order])

    def _visit(self, level: int, node: int, documents: Tree, height: int, near: np.ndarray, ids: np.ndarray) -> None:
        at, counts = self.nodes[level][node]
        span = FAN ** level
        bound = counts @ documents.levels[height][np.ix_(at, near)]
        good = bound >= self.weakest[node * span:(node + 1) * span].min()
        near = near[good]
        if not len(near):
            return
        if level == height == 0:
            self._keep(node, bound[good].astype(np.int64), ids[near])
            return
        if height:
            near = documents.below(height, near)
        for child in self.tree.below(level, np.array([node])) if level else [node]:
            self._visit(max(level - 1, 0), int(child), documents, max(height - 1, 0), near, ids)

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[query], scores], np.r_[self.ids[query], ids]
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.weakest[query] = scores[best[-1]]

    def best(self) -> pa.RecordBatch:
        query = np.repeat(self.tree.order, [len(s) for s in self.scores])
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.scores))], names=["query", "doc_id", "score"])


def _matches(vocabulary: dict[bytes, int], queries: list[list[int]], held: dict[int, int], k: int):
    """The ``k`` best documents of a task for each query."""
    n_docs, n_terms = held.get(-1, 0), held.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    rows = max(FAN, SLICE_VALUES // len(vocabulary))

    def values(texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(vocabulary)))
        for row, words in zip(found, map(terms, texts)):
            known = [t for t in map(vocabulary.get, words) if t is not None]
            if known:
                term, tf = np.unique(known, return_counts=True)
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * len(words) * n_docs // n_terms
                row[term] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        return found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, weights, k)
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                search.add(np.asarray(part.column("doc_id")), values(part.column("text").to_pylist()))
        yield search.best()
    return run


def _top(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Equal scores rank by
    ascending ``doc_id``, rows without one first. Repeated documents are ranked one by one; repeated rows of
    ``queries`` count once, and different texts of one ``item_id`` are searched as one text. A null text has
    no terms. Queries are read in blocks of ``QUERIES_AT_ONCE``; each block passes over all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    items = queries.select("item_id", "text").distinct().groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).toLocalIterator()
    found = []
    while block := list(islice(items, QUERIES_AT_ONCE)):
        vocabulary: dict[bytes, int] = {}
        numbers = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms(r.text)] for r in block]
        if not vocabulary:
            continue
        held = {r.term: r.n for r in rows.select("text").mapInArrow(_counts(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        best = rows.mapInArrow(_matches(vocabulary, numbers, held, k), "query long, doc_id long, score long")
        best = _top(best.withColumn("part", F.spark_partition_id() % 256), ["query", "part"], k)  # no query's rows all meet at once
        ids = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(block)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found.append(_top(best, ["query"], k).join(F.broadcast(ids), "query"))
    if not found:
        return queries.limit(0).select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
