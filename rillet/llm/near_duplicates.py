"""Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Texts with equal shingle sets collapse first. The others get MinHash signatures, cut into the labels
of an LSH forest: in each tree, documents with a common label prefix are candidates. The prefix starts
long and is shortened until pairs at the threshold meet with the target recall. Every candidate pair
is then verified on whole texts.

Large groups that share members form a family, in which every text is compared with every other one.
A family is cut into blocks, and each two blocks meet in a task of their own. It counts the shingles
that their texts share by a matrix product and returns a row for each text, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import read_table, window_hashes, word_hashes
from rillet.session import run_folder

SHINGLE = 5
TREES, MAX_DEPTH = 20, 8
#: Groups of up to this many different texts form all their pairs.
SMALL_GROUP = 16
#: Shingles in a block of a family: at least, and at most on average. In between a family has FAMILY_BLOCKS.
LEAST_BLOCK, MOST_BLOCK, FAMILY_BLOCKS = 1 << 13, 1 << 20, 16
#: What a text counts for besides its shingles, so that a block holds a few thousand short texts.
TEXT_WEIGHT = 1 << 8
#: Different shingles, and texts, in a matrix of a comparison.
COLUMNS, ROWS = 1 << 12, 1 << 10
#: Shingles that a task hashes at once.
AT_ONCE = 1 << 19
NO_ID = -(1 << 63)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest label prefix by which a pair at the threshold meets in some tree often enough."""
    for depth in range(MAX_DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def shingles(text: str | None) -> np.ndarray:
    """Ascending hashes of the different shingles; a text of fewer words is one shingle."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with words: a digest of its shingle set and its forest labels, two bytes a value."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, TREES * MAX_DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, TREES * MAX_DEPTH, np.uint32)

    def signed(keys: list[tuple[int, int]], sets: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum([0, *map(len, sets)])[:-1]
        mixed = _mixed(np.concatenate(sets))
        digests = np.stack([np.add.reduceat(mixed, starts), np.add.reduceat(_mixed(mixed + np.uint64(1)), starts)], 1)
        small = (mixed >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(small * a + b, starts) for a, b in zip(factors, offsets)], 1).astype("<u2")
        return pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
            pa.array([d.tobytes() for d in digests], pa.binary()), pa.array([x.tobytes() for x in least], pa.binary())], names=["doc_id", "text_hash", "node", "labels"])

    keys, sets, held = [], [], 0
    for batch in batches:
        for doc_id, text_hash, text in zip(*(batch.column(c) for c in ("doc_id", "text_hash", "text"))):
            found = shingles(text.as_py())
            if len(found):
                keys.append((doc_id.as_py(), text_hash.as_py())), sets.append(found)
                held += len(found)
            if held >= AT_ONCE:
                yield signed(keys, sets)
                keys, sets, held = [], [], 0
    if sets:
        yield signed(keys, sets)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([shingles(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())], names=["node", "shingles"])


def _similar(threshold: float):
    """Whether two packed shingle sets reach the threshold."""
    def similar(a: bytes, b: bytes) -> bool:
        small, large = sorted((np.frombuffer(x, np.uint64) for x in (a, b)), key=len)
        if len(small) < threshold * len(large):
            return False
        at = np.searchsorted(large, small)
        common = np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)
        return common >= threshold * (len(small) + len(large) - common) - 1e-9

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array([similar(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column("set_a"), batch.column("set_b"))], pa.bool_()))
    return run


class _Steps:
    """Tables written to the session's checkpoint folder, so that no later step repeats earlier ones."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.n = spark, run_folder(spark, "near_duplicates"), 0

    def store(self, table: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    flat = [np.concatenate(x) for x in (left, right)]
    owners = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (left, right)]
    shared = np.intersect1d(*flat)
    common = np.zeros((len(left), len(right)), np.int64)
    places = [np.searchsorted(shared, x) for x in flat]
    known = [np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == x) if len(shared) else at[:0] for at, x in zip(places, flat)]
    order = [k[np.argsort(at[k], kind="stable")] for at, k in zip(places, known)]
    for start in range(0, len(shared), COLUMNS):
        sides = []
        for sets, at, owner, rows in zip((left, right), places, owners, order):
            part = rows[slice(*np.searchsorted(at[rows], [start, start + COLUMNS]))]
            side = np.zeros((len(sets), min(COLUMNS, len(shared) - start)), np.float32)
            side[owner[part], at[part] - start] = 1
            sides.append(side)
        common += (sides[0] @ sides[1].T).astype(np.int64)
    return common


def _compared(threshold: float):
    """For each text of two blocks: its links to the other block, and the first text they connect it to."""
    def run(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key[1:])
        nodes, blocks = cell.column("node").to_pylist(), cell.column("block").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in cell.column("shingles").to_pylist()]
        sizes, n_links, root = np.array([len(x) for x in sets]), np.zeros(len(sets), np.int64), np.arange(len(sets))
        left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        links = []
        parts = [[side[k:k + ROWS] for k in range(0, len(side), ROWS)] for side in (left, right)]
        for rows in parts[0]:
            for others in parts[1]:
                common = _common([sets[k] for k in rows], [sets[k] for k in others])
                linked = common >= threshold * (sizes[rows][:, None] + sizes[others] - common) - 1e-9
                linked &= rows[:, None] != others
                n_links[rows] += linked.sum(1)
                if low != high:
                    n_links[others] += linked.sum(0)
                links.append((rows, others, linked))
        before = None
        while before is None or (before != root).any():
            before = root.copy()
            for rows, others, linked in links:
                root[rows] = np.minimum(root[rows], np.where(linked, root[others], len(root)).min(1))
                root[others] = np.minimum(root[others], np.where(linked, root[rows][:, None], len(root)).min(0))
        return pa.table({"a": pa.array(nodes, pa.binary()), "b": pa.array([nodes[k] for k in root], pa.binary()), "n": pa.array(n_links)})
    return run


def family_links(members: DataFrame, threshold: float) -> DataFrame:
    """For ``members`` (``node``, ``family``, ``shingles``): rows ``a``, ``b``, ``n``.

    The ``n`` of a text ``a`` add up to its links, and the pairs ``a``, ``b`` connect what the links connect.
    """
    weight = F.sum(F.length("shingles") / 8 + TEXT_WEIGHT)
    blocks = F.ceil(weight / F.greatest(F.lit(LEAST_BLOCK), F.least(F.lit(MOST_BLOCK), weight / FAMILY_BLOCKS)))
    sizes = members.groupBy("family").agg(blocks.cast("int").alias("blocks"))
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cells = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (cells.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "shingles")
            .groupBy("family", "low", "high").applyInArrow(_compared(threshold), "a binary, b binary, n long"))


def candidates(nodes: DataFrame, depth: int, steps: _Steps) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` that share a label prefix of ``depth`` values in a small group of some tree,
    and the members ``b`` of large groups with the group's first node ``a``."""
    prefixes = F.array(*[F.substring("labels", 2 * MAX_DEPTH * t + 1, 2 * depth) for t in range(TREES)])
    rows = nodes.select("node", F.posexplode(prefixes).alias("tree", "prefix"))
    sizes = rows.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.min("node").alias("first")).where(F.col("n") > 1)
    rows = steps.store(rows.join(sizes, ["tree", "prefix"]))
    small, large = rows.where(F.col("n") <= SMALL_GROUP), rows.where(F.col("n") > SMALL_GROUP)
    other = small.select("tree", "prefix", F.col("node").alias("b"))
    pairs = small.select("tree", "prefix", F.col("node").alias("a")).join(other, ["tree", "prefix"]).where("a < b").select("a", "b")
    return pairs.distinct(), large.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()


def components(links: DataFrame, steps: _Steps) -> DataFrame:
    """``node`` and ``root``, the least node that the links ``a``, ``b`` connect it to.

    In each round a node takes the least root among its neighbours' and then that node's own root, so
    chains shorten by doubling. Only the number of changes comes back to the driver.
    """
    edges = steps.store(links.select("a", "b").union(links.select("b", "a")))
    roots = steps.store(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = (edges.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("least")))
        closer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "least").alias("root"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = steps.store(closer.join(up, "root", "left").select("node", "old", F.least("root", F.coalesce("next", "root")).alias("root")))
        roots = found.select("node", "root")
        if found.where("old <> root").isEmpty():
            return roots


def _key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The class of near-duplicates of each row of ``docs``.

    Returns ``doc_id``, ``text_hash`` (tells apart texts that share an id), ``class_id`` (the smallest
    ``doc_id`` of the class), ``is_first`` (whether this is the class's first document),
    ``n_copies`` (documents with an equal shingle set, itself included) and ``n_links`` (how many other
    texts are similar to its own). Links join classes transitively. A text without words is alone in
    its class.
    """
    steps = _Steps(docs.sparkSession)
    signed = steps.store(docs.select(*_key(), "text").mapInArrow(_signatures, "doc_id long, text_hash long, node binary, labels binary"))
    nodes = steps.store(signed.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("n_copies"), F.min("labels").alias("labels")))
    pairs, ties = candidates(nodes, prefix_length(threshold, recall), steps)
    families = components(ties, steps).withColumnRenamed("root", "family")
    family = lambda name: families.select(F.col("node").alias(name), F.col("family").alias(f"family_{name}"))
    pairs = steps.store(pairs.join(family("a"), "a", "left").join(family("b"), "b", "left").where(F.coalesce(F.col("family_a") != F.col("family_b"), F.lit(True))).select("a", "b"))
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(families.select("node")).distinct().join(nodes, "node").select("node", "first.*")
    sets = steps.store(docs.select(*_key(), "text").join(wanted.hint("merge"), ["doc_id", "text_hash"]).select("node", "text")
                       .mapInArrow(_sets, "node binary, shingles binary"))
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    links = steps.store(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(threshold), "a binary, b binary"))
    within = steps.store(family_links(sets.join(families, "node"), threshold))
    roots = components(links.union(within.where("a <> b").select("a", "b").distinct()), steps)
    ends = links.select("a", F.lit(1).alias("n")).union(links.select("b", F.lit(1))).union(within.select("a", "n"))
    counts = ends.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    placed = nodes.select("node", "first", "n_copies").join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = placed.groupBy("root").agg(F.min("first").alias("head"))
    classes = signed.select("doc_id", "text_hash", "node").distinct().join(placed.join(heads, "root"), "node")
    own = F.struct("doc_id", "text_hash")
    shown = lambda c: F.when(c != NO_ID, c)
    return (docs.select(*_key()).join(classes, ["doc_id", "text_hash"], "left").withColumn("head", F.coalesce("head", own))
            .select(shown(F.col("doc_id")).alias("doc_id"), "text_hash", shown(F.col("head.doc_id")).alias("class_id"), (F.col("head") == own).alias("is_first"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one row for each class of near-duplicates, its first document; all columns stay."""
    first = near_duplicates(docs, threshold, recall).where("is_first").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_hash")
    rows = docs.select(F.struct("*").alias("row"), *_key())
    return rows.join(first, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its class of near-duplicates, and how many copies and links its text has."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "n_copies")
