"""Cut out passages that already occur earlier in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Spark groups equal hashes, the
first window of each group (smallest ``doc_id``, then earliest start) stays, and the words that
later windows cover are removed. Overlapping windows merge into maximal intervals.

Hashes travel in packed blocks, one for each bucket of hash values, so the shuffle carries about
nine bytes a word. A task that meets a window many times sends it once and passes its own later
copies on under random buckets, so a passage found in a third of all documents stays small in the
bucket that judges it. A hash has 64 bits beside the bucket's own, so its width grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import BASES, joined_words, read_table, window_hashes, word_hashes

#: Windows that a task gathers before it sends them, and windows that a bucket holds on average.
CHUNK = 1 << 20
BUCKET = 1 << 21
#: Repeated ids, up to which they are sent to every task.
FEW_IDS = 1 << 20
#: Rows without an id count as coming first.
NO_ID = -(1 << 63)


def pack(values: np.ndarray) -> bytes:
    """Ascending or repetitive integers as compressed differences."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel().cumsum()


def _packed(keys: np.ndarray, ids: np.ndarray, versions: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> list[tuple]:
    """One packed row for each key; the order within a key stays."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1)) if len(keys) else [0]
    return [(int(keys[rows[0]]), pack(ids[rows]), pack(versions[rows]), pack(places[rows]), None if hashes is None else hashes[rows].tobytes())
            for rows in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:]))]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"key": pa.int64(), "ids": pa.binary(), "versions": pa.binary(), "places": pa.binary(), "hashes": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], names=list(types))


def _firsts(ids: np.ndarray, versions: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first place of each hash, and of the later places; the input is in text order."""
    order = np.argsort(hashes, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = hashes[order[1:]] != hashes[order[:-1]]
    origin = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    moved = (ids[order] != ids[origin]) | (versions[order] != versions[origin]) | (places[order] != places[origin])
    return np.sort(order[first]), np.sort(order[moved])


def _buckets(values: np.ndarray, n: int) -> np.ndarray:
    """Buckets 0 to n - 1, by the upper half of 64-bit hashes."""
    return ((values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _blocks(size: int, buckets: int):
    """Arrow batches of (doc_id, version, text) to blocks of window hashes, by bucket."""
    def blocks_of(docs: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        docs.sort(key=lambda d: d[:2])
        counts = [len(d[2]) - size + 1 for d in docs]
        ids, versions = (np.repeat(np.array([d[k] for d in docs], np.int64), counts) for k in (0, 1))
        places = np.concatenate([np.arange(n) for n in counts])
        hashes = np.concatenate([window_hashes(d[2], size) for d in docs])
        bucket = _buckets(np.concatenate([window_hashes(d[2], size, BASES[1]) for d in docs]), buckets)
        first, later = _firsts(ids, versions, places, hashes)
        own = np.full(len(later), int(hashes[0] % np.uint64(buckets)))  # any bucket, another for each chunk
        return _batch(_packed(bucket[first], ids[first], versions[first], places[first], hashes[first]) + _packed(own, ids[later], versions[later], places[later]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held = [], 0
        for batch in batches:
            for doc_id, version, text in zip(*(batch.column(c) for c in ("doc_id", "version", "text"))):
                words = word_hashes(text.as_py())
                if len(words) >= size:
                    docs.append((doc_id.as_py(), version.as_py(), words))
                    held += len(words)
                if held >= CHUNK:
                    yield blocks_of(docs)
                    docs, held = [], 0
        if docs:
            yield blocks_of(docs)
    return run


def _later(parts: int):
    """The places in one bucket whose window also starts earlier, packed by document part."""
    def run(blocks: pa.Table) -> pa.Table:
        rows = blocks.select(["ids", "versions", "places", "hashes"]).to_pylist()
        places_of = lambda r: [unpack(r[c]) for c in ("ids", "versions", "places")]
        found = [places_of(r) for r in rows if r["hashes"] is None]
        if new := [(*places_of(r), np.frombuffer(r["hashes"], np.uint64)) for r in rows if r["hashes"] is not None]:
            *new, hashes = (np.concatenate(x) for x in zip(*new))
            order = np.lexsort(new[::-1])
            new = [x[order] for x in new]
            later = _firsts(*new, hashes[order])[1]
            found.append([x[later] for x in new])
        found = [np.concatenate(x) for x in zip(*found)]
        order = np.lexsort(found[::-1])
        ids, versions, places = (x[order] for x in found)
        mixed = ids.view(np.uint64) * np.uint64(BASES[0]) + versions.view(np.uint64) * np.uint64(BASES[1])
        return pa.Table.from_batches([_batch(_packed(_buckets(mixed, parts), ids, versions, places))])
    return run


def _by_document(blocks: pa.Table) -> pa.Table:
    """One row for each document of a part, with all places whose window also starts earlier."""
    found = [np.concatenate([unpack(x) for x in blocks[c].to_pylist()]) for c in ("ids", "versions", "places")]
    order = np.lexsort(found[::-1])
    ids, versions, places = (x[order] for x in found)
    cuts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])][:len(ids)])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(ids)].astype(np.int32)), pa.array(places))
    return pa.table({"doc_id": pa.array(ids[cuts]), "version": pa.array(versions[cuts]), "places": lists})


def _cut(size: int):
    """Texts without the words that the listed windows cover, and the numbers of words."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True

    def cut(text: str | None, places) -> tuple[str | None, int, int]:
        data = text.encode("utf-8", "replace") if text else b""
        if places is None:
            return text, len(data.split()), 0
        starts = np.asarray(places)
        word = ~space[np.frombuffer(data, np.uint8)]
        begins = np.flatnonzero(word & ~np.r_[False, word[:-1]])
        depth = np.zeros(len(begins) + 1, np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + size, -1)
        gone = depth[:-1].cumsum() > 0
        if not gone.any():
            return text, len(begins), 0
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
        bounds = np.r_[begins, len(data)][edges]
        kept = b"".join(data[a:b] for a, b in zip(np.r_[0, bounds[1::2]], np.r_[bounds[::2], len(data)]))
        return kept.decode(), len(begins), int(gone.sum())

    @F.pandas_udf("text string, n_words long, n_removed long")
    def udf(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*x) for x in zip(texts, places)], columns=["text", "n_words", "n_removed"])
    return udf.asNondeterministic()  # else a filter on the result cuts every text once more, in another process


def with_versions(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``version`` that tells apart the texts of an id: their hash, or 0 if the id has one text.

    ``docs`` has ``doc_id``, ``NO_ID`` for none, and ``text``. Zeros take no room in packed blocks.
    """
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most")).where("least <> most and doc_id <> %d" % NO_ID).select("doc_id", F.lit(True).alias("shared"))
    n_shared = shared.limit(FEW_IDS + 1).count()
    if n_shared:
        docs = docs.join(F.broadcast(shared) if n_shared <= FEW_IDS else shared, "doc_id", "left")
    alone = (F.col("doc_id") != NO_ID) & (F.col("shared").isNull() if n_shared else F.lit(True))
    return docs.withColumn("version", F.when(alone, F.lit(0)).otherwise(text)).drop("shared")


def without_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_words`` and ``n_removed`` in a column ``passages``.

    All columns of ``docs`` stay, whatever their names; one named ``passages`` is replaced. White
    space around kept words is unchanged, and so is a text that loses no word. A null text has no
    words and stays null. Texts of fewer than ``size`` words lose none. Of equal windows the one
    with the smallest ``doc_id`` and the earliest start stays; rows without an id count as first.
    Rows that repeat an id and its text are one document and keep the same words.
    """
    n_chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, n_chars // (6 * BUCKET))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = with_versions(docs.select(F.struct("*").alias("row"), doc_id.alias("doc_id"), "text"))
    packed = "key long, ids binary, versions binary, places binary, hashes binary"
    later = (rows.select("doc_id", "version", "text").mapInArrow(_blocks(size, buckets), packed)
             .groupBy("key").applyInArrow(_later(buckets), packed)
             .groupBy("key").applyInArrow(_by_document, "doc_id long, version long, places array<long>"))
    cut = _cut(size)(F.col("row.text"), "places")
    kept = [F.col("cut.text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "passages"]
    return (rows.drop("text").join(later, ["doc_id", "version"], "left").select("row", cut.alias("cut"))
            .select(*kept, F.struct("cut.n_words", "cut.n_removed").alias("passages")))


def cut_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` without the passages that an earlier one has, and without texts of which nothing is left.

    A column ``n_chars`` follows the new text; all other columns stay.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    left = without_repeated_passages(rows, size).where("passages.n_removed = 0 or passages.n_removed < passages.n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage of 20 words, and a digest of the rest."""
    docs = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.coalesce(joined_words(F.col("text")), F.lit(""))
    return docs.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
