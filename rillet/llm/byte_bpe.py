"""Byte-level BPE encoding and decoding as relational queries inside each partition.

A task cuts its texts into pieces with the tokenizer's split pattern. The different pieces it has not
met lately become rows (word, position, token), and a recursive DuckDB query joins neighbours with the
merge table and contracts each word's leftmost pair of least rank until none is left. Decoding joins
the ids with the vocabulary and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.words import read_table

#: The split pattern; white space is named by its property, as the modules' ``\s`` differ.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of text handled at once, pieces of a longer one and tokens in one query, words in one, and pieces that a process remembers.
SLICE_BYTES = 1 << 20
PIECES_AT_ONCE = 1 << 18
TOKENS_AT_ONCE = 1 << 19
WORDS_AT_ONCE = 10_000
REMEMBERED = 1_000_000
#: Longer pieces are contracted with a queue: their rows times steps grow with the square of the length.
LONG_PIECE = 256

#: A place is the word's number and a 20-bit position. Every word ends with a row of token -1, which
#: merges with nothing. A word without a further merge is marked as done and leaves the recursion.
ENCODE = """
WITH RECURSIVE tokens(place, id, done) AS (
    SELECT place, id, false FROM bytes
    UNION ALL
    SELECT t.place, CASE WHEN t.place = best.place THEN best.merged ELSE t.id END, best.word IS NULL
    FROM tokens t LEFT JOIN (
        SELECT word, (min(pair) >> 20)::INT AS merged, (word << 20) | (min(pair) & 1048575) AS place, arg_min(next_place, pair) AS gone
        FROM (SELECT p.place >> 20 AS word, (m.merged::BIGINT << 20) | (p.place & 1048575) AS pair, next_place
              FROM (SELECT place, id, lead(id) OVER (ORDER BY place) AS next_id, lead(place) OVER (ORDER BY place) AS next_place
                    FROM tokens WHERE NOT done) p
              JOIN merges m ON m.first = p.id AND m.second = p.next_id)
        GROUP BY word) best ON t.place >> 20 = best.word
    WHERE NOT t.done AND t.place IS DISTINCT FROM best.gone)
SELECT place >> 20 AS word, id FROM tokens WHERE done AND id >= 0 ORDER BY place
"""
DECODE = """
SELECT t.doc, unhex(string_agg(v.hex, '' ORDER BY t.position)) AS text
FROM ids t JOIN vocabulary v USING (id) GROUP BY t.doc ORDER BY t.doc
"""


class BytePairs:
    """Encodes and decodes with one list of ranks, the lines ``base64(token) rank`` of a file."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], r) for t, r in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        self.merges = {(a, b): r for a, b, r in merges}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": tempfile.gettempdir()})
        self._load("merges", pa.table(dict(zip(("first", "second", "merged"), (np.array(c, np.int32) for c in zip(*merges))))))
        self._load("vocabulary", pa.table({"id": np.array(list(self.ranks.values()), np.int32), "hex": [t.hex() for t in self.ranks]}))

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS FROM rows")
        self.db.unregister("rows")

    def _query(self, name: str, rows: pa.Table, query: str) -> pa.Table:
        self.db.register(name, rows)
        try:
            return self.db.sql(query).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _contract(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, as 32-bit integers."""
        sizes = np.array([len(w) + 1 for w in words])
        ends = sizes.cumsum()
        number = np.repeat(np.arange(len(words)), sizes)
        ids = self.single[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        ids[ends - 1] = -1
        found = self._query("bytes", pa.table({"place": (number << 20) + np.arange(ends[-1]) - np.repeat(ends - sizes, sizes), "id": ids}), ENCODE)
        cuts = np.searchsorted(np.asarray(found["word"]), np.arange(len(words) + 1))
        merged = np.asarray(found["id"]).astype(np.int32)
        return (merged[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]))

    def _contract_long(self, word: bytes) -> bytes:
        ids, after = self.single[np.frombuffer(word, np.uint8)].tolist(), list(range(1, len(word) + 1))
        before = [k - 1 for k in range(len(word) + 1)]
        pair = lambda k: self.merges.get((ids[k], ids[after[k]])) if k >= 0 and after[k] < len(ids) else None
        queue = [(rank, k) for k in range(len(ids)) if (rank := pair(k)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, k = heapq.heappop(queue)
            if ids[k] is None or pair(k) != rank:
                continue
            gone = after[k]
            ids[k], ids[gone], after[k], before[after[gone]] = rank, None, after[gone], k
            for start in (before[k], k):
                if (new := pair(start)) is not None:
                    heapq.heappush(queue, (new, start))
        return np.array([i for i in ids if i is not None], np.int32).tobytes()

    def encode(self, texts: list[str], split: regex.Pattern) -> list[np.ndarray]:
        """The ids of each text. Texts above ``SLICE_BYTES`` are encoded in runs of pieces."""
        short = [t for t in texts if len(t) <= SLICE_BYTES]
        coded = iter(self._encode([split.findall(t) for t in short]))
        return [np.frombuffer(next(coded) if len(t) <= SLICE_BYTES else b"".join(self._runs(t, split)), np.int32) for t in texts]

    def _runs(self, text: str, split: regex.Pattern) -> Iterator[bytes]:
        pieces = (m[0] for m in split.finditer(text))
        while run := list(islice(pieces, PIECES_AT_ONCE)):
            yield from self._encode([run])

    def _encode(self, pieces: list[list[str]]) -> list[bytes]:
        """The ids of each list of pieces, as 32-bit integers. A piece that is a token itself is never split."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in set().union(*pieces) if p not in self.known]
        words = []
        for piece, data in ((p, p.encode()) for p in new):
            if (rank := self.ranks.get(data)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONG_PIECE:
                self.known[piece] = self._contract_long(data)
            else:
                words.append(piece)
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k:k + WORDS_AT_ONCE]
            self.known.update(zip(part, self._contract([p.encode() for p in part])))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids. A query decodes a run of them, whatever lists it touches."""
        parts: list[list[bytes]] = [[] for _ in ids]
        owner, every = np.repeat(np.arange(len(ids)), list(map(len, ids))), np.concatenate([*ids, np.empty(0, np.int32)])
        for k in range(0, len(every), TOKENS_AT_ONCE):
            run = slice(k, k + TOKENS_AT_ONCE)
            found = self._query("ids", pa.table({"doc": owner[run], "position": np.arange(len(every[run])), "id": every[run].astype(np.int32)}), DECODE)
            for doc, text in zip(found["doc"].to_pylist(), found["text"].to_pylist()):
                parts[doc].append(text)
        return [b"".join(p) for p in parts]


def _digest(ids: np.ndarray) -> str:
    """SHA-256 of the decimal ids, joined by commas."""
    out = hashlib.sha256()
    for k in range(0, len(ids), TOKENS_AT_ONCE):
        out.update((("," if k else "") + ",".join(map(str, ids[k:k + TOKENS_AT_ONCE].tolist()))).encode())
    return out.hexdigest()


@cache
def _tokenizer(ranks: bytes) -> BytePairs:
    """One for each process, which later tasks use again."""
    return BytePairs(ranks)


def _slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows of about ``SLICE_BYTES``."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.multiply(pc.list_value_length(values), 4)
        part = np.cumsum(np.asarray(pc.fill_null(sizes, 0)).astype(np.int64)) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _lists(ids: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), pa.array(np.concatenate(ids), pa.int32()))


def encode(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text, without special tokens. A null text counts as empty."""
    ranks = _read(ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in _slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(_tokenizer(ranks).encode(_texts(batch), split))], names=["doc_id", "ids"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the bytes of each list of ``ids``, as ``data``. Null ids give no bytes."""
    ranks = _read(ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "ids"):
            ids = [np.array(i or [], np.int32) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_tokenizer(ranks).decode(ids), pa.binary())], names=["doc_id", "data"])
    return encoded.selectExpr("cast(doc_id as long) doc_id", "ids").mapInArrow(run, "doc_id long, data binary")


def _coded(batches: Iterable[pa.RecordBatch], ranks: bytes, pattern: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes]]]:
    """Runs of rows with the ids of their texts and the bytes decoded from these."""
    split = regex.compile(pattern)
    for batch in _slices(batches, "text"):
        ids = _tokenizer(ranks).encode(_texts(batch), split)
        yield batch, ids, _tokenizer(ranks).decode(ids)


def round_trip(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """Encode each text and decode its ids in one pass: ``doc_id``, ``n_tokens`` and SHA-256 digests.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the decoded bytes.
    """
    ranks = _read(ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, decoded in _coded(batches, ranks, pattern):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array(list(map(_digest, ids))),
                pa.array([hashlib.sha256(d).hexdigest() for d in decoded])], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def checked_tokens(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, the ``ids`` of each text, and ``decodes``: whether they give the text again."""
    ranks = _read(ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, decoded in _coded(batches, ranks, pattern):
            same = [text.encode() == data for text, data in zip(_texts(batch), decoded)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids), pa.array(same, pa.bool_())], names=["doc_id", "ids", "decodes"])
        _tokenizer.cache_clear()  # a pipeline's other stages run in the same processes and need the memory
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decodes boolean")


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of byte-level tokens, and digests of the ids and of the text decoded from them."""
    return round_trip(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
