"""Write the token ids of a corpus as wavelet matrix files, and read them back.

Documents are ordered by ``doc_id`` over range partitions, so the files hold the whole corpus in one
order. A table beside them lists each file's place in it. Files are written to storage that every
executor reaches, under names that no other attempt of a task uses; a file counts only if the table
lists it, so a lost executor or a repeated task leaves no half-written or doubled tokens.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.wavelet import WaveletMatrix
from rillet.llm.words import read_table
from rillet.session import run_folder

#: Tokens after which a task closes a file, and words that are encoded at once.
FILE_TOKENS = 1 << 21
WORDS_AT_ONCE = 1 << 20
#: Words that a process remembers.
REMEMBERED = 1_000_000
#: A run of Latin letters, perhaps with a run of punctuation behind it.
PLAIN = re.compile(r"[a-zA-ZÀ-ÖØ-öø-ÿ]+[.,!?#$%&*]*")
#: Stored in place of a missing document id.
NO_ID = -(1 << 63)


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder, also where its address has one slash (``file:/``)."""
    scheme, colon, path = folder.partition(":")
    return FileSystem.from_uri(f"{scheme}://{path}" if colon and not path.startswith("//") else folder)


class WordEncoder:
    """Encodes texts word by word, each different word once as long as it is remembered.

    The tokenizer must drop white space and never join characters across it; its result for a text
    is then the sequence of its results for the words between white space. Plain words are encoded
    together, separated by spaces: each run of letters or punctuation ends in a token that says so.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.last = np.zeros(1 << self.bits, bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        plain, other = [], []
        for word in words:
            (plain if PLAIN.fullmatch(word) else other).append(word)
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.uint32)
            runs = np.array([1 if word.isalpha() else 2 for word in plain])
            ends = np.r_[0, np.flatnonzero(self.last[ids])[runs.cumsum() - 1] + 1]
            self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(plain, ends[:-1], ends[1:]))
        for word, encoding in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end_id`` after each text, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([word for word in distinct if word not in self.known])
        pieces = [*map(self.known.__getitem__, distinct), np.array([end_id], np.uint32).tobytes()]
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        codes = np.insert(np.asarray(coded.indices), ends, len(pieces) - 1)
        sizes = np.fromiter(map(len, pieces), np.int32, len(pieces)) // 4
        size = sizes[codes]
        after = size.cumsum(dtype=np.int32)
        from_piece = (sizes.cumsum(dtype=np.int32) - sizes)[codes] - (after - size)
        ids = np.frombuffer(b"".join(pieces), np.uint32)[np.repeat(from_piece, size) + np.arange(after[-1], dtype=np.int32)]
        return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One for each process, which later tasks use again."""
    return WordEncoder(tokenizer_file)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``WORDS_AT_ONCE`` words, by the size of their texts."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)) + 1) // (6 * WORDS_AT_ONCE)
        cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, path), encoder, part = _store(folder), _encoder(tokenizer_file), TaskContext.get().partitionId()
        ids, docs, lengths, held, number = [], [], [], 0, 0

        def closed() -> pa.RecordBatch:
            name = f"part-{part:06}-{number:06}-{uuid.uuid4().hex}.wavelet"
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.bits, np.concatenate(docs), np.concatenate(lengths))
            store.create_dir(path)
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(matrix.to_bytes())
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [name], "n_docs": [len(matrix.doc_ids)], "n_tokens": [len(matrix)]})

        for batch in _slices(batches):
            new, sizes = encoder.encode(batch.column("text"), end_id)
            ids.append(new), lengths.append(sizes), docs.append(np.asarray(batch.column("doc_id")))
            held += len(new)
            if held >= FILE_TOKENS:
                yield closed()
                ids, docs, lengths, held, number = [], [], [], 0, number + 1
        if held:
            yield closed()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all texts to ``folder`` and return its table of files.

    Each text is followed by ``end_id``; null texts count as empty, and documents without an id come
    first. The table has ``file``, its ``start`` in the corpus, ``n_docs`` and ``n_tokens``.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    ordered = docs.select(doc_id, "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    schema = "part long, number long, file string, n_docs long, n_tokens long"
    ordered.mapInArrow(_writer(f"{folder}/files", tokenizer_file, end_id), schema).write.parquet(f"{folder}/index")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return spark.read.schema(schema).parquet(f"{folder}/index").select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def _reader(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_stream(f"{path}/{row['file']}") as data:
                matrix = WaveletMatrix.from_bytes(data.read())
            ids, ends = matrix.tokens().astype("<u4"), matrix.lengths.astype(np.int64).cumsum()
            starts = ends - matrix.lengths.astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(matrix.doc_ids, mask=matrix.doc_ids == NO_ID), "start": starts + row["start"], "n_tokens": ends - starts,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})
    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""
    n = max(1, min(files.count(), 100_000))
    return files.repartition(n).mapInArrow(_reader(f"{folder}/files"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus as token ids in document order, and return each document's place and checksum as read back."""
    out = run_folder(spark, "token_files")
    files = write_token_files(read_table(spark, folder, "documents"), out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(files, out)
