"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each character. A Viterbi pass
keeps, for each position, the best score and how many pieces it took. Equal scores go to the longer
last piece, as in the tokenizer. Texts are cut where no piece can reach across, and each different
part is counted once by each process.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.llm.words import read_table

SPACE = "▁"
#: What an unknown character costs beyond the lowest score of a piece.
UNKNOWN_PENALTY = 10.0
#: A part is a run of spaces with the word behind it.
PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Parts whose counts a process remembers.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts tokens for pieces with scores; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.singles = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.cut = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.known: dict[str, int] = {}

    def viterbi(self, text: str) -> int:
        """The number of tokens on the best path through ``text``."""
        scores, counts = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done = 0
        best = size = None

        def close(end: int) -> None:
            """Settle position ``end``, where an unknown last character may still be the best."""
            nonlocal best, size
            last = text[end - 1]
            if last not in self.singles and (best is None or scores[end - 1] + self.unknown > best):
                best, size = scores[end - 1] + self.unknown, 1
                counts[end] = counts[end - 1] + len(last.encode("utf-8", "replace"))
            else:
                counts[end] = counts[end - size] + 1
            scores[end] = best
            best = size = None

        for at, (length, score) in self.automaton.iter(text):
            while done < at:
                done += 1
                close(done)
            score += scores[at + 1 - length]
            if best is None or score > best or score == best and length > size:
                best, size = score, length
        while done < len(text):
            done += 1
            close(done)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """The tokens of a text that starts with one added space; none for an empty or null text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        known, total = self.known, 0
        for part in PART.findall(text) if self.cut else [text]:
            n = known.get(part)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[part] = self.viterbi(part)
            total += n
        return total


@cache
def _counter(model: bytes) -> UnigramCounter:
    """One for each process, which later tasks use again."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
    return UnigramCounter({m.id_to_piece(i): m.get_score(i) for i in normal})


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each text, with the pieces and scores of a SentencePiece model.

    Texts are taken whole and unchanged. Null and empty texts have no tokens.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_counter(model).count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens under the unigram vocabulary."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
