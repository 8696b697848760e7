"""Token ids, counts and files against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from rillet.llm import byte_bpe, token_counts, token_files
from rillet.llm.wavelet import WaveletMatrix
from tests.llm.rows import SCHEMA, docs, odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"))
ODD = [t for _, t in odd_texts() if t is not None] + [
    "it's  we'll\n\n x\x1cy\x85z\u3000 q  ", "ab" * 900, "\U0001f389\U0001f389 z", "".join(random.Random(1).choices("etaoin shr\n\x1f", k=4000)), "".join(random.Random(2).choices("etaoinshr", k=700))]


@pytest.fixture(scope="module")
def pairs():
    with open(RANKS, "rb") as file:
        return byte_bpe.BytePairs(file.read())


def test_byte_pairs_match_the_library(pairs):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    ids = pairs.encode(ODD, regex.compile(byte_bpe.PATTERN))
    assert [i.tolist() for i in ids] == [library.encode_ordinary(t) for t in ODD]
    assert pairs.decode(ids) == [t.encode() for t in ODD]


def test_encode_and_decode_tables(spark):
    table = docs(spark, odd_texts())
    encoded = byte_bpe.encode(table, RANKS)
    want = sorted((i or -1, (t or "").encode()) for i, t in odd_texts())
    assert sorted((r.doc_id or -1, bytes(r.data)) for r in byte_bpe.decode(encoded, RANKS).collect()) == want
    assert byte_bpe.checked_tokens(table, RANKS).where("decodes").count() == len(want)
    assert byte_bpe.encode(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


def test_counts_match_a_unigram_tokenizer():
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=PIECES)
    low = min(m.get_score(i) for i in range(m.get_piece_size()))
    special = lambda i: i and (m.is_control(i) or m.is_byte(i))
    library = Tokenizer(models.Unigram([(m.id_to_piece(i), low if special(i) else m.get_score(i)) for i in range(m.get_piece_size())], 0, True))
    with open(PIECES, "rb") as file:
        counter = token_counts._counter(file.read())
    for body in [*ODD, "   a  b ", "日本語のテスト"]:
        assert counter.count(body) == (len(library.encode("▁" + body.replace(" ", "▁")).ids) if body else 0), body[:40]


def test_equal_scores_go_to_the_longer_last_piece():
    counter = token_counts.UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "abc": -9.0, "c": -7.0, "bc": -8.0})
    assert [counter.viterbi(t) for t in ("ab", "abc", "é")] == [1, 1, 2]


def test_count_tables(spark):
    rows = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs(spark, odd_texts()), PIECES).collect()}
    assert rows[5] == rows[6] == 0 < rows[12] and len(rows) == len({i for i, _ in odd_texts()})


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 9), max_size=60))
def test_wavelet_matrix_answers_like_a_list(tokens):
    m = WaveletMatrix.build(np.array(tokens, np.uint32), 4, np.array([3]), np.array([len(tokens)]))
    m = WaveletMatrix.from_bytes(m.to_bytes())
    assert m.tokens().tolist() == tokens == [m.access(k) for k in range(len(tokens))]
    for token in range(17):
        places = [k for k, t in enumerate(tokens) if t == token]
        assert [m.select(token, k) for k in range(m.rank(token))] == places
        assert m.rank(token, len(tokens) // 2) == sum(k < len(tokens) // 2 for k in places)


def test_token_files_read_back_in_document_order(spark, tmp_path):
    rows = [(i, t) for i, t in odd_texts() if i not in (4, 13)]
    files = token_files.write_token_files(docs(spark, rows), f"file:{tmp_path}/tokens", WORDS)
    got = sorted(map(tuple, token_files.read_token_files(files, f"file:{tmp_path}/tokens").collect()), key=lambda r: r[1])
    library, start = Tokenizer.from_file(WORDS), 0
    for (doc_id, body), row in zip(sorted(rows, key=lambda r: r[0] or -1), got, strict=True):
        ids = np.array([*library.encode(body or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"file:{tmp_path}/none", WORDS).count() == 0


def test_long_texts_come_back_unchanged(spark):
    """Texts that need several runs, alone and beside short ones."""
    rows = [(1, "a b"), (2, " The quick föx, 12 dogs.\n" * 640_000), (3, None), (4, " x" * 1_500_000 + "y" * 5000)]
    found = {r.doc_id: r for r in byte_bpe.round_trip(docs(spark, rows), RANKS).collect()}
    for doc_id, value in rows:
        assert found[doc_id].decoded_sha256 == hashlib.sha256((value or "").encode()).hexdigest()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(RANKS, "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    ids = known.encode_ordinary(" The quick föx, 12 dogs.\n" * 1000)
    assert found[2].n_tokens == 640 * len(ids)
    assert found[1].ids_sha256 == hashlib.sha256(",".join(map(str, known.encode_ordinary("a b"))).encode()).hexdigest()
