"""Repeated passages against a plain definition over sorted documents."""

from __future__ import annotations

import hashlib

from rillet.llm.repeated_passages import cut_repeated_passages, pack, repeated_passages_job, unpack, without_repeated_passages
from tests.llm.rows import SCHEMA, docs, odd_texts, text


def expected(rows, size=20):
    """For each id: words, removed words and the kept words; rows must have different ids."""
    seen, out = set(), {}
    for doc_id, body in sorted(rows):
        words = (body or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone[k:k + size] = [True] * size
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_matches_the_definition(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and i not in (4, 13)] + [(4, text(40, 1)), (20, text(25, 4)[5:])]
    got = {r.doc_id: (r.passages.n_words, r.passages.n_removed, b" ".join((r.text or "").encode().split()).decode())
           for r in without_repeated_passages(docs(spark, rows)).collect()}
    assert got == expected(rows)


def test_rows_that_repeat_an_id(spark):
    rows = without_repeated_passages(docs(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts()) and {r.row for r in rows} == {"r"}
    assert [r.passages.n_removed for r in rows if r.doc_id == 4] == [40, 40]  # both after document 1
    assert sorted(r.passages.n_removed for r in rows if r.doc_id == 13) in ([0, 60], [60, 60])
    assert [r.passages.n_removed for r in rows if r.doc_id is None] == [0]
    assert [r.passages.n_removed for r in rows if r.doc_id == 9] == [50]


def test_many_texts_without_an_id_or_with_the_same(spark):
    shared = text(30, 1)
    for doc_id in (None, 7):
        rows = [(-5, shared), *[(doc_id, " ".join(f"w{k}-{n}" for n in range(25 + k % 50)) + (" " + shared) * (k % 2)) for k in range(400)]]
        got = without_repeated_passages(docs(spark, rows)).collect()
        removed = sorted(r.passages.n_removed for r in got)
        assert removed == [0] * 201 + [30] * 200
        assert all(sum(w.startswith("w") for w in r.text.split()) >= 25 for r in got if r.doc_id != -5)


def test_white_space_around_kept_words_stays(spark):
    shared = text(20, 1)
    rows = [(1, shared), (2, f" a\n\nb  {shared}\n\tc ")]
    assert [r.text for r in cut_repeated_passages(docs(spark, rows)).collect() if r.doc_id == 2] == [" a\n\nb  c "]
    assert cut_repeated_passages(docs(spark, [*rows, (3, shared)])).count() == 2


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_packed_numbers_round_trip():
    import numpy as np

    for values in ([], [5], [-(1 << 63), -1, 0, 7, 7, 1 << 62]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_job_digest(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in expected([tuple(r) for r in table]).items()}
    assert {r.doc_id: tuple(r)[1:4] for r in repeated_passages_job(spark, small_dir).collect()} == want


def test_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a b c", 5)], "doc_id long, text string, n_chars long")
    plan = cut_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
