"""The string kernel against its definition, and the scores of texts that were not learned from."""

import os
import random
from itertools import combinations

import numpy as np
import pytest

from rillet.llm import toxicity
from tests.conftest import data_dir
from tests.llm.rows import SCHEMA, docs, odd_texts, text

#: Made-up words that stand for insults in these tests.
BAD = ["grobnik", "zlumpfer", "wrockel"]


def labelled(spark, n=600):
    """Made-up texts; every fourth holds a bad word and is marked."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = text(rng.randint(3, 40), i).split()
        if i % 4 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(BAD) + rng.choice(["", "!", "s"]))
        rows.append((i, " ".join(words)))
    return docs(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(n)] + [(None, 1, "x"), (1, None, "x"), (9999, 1, "x")], "doc_id long, toxic int, text string")


def test_kernel_counts_common_sequences():
    def plain(word):
        marked, found = f"\1{word}\2", {}
        for places in combinations(range(len(marked)), toxicity.ORDER):
            if places[-1] - places[0] < toxicity.REACH:
                key = "".join(marked[p] for p in places)
                found[key] = found.get(key, 0) + toxicity.GAP ** (places[-1] - places[0] + 1 - toxicity.ORDER)
        return found, sum(toxicity.GAP ** (2 * (p[-1] - p[0] + 1 - toxicity.ORDER)) for p in combinations(range(len(marked)), toxicity.ORDER) if p[-1] - p[0] < toxicity.REACH) ** 0.5

    words = ["grobnik", "grxobnik", "grobik", "wrockel", "a", "ab", "ababababab", "ünï"]
    rows = np.zeros((len(words), toxicity.SEQUENCES), np.float32)
    for at, code, weights in toxicity.sequences(words):
        np.add.at(rows, (at[:, None], code), weights)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            (left, one), (right, two) = plain(a), plain(b)
            wanted = sum(v * right.get(k, 0) for k, v in left.items()) / max(one * two, 1e-9)
            assert rows[i] @ rows[j] == pytest.approx(wanted, abs=0.01)


def test_words_drop_marks_and_join_letters():
    assert toxicity.words("G.r.o.b! a b c Wrock_el") == {"grob", "abc", "wrockel"}
    assert toxicity.words(None) == toxicity.words(" -\n") == set()
    assert max(map(len, toxicity.words("x" * 100_000))) == toxicity.PIECE


def test_finds_gapped_and_stretched_insults(spark):
    model = toxicity.learn(*labelled(spark))
    clean = [(k, text(30, 10_000 + k)) for k in range(200)]
    bad = [(1000, "you grobnik"), (1001, "Z.L.U.M.P.F.E.R"), (1002, "w r o c k e l, he said"), (1003, text(500, 77) + " grobxnik"), (1004, "zlumpffer"), (1005, "wrokel")]
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs(spark, clean + bad), model).collect()}
    assert all(scores[i] >= 0.3 for i, _ in bad)
    assert sum(scores[i] >= 0.3 for i, _ in clean) <= 4


def test_odd_rows_score_between_0_and_1(spark):
    model = toxicity.learn(*labelled(spark, 200))
    rows = toxicity.with_toxicity(docs(spark, odd_texts() + [(90, "ab" * 1_000_000)]), model)
    assert rows.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "toxicity"]
    found = rows.collect()
    assert len(found) == len(odd_texts()) + 1 and all(0 <= r.toxicity <= 1 for r in found)


def test_without_labels_or_telling_words(spark):
    texts, labels = labelled(spark, 40)
    for marks in (labels.limit(0), labels.selectExpr("doc_id", "1 toxic"), labels.selectExpr("doc_id", "int(doc_id = 5) toxic")):
        model = toxicity.learn(texts, marks)
        assert len({r.toxicity for r in toxicity.with_toxicity(texts, model).collect()}) == 1
    assert toxicity.with_toxicity(texts.limit(0), model).collect() == []


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = [(r.predicted, labels[r.doc_id]) for r in toxicity.toxicity_job(spark, folder).where("held_out").collect() if r.doc_id in labels]
    assert sum(p and t for p, t in rows) >= 0.85 * sum(t for _, t in rows)
    assert sum(p and not t for p, t in rows) <= 0.03 * len(rows)
