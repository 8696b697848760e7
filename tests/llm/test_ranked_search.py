"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from rillet.llm import ranked_search
from tests.llm.rows import docs, odd_texts, text

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(value: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(value or "")]


def plain_search(rows, queries, k=10):
    texts = [(i, Counter(plain_terms(t))) for i, t in rows]
    lengths = [sum(c.values()) for _, c in texts]
    n, total = sum(map(bool, lengths)), sum(lengths)
    held = Counter(t for _, c in texts for t in c)
    out = []
    for item, query in queries:
        scored = []
        for (doc_id, counts), size in zip(texts, lengths):
            score = 0
            for term in plain_terms(query):
                if counts[term]:
                    m = 25 + 75 * size * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_best_documents_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE_VALUES", 20_000)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 25)
    rng = random.Random(3)
    words = text(400, 9).split()
    rows = [(i, " ".join(rng.choices(words[:rng.choice([5, 60, 400])], k=rng.randint(0, 80)))) for i in range(100, 900)]
    rows += rows[:40] + [(i + 1000, t) for i, t in rows[:60]] + odd_texts()
    queries = [(f"q{k}", " ".join(rng.choices(words, k=rng.randint(1, 12))).title()) for k in range(60)] + [("none", None), ("empty", " - "), ("x", "Ünknown1 É_É")]
    items = spark.createDataFrame(queries + queries[:5], "item_id string, text string")
    found = ranked_search.best_documents(docs(spark, rows), items)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(rows, queries), key=str)


def test_skips_pairs_of_nodes(spark):
    """A document that no query can use any more is not scored."""
    import numpy as np
    search = ranked_search.Search([[0, 1], [2]], np.ones(3, np.int64), 1)
    search.add(np.array([1, 2]), np.array([[9., 9, 0], [0, 0, 9]]))
    visited = []
    search._keep = lambda query, scores, ids: visited.extend(ids)
    search.add(np.arange(3, 100), np.tile([1., 2, 3], (97, 1)))
    assert visited == []


def test_empty_tables(spark):
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert ranked_search.best_documents(docs(spark, []), items).collect() == []
    empty = ranked_search.best_documents(docs(spark, [(1, "b")]), items.limit(0))
    assert empty.collect() == [] and empty.columns == ["item_id", "rank", "doc_id", "score"]
