"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re
import string

from rillet.llm import decontamination as d
from tests.llm.rows import SCHEMA, docs, odd_texts, text, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(body):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (body or "").translate(LOWER))


def overlap(body, items, size=13):
    found, hit, doc = set(), set(), terms(body)
    for item_id, item in items:
        item = terms(item)
        span = min(size, len(item))
        windows = {tuple(item[k:k + span]) for k in range(len(item) - span + 1)} if item else set()
        for k in range(len(doc) - span + 1):
            if tuple(doc[k:k + span]) in windows:
                found.add(str(item_id))
                hit.update(range(k, k + span))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


ITEMS = [(1, text(40, 1)), (2, text(13, 5).upper()), (10, "ONE"), (11, None), (12, " !! "), (13, text(12, 7)), (14, "ka ka ka ka ka ka ka ka ka ka ka ka ka ka"), (2, text(13, 5))]


def test_matches_the_plain_search(spark):
    inside = words(30, 70)
    rows = odd_texts() + [(50, " ".join(words(9, 60) + words(40, 1)[10:24] + inside)), (51, " ".join(words(9, 61) + words(40, 1)[10:22] + inside)),
                          (52, "ka " * 30), (53, ", ".join(words(13, 5)) + "."), (54, text(400, 80) + " one")]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = d.benchmark_overlap(docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted((i or -1, *overlap(t, ITEMS)) for i, t in rows)
    kept = d.without_benchmark(docs(spark, rows), benchmark)
    assert kept.count() == sum(not overlap(t, ITEMS)[3] for _, t in rows) and kept.columns == ["doc_id", "text", "row", "doc", "node"]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert d.benchmark_overlap(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
    assert not d.benchmark_overlap(docs(spark, [(1, text(40, 1))]), benchmark.limit(0)).first().contaminated


def test_near_terms_in_any_order(spark):
    item = words(20, 90)
    items = d.phrases(spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), 13)
    rows = docs(spark, [(1, " ".join(reversed(item))), (2, (" x" * 200).join(item)), (3, " ".join(item))])
    wanted = d.rarest_terms(rows, items, 3)
    assert {r.doc_id for r in d.near(d.postings(rows, wanted, 13), wanted, 40).collect()} == {1, 3}


def test_short_items_are_found_near(spark):
    item = words(12, 90)
    items = [(1, " ".join(item)), (2, " ".join([*item[:6], "unseen"])), (3, "twin twin twin " + " ".join(item[6:9])), (4, "lone pair")]
    rows = [(1, " ".join(reversed(item))), (2, (" x" * 200).join(item)), (3, " ".join(item)), (4, "pair of a lone twin"), (5, None)]
    got = d.benchmark_overlap(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"), proximity=True).collect()
    assert {r.doc_id: r.near_items for r in got} == {1: ["1", "2"], 2: [], 3: ["1", "2"], 4: ["4"], 5: []}
    assert {r.doc_id: r["items"] for r in got} == {1: [], 2: [], 3: ["1"], 4: [], 5: []}
