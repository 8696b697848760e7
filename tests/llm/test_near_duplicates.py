"""Near-duplicate classes against all pairs, and large groups."""

from __future__ import annotations

import random
from itertools import combinations

from rillet.llm.near_duplicates import near_duplicates, prefix_length, without_near_duplicates
from tests.llm.rows import SCHEMA, docs, odd_texts, text, words


def shingles(body):
    w = (body or "").encode().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def classes(rows, threshold=0.8):
    """The smallest id that similar pairs connect each id to."""
    root = {i: i for i, _ in rows}
    sets = [(i, shingles(t)) for i, t in rows]
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and len(a & b) >= threshold * len(a | b):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = {k: new if r == old else r for k, r in root.items()}
    return root


def changed(body: list[str], seed: int, edits: int) -> str:
    rng, out = random.Random(seed), list(body)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"w{rng.random()}"
    return " ".join(out)


def test_classes_match_all_pairs(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and i not in (4, 13)]
    for k in range(12):
        base = words(120, 100 + k)
        rows += [(100 + 10 * k + e, changed(base, e, e)) for e in range(6)]
    got = {r.doc_id: r.class_id for r in near_duplicates(docs(spark, rows)).collect()}
    assert got == classes(rows)


def test_a_large_group_is_one_class(spark):
    base = words(300, 9)
    rows = [(k, changed(base, k, 2)) for k in range(150)] + [(1000 + k, text(50, 500 + k)) for k in range(20)]
    got = near_duplicates(docs(spark, rows)).collect()
    assert {r.class_id for r in got if r.doc_id < 1000} == {0} and all(r.n_links for r in got if r.doc_id < 1000)
    assert all(r.class_id == r.doc_id and r.n_links == 0 for r in got if r.doc_id >= 1000)


def test_similar_pairs_within_a_family_that_shares_a_template(spark):
    template, rows = words(240, 3), []
    for k in range(60):  # two texts of different k are about 0.75 alike, the two of one k about 0.85
        own = words(36, 700 + k)
        rows += [(2 * k, " ".join(template + own)), (2 * k + 1, " ".join(template + own[:14] + words(22, 900 + k)))]
    sets = {i: shingles(t) for i, t in rows}
    links = dict.fromkeys(sets, 0)
    for i, j in combinations(sets, 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i], links[j] = links[i] + 1, links[j] + 1
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs(spark, rows)).collect()}
    assert 60 <= len(set(classes(rows).values())) < 120 and got == {i: (c, links[i]) for i, c in classes(rows).items()}


def test_links_of_a_large_family_are_all_counted(spark):
    base = words(300, 9)
    rows = [(k, changed(base, k, 2)) for k in range(150)]
    assert {r.n_links for r in near_duplicates(docs(spark, rows)).collect()} == {149}


def test_one_document_of_each_class_stays(spark):
    kept = without_near_duplicates(docs(spark, odd_texts())).collect()
    assert kept[0].asDict().keys() == {"doc_id", "text", "row", "doc", "node"}
    texts = [r.text for r in kept]
    assert texts.count(text(40, 1)) == 1 and texts.count(text(50, 5)) == 1 and {None, "", "one"} <= set(texts)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefixes_shorten_for_more_recall():
    assert [prefix_length(0.8, r) for r in (0.5, 0.95, 0.999)] == [8, 8, 5]
