"""Runs of repeating words against all periods tried one by one."""

import random

from rillet.llm.word_runs import without_runs
from tests.llm.rows import docs, odd_texts


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def periodic_text(rng: random.Random) -> str:
    """Random words of a small alphabet with stretches that repeat."""
    letters = "ab"[:rng.randint(1, 2)] + "cdefghijk"[:rng.choice([0, 1, 9])]
    words = rng.choices(letters, k=rng.randint(0, 90))
    for _ in range(rng.randint(0, 3)):
        block = rng.choices(letters, k=rng.randint(1, 25))
        at = rng.randint(0, len(words))
        words[at:at] = (block * rng.randint(1, 9))[:rng.randint(5, 140)]
    return rng.choice([" ", "\n\t"]).join(words)


def test_runs_and_text_left_equal_plain_search(spark):
    rng = random.Random(5)
    rows = [(k, periodic_text(rng)) for k in range(600)] + odd_texts()
    found = without_runs(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = sorted((i is None, i or 0, t or "") for i, t in rows)
    wanted = []
    for none, i, t in texts:
        words = t.encode().split()
        runs = plain_runs(words) if len(words) < 5000 else []
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        wanted.append((none, i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), runs))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text, [tuple(x) for x in r.runs]) for r in found) == sorted(wanted)
    assert {(r.row, r.doc, r.node) for r in found} == {("r", "d", 5)}


def test_long_periodic_texts(spark):
    rows = [(1, "a " * 400_000), (2, " ".join(f"w{k % 70_000}" for k in range(300_000))), (3, " ".join(f"a b c d {k}" for k in range(60_000)))]
    found = {r.doc_id: r for r in without_runs(docs(spark, rows)).collect()}
    assert [tuple(x) for x in found[1].runs] == [(0, 400_000, 1)] and found[1].text == "a"
    assert [tuple(x) for x in found[2].runs] == [(0, 300_000, 70_000)]
    assert found[3].runs == [] and found[3].text == rows[2][1]


def test_empty_table(spark):
    assert without_runs(docs(spark, []).select("text")).collect() == []
