"""Measurements against a plain definition; policies and ablations from the stored bits."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from rillet.llm.quality_ledger import POLICIES, ablations, fails, mask, passing, quality_ledger, rules_of, stored_ledger
from tests.llm.rows import SCHEMA, docs, odd_texts, text


def measures(body):
    body = body or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", body) if w]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(k, k + 8))
    lines = [x for x in body.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", body)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_the_definition(spark):
    rows = odd_texts() + [(30, "a b\n a b\na b\n\n \na b"), (31, text(8, 1)), (32, "x " * 9), (33, text(9, 2) + "\n" + text(9, 2) + "\n" + text(9, 2))]
    got = quality_ledger(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        m = r.ledger
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines, m.n_repeat_words) == measures(r.text), r.doc_id


def test_policies_read_the_bits(spark):
    ledger = quality_ledger(docs(spark, odd_texts() + [(40, "# " * 5 + text(30, 3)), (41, "# x\n" * 30)])).cache()
    for policy in POLICIES:
        by_name = {r.rule: r for r in ablations(ledger, policy).collect()}
        rejected = ledger.where(fails(policy))
        for rule in rules_of(policy):
            bit = mask([rule])
            assert by_name[rule].n_failed == ledger.where(F.col("ledger.failures").bitwiseAND(F.lit(bit)) != 0).count()
            others = [r for r in rules_of(policy) if r != rule]
            still = ledger.where(F.col("ledger.failures").bitwiseAND(F.lit(mask(others))) != 0).count()
            assert by_name[rule].n_rescued == rejected.count() - still
    assert not {40, 41, 5, 6} & {r.doc_id for r in passing(docs(spark, odd_texts()), "prose").collect()}


def test_empty_table(spark):
    assert passing(spark.createDataFrame([], SCHEMA), "prose").columns == ["doc_id", "text", "row", "doc", "node"]
    assert quality_ledger(spark.createDataFrame([], SCHEMA)).count() == 0


def test_versions_read_the_stored_ledger_without_texts(spark, tmp_path, monkeypatch):
    texts = docs(spark, odd_texts() + [(40, "# " * 5 + text(30, 3))])
    stored_ledger(texts, str(tmp_path / "ledger"))
    ledger = stored_ledger(texts.where("raise_error('read again') is null"), str(tmp_path / "ledger"))
    assert ledger.columns == ["doc_id", "ledger"] and ledger.count() == texts.count()
    monkeypatch.setitem(POLICIES, "prose", POLICIES["prose"] | {2: ("few_words",)})
    kept = lambda version: {r.doc_id for r in ledger.where(~fails("prose", version)).collect()}
    assert 40 not in kept(1) and 40 in kept(2) and kept(None) == kept(2)
    assert [r.rule for r in ablations(ledger, "prose").collect()] == ["few_words"]
    assert ablations(ledger, "prose", 1).count() == 5
