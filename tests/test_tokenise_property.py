"""Tokenising agrees with a plain Python definition on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.text import tokens_keep_empty, words

ALPHABET = st.sampled_from(list("aZ9_ -.,'\"\t\r!?") + ["é", "Æ", "ß", "K", "İ", "字", " "])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


def python_words(line: str) -> list[str]:
    return [w.lower() for w in re.findall(r"[A-Za-z0-9_]+", line)]


def python_tokens_keep_empty(line: str) -> list[str]:
    if line == "":
        return [""]
    stripped = re.sub(r"[^A-Za-z0-9_]+\Z", "", line)
    if stripped == "":
        return []
    return [t.lower() for t in re.split(r"[^A-Za-z0-9_]+", stripped)]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenisers_match_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    got = df.select("i", words(F.col("value")).alias("w"),
                    tokens_keep_empty(F.col("value")).alias("k")).orderBy("i").collect()
    assert [r.w for r in got] == [python_words(x) for x in lines]
    assert [r.k for r in got] == [python_tokens_keep_empty(x) for x in lines]
