"""Catalogue parsing agrees with a plain Python definition on generated byte lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.sources.parsing import catalog_titles

# Bytes that exercise separators, carriage returns and broken or complete UTF-8 sequences.
PIECES = [b"1", b"2", b"3", b":", b"::", b"a", b" ", b"\r", b"\xe9", b"\xc3", b"\xa9",
          b"\xf0\x9f", b"\x98\x80", b"|", b'"']
LINES = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map(b"".join),
                 min_size=1, max_size=30)


def python_titles(lines: list[bytes]) -> dict[int, str]:
    titles = {}
    for raw in lines:
        text = raw.decode("utf-8", "replace")
        if text.endswith("\r"):
            text = text[:-1]
        parts = text.split("::")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) < 2 or not re.fullmatch(r"[0-9]+", parts[0].strip(" \r")):
            continue
        titles[int(parts[0].strip(" \r"))] = parts[1]
    return titles


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_catalog_titles_match_python(spark, lines):
    df = spark.createDataFrame([(i + 1, b) for i, b in enumerate(lines)], "line_no long, raw binary")
    got = {r.item_id: r.title for r in catalog_titles(df).collect()}
    assert got == python_titles(lines)
