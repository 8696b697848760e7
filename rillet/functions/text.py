"""Tokenising expressions.

A word is a maximal run of ASCII letters, digits and underscore; every other character, including
apostrophes and non-ASCII letters, separates words. Matching happens before lower-casing, because
Java's lower-casing can turn some non-ASCII letters (such as the Kelvin sign) into ASCII ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word alphabet: ASCII letters, digits and underscore.
WORD_PATTERN = "[A-Za-z0-9_]+"
NON_WORD_PATTERN = "[^A-Za-z0-9_]+"


def words(line: Column) -> Column:
    """Array of the lower-cased words of ``line``; the empty string never appears."""
    found = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))


def tokens_keep_empty(line: Column) -> Column:
    """Tokens of ``line`` including the empty token that line-splitting produces.

    An empty line gives one empty token. Otherwise the trailing run of separators is dropped; a
    line with nothing left gives no token, and the rest is split at every run of separators, so a
    line that opens with a separator yields a leading empty token.
    """
    stripped = F.regexp_replace(line, F.lit(NON_WORD_PATTERN + r"\z"), F.lit(""))
    split = F.split(stripped, NON_WORD_PATTERN, -1)
    tokens = (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(split)
    )
    return F.transform(tokens, lambda w: F.lower(w))
