"""Words of whole texts and rolling (Rabin-Karp) hashes of fixed-length word windows.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, taken unchanged. Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The separators between words, as a regular expression for Spark's functions.
SPACES = r"[\x20\x09-\x0D]+"
#: Odd multipliers of two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined_words(text: Column) -> Column:
    """The words of ``text`` joined by one space."""
    return F.trim(F.regexp_replace(text, SPACES, " "))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of ``text``; none for null."""
    words = text.encode("utf-8", "replace").split() if text else []
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """The rolling hash of every window of ``size`` words, by joining windows of doubling length."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    done, length, part = None, 0, words
    step = 1
    while True:
        if size & step:
            done = part if done is None else _joined(done, part, length, step, base)
            length += step
        if step * 2 > size:
            return done[:n]
        part = _joined(part, part, step, step, base)
        step *= 2


def _joined(left: np.ndarray, right: np.ndarray, left_size: int, right_size: int, base: int) -> np.ndarray:
    n = min(len(left), len(right) - left_size)
    return left[:n] * np.uint64(pow(base, right_size, 1 << 64)) + right[left_size:left_size + n]
