"""Small documents for the tests. All texts are made up of random syllables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, row string, doc string, node long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(["ka", "lo", "mi", "tu", "re", "ß", "é"], k=rng.randint(1, 4))) for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeated rows, repeated ids, ties and a very long text."""
    shared = text(40, 1)
    return [
        (1, text(30, 2) + "\n" + shared), (2, shared + " " + text(25, 3)), (3, shared), (4, shared), (4, shared), (5, None), (6, ""), (7, " \n\t "),
        (8, text(25, 4) + " " + text(25, 4) + "  " + text(25, 4)), (None, text(50, 5)), (9, text(50, 5)), (10, "one"), (11, "É!! ### $$ | x"),
        (12, text(20_000, 6)), (13, text(60, 7)), (13, text(60, 8) + " " + text(60, 7)), (14, "a" * 3000), (15, "\x00\x1c\u3000 \U0001f389"),
    ]


def docs(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows with extra columns named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, "r", "d", 5) for i, t in rows], SCHEMA).repartition(3)
