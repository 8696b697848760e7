"""Rebuild conversations from messages that quote each other, and drop the quotes.

A line belongs to the quote level that its leading ``>`` marks give. Passages are normalised and
hashed, and a message answers the latest earlier message that wrote what it quotes. The surest evidence
wins: the quoted words together with what they quote in turn, then the quoted words alone, then each
unbroken block of quoted lines, which may be any lines in a row that an author wrote, then single long
lines. Each quote meets one author, however many wrote the same, and the messages of a phrase that
everyone writes are searched in ranges of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import window_hashes
from rillet.session import run_folder

MARKS = r"^((?:>[ \t]?)*+)"
#: An own line that introduces a quote, such as "Ann wrote:".
INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"
#: Single lines of a changed block count as evidence from this many words on.
LINE_WORDS = 5
#: Ranges of message ids in which the authors of a passage are searched.
RANGES = 1_000


def _lines(text: Column) -> Column:
    """The lines of a text with their quote ``level`` and their ``words`` behind the marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("words")))


def _at(level: int) -> Column:
    return F.transform(F.filter("lines", lambda x: x.level == level), lambda x: x.words)


def _normal(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _evidence(passage: Column, below: Column) -> Column:
    """Hashes of a passage (its lines) by descending strength; ``below`` is what it quotes."""
    key = lambda rank, *parts: F.struct(F.lit(rank).alias("rank"), F.unhex(F.md5(F.concat_ws("\n", F.lit(str(rank)), *parts))).alias("hash"))
    whole, under = _normal(F.array_join(passage, " ")), _normal(F.array_join(below, " "))
    long_lines = F.filter(F.transform(passage, _normal), lambda x: F.size(F.split(x, " ")) >= LINE_WORDS)
    return F.when(whole != "", F.array_distinct(F.concat(F.array(key(0, whole, under), key(1, whole)), F.transform(long_lines, lambda x: key(3, x)))))


def _hashes(lines: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array([" ".join(x.lower().split()) for x in lines], object), categorize=False)


def _runs(hashes: np.ndarray, size: int) -> list[bytes]:
    """A key for each ``size`` lines in a row."""
    return [size.to_bytes(4, "little") + h.tobytes() for h in window_hashes(hashes, size)]


def _quoted_blocks(lines: pd.Series) -> pd.Series:
    """The key and number of lines of each unbroken block of level one; blank lines don't count."""
    def blocks(rows) -> list[tuple[bytes, int]]:
        found, block = [], []
        for level, words in [*((r["level"], r["words"]) for r in rows), (0, "end")]:
            if not words.strip():
                continue
            if level == 1:
                block.append(words)
            elif block:
                found.append((_runs(_hashes(block), len(block))[0], len(block)))
                block = []
        return found
    return lines.map(lambda rows: [{"hash": h, "size": n} for h, n in blocks(rows)])


def _written_runs(sizes: list[int]):
    """The keys of all lines in a row that a message wrote, for these numbers of lines."""
    def runs(lines) -> list[bytes]:
        hashes = _hashes([x for x in lines if x.strip()])
        return list({key for size in sizes if size <= len(hashes) for key in _runs(hashes, size)})

    def udf(own: pd.Series) -> pd.Series:
        return own.map(runs)
    return F.pandas_udf(udf, "array<binary>")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def in_ranges(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """``rows`` with ``part``, the number of the range their ``message_id`` is in; ranges hold about equally many messages."""
    cuts = messages.agg(F.percentile_approx("message_id", [k / RANGES for k in range(1, RANGES)], 10 * RANGES)).first()[0] or []
    return Bucketizer(splits=[-float("inf"), *sorted({0.0, *map(float, cuts)}), float("inf")], inputCol="message_id", outputCol="part").transform(rows)


def latest_authors(passages: DataFrame) -> DataFrame:
    """For each quote its ``message_id``, ``rank`` and ``author``, the latest earlier message that wrote the same.

    ``passages`` has a ``hash``, the ``message_id`` and its ``part``, and a ``rank`` for quotes only. The
    author is sought in the quote's own range of ids, then in the ranges before it.
    """
    author = F.when(F.col("rank").isNull(), F.col("message_id"))
    near = Window.partitionBy("hash", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = passages.groupBy("hash", "part").agg(F.max(author).alias("last")).select("hash", "part", F.max("last").over(far).alias("earlier"))
    quotes = passages.withColumn("near", F.max(author).over(near)).where(F.col("rank").isNotNull())
    found = quotes.join(earlier, ["hash", "part"]).withColumn("author", F.coalesce("near", "earlier"))
    return found.where(F.col("author").isNotNull()).select("message_id", "rank", "author")


def linked(messages: DataFrame) -> DataFrame:
    """``message_id``, its ``parent_id`` or null, and its own ``text`` without quotes.

    Messages are in the order of their ids, which are whole numbers, and a parent always comes earlier. Null texts are empty.
    Messages without an id are left out; rows that repeat an id and text count once.
    """
    messages = messages.where(F.col("message_id").isNotNull()).select(F.col("message_id").cast("long").alias("message_id"), "text")
    rows = messages.distinct().select("message_id", _lines(F.col("text")).alias("lines"))
    introduces = lambda x, i: (x.level == 0) & x.words.rlike(INTRODUCTION) & F.coalesce(F.get("lines", i + 1).level > 0, F.lit(False))
    folder = run_folder(messages.sparkSession, "quoted_replies")
    blocks = F.pandas_udf(_quoted_blocks, "array<struct<hash: binary, size: int>>")("lines")
    rows = _stored(rows.select("message_id", F.filter("lines", lambda x, i: ~introduces(x, i)).alias("lines"))
                   .select("message_id", _at(0).alias("own"), _at(1).alias("quoted"), _at(2).alias("deeper"), blocks.alias("blocks")), f"{folder}/lines")
    sizes = [r.size for r in rows.select(F.explode("blocks.size").alias("size")).distinct().collect()]  # at most the lines of a message
    rows = rows.withColumn("runs", _written_runs(sizes)("own"))
    wrote = F.transform(F.concat(F.coalesce(F.transform(_evidence(F.col("own"), F.col("quoted")), lambda e: e.hash), F.array()), "runs"),
                        lambda h: F.struct(F.lit(None).cast("int").alias("rank"), h.alias("hash")))
    quotes = F.transform("blocks", lambda b: F.struct(F.lit(2).alias("rank"), b.hash.alias("hash")))
    passages = F.concat(wrote, F.coalesce(_evidence(F.col("quoted"), F.col("deeper")), F.array()), quotes)
    passages = in_ranges(rows.select("message_id", F.explode(passages).alias("e")), messages)
    votes = latest_authors(_stored(passages.select("message_id", "part", "e.*"), f"{folder}/passages"))
    votes = votes.groupBy("message_id", "rank", "author").count()
    best = F.max(F.struct(-F.col("rank"), "count", "author")).getField("author")  # of equal ones the latest
    parents = votes.groupBy("message_id").agg(best.alias("parent_id"))
    own = F.trim(F.regexp_replace(F.array_join("own", "\n"), r"\n{3,}|^\n+|\n+$", "\n"))
    return rows.join(parents, "message_id", "left").select("message_id", "parent_id", F.btrim(own, F.lit(" \n")).alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """``linked`` messages with their ``conversation_id`` (the first message's id) and ``turn`` (replies before it).

    In the order of ``turn`` and ``message_id`` every message follows what it answers. Each round
    doubles the distance to the known ancestor; rounds are stored in the checkpoint folder.
    """
    folder = run_folder(messages.sparkSession, "quoted_replies")
    rows = _stored(linked(messages), f"{folder}/linked")
    first = F.col("parent_id").isNull()
    up = rows.select("message_id", F.coalesce("parent_id", "message_id").alias("ancestor"), (~first).cast("int").alias("turn"), first.alias("done")).distinct()
    number = 0
    while not (up := _stored(up, f"{folder}/up-{number}")).where("not done").isEmpty():
        further = up.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("turn").alias("more"))
        moved = up.where("not done").join(further, "ancestor")
        up = up.where("done").union(moved.select("message_id", F.col("next").alias("ancestor"), F.col("turn") + F.col("more"), F.col("more") == 0))
        number += 1
    return rows.join(up, "message_id").select(F.col("ancestor").alias("conversation_id"), "turn", "message_id", "parent_id", "text")
