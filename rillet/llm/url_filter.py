"""Judge page addresses by host and path rules, and the rest by two character language models.

The addresses that rules accept and those that they reject each train a Markov model over characters.
Every context of up to five characters that occurs is kept, so the models grow with the corpus. A
character is judged by the longest context it was seen in, smoothed with the shorter ones. An address
without a rule gets the models' log-likelihood difference, divided by its length, and is blocked below
a threshold calibrated on labelled addresses kept out of the training. All of it is built-in Spark.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.words import read_table
from rillet.session import run_folder

#: Marks of an address's start and end.
START, END = "\x02", "\x03"
#: Characters of the longest stretches: one and its context.
LONGEST = 6
#: A table of stretches is broadcast up to this many rows, and joined by shuffle beyond it.
MAX_BROADCAST_STRETCHES = 1_000_000
#: Scores per unit when the threshold is sought, and the largest score looked at.
GRID, MAX_SCORE = 50, 20
VERDICTS = ("allow", "block")


class Rule(NamedTuple):
    """Covers a host and its subdomains, where the path starts with the rule's path."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path without query; empty if there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers an address, as a struct with ``rule`` and ``verdict``, or null.

    Of equal rules the blocking one wins. The rules are tried in the row, so they may be a few hundred.
    """
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))) for r in sorted(rules)]
    return F.array_max(F.array(*fitting)) if len(rules) else F.lit(None).cast("struct<length:int,verdict:string,rule:string>")


def stretches(host: Column, path: Column) -> Column:
    """For each character of an address and for its end, the stretch of up to ``LONGEST`` characters that it closes."""
    text = F.concat(F.lit(START), host, path, F.lit(END))
    return F.transform(F.sequence(F.lit(2), F.length(text)), lambda i: F.substring(text, F.greatest(i - LONGEST + 1, F.lit(1)), F.least(i, F.lit(LONGEST))))


def endings(table: DataFrame) -> DataFrame:
    """``table`` with a row for each ``ending`` of its ``stretch``, and the ending's ``length``."""
    length = F.explode(F.sequence(F.lit(1), F.length("stretch"))).alias("length")
    return table.select("*", length).withColumn("ending", F.expr("right(stretch, length)"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_STRETCHES else table


def seen_stretches(labelled: DataFrame) -> DataFrame:
    """Every stretch of one to ``LONGEST`` characters in ``labelled``, which has ``verdict`` and ``stretches``.

    For each verdict ``v``: ``n_v`` counts the stretch, ``context_v`` all that differ in the last character
    at most, and ``kinds_v`` the different ones of those.
    """
    whole = labelled.select("verdict", F.explode("stretches").alias("stretch")).groupBy("verdict", "stretch").agg(F.count("*").alias("n"))
    counts = endings(whole).groupBy("ending", "length").agg(*[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(f"n_{v}") for v in VERDICTS])
    alike = Window.partitionBy("length", F.expr("left(ending, length - 1)"))
    return counts.select("*", *[F.sum(f"n_{v}").over(alike).alias(f"context_{v}") for v in VERDICTS],
                         *[F.count_if(F.col(f"n_{v}") > 0).over(alike).alias(f"kinds_{v}") for v in VERDICTS])


def log_ratios(wanted: DataFrame, seen: DataFrame) -> DataFrame:
    """For each ``stretch`` of ``wanted``, the ``ratio``: how much likelier its last character is among accepted addresses.

    Its longest ending in ``seen`` decides. Witten-Bell smoothing weighs a context by how often, and with
    how many characters, it occurs. A character that was never seen has ratio 0.
    """
    n_letters = max(1, seen.where("length = 1").count())
    known = F.when(F.col("n_allow").isNotNull(), F.struct("length", *[f"{c}_{v}" for v in VERDICTS for c in ("n", "context", "kinds")]))
    found = endings(wanted).join(_small(seen), ["ending", "length"], "left").groupBy("stretch").agg(F.sort_array(F.collect_list(known)).alias("known"))

    def likelihood(v: str) -> Column:
        def longer(p: Column, s: Column) -> Column:
            return F.when(s[f"context_{v}"] > 0, (s[f"n_{v}"] + s[f"kinds_{v}"] * p) / (s[f"context_{v}"] + s[f"kinds_{v}"])).otherwise(p)
        return F.aggregate("known", F.lit(1 / n_letters), longer)
    return found.select("stretch", (F.log(likelihood("allow")) - F.log(likelihood("block"))).alias("ratio"))


def scored(pages: DataFrame, ratios: DataFrame) -> DataFrame:
    """``pages`` with ``score``, the mean ratio over its ``stretches``, which are dropped."""
    kept = [c for c in pages.columns if c != "stretches"]
    return (pages.withColumn("row", F.monotonically_increasing_id()).select("row", *kept, F.explode("stretches").alias("stretch")).join(_small(ratios), "stretch")
            .groupBy("row").agg(*[F.first(c).alias(c) for c in kept], F.avg("ratio").alias("score")).drop("row"))


def threshold(labelled: DataFrame) -> float:
    """The score that best separates accepted from rejected addresses, each side weighing the same.

    Scores are counted on a fixed grid, and the threshold lies halfway between two that occur. Without both kinds of address it is 0.
    """
    step = F.round(F.greatest(F.least(F.col("score"), F.lit(MAX_SCORE)), F.lit(-MAX_SCORE)) * GRID)
    counts = labelled.groupBy(step.alias("step")).agg(*[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in VERDICTS])
    share = lambda v: F.try_divide(F.sum(v).over(Window.orderBy("step")), F.sum(v).over(Window.partitionBy()))  # at most 2 * GRID * MAX_SCORE rows
    after = F.coalesce(F.lead("step").over(Window.orderBy("step")), F.col("step") + 1)
    gains = counts.where("step is not null").select(((F.col("step") + after) / 2).alias("middle"), (share("block") - share("allow")).alias("gain"))
    best = gains.orderBy(F.desc("gain"), "middle").first() if labelled.select("verdict").distinct().count() == 2 else None
    return best.middle / GRID if best else 0.0


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides, the ``verdict`` and the ``score`` of each page.

    A null address, or one without ``://``, has an empty host and path; like any page without a rule
    it is judged by its score. One labelled address in five calibrates the threshold; copies of an
    address are on the same side. Without addresses of both kinds, pages without a rule are allowed.
    """
    folder = run_folder(pages.sparkSession, "url_filter")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    rows = parts.select("page_id", "host", "path", "match.rule", "match.verdict", stretches(F.col("host"), F.col("path")).alias("stretches"))
    kept_out = F.xxhash64("host", "path") % 5 == 0
    stored = lambda table, name: (table.write.parquet(f"{folder}/{name}"), pages.sparkSession.read.parquet(f"{folder}/{name}"))[1]
    seen = stored(seen_stretches(rows.where(F.col("verdict").isNotNull() & ~kept_out)), "seen")
    ratios = stored(log_ratios(rows.select(F.explode("stretches").alias("stretch")).distinct(), seen), "ratios")
    limit = threshold(scored(rows.where(F.col("verdict").isNotNull() & kept_out), ratios))
    return scored(rows, ratios).withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") < limit, "block").otherwise("allow")))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that decides, and whether the page is allowed or blocked."""
    return judged(read_table(spark, folder, "pages").select("page_id", "url"))
