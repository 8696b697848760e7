"""Quality rules kept as a ledger: one bit for each failed rule, beside the measurements.

Every rule is evaluated once for each document, and the ledger can be stored without the texts. A policy
is a named set of rules that reject, in numbered versions. It only reads the bits, so a new version, or
the question what a rule costs, needs no second pass over the texts. All of it is built-in Spark expressions inside one scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import SPACES, read_table
from rillet.operators import storage
from rillet.session import run_folder

#: Characters that mark tables, markup and masked text rather than prose.
SYMBOLS = "#*$%&|<>"
#: Words in the windows that are searched for repeats within a text; a power of two.
WINDOW = 8

#: The rules, in the order of their bits: each says from the measurements when a text fails. New
#: rules go to the end, so that bits stored earlier keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
}
#: The rules whose failure rejects a text, by policy and version. A changed policy gets a new version, and
#: the old ones stay, so that earlier decisions can be repeated.
POLICIES: dict[str, dict[int, Sequence[str]]] = {
    "base": {1: ("few_words", "repeated_words")},
    "prose": {1: ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length")},
}


def _repeat_words() -> Column:
    """Words covered by windows that occur twice or more, from ``words`` and window ``hashes``.

    Equal hashes stand side by side once sorted. The covered words are the sum, over the repeated
    windows in text order, of the distance to the next one, at most a window's length.
    """
    pairs = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(
        F.filter(F.transform(F.arrays_zip(pairs.alias("a"), F.slice(pairs, 2, F.size("hashes")).alias("b"),
                                          F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), pairs).alias("c")),
                             lambda x: F.struct(x.a.i.alias("i"), (x.a.h.eqNullSafe(x.b.h) | x.a.h.eqNullSafe(x.c.h)).alias("twice"))),
                 lambda x: x.twice & x.i.isNotNull()), lambda x: x.i))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s.n + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s.n)
    return F.when(F.size(F.array_distinct("hashes")) == F.size("hashes"), 0).otherwise(covered)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row``, with the ``measures`` of its text."""
    blank = F.lit(" \t\n\x0b\f\r")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.split(F.btrim(text, blank), SPACES)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, blank) != "")
    as_long = lambda c, name: c.cast("long").alias(name)
    rows = (docs.select(F.struct("*").alias("row"))
            .select("row", F.array_remove(words, "").alias("words"), lines.alias("lines"),
                    F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
                    F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    step = 1
    while step < WINDOW:  # windows of twice the length, each from two neighbours
        rows = rows.withColumn("hashes", F.zip_with("hashes", F.slice("hashes", step + 1, F.size("words")), lambda a, b: F.xxhash64(a, b)))
        step *= 2
    return (rows.withColumn("hashes", F.slice("hashes", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
            .select("row", F.struct(
                as_long(F.size("words"), "n_words"), as_long(F.col("word_chars"), "word_chars"), as_long(F.col("n_symbols"), "n_symbols"),
                as_long(F.size("lines"), "n_lines"), as_long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
                as_long(_repeat_words(), "n_repeat_words")).alias("measures")))


def quality_ledger(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """``docs`` with a column ``ledger``: ``failures``, a bit for each failed rule, and the measurements.

    All columns of ``docs`` stay; one named ``ledger`` is replaced. A null text counts as empty.
    """
    m = F.col("measures")
    bits = sum((F.when(fails(m), 1 << k).otherwise(0).cast("long") for k, fails in enumerate(rules.values())), F.lit(0).cast("long"))
    return measured(docs).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "ledger"],
                                 F.struct(bits.alias("failures"), "measures.*").alias("ledger"))


def mask(names: Sequence[str], rules: Mapping[str, object] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << k for k, name in enumerate(rules) if name in names)


def rules_of(policy: str, version: int | None = None) -> Sequence[str]:
    """The rules of a version of a policy, the latest one unless given."""
    return POLICIES[policy][max(POLICIES[policy]) if version is None else version]


def fails(policy: str, version: int | None = None) -> Column:
    """Whether a document of a ledger fails a rule of the policy."""
    return F.col("ledger.failures").bitwiseAND(F.lit(mask(rules_of(policy, version)))) != 0


def stored_ledger(docs: DataFrame, store: str) -> DataFrame:
    """``doc_id`` and ``ledger`` of ``docs``, written to ``store``; policies and ablations need no more.

    A ledger that ``store`` holds already is read again, and ``docs`` isn't looked at.
    """
    spark = docs.sparkSession
    path = storage.committed_attempt(spark, store) or storage.write_step(quality_ledger(docs.select("doc_id", "text")).select("doc_id", "ledger"), store)
    return spark.read.parquet(path)


def passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that fail no rule of the policy; all columns stay.

    The row number keeps the filter above the measurements. Below them, it would repeat each
    measurement for each rule.
    """
    ledger = quality_ledger(docs.select("text", F.struct("*").alias("doc"))).withColumn("number", F.monotonically_increasing_id())
    return ledger.where(~fails(policy) & (F.col("number") >= 0)).select("doc.*")


def ablations(ledger: DataFrame, policy: str, version: int | None = None) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so at most one row for each combination of failed
    rules is looked at again. ``n_rescued`` documents would stay if the rule were dropped.
    """
    counts = ledger.groupBy(F.col("ledger.failures").bitwiseAND(F.lit(mask(rules_of(policy, version)))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit")) for name in rules_of(policy, version)]))
    sum_if = lambda test: F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0))
    return (counts.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(sum_if(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
                 sum_if(F.col("bits") == F.col("r.bit")).alias("n_rescued")).orderBy("rule"))


def quality_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measurements, whether it fails the base policy, and whether it is kept."""
    ledger = quality_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         fails("base").alias("base_failed"), (~fails("prose")).alias("kept"), "ledger.failures")


def rule_ablation_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """For each quality rule: how many documents fail it, and how many only it rejects, from the stored ledger."""
    return ablations(stored_ledger(read_table(spark, folder, "documents"), store or run_folder(spark, "quality_ledger")), "prose")
