"""Find benchmark passages in training documents with a stored positional inverted index.

The index holds postings (term, document, position) of the terms that the benchmark is searched by.
A phrase is looked up as in a search engine: the lists of its rarest terms are shifted by the terms'
offsets and intersected, and the few places left are compared word by word with the document. Rare
terms come first, so the lists stay short however common the other words are. Everything is built-in
Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import read_table
from rillet.session import run_folder

#: Everything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Terms whose lists are intersected for each phrase.
LISTS = 2
#: Different terms of an item that have to stand close together for a proximity match.
NEAR_TERMS = 3
#: A table of terms is broadcast up to this many rows (about 50 MB), and joined by shuffle beyond it.
MAX_BROADCAST_TERMS = 1_000_000
#: Documents without an id.
NO_ID = -(1 << 63)


def terms(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_TERMS else table


def _key() -> list[Column]:
    """What tells rows apart: the id and, where an id repeats, the text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def phrases(benchmark: DataFrame, size: int) -> DataFrame:
    """The benchmark's items: their ``id``, ``words`` and the length ``span`` of their windows, also as one ``item``."""
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), terms(F.col("text")).alias("words"))
    return (words.where(F.size("words") > 0).distinct()
            .withColumn("span", F.least(F.size("words"), F.lit(size))).withColumn("item", F.struct("id", "words", "span")))


def rarest_terms(docs: DataFrame, items: DataFrame, lists: int = LISTS, different: int = 0) -> DataFrame:
    """For every window of every item, its rarest terms in ``docs``: ``item``, ``offset``, ``term``.

    ``rarest`` marks the rarest term of a window. A window with a term that no document has occurs
    nowhere. It is left out, unless the rarest ``different`` terms of each window are wanted too, which
    can stand close together without the others.
    """
    vocabulary = _small(items.select(F.explode("words").alias("term")).distinct())
    counts = (docs.select(F.explode(terms(F.col("text"))).alias("term")).join(vocabulary, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    windows = (items.select("item", "words", "span", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("span"))).alias("start"))
               .select("item", "start", "span", F.posexplode(F.slice("words", F.col("start") + 1, F.col("span"))).alias("k", "term")))
    ranked = (windows.join(counts, "term").groupBy("item", "start", "span")
              .agg(F.sort_array(F.collect_list(F.struct("n", (F.col("start") + F.col("k")).alias("offset"), "term"))).alias("terms"))
              .withColumn("whole", F.size("terms") == F.col("span")))
    picked = F.slice("terms", 1, lists)
    if different:
        names = F.transform("terms", lambda t: t.term)
        picked = F.array_union(picked, F.slice(F.filter("terms", lambda t, k: F.array_position(names, t.term) == k + 1), 1, different))
    return (ranked.where(F.col("whole") | F.lit(different > 0)).select("item", "whole", F.posexplode(picked).alias("rank", "t"))
            .groupBy("item", "t.offset", "t.term").agg(F.max(F.col("whole") & (F.col("rank") == 0)).alias("rarest")))


def postings(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Where the wanted terms stand: ``term``, the document, ``position``.

    A posting of a term that is some window's rarest also keeps the words around it, which any window
    through it lies in: ``context``, which starts at word ``begin``.
    """
    begin = F.greatest(F.col("position") - size + 1, F.lit(0))
    kept = _small(wanted.groupBy("term").agg(F.max("rarest").alias("rarest")))
    return (docs.select(*_key(), terms(F.col("text")).alias("words")).select("doc_id", "text_hash", "words", F.posexplode("words").alias("position", "term"))
            .join(kept, "term").select("term", "doc_id", "text_hash", "position", begin.alias("begin"),
                                       F.when(F.col("rarest"), F.slice("words", begin + 1, F.col("position") - begin + size)).alias("context")))


def aligned(index: DataFrame, wanted: DataFrame, lists: int = LISTS) -> DataFrame:
    """Places where an item's rare terms stand at their distances: the document, ``item``, ``shift``.

    ``shift`` is the document's word at which the item would start. A place needs ``lists`` terms, or
    one for an item of a single word; ``contexts`` has the words around the rarest ones. Items travel as
    hashes; should two be equal, both are compared with the text.
    """
    context = F.when(F.col("context").isNotNull(), F.struct("position", "begin", "context"))
    seeds = wanted.select("term", "offset", F.xxhash64("item").alias("key"), F.least(F.lit(lists), F.col("item.span")).alias("least"))
    places = (index.join(seeds, "term").groupBy("doc_id", "text_hash", "key", "least", (F.col("position") - F.col("offset")).alias("shift"))
              .agg(F.count("*").alias("n"), F.collect_list(context).alias("contexts")).where(F.col("n") >= F.col("least")))
    return places.join(wanted.select("item").distinct().withColumn("key", F.xxhash64("item")), "key").drop("key", "least")


def near(index: DataFrame, wanted: DataFrame, within: int, terms_found: int = NEAR_TERMS) -> DataFrame:
    """Items of which ``terms_found`` different rare terms stand within ``within`` words, in any order.

    Of an item with fewer different terms all have to. Returns the document and ``id``. Stretches of
    twice the length overlap by half, so that any ``within`` words lie in one of them; the terms of a
    stretch are then compared by position.
    """
    stretch = F.floor(F.col("position") / within)
    least = F.least(F.lit(terms_found), F.size(F.array_distinct("item.words"))).alias("least")
    document = ["doc_id", "text_hash", "id", "key", "least", "stretch"]
    places = (index.join(_small(wanted.select("item.id", F.xxhash64("item").alias("key"), least, "term").distinct()), "term")
              .select(*document[:-1], "term", "position", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
              .groupBy(*document).agg(F.collect_set(F.struct("position", "term")).alias("places")).where(F.size("places") >= F.col("least")))
    close = lambda p: F.size(F.array_distinct(F.transform(
        F.filter("places", lambda q: q.position.between(p.position, p.position + within - 1)), lambda q: q.term))) >= F.col("least")
    return places.where(F.exists("places", close)).select("doc_id", "text_hash", "id").distinct()


def exact(places: DataFrame) -> DataFrame:
    """Windows of the item that stand word for word in the contexts: the document, ``id``, ``hit`` (its words)."""
    item, shift = F.col("item"), F.col("shift")
    starts = lambda c: F.sequence(F.greatest(c.position - shift - item.span + 1, F.lit(0)), F.least(c.position - shift, F.size(item.words) - item.span))
    same = lambda c: lambda k: ((shift + k >= c.begin) & (F.slice(item.words, k + 1, item.span) == F.slice(
        c.context, F.greatest(shift + k - c.begin + 1, F.lit(1)), item.span)))
    found = F.flatten(F.transform("contexts", lambda c: F.filter(starts(c), same(c))))
    hit = F.array_distinct(F.flatten(F.transform(found, lambda k: F.sequence(shift + k, shift + k + item.span - 1))))
    return places.select("doc_id", "text_hash", "item.id", hit.alias("hit")).where(F.size("hit") > 0)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 13, proximity: bool = False) -> DataFrame:
    """The benchmark passages that each text contains, one row for each row of ``docs``.

    A passage is ``size`` consecutive words of an item, or a whole shorter item. Returns ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (words inside a passage), ``items`` (sorted ids of the items
    found) and ``contaminated`` (at least one word in 20 is hit). Null texts have no words, and null
    items match nothing. The texts themselves are never shuffled. The rarest terms and the postings
    are stored in the session's checkpoint folder, so no step repeats an earlier one. With ``proximity``,
    ``near_items`` has the sorted ids of the items whose rare terms stand within ``size`` words.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "postings")
    stored = lambda table, name: (table.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    wanted = stored(rarest_terms(docs, phrases(benchmark, size), different=NEAR_TERMS if proximity else 0), "terms")
    index = stored(postings(docs, wanted, size), "index")
    found = (exact(aligned(index, wanted)).groupBy("doc_id", "text_hash")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("n_hit"), F.array_sort(F.collect_set("id")).alias("items")))
    if proximity:
        close = near(index, wanted, size).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("id")).alias("near_items"))
        found = found.join(close, ["doc_id", "text_hash"], "full")
    none = F.array().cast("array<string>")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select(*_key(), F.size(terms(F.col("text"))).cast("long").alias("n_words")).join(found, ["doc_id", "text_hash"], "left")
            .select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "text_hash", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", none).alias("items"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
                    *[F.coalesce("near_items", none).alias("near_items")] * proximity))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without the texts that ``benchmark_overlap`` calls contaminated; all columns stay."""
    bad = benchmark_overlap(docs, benchmark, size).where("contaminated").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_hash").distinct()
    row = docs.select(F.struct("*").alias("row"), *_key())
    return row.join(bad, ["doc_id", "text_hash"], "left_anti").select("row.*")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words and benchmark items that it shares in passages of 13 words, and the items it comes near to."""
    docs = benchmark_overlap(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"), proximity=True)
    return docs.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")
