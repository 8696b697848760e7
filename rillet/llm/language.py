"""Language identification by compression: the language whose text helps most to compress a document.

A bounded sample of labelled texts becomes one raw-content dictionary for each language. A document's
words are compressed with each dictionary, and the smallest result names the language. Only the
dictionaries are shared with the tasks; every text is judged where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.words import read_table

#: Different texts that teach a language. They are used whole, and every language is learned.
SAMPLE_TEXTS = 64
#: Bytes compressed at once, so that the dictionary counts throughout a long text.
SEGMENT = 1_000
LEVEL = 6
#: Texts whose best two languages are closer than this share of the size have a narrow margin.
MARGIN = 0.02
UNKNOWN = "und"

#: a-z and bytes beyond ASCII stay; all else separates words.
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def normalised(text: str) -> bytes:
    """The different words of a text in lower case, in the order in which they first occur."""
    return b" ".join(dict.fromkeys(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()))


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled``, the most frequent language first.

    Its texts are picked by the hash of their content; copies count once. Rows without text or language teach nothing.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    texts = rows.groupBy("lang", "hash").count()
    langs = texts.groupBy("lang").agg(F.sum("count").alias("count"), F.count("*").alias("n_texts"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    few = F.pmod("hash", F.lit(1 << 31)) < F.lit(8 * SAMPLE_TEXTS) / F.col("n_texts") * (1 << 31)  # before they are ranked
    picked = texts.select("lang", "hash").join(langs, "lang").where(few).select("lang", "count", "hash").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)
    sample = rows.join(F.broadcast(picked), ["lang", "hash"]).groupBy("count", "lang", "rank").agg(F.min("text").alias("text"))
    known: dict[str, dict[bytes, None]] = {}
    for row in sample.orderBy(F.desc("count"), "lang", "rank").toLocalIterator():
        known.setdefault(row.lang, {}).update(dict.fromkeys(normalised(row.text).split()))
    return {lang: b" ".join(words) for lang, words in known.items()}


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, data in dictionaries.items():
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the margin is narrow.

        The score is the share by which the best size undercuts the second best; of equal sizes the
        more frequent language wins. A text that is null
        or has no letter, and any text if nothing was learned, is ``und`` with score 0.
        """
        if not self.compressors or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = normalised(text) or text.encode("utf-8", "replace")
        parts = [data[k:k + SEGMENT] for k in range(0, len(data), SEGMENT)]
        sizes = sorted(((sum(len(c.compress(p)) for p in parts), lang) for lang, c in self.compressors.items()), key=lambda s: s[0])
        score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], score, score < MARGIN


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct ``lang``, ``score``, ``rejected`` for each text."""
    @F.pandas_udf("lang string, score double, rejected boolean")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score", "rejected"])
    return udf(text)


def held_out(doc_id: Column) -> Column:
    """One row in five, by the CRC-32 of the id, that teaches nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it is held out, its predicted language and the score."""
    docs = read_table(spark, folder, "documents")
    known = learn(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), known).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))
