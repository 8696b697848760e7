"""Prepare a document corpus for language-model training, stage by stage.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``: texts that fail the quality
rules go, one document of each near-duplicate group stays, repeated passages are cut, texts that hold
benchmark passages go, and what is left is encoded as tokens and checked by decoding.

Each stage is a function of the session, the documents so far and the folder of tables. Its result is
written as Parquet and read again, so a lost executor repeats one stage at most. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import byte_bpe, decontamination, near_duplicates, quality_ledger, repeated_passages
from rillet.llm.words import read_table
from rillet.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_ledger.passing(docs, "prose")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles are at least 0.8 alike."""
    return near_duplicates.without_near_duplicates(docs)


def passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that an earlier one has; empty ones go."""
    return repeated_passages.cut_repeated_passages(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 stands in a passage shared with the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's byte-level token ids, and whether they decode to its text."""
    return byte_bpe.checked_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicate_removal),
    ("substring dedup", passage_removal),
    ("benchmark decontamination", benchmark_removal),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens of those that stay."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
