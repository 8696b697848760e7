"""Score texts for insults with a subsequence string kernel.

Two words are as alike as the sequences of ``ORDER`` letters that both hold, not necessarily side by side:
each letter left out in between takes a share ``GAP`` of a sequence's weight. So "idxiot" and "idot" stay
close to "idiot". A support vector machine on this kernel separates telling words of toxic sentences from
those of clean ones. Its features are the kernel values to a few hundred landmarks (Nyström's method), and
as it is linear in the sequences, all landmarks fold into one weight for each sequence. A text is judged by
its worst words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.words import read_table
from rillet.session import run_folder

#: Letters of a sequence, the longest stretch it may span, and the weight lost with each letter between them.
ORDER = 4
REACH = 8
GAP = 0.7
#: Hashed sequences, and letters of a word that are compared at once; longer ones are cut with an overlap.
SEQUENCES = 1 << 20
PIECE = 24
#: Labelled texts to learn from, words of each kind, and landmarks.
LABELLED_TEXTS = 20_000
TELLING_WORDS = 2000
OTHER_WORDS = 20_000
LANDMARKS = 300
#: Words in toxic texts count as telling from this many standard errors and texts on.
EVIDENCE = 3.5
LEAST_TEXTS = 3
#: How much errors cost against a wide margin, and how often the hardest clean words are sought.
COST = 3.0
ROUNDS = 3
#: The worst words that judge a text, and the value of those that a short text lacks.
WORST = 3
NONE = -2.0
#: Words whose values a task remembers, and words that it values at once.
REMEMBERED = 500_000
WORDS_AT_ONCE = 4096

_MARKS = re.compile(r"[^\w\s]+|_+")
_SPELLED = re.compile(r"(?<!\S)\w(?:\s+\w(?!\S))+")


def words(text: str | None) -> set[str]:
    """The different words of ``text`` in lower case, without marks inside them.

    Letters that stand alone in a row make one word, so "i d i o t" and "i.d.i.o.t" read as "idiot".
    """
    if not text:
        return set()
    plain = _SPELLED.sub(lambda m: "".join(m[0].split()), _MARKS.sub("", text.lower()))
    found = set(plain.split())
    long = [w for w in found if len(w) > PIECE]
    return found.difference(long).union(w[k:k + PIECE] for w in long for k in range(0, len(w) - PIECE // 2, PIECE // 2))


@cache
def _places(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all sequences in a word of ``size`` letters, and their weights; these have length 1."""
    found = np.array([p for k in range(size) for p in combinations(range(k, min(size, k + REACH)), ORDER) if p[0] == k], np.int64).reshape(-1, ORDER)
    weights = GAP ** (found[:, -1] - found[:, 0] + 1.0 - ORDER)
    return found.T, (weights / max(np.linalg.norm(weights), 1e-9)).astype(np.float32)


def sequences(batch: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words of equal length: their numbers, the hashed sequences of each, and the weights of these.

    A mark before and after the word counts as a letter.
    """
    sizes = np.array([len(w) for w in batch])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        places, weights = _places(int(size) + 2)
        if not len(weights):
            continue
        for part in np.array_split(at, -(-len(at) // WORDS_AT_ONCE)):
            letters = np.array(["\1" + batch[k] + "\2" for k in part]).view(np.uint32).reshape(len(part), -1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            code = np.zeros((len(part), len(weights)), np.uint64)
            for place in places:
                code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + letters[:, place]
            yield part, ((code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) % np.uint64((1 << 61) - 1) % np.uint64(SEQUENCES)).astype(np.int32), weights


@dataclass(frozen=True)
class Insults:
    """A weight for each hashed sequence, the machine's bias, and the weights that make the worst words a probability."""
    weights: np.ndarray
    bias: float
    judge: np.ndarray

    def values(self, batch: list[str]) -> np.ndarray:
        out = np.full(len(batch), self.bias)
        for at, code, weights in sequences(batch):
            out[at] += self.weights[code] @ weights
        return np.clip(out, NONE, -NONE)

    def worst(self, texts: Iterable[str | None], known: dict[str, float]) -> np.ndarray:
        """The values of each text's worst words, worst first. ``known`` remembers values between calls."""
        found = [words(t) for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in set().union(*found) if w not in known]
        known.update(zip(new, self.values(new).tolist()))
        rows = [sorted(map(known.__getitem__, f), reverse=True)[:WORST] for f in found]
        return np.array([r + [NONE] * (WORST - len(r)) for r in rows]).reshape(-1, WORST)

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(worst @ self.judge[:-1] + self.judge[-1])))


def _margin(features: np.ndarray, sides: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """The weights, bias last, of a linear machine with squared hinge loss, by Newton's method."""
    features = np.c_[features, np.ones(len(features))]
    found, shrink = np.zeros(features.shape[1]), np.diag(np.r_[np.ones(features.shape[1] - 1), 1e-6])
    for _ in range(60):
        inside = sides * (features @ found) < 1
        x, c = features[inside], 2 * COST * costs[inside]
        step = np.linalg.solve(shrink + (x * c[:, None]).T @ x, x.T @ (c * sides[inside])) - found
        found += step
        if np.abs(step).max() < 1e-6:
            break
    return found


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights, bias last, of a logistic regression, slightly shrunk."""
    features, found = np.c_[features, np.ones(len(features))], np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ found))
        slope = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + 0.01 * np.eye(len(found))
        found -= np.linalg.solve(slope, features.T @ (p - labels) + 0.01 * found)
    return found


def _fold(telling: dict[str, float], others: dict[str, float]) -> tuple[np.ndarray, float]:
    """Train on words with their costs; return the weight of each sequence, and the bias."""
    bad, clean = list(telling), list(others)
    hardest = np.arange(len(clean))
    used = hardest[:2 * TELLING_WORDS]
    for _ in range(ROUNDS):
        landmarks = bad[:LANDMARKS // 2]
        landmarks += [clean[k] for k in hardest[:LANDMARKS - len(landmarks)]]
        parts = list(sequences(landmarks))
        codes = np.unique(np.concatenate([c.ravel() for _, c, _ in parts] or [np.empty(0, np.int32)]))
        row = np.full(SEQUENCES, len(codes), np.int32)
        row[codes] = np.arange(len(codes))
        table = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
        for at, code, weights in parts:
            np.add.at(table, (row[code], at[:, None]), weights)

        def kernel(batch: list[str]) -> np.ndarray:
            out = np.zeros((len(batch), len(landmarks)), np.float32)
            for at, code, weights in sequences(batch):
                word, place = np.nonzero(row[code] < len(codes))
                for cut in np.array_split(np.arange(len(word)), -(-len(word) // 20_000) or 1):
                    np.add.at(out, at[word[cut]], table[row[code[word[cut], place[cut]]]] * weights[place[cut], None])
            return out

        size, turn = np.linalg.eigh(kernel(landmarks).astype(float))
        whiten = turn / np.sqrt(np.maximum(size, 1e-3)) @ turn.T
        batch = bad + [clean[k] for k in used]
        found = _margin(kernel(batch) @ whiten, np.r_[np.ones(len(bad)), -np.ones(len(used))], np.array([*telling.values(), *(others[w] for w in batch[len(bad):])]))
        weights = np.zeros(SEQUENCES, np.float32)
        weights[codes] = table[:-1] @ (whiten @ found[:-1])
        model = Insults(weights, found[-1], np.zeros(WORST + 1))
        hardest = np.argsort(-model.values(clean), kind="stable")
        used = np.union1d(used, hardest[:TELLING_WORDS])
    return weights, float(found[-1])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each word."""
    for batch in batches:
        found = [(w, label) for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) for w in words(text)]
        rows = pd.DataFrame(found, columns=["word", "toxic"]).astype({"toxic": "int64"}).groupby("word")["toxic"].agg(["sum", "size"])
        yield pa.RecordBatch.from_arrays([pa.array(rows.index, pa.string()), pa.array(rows["sum"], pa.int64()), pa.array(rows["size"] - rows["sum"], pa.int64())], names=["word", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame) -> Insults:
    """Learn from ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most ``LABELLED_TEXTS`` are read, chosen by a hash of their id. A text of several labels is toxic if any
    says so; rows without an id or label are left out. Without a telling word, all texts get the toxic share.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "toxicity")
    marked = labels.select(F.col("doc_id").alias("marked_id"), "toxic").dropna().groupBy("marked_id").agg(F.max("toxic").cast("long").alias("toxic"))
    few = marked.orderBy(F.xxhash64("marked_id"), "marked_id").limit(LABELLED_TEXTS)
    docs.select("doc_id", "text").join(F.broadcast(few), F.col("doc_id") == F.col("marked_id")).select("text", "toxic").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    bad, total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    clean = total - bad
    share = (bad + 0.5) / (total + 1)
    constant = Insults(np.zeros(SEQUENCES, np.float32), NONE, np.r_[np.zeros(WORST), math.log(share / (1 - share))])
    if not bad or not clean:
        return constant
    texts.mapInArrow(_word_counts, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).write.parquet(f"{folder}/words")
    both = (F.col("toxic") + F.col("clean")) / total
    evidence = (F.col("toxic") / bad - F.col("clean") / clean) / F.sqrt(both * (1 - both) * (1 / bad + 1 / clean) + 1e-9)
    counts = spark.read.parquet(f"{folder}/words").withColumn("telling", (evidence > EVIDENCE) & (F.col("toxic") >= LEAST_TEXTS))
    telling = counts.where("telling").orderBy(evidence.desc(), "word").limit(TELLING_WORDS).collect()
    if not telling:
        return constant
    rest = counts.where("not telling and clean > 0")
    others = rest.orderBy(F.desc("clean"), "word").limit(OTHER_WORDS).collect() + rest.orderBy(F.xxhash64("word")).limit(OTHER_WORDS).collect()
    weights, bias = _fold({r.word: math.sqrt(r.toxic) for r in telling}, {r.word: 0.3 * math.sqrt(r.clean) for r in others})
    model = Insults(weights, bias, constant.judge)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.worst(batch.column("text").to_pylist(), known).tolist(), pa.list_(pa.float64())), batch.column("toxic")], names=["worst", "toxic"])
    rows = texts.mapInArrow(run, "worst array<double>, toxic long").collect()  # at most LABELLED_TEXTS rows of a few numbers
    return Insults(weights, bias, _logistic(np.array([r.worst for r in rows]), np.array([r.toxic for r in rows])))


def with_toxicity(docs: DataFrame, model: Insults) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, in place of any such column.

    The whole text counts; a null or empty one scores as a text without bad words. Rows are judged alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of SEQUENCES numbers

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in parts:
            yield pd.Series(shared.value.probability(shared.value.worst(texts, known)))
    run.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("toxicity", F.pandas_udf(run, "double")("text"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, learned from labelled ones of which a quarter is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
