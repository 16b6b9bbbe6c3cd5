"""Toxicity scores from a logistic regression trained by FTRL-proximal over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, so rare words learn as fast as frequent ones, and the L1 penalty
leaves a few thousand weights that differ from zero: small enough to send to every executor.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from strata.llm.texts import HASH_BASE, LONGEST_KEPT_WORD, WordHashes, held_by_worker, plain_word, table_at

GRAM_BITS, STEM_BITS = 24, 21
FEATURES = (1 << GRAM_BITS) + (2 << STEM_BITS)
TRAINING_ROWS = 10_000
EPOCHS = 5
LEAST_ROWS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.01
BIAS = -1


class WordParts(WordHashes):
    """Per word one number that holds three hashes: of the word, and of its first four and first five letters.

    Beginnings stand for word families whose endings vary.
    """

    def __missing__(self, word: str) -> int:
        plain = plain_word(word)
        whole, four, five = (xxhash.xxh64_intdigest(part.encode("utf-8", "surrogatepass"), seed) for seed, part in
                             enumerate((plain, plain[:4], plain[:5])))
        value = whole >> (2 * STEM_BITS) << (2 * STEM_BITS) | four >> (64 - STEM_BITS) << STEM_BITS | five >> (64 - STEM_BITS)
        if len(word) <= LONGEST_KEPT_WORD:
            self[word] = value
        return value



def features(text: str) -> np.ndarray:
    """Hashed words, pairs of neighbours, pairs with one word between them and word beginnings, each once."""
    parts = held_by_worker(WordParts, WordParts).of(text.split())
    words, low = parts >> np.uint64(2 * STEM_BITS), np.uint64((1 << STEM_BITS) - 1)
    grams = np.concatenate([
        words * HASH_BASE, words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[1:] * HASH_BASE,
        words[:-2] * np.uint64(0x165667B19E3779F9) + words[2:] * HASH_BASE]) >> np.uint64(64 - GRAM_BITS)
    stems = [(parts >> np.uint64(STEM_BITS) & low) + np.uint64(1 << GRAM_BITS),
             (parts & low) + np.uint64((1 << GRAM_BITS) + (1 << STEM_BITS))]
    return np.unique(np.concatenate([grams, *stems])).astype(np.int64)


class Ftrl:
    """FTRL-proximal state: ``z`` gathers gradients, ``n`` their squares; weights follow from both."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size, np.float32), np.zeros(size, np.float32)
        self.bias_z, self.bias_n = 0.0, 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2))

    @property
    def bias(self) -> float:
        return -self.bias_z / ((BETA + math.sqrt(self.bias_n)) / ALPHA)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights, bias = self.weights(at), self.bias
        gradient = float(sigmoid(weights.sum() + bias)) - label
        square = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + square) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] += square
        self.bias_z += gradient - (math.sqrt(self.bias_n + square) - math.sqrt(self.bias_n)) / ALPHA * bias
        self.bias_n += square


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _learn(rows: pd.DataFrame) -> pd.DataFrame:
    """Weights from one pass after another over the rows; features of fewer than ``LEAST_ROWS`` rows are left out.

    The learner's arrays hold the features that are left, not every possible hash.
    """
    rows = rows.sort_values(["turn", "doc_id"])
    found = [features(text).astype(np.int32) for text in rows["text"]]
    seen = np.zeros(FEATURES, np.int16)
    for at in found:
        seen[at] += seen[at] < LEAST_ROWS
    known = np.flatnonzero(seen == LEAST_ROWS)
    found = [np.searchsorted(known, at[seen[at] == LEAST_ROWS]) for at in found]
    del seen
    model = Ftrl(len(known))
    for _ in range(EPOCHS):
        for at, label in zip(found, rows["toxic"], strict=True):
            model.learn(at, label)
    used = np.flatnonzero(np.abs(model.z) > L1)
    return pd.DataFrame({"feature": np.append(known[used], BIAS).astype(np.int64), "weight": np.append(model.weights(used), model.bias).astype(float)})


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows: int = TRAINING_ROWS) -> dict[int, float]:
    """Weights by hashed feature, from up to ``rows`` labelled rows chosen by a hash of their id.

    The learner sees its rows one after another, so they go to one task; ``rows`` bounds them. Rows with a null
    label or text are left out. Without any labelled row all scores are near 0.
    """
    chosen = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
        F.col(label_col).cast("int").alias("toxic"), F.xxhash64(F.col(id_col).cast("long")).alias("turn"))
    model = chosen.orderBy("turn", "doc_id").limit(rows).groupBy(F.lit(0).alias("all")).applyInPandas(
        _learn, "feature long, weight double")
    return {row["feature"]: row["weight"] for row in model.collect()} or {BIAS: -30.0}


def scorer(spark: SparkSession, weights: dict[int, float]):
    """A column function from whole texts to scores between 0 and 1."""
    bias = weights.get(BIAS, 0.0)
    kept = sorted((k, w) for k, w in weights.items() if k != BIAS)
    sent = spark.sparkContext.broadcast((np.array([k for k, _ in kept], np.int64), np.array([w for _, w in kept])))

    @pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        at, weight = sent.value
        held = np.zeros(FEATURES, bool)
        held[at] = True
        totals = []
        for text in texts:
            found = _scored_features(text or "", held)
            totals.append(bias + weight[np.searchsorted(at, found)].sum())
        return pd.Series(sigmoid(np.array(totals, float)))

    return score


def _scored_features(text: str, held: np.ndarray) -> np.ndarray:
    found = features(text)
    return found[held[found]]


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their toxicity label, without the fifth that is held out for measuring."""
    learnt = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(learnt), "doc_id")


def held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, weights: dict[int, float], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more; all columns stay as they are."""
    return docs.where(scorer(docs.sparkSession, weights)(F.col(text_col)) < 0.5)


def toxicity_scores_at(spark: SparkSession, base: str) -> DataFrame:
    """Score every document, with a model that never saw the labels of the held-out fifth."""
    docs = table_at(spark, base, "documents")
    score = scorer(spark, train(training_rows(docs, table_at(spark, base, "labels"))))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
