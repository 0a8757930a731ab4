"""Quality classifier: logistic regression on hashed word n-grams.

Single words (or runs of symbols) and pairs of neighbours are hashed into a
fixed number of weights; all pairs of two equal tokens share one.  The weights are learned with follow-the-regularised-
leader updates, one labelled document after the other, which keeps most of
them at exactly zero.  A score is the sparse dot product of a document's
n-gram counts, divided by the root of their number, with the weights.

Learning reads at most ``sample_rows`` labelled documents, picked by a hash of
their id.  Their features are computed in parallel; one task then makes the
updates.  Its input is bounded by ``sample_rows`` times the number of weights,
however long the texts are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import LETTERS_OR_SYMBOLS, hash_runs, id_remainder, mixed, read_documents, small_batches, stored

SAMPLE_ROWS = 10_000
BITS = 20
KEEP_FROM = 0.3
# Stands for every pair of two equal tokens.
TWICE = np.uint64(0x5DEECE66D1234567)


def ngram_slots(text: str | None) -> np.ndarray:
    """Weight numbers of all single tokens and pairs of neighbours, with repeats."""
    words = hash_runs(text, LETTERS_OR_SYMBOLS)
    pairs = mixed(words[:-1] * np.uint64(31) + words[1:])
    pairs[words[:-1] == words[1:]] = TWICE
    return (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3,
                  rate: float = 0.3, smooth: float = 1.0, l1: float = 0.05,
                  l2: float = 1.0) -> np.ndarray:
    """FTRL-proximal updates over (slots, values, label); the last weight is the intercept."""
    z, n = np.zeros((2, (1 << BITS) + 1))

    def weights(slots):
        a, b = z[slots], n[slots]
        return np.where(np.abs(a) <= l1, 0.0,
                        (np.sign(a) * l1 - a) / ((smooth + np.sqrt(b)) / rate + l2))

    for _ in range(passes):
        for slots, values, label in rows:
            w = weights(slots)
            g = (_logistic(w @ values) - label) * values
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / rate * w
            n[slots] += g * g
    return weights(np.arange(len(z))).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label); rows without either are ignored.

    An id labelled twice counts with its greater label.  Without labels all
    weights are zero, and so every score is one half.
    """
    sample = (labels.dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counted = [np.unique(ngram_slots(t), return_counts=True) for t in rows["text"]]
            yield pd.DataFrame({
                "turn": rows["turn"], "label": rows["label"],
                "slots": [s.astype("<i4").tobytes() for s, _ in counted],
                "counts": [c.astype("<f4").tobytes() for _, c in counted]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for slots, counts, label in zip(batch["slots"], batch["counts"], batch["label"]):
                slots, counts = np.frombuffer(slots, "<i4"), np.frombuffer(counts, "<f4")
                rows.append((np.append(slots, 1 << BITS),
                             np.append(counts / np.sqrt(max(1, counts.sum())), np.float32(1)), label))
        yield pd.DataFrame({"weights": [learn_weights(rows).tobytes()]})

    with small_batches(docs.sparkSession):
        learned = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .mapInPandas(features, "turn long, label int, slots binary, counts binary")
                   .repartition(1).sortWithinPartitions("turn", "slots")
                   .mapInPandas(learn, "weights binary").first())
    return np.frombuffer(learned["weights"], np.float32) if learned else np.zeros((1 << BITS) + 1, np.float32)


def with_score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` and the chance that each text is good; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            slots = (ngram_slots(t) for t in texts)
            yield pd.Series([float(_logistic(w[-1] + w[s].sum(dtype=float) / max(1, len(s)) ** 0.5))
                             for s in slots], dtype=float)

    return docs.withColumn(column, score("text"))


def classify(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """Score ``docs``, learning from the labelled four fifths that are not held out."""
    known = labels.where(id_remainder("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return with_score(docs, train(docs, known), column)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``folder``."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = stored(classify(docs, labels).select("doc_id", "score"), "quality-scores")
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
