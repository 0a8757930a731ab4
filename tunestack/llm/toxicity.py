"""Toxicity score: a factorization machine over hashed terms.

Besides a weight, every term has a short vector; each pair of terms in a text
adds the product of their vectors.  So a text can score high for an insult
together with a mention of a group, where the two terms alone would not.

Terms are words and the first four to seven letters of words, so that an
insult is known in all its endings.  They are kept as 64-bit hashes.  The model holds those whose share of
documents differs clearly between toxic and other labelled documents; all other
terms count as absent, so that a long text gathers no noise.  Learning reads at
most ``sample_rows`` labelled documents, picked by a hash of their id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import id_remainder, read_documents, small_batches, stored

SAMPLE_ROWS = 10_000
FACTORS = 4
TOXIC_FROM = 0.7
# A term is kept if its shares differ by so many standard errors.
CLEAR = 4.0
_WORDS = re.compile(r"\w+")


def _words(text: str | None) -> set[str]:
    return set(_WORDS.findall(text.lower())) if text else set()


def _terms(word: str) -> list[bytes]:
    """A word, and its beginnings marked by a hyphen."""
    return [word.encode(), *(word[:k].encode() + b"-" for k in range(4, min(len(word), 7) + 1))]


class TermPlaces(dict):
    """For each word, the places of its terms in the model; remembers a fixed number of words."""

    def __init__(self, keys: np.ndarray, keep: int = 100_000):
        super().__init__()
        self.place = {int(k): i for i, k in enumerate(keys)}
        self.keep = keep

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.keep:
            self.clear()
        found = map(self.place.get, map(xxhash.xxh64_intdigest, _terms(word)))
        value = self[word] = tuple(i for i in found if i is not None)
        return value

    def of(self, text: str | None) -> list[int]:
        return sorted({i for places in map(self.__getitem__, _words(text)) for i in places})


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def machine_output(linear: np.ndarray, factors: np.ndarray) -> float:
    """Sum of the weights and of the products of all pairs of vectors."""
    total = factors.sum(axis=0)
    return float(linear.sum() + 0.5 * (total @ total - (factors * factors).sum()))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms whose shares of documents differ between the classes."""
    none = np.empty(0, np.uint64)
    ones, others = (labels == 1).sum(), (labels != 1).sum()
    keys, docs_with = np.unique(np.concatenate([none, *terms]), return_counts=True)
    toxic, n = np.unique(np.concatenate([none, *(t for t, y in zip(terms, labels) if y == 1)]), return_counts=True)
    in_toxic = np.zeros(len(keys))
    in_toxic[np.searchsorted(keys, toxic)] = n
    share = docs_with / max(1, len(labels))
    error = np.sqrt(share * (1 - share) * (1 / max(1, ones) + 1 / max(1, others)))
    gap = np.abs(in_toxic / max(1, ones) - (docs_with - in_toxic) / max(1, others))
    return keys[(docs_with > 1) & (gap > CLEAR * error)]


def learn_machine(terms: list[np.ndarray], labels: np.ndarray, n_terms: int, passes: int = 12,
                  rate: float = 0.1, l1: float = 0.002, decay: float = 0.002):
    """Adaptive gradient steps; returns the intercept, the weights and the vectors.

    Both classes get the same total weight, and ``l1`` keeps terms without a
    clear direction at zero.
    """
    rng = np.random.default_rng(7)
    bias, w, v = 0.0, np.zeros(n_terms), rng.normal(0, 0.005, (n_terms, FACTORS))
    gb, gw, gv = 1.0, np.ones(n_terms), np.ones((n_terms, FACTORS))
    ones = labels.sum()
    if not 0 < ones < len(labels):
        return (30.0 if ones else -30.0) * bool(len(labels)), w, v * 0
    weight = np.where(labels == 1, 0.5 * len(labels) / ones, 0.5 * len(labels) / (len(labels) - ones))
    for _ in range(passes):
        for k in rng.permutation(len(labels)):
            at = terms[k]
            vs = v[at]
            error = weight[k] * (_logistic(bias + machine_output(w[at], vs)) - labels[k])
            gb += error * error
            bias -= rate * error / gb ** 0.5
            gw[at] += error * error
            step = rate / np.sqrt(gw[at])
            moved = w[at] - step * error
            w[at] = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
            g = error * (vs.sum(axis=0) - vs) + decay * vs
            gv[at] += g * g
            v[at] = vs - rate * g / np.sqrt(gv[at])
    return bias, w, v


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict:
    """The machine learned from ``labels`` (doc_id, label); rows without either are ignored.

    An id labelled twice counts with its greater label.  Without labels every
    score is one half; if all labels are equal, every score is that label.
    """
    sample = (labels.dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            terms = [{x for w in _words(t) for x in _terms(w)} for t in rows["text"]]
            yield pd.DataFrame({"turn": rows["turn"], "label": rows["label"],
                                "terms": [np.sort(np.fromiter(map(xxhash.xxh64_intdigest, x), np.uint64, len(x))).tobytes() for x in terms]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, labels = [], []
        for batch in batches:
            terms += [np.frombuffer(t, np.uint64) for t in batch["terms"]]
            labels += list(batch["label"])
        keys = telling_terms(terms, np.array(labels))
        found = [np.flatnonzero(np.isin(keys, t)) for t in terms]
        bias, w, v = learn_machine(found, np.array(labels, float), len(keys))
        yield pd.DataFrame({"bias": [float(bias)], "keys": [keys.tobytes()],
                            "weights": [w.astype("f4").tobytes()], "vectors": [v.astype("f4").tobytes()]})

    with small_batches(docs.sparkSession):
        row = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .mapInPandas(features, "turn long, label int, terms binary")
               .repartition(1).sortWithinPartitions("turn", "terms")
               .mapInPandas(learn, "bias double, keys binary, weights binary, vectors binary").first())
    if row is None:
        return {"bias": 0.0, "keys": np.empty(0, np.uint64), "weights": np.empty(0, "f4"), "vectors": np.empty((0, FACTORS), "f4")}
    return {"bias": row["bias"], "keys": np.frombuffer(row["keys"], np.uint64),
            "weights": np.frombuffer(row["weights"], "f4"),
            "vectors": np.frombuffer(row["vectors"], "f4").reshape(-1, FACTORS)}


def with_score(docs: DataFrame, machine: dict, column: str = "score") -> DataFrame:
    """``docs`` and the chance that each text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        places = TermPlaces(m["keys"])
        for texts in batches:
            out = []
            for at in map(places.of, texts):
                out.append(float(_logistic(m["bias"] + machine_output(m["weights"][at], m["vectors"][at]))))
            yield pd.Series(out, dtype=float)

    return docs.withColumn(column, score("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the two thirds that are not held out."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = read_documents(spark, folder).select("doc_id", "text")
    known = labels.where(id_remainder("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = stored(with_score(docs, train(docs, known)).select("doc_id", "score"), "toxicity-scores")
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
