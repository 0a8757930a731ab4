"""Benchmark decontamination: documents that hold test items, also in another order.

Documents and items that share a run of ``LEAST`` words (a seed) are joined.  Each
such pair is compared by greedy string tiling: the longest common runs of words
are marked first, and no word is marked twice.  Common runs are found by running
Karp-Rabin: hashes of windows, from long to short.  An item of which at least
``COVERED`` is marked has leaked, however its parts are ordered.

Case and punctuation do not count.  Items of fewer than ``LEAST`` words are left
out, since they would be found in ordinary text.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import LETTERS, hash_runs, read_documents, stored, windows

LEAST = 5
COVERED = 0.5
# Seeds are looked up in a bit map of this fixed size before anything is joined.
SLOTS = 1 << 24


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, letters with accents too."""
    return hash_runs(text and text.lower(), LETTERS)


def _common_runs(item: np.ndarray, doc: np.ndarray, item_free: np.ndarray, doc_free: np.ndarray, size: int):
    """(length, start in item, start in doc) of common unmarked runs of ``size`` or more words."""
    free = lambda marks: np.lib.stride_tricks.sliding_window_view(marks, size).all(axis=1)
    at = defaultdict(list)
    item_hashes = windows(item, size)
    for i in np.flatnonzero(free(item_free)).tolist():
        at[int(item_hashes[i])].append(i)
    doc_hashes = windows(doc, size)
    for d in np.flatnonzero(free(doc_free) & np.isin(doc_hashes, item_hashes)).tolist():
        for i in at.get(int(doc_hashes[d]), ()):
            if i and d and item[i - 1] == doc[d - 1] and item_free[i - 1] and doc_free[d - 1]:
                continue  # part of a run that starts earlier
            n = 0
            while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and item_free[i + n] and doc_free[d + n]:
                n += 1
            if n >= size:
                yield n, i, d


def tiled_words(item: np.ndarray, doc: np.ndarray, least: int = LEAST) -> int:
    """Number of the item's words that greedy string tiling marks."""
    item_free, doc_free = np.ones(len(item), bool), np.ones(len(doc), bool)
    size = min(len(item), len(doc))
    while size >= least:
        runs = sorted(_common_runs(item, doc, item_free, doc_free, size), key=lambda r: (-r[0], r[1], r[2]))
        for n, i, d in runs:
            if n < runs[0][0]:
                break  # a rest of a run cut just now may be longer
            if item_free[i:i + n].all() and doc_free[d:d + n].all():
                item_free[i:i + n] = doc_free[d:d + n] = False
        if not runs:
            size = size // 2 if size // 2 > least or size == least else least
    return int((~item_free).sum())


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, item_words, covered) of all leaked items in documents.

    Rows are told apart by id and text, so repeated rows count once; null and
    empty texts hold nothing.  Only ``doc_id``, ``text`` and ``item_id``, ``text`` are used.
    """

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = [word_hashes(t) for t in rows["text"]]
            yield pd.DataFrame({"item_id": rows["item_id"].array, "item": [w.tobytes() for w in words], "seeds": [
                np.unique(windows(w, LEAST)).view(np.int64) if len(w) >= LEAST else [] for w in words]})

    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
                   .mapInPandas(seed, "item_id long, item binary, seeds array<long>").withColumn("item_key", F.xxhash64("item_id", "item")), "items")
    seeds = items.select("item_key", F.explode("seeds").alias("seed"))
    bits = np.zeros(SLOTS, bool)
    bits[seeds.select((F.col("seed").bitwiseAND(SLOTS - 1)).cast("int").alias("slot")).distinct().toPandas()["slot"]] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unpackbits(shared.value).view(bool)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].array, rows["text"]):
                words = word_hashes(text)
                if len(words) < LEAST:
                    continue
                runs = windows(words, LEAST)
                hits = np.flatnonzero(known[runs & np.uint64(SLOTS - 1)])
                if len(hits):
                    # Keep the words of the hits; a zero stands for each stretch between them.
                    near = np.zeros(len(words) + 1, bool)
                    for k in range(LEAST):
                        near[hits + k] = True
                    kept = np.where(near, np.append(words, np.uint64(0)), np.uint64(0))
                    kept = kept[near | np.append(False, near[:-1])]
                    out.append((doc_id, xxhash.xxh64_intdigest(text) - (1 << 63), kept.tobytes(), np.unique(runs[hits]).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "text_hash", "words", "hits"]).astype({"doc_id": "Int64"})

    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInPandas(find, "doc_id long, text_hash long, words binary, hits array<long>")
                   .withColumn("doc_key", F.xxhash64("doc_id", "text_hash")), "seeded")
    pairs = found.select("doc_key", F.explode("hits").alias("seed")).join(seeds, "seed").select("doc_key", "item_key").distinct()

    @F.pandas_udf("long")
    def tiled(item: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([tiled_words(np.frombuffer(i, np.uint64), np.frombuffer(w, np.uint64)) for i, w in zip(item, words)], dtype="int64")

    size = (F.octet_length("item") / 8).cast("long")
    return (pairs.join(found.dropDuplicates(["doc_key"]), "doc_key").join(items.dropDuplicates(["item_key"]), "item_key")
            .select("doc_id", "text_hash", "item_id", size.alias("item_words"), (tiled("item", "words") / size).alias("covered"))
            .where(F.col("covered") >= COVERED))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return leaks(read_documents(spark, folder), benchmark).drop("text_hash")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = stored(leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct(), "leaked")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaked"]), "left_anti")
