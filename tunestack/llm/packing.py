"""Packing of tokenized documents into sequences of fixed length.

Every document is cut into full windows and a rest.  The full windows are
sequences of their own.  The rests are packed by recipes: a recipe is a
combination of up to three lengths (in steps of ``STEP`` tokens) that fills a
window, and non-negative least squares finds how often to use each recipe so
that together they use up the histogram of rests.  The counts are rounded down;
the rests that are left then fill the remaining gaps greedily, cut where needed.

The work is done in blocks of at most ``BLOCK_TOKENS`` tokens (or one document)
within each task.  So memory is bounded, nothing is shuffled, and a lost task is
simply run again.  At most one sequence of a block stays short.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import read_documents, stored

WINDOW = 1024
STEP = 16
BLOCK_TOKENS = 2_000_000
END_ID = 0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# White space and the word after it.  The tokenizer always cuts between a word and white space.
_CHUNKS = re.compile(r"\s*\S+|\s+")
# Characters that are white space to one of Python and the tokenizer only, or by some versions of Unicode.
_UNSURE = re.compile("[\x1c-\x1f\x85\u180e\u200b]")


class ChunkIds(dict):
    """Token ids (little-endian, 32 bits) of words with the white space before them.

    ``path`` is the tokenizer's JSON file.  Short chunks are remembered, up to a fixed number.
    """

    def __init__(self, path: str, keep: int = 500_000):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer, self.keep = Tokenizer.from_file(path), keep

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= 40:
            if len(self) >= self.keep:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """The ids of the whole text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, [text] if _UNSURE.search(text) else _CHUNKS.findall(text)))


@functools.lru_cache(1)
def chunk_ids(path: str) -> ChunkIds:
    """One for all tasks that a Python process runs in turn."""
    return ChunkIds(path)


def recipes(units: int, parts: int = 3) -> np.ndarray:
    """All ways to write ``units`` as a sum of up to ``parts`` positive numbers: counts by number."""
    found = [(units,)] if parts else []
    if parts > 1:
        found += [(a, units - a) for a in range(1, units // 2 + 1)]
    if parts > 2:
        found += [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    out = np.zeros((len(found), units + 1))
    for row, lengths in zip(out, found):
        np.add.at(row, list(lengths), 1)
    return out


def least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 with the least \\|a x - b\\|, by accelerated projected gradient steps."""
    gram, target = a.T @ a, a.T @ b
    rate = 1 / max(1e-9, np.linalg.norm(gram, 2))
    x = y = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - rate * (gram @ y - target))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y = new + (last - 1) / t * (new - x)
        x = new
    return x


def pack_rests(lengths: np.ndarray, ways: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece number, start in the piece, length) that hold all pieces shorter than ``window``."""
    step = window // (ways.shape[1] - 1)
    by_size = [[] for _ in range(ways.shape[1])]
    for k in np.argsort(lengths, kind="stable"):
        by_size[-(-int(lengths[k]) // step)].append(int(k))
    counts = np.array([len(x) for x in by_size], float)
    sequences = []
    if len(lengths):
        for row, times in zip(ways, np.floor(least_squares(ways.T, counts) + 1e-6)):
            sizes = np.flatnonzero(row)
            times = min([int(times), *(len(by_size[s]) // int(row[s]) for s in sizes)])
            for _ in range(times):
                sequences.append([(k, 0, int(lengths[k])) for s in sizes for k in (by_size[s].pop() for _ in range(int(row[s])))])
    left = [[k, 0, int(lengths[k])] for size in by_size for k in size]
    gaps = [s for s in sequences if sum(x[2] for x in s) < window]
    while left:
        if not gaps:
            sequences.append([])
            gaps.append(sequences[-1])
        into = gaps[-1]
        piece, free = left[-1], window - sum(x[2] for x in into)
        take = min(free, piece[2])
        into.append((piece[0], piece[1], take))
        piece[1], piece[2] = piece[1] + take, piece[2] - take
        if take == free:
            gaps.pop()
        if not piece[2]:
            left.pop()
    return sequences


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``) with their place in a sequence.

    ``tokenizer`` is the path of a tokenizer's JSON file that every executor can open.

    Each document's ids are followed by ``END_ID``; a null or empty text has only
    that one.  ``ids`` holds little-endian 32-bit numbers, ``start`` counts the
    document's ids before the piece, ``offset`` those before it in the sequence.
    Rows with equal or null ids are packed as separate documents; other columns
    are left out.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
        known = chunk_ids(tokenizer)
        block, size = [], 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].array, rows["text"]):
                ids = known.of(text) + end
                block.append((None if pd.isna(doc_id) else int(doc_id), ids))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ways = recipes(window // STEP)
        sequence = TaskContext.get().partitionId() << 40
        for block in blocks(batches):
            totals = np.array([len(ids) // 4 for _, ids in block])
            full = totals // window * window
            rests = np.flatnonzero(totals > full)
            packed = [[(d, at, window)] for d in range(len(block)) for at in range(0, full[d], window)]
            packed += [[(rests[k], full[rests[k]] + at, n) for k, at, n in s]
                       for s in pack_rests((totals - full)[rests], ways, window)]
            out = []
            for pieces in packed:
                offset = 0
                for d, at, n in pieces:
                    doc_id, ids = block[d]
                    out.append((doc_id, at, n, ids[4 * at:4 * (at + n)], totals[d], sequence, offset))
                    offset += n
                sequence += 1
            for k in range(0, len(out), 20_000):
                rows = pd.DataFrame(out[k:k + 20_000], columns=[x.split()[0] for x in PIECES.split(", ")])
                yield rows.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    return place_of_pieces(read_documents(spark, folder))


def place_of_pieces(docs: DataFrame) -> DataFrame:
    """``pack`` with a checksum in place of the ids, by the tokenizer in ``TOKENIZER_DIR``.

    The places are written to a table, so all readers see the same sequences.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return stored(pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"), "places")
