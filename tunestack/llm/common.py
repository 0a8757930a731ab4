"""Helpers shared by the text jobs: stored intermediate tables and hashes of words."""

from __future__ import annotations

import contextlib
import functools
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.session import work_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


@contextlib.contextmanager
def small_batches(spark: SparkSession):
    """Hand texts to Python five hundred rows at a time in the actions run inside.

    Spark's own setting suits short rows; texts of many pages need less at once.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "500")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared work area and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and Spark knows the table's true size.  ``options``
    are those of the Parquet writer.
    """
    path = work_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(-1))


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but space and the characters 9 to 13, as UTF-8."""
    return text.encode().split() if text else []


def _bytes_where(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.uint8)


_BLANK = frozenset(b"\t\n\v\f\r ")
_LETTERS = frozenset(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
#: Kinds of bytes, for ``hash_runs``: anything but white space; letters and digits only; these and, apart, symbols.
WORDS = _bytes_where(lambda b: b not in _BLANK)
LETTERS = _bytes_where(lambda b: b in _LETTERS)
LETTERS_OR_SYMBOLS = _bytes_where(lambda b: 0 if b in _BLANK else 1 if b in _LETTERS else 2)

_STEP = np.uint64(0x9E3779B97F4A7C15)


_BASE = 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, x, np.uint64)), dtype=np.uint64) for x in (_BASE, _BACK))


def hash_runs(text: str | None, kinds: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hashes of a text's runs of UTF-8 bytes of one kind, in order; kind 0 is left out.

    A run's hash is that of its bytes alone: a polynomial in them, taken for all
    runs at once from running sums.  ``lower`` puts A-Z in lower case.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode().lower() if lower else text.encode(), np.uint8)
    power, inverse = _powers(max(1 << 18, 1 << len(data).bit_length()))
    kind = kinds[data]
    ends = np.append(np.flatnonzero(kind[1:] != kind[:-1]) + 1, len(data))
    starts = np.append(0, ends[:-1])
    runs = kind[starts] > 0
    starts, ends = starts[runs], ends[runs]
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that low and high bits are usable alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; one of the whole if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _STEP + hashes[k:k + n]
    return mixed(out)
