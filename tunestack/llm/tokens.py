"""Byte-level byte-pair encoding and decoding of texts, by recursive queries.

``encode`` splits texts into words and looks each different word up once in a
block.  In DuckDB, inside each task, a word is a row for every token, a byte at
first.  Neighbouring tokens are joined with the table of merges, and the
leftmost pair of the lowest rank becomes one token, until no word has a pair
left.  ``decode`` joins token ids with their bytes and puts these together in
order.

A vocabulary is a file of lines ``base64-of-bytes rank``; a token's rank is its
id.  The file's path must be open to every executor.  A word that is a token
itself is not merged.  A null text is taken as empty, an empty text has no ids.
Work is done in blocks of ``BLOCK_WORDS`` words, so that memory is bounded for
long texts too; only the ids of the text at hand are held on to.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterable, Iterator, Sequence

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import read_documents, stored

# How public byte-level vocabularies cut texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 500_000
BLOCK_TOKENS = 500_000
LONG_WORD = 60

# ``start`` holds (word, place, token), places ascending over all words.  Each round merges one pair of every word.
MERGE_WORDS = """
WITH RECURSIVE part (word, place, token, done) AS (
    SELECT word, place, token, false FROM start
    UNION ALL
    (WITH pair AS MATERIALIZED (
        SELECT p.*, m.merged
        FROM (SELECT word, place, token, lead(token) OVER o AS next, lead(word) OVER o AS next_word, lag(place) OVER o AS before
              FROM part WHERE NOT done WINDOW o AS (ORDER BY place)) p
        LEFT JOIN merges m ON p.word = p.next_word AND m.pair = (p.token::BIGINT << 32) | p.next),
    best AS (SELECT word, min((merged::BIGINT << 32) | place) AS best FROM pair GROUP BY word)
    SELECT word, place, CASE WHEN place = (best & 4294967295) THEN best >> 32 ELSE token END::INT, best IS NULL
    FROM pair JOIN best USING (word)
    WHERE best IS NULL OR before IS NULL OR before <> (best & 4294967295))
)
SELECT word, token FROM part WHERE done ORDER BY place
"""

# The same for words of many letters.  A round also merges the further copies of a word's leftmost best pair, if no
# pair with the new token ranks before it: they would be next in turn.  Of overlapping copies, every other one is merged.
MERGE_LONG_WORDS = """
WITH RECURSIVE part (word, place, token, done) AS (
    SELECT word, place, token, false FROM start
    UNION ALL
    (WITH pair AS (
        SELECT p.*, m.merged, m.steady, min(m.merged) OVER (PARTITION BY word) AS best
        FROM (SELECT word, place, token, row_number() OVER o AS n, lead(token) OVER o AS next
              FROM part WHERE NOT done WINDOW o AS (PARTITION BY word ORDER BY place)) p
        LEFT JOIN merges m ON m.pair = (p.token::BIGINT << 32) | p.next),
    run AS (
        SELECT *, coalesce(merged = best, false) AS fits,
               n - coalesce(max(CASE WHEN merged = best THEN NULL ELSE n END) OVER (PARTITION BY word ORDER BY n), 0) AS nth,
               min(CASE WHEN merged = best THEN n END) OVER (PARTITION BY word) AS first
        FROM pair),
    chosen AS (SELECT *, fits AND (n = first OR (steady AND nth % 2 = 1)) AS taken FROM run),
    left_over AS (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY n) AS gone FROM chosen)
    SELECT word, place, CASE WHEN taken THEN merged ELSE token END, best IS NULL FROM left_over WHERE NOT gone)
)
SELECT word, token FROM part WHERE done ORDER BY place
"""

JOIN_BYTES = """
SELECT text, string_agg(piece, '') AS bytes
FROM (SELECT text, piece FROM tokens JOIN vocabulary USING (token) ORDER BY place) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def database() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


@functools.lru_cache(1)
def merges(path: str) -> tuple[dict[bytes, int], duckdb.DuckDBPyConnection]:
    """The ranks, and a database with the table ``merges``; one for each Python process."""
    ranks = read_ranks(path)
    pairs = pd.DataFrame([(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                          for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks], columns=["pair", "merged"])
    db = database()
    db.execute("""
        CREATE TABLE merges AS
        SELECT pair, merged::INT AS merged, merged NOT IN (
            SELECT pair >> 32 FROM pairs WHERE merged < pair >> 32
            UNION ALL SELECT pair & 4294967295 FROM pairs WHERE merged < pair & 4294967295) AS steady
        FROM pairs""")
    return ranks, db


@functools.lru_cache(1)
def vocabulary(path: str) -> duckdb.DuckDBPyConnection:
    """A database with the table ``vocabulary``; one for each Python process."""
    # Text columns hold no bytes, so each byte is the character of its number.
    pieces = pd.DataFrame([(rank, token.decode("latin-1")) for token, rank in read_ranks(path).items()], columns=["token", "piece"])
    db = database()
    db.execute("CREATE TABLE vocabulary AS SELECT token::INT AS token, piece FROM pieces")
    return db


def word_ids(words: list[str], path: str, long_word: int = LONG_WORD) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` in a row, and how many each word has."""
    ranks, db = merges(path)
    data = [w.encode() for w in words]
    sizes = np.array([len(b) for b in data], np.int64)
    whole = np.array([ranks.get(b, -1) for b in data], np.int32)
    found = [pd.DataFrame({"word": np.flatnonzero(whole >= 0), "token": whole[whole >= 0]})]
    byte = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
    for query, some in ((MERGE_WORDS, sizes <= long_word), (MERGE_LONG_WORDS, sizes > long_word)):
        chosen = np.flatnonzero((whole < 0) & some)
        if len(chosen):
            letters = np.frombuffer(b"".join([data[k] for k in chosen]), np.uint8)
            db.register("start", pd.DataFrame({"word": np.repeat(chosen, sizes[chosen]), "place": np.arange(len(letters)), "token": byte[letters]}))
            found.append(db.execute(query).df())
            db.unregister("start")
    rows = pd.concat(found)
    order = np.argsort(rows["word"].to_numpy(), kind="stable")
    return rows["token"].to_numpy(np.int32)[order], np.bincount(rows["word"], minlength=len(words))


def encode_words(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """``word_ids`` of words that may repeat; each different one is looked up once."""
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    codes, different = pd.factorize(np.array(words, object))
    ids, counts = word_ids(list(different), path)
    starts, repeated = np.cumsum(counts) - counts, counts[codes]
    ends = np.cumsum(repeated)
    at = np.arange(ends[-1]) + np.repeat(starts[codes] - (ends - repeated), repeated)
    return ids[at], repeated


def encode(rows: DataFrame, path: str, key: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``key`` and ``ids`` of every row's text: little-endian unsigned 32-bit numbers.

    Rows with equal or null keys are encoded apart; other columns are left out.
    Text between the matches of ``pattern`` is left out, as its definition says.
    """
    split = regex.compile(pattern)

    def word_lists(value: str) -> Iterable[Sequence[str]]:
        if len(value) <= BLOCK_WORDS:
            return [split.findall(value)]
        return itertools.batched((match.group() for match in split.finditer(value)), BLOCK_WORDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The ids of texts that ended, and last those known of the open one.
        keys, ids, words, ends = [], [b""], [], []

        def flush() -> None:
            found, counts = encode_words(words, path)
            first, *others = [part.astype("<u4").tobytes() for part in np.split(found, np.append(0, np.cumsum(counts))[ends])]
            ids[-1:] = [ids[-1] + first, *others]
            words.clear()
            ends.clear()

        def finished() -> pd.DataFrame:
            flush()
            out = pd.DataFrame({"key": keys, "ids": ids[:-1]}, dtype=object)
            keys.clear()
            del ids[:-1]
            return out

        for batch in batches:
            for name, value in zip(batch["key"], batch["text"]):
                for some in word_lists(value or ""):
                    words += some
                    if len(words) >= BLOCK_WORDS:
                        flush()
                ends.append(len(words))
                keys.append(name)
            if len(words) >= BLOCK_WORDS // 2:
                yield finished()
        yield finished()

    return (rows.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(run, "key string, ids binary")
            .select(F.col("key").cast(rows.schema[key].dataType).alias(key), "ids"))


def decode(rows: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, as ``encode`` gives them, with ``bytes``: the text in UTF-8.

    An id that the vocabulary lacks has no bytes.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        db = vocabulary(path)
        for batch in batches:
            texts = np.repeat(np.arange(len(batch)), [len(ids) // 4 for ids in batch["ids"]])
            ids = np.frombuffer(b"".join(batch["ids"]), "<u4")
            found = [[] for _ in range(len(batch))]
            for at in range(0, len(ids), BLOCK_TOKENS):
                some = slice(at, at + BLOCK_TOKENS)
                db.register("tokens", pd.DataFrame({"text": texts[some], "place": np.arange(len(ids[some])), "token": ids[some]}))
                for text, joined in db.execute(JOIN_BYTES).fetchall():
                    found[text].append(joined.encode("latin-1"))
                db.unregister("tokens")
            yield batch.astype(object).assign(bytes=[b"".join(parts) for parts in found])

    return (rows.select(F.col(key).cast("string").alias("key"), "ids").mapInPandas(run, "key string, ids binary, bytes binary")
            .select(F.col("key").cast(rows.schema[key].dataType).alias(key), "ids", "bytes"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to.

    The vocabulary is that for many languages in the folder ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode(encode(read_documents(spark, folder), path), path)
    return stored(coded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                               F.sha2("bytes", 256).alias("decoded_sha256")), "tokens")
