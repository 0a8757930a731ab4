"""Near duplicates: groups of documents linked by a Jaccard similarity of 0.8 or more.

The similarity is that of the sets of word 5-grams.  The join is exact:

1. the shingles of every set are put in one order, rare ones first.  Two
   similar sets must share one of their first shingles (the prefix); shingles
   of passages that many documents quote come late and so are not in it;
2. documents with the same prefix and the same size form a group.  Groups that
   share a prefix shingle are candidates if their sizes, and the places of the
   shingle in both orders, leave room for the needed overlap;
3. members of candidate groups are compared shingle by shingle.

Only the linked components are wanted, not all pairs.  So each group is first
compared with one other.  At each shared shingle that is the group which has the
fewest rarer shingles before it, so the one nearest to what all copies have in
common; of these, the one met most often is taken.  This links large groups of
copies with about one comparison a document.

Candidates that are then still in different components are compared inside
tasks: the sets that share a prefix shingle come together in blocks of bounded
size.  Those with a possible partner meet again with a short outline of each, and
only pairs that the outlines can't rule out become rows.  These are compared by their whole sets, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import WORDS, hash_runs, read_documents, small_batches, stored, windows
from tunestack.llm.components import components

SHINGLE = 5
PERCENT = 80
RANKS = 1 << 18
# Up to this many document ids are sent to all tasks; more are joined by a shuffle.
SMALL = 500_000
# Sets that share a shingle are compared in blocks of about this many.
BLOCK = 1024
# A set's place at a shared shingle, and the component it is in so far.
PLACE = ["key", "at", "set_id", "n_shingles", "part"]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct word 5-grams (A-Z in lower case); of all words if fewer."""
    ordered = np.sort(windows(hash_runs(text, WORDS), SHINGLE))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 512 slots (255 stands for that many or more)."""
    return np.minimum(np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=512), 255).astype(np.uint8).tobytes()


def room_by_outline(a: np.ndarray, b: np.ndarray) -> bool:
    """False if the slots alone rule out the needed overlap."""
    if max(a.max(), b.max()) == 255:
        return True
    both = int(np.minimum(a, b).sum())
    return 100 * both >= PERCENT * (int(a.sum()) + int(b.sum()) - both)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _ranks(docs: DataFrame) -> np.ndarray:
    """How many documents' shingles fall into each of ``RANKS`` slots."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RANKS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                total += np.bincount(shingle_set(text) % RANKS, minlength=RANKS) if text else 0
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots.astype("i4"), "n": total[slots]})

    with small_batches(docs.sparkSession):
        found = docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(RANKS, np.int64)
    out[found["slot"]] = found["n"]
    return out


def _prefixes(docs: DataFrame) -> DataFrame:
    """For each document its set's id and size, its group, and the prefix in order."""
    shared = docs.sparkSession.sparkContext.broadcast(_ranks(docs))

    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = shared.value
        for rows in batches:
            out = []
            for text in rows["text"]:
                s = shingle_set(text)
                keep = len(s) + 1 - -(-PERCENT * len(s) // 100) if len(s) else 0
                first = s[np.lexsort((s, ranks[s % RANKS]))[:keep]] if keep else s
                group = xxhash.xxh64_intdigest(first.tobytes(), len(s)) - (1 << 63)
                out.append((_set_id(s), len(s), group, first.view(np.int64)))
            yield pd.DataFrame(out, columns=["set_id", "n_shingles", "group", "prefix"]).assign(doc_id=rows["doc_id"].array)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        prefix, "set_id long, n_shingles long, group long, prefix array<long>, doc_id long")


def _room(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether sets of these sizes that meet first at these places can be similar enough."""
    overlap = F.least(n - at, other_n - other_at)
    return (100 + PERCENT) * overlap >= PERCENT * (n + other_n)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return stored(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")


def _whole_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_id, shingles, outline) of the ``wanted`` set ids, from one document of each."""
    wanted = stored(wanted.distinct().join(sets, "set_id").select(F.col("sample_id").alias("wanted_id")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= SMALL else wanted

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [shingle_set(t) for t in rows["text"]]
            yield pd.DataFrame({"set_id": map(_set_id, found), "shingles": [s.tobytes() for s in found],
                                "outline": [outline(s) for s in found]})

    return stored(docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
                  .mapInPandas(build, "set_id long, shingles binary, outline binary").dropDuplicates(["set_id"]), "sets")


def _links(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of set ids that are similar enough, by their whole sets."""

    @F.pandas_udf("boolean")
    def may_be_similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([room_by_outline(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) for x, y in zip(a, b)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def with_both(left: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            left = left.join(whole.select(F.col("set_id").alias(side), F.col(column).alias(f"{side}_set")), side)
        return left

    # Most pairs are told apart by the short outlines, so few whole sets are moved.
    likely = stored(with_both(pairs, "outline").where(may_be_similar("a_set", "b_set")).select("a", "b"), "likely")
    return stored(with_both(likely, "shingles").where(similar("a_set", "b_set")).select("a", "b"), "links")


def _open_pairs(rows: pd.DataFrame) -> np.ndarray:
    """Which pairs of one run's sets are in different parts and have room for the needed overlap."""
    part, n, own = (rows[c].to_numpy() for c in ("part", "n_shingles", "own"))
    left = n - rows["at"].to_numpy()
    found = (part[:, None] != part) & ((100 + PERCENT) * np.minimum(left[:, None], left) >= PERCENT * (n[:, None] + n))
    return found & (own[:, None] != own) if rows["low"].iat[0] != rows["high"].iat[0] else found


def _with_partner(rows: pd.DataFrame) -> pd.DataFrame:
    """The places of those sets of a run that are in an open pair."""
    return rows.loc[_open_pairs(rows).any(axis=1), PLACE]


def _likely_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """The open pairs (a, b) of a run that the outlines can't rule out."""
    i, j = np.nonzero(np.triu(_open_pairs(rows), 1))
    if len(i):
        outlines = np.frombuffer(b"".join(rows["outline"]), np.uint8).reshape(len(rows), -1)
        total, full = outlines.sum(axis=1, dtype=np.int64), outlines.max(axis=1) == 255
        both = np.concatenate([np.minimum(outlines[i[k:k + 10_000]], outlines[j[k:k + 10_000]]).sum(axis=1, dtype=np.int64)
                               for k in range(0, len(i), 10_000)])
        likely = full[i] | full[j] | ((100 + PERCENT) * both >= PERCENT * (total[i] + total[j]))
        i, j = i[likely], j[likely]
    ids = rows["set_id"].to_numpy()
    return pd.DataFrame({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])})


def _in_runs(places: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` returns for the sets at each ``key``, without repeats.

    ``places`` has the columns ``PLACE`` and any others.  The sets of a frequent
    key are dealt into blocks, and each two blocks meet in a run of their own.
    """
    long = places.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    runs = (places.join(long, "key", "left").withColumn("own", F.pmod(F.xxhash64("set_id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks"))
    run = ["key", "low", "high"]

    def each_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            ids = rows[run].to_numpy()
            starts = np.append(0, np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1)
            # The last run may go on in the next batch.
            held = rows.iloc[starts[-1]:]
            found = [compare(rows.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            if found:
                yield pd.concat(found).drop_duplicates()
        if held is not None:
            yield compare(held)

    return runs.repartition(*run).sortWithinPartitions(*run).mapInPandas(each_run, schema).distinct()


def with_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    The component is named by the smallest id of the documents that links lead
    to, itself included.  A null or blank text has an empty set and no link; its
    component is its own id.  Other columns than ``doc_id`` and ``text`` are not used.
    """
    members = stored(_prefixes(docs), "prefixes")
    filled = members.where("n_shingles > 0")
    sets = stored(filled.groupBy("set_id", "group", "n_shingles").agg(F.min("doc_id").alias("sample_id")), "set-ids")
    places = filled.select("group", "n_shingles", F.posexplode("prefix").alias("at", "key"))

    # Prefix shingles found in several groups.
    met = places.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    shared = stored(places.join(met.select("key"), "key").distinct(), "shared-shingles")

    # Each group's smallest set stands for it; compare with the first group, and within groups.
    heads = sets.groupBy("group").agg(F.min("set_id").alias("head"))
    firsts = (shared.groupBy("key").agg(F.min(F.struct("at", "group", "n_shingles")).alias("x"))
              .select("key", F.col("x.group").alias("first"), F.col("x.n_shingles").alias("first_n"), F.col("x.at").alias("first_at")))
    closest = (shared.join(firsts, "key").where("group != first")
               .where(_room(F.col("n_shingles"), F.col("at"), F.col("first_n"), F.col("first_at")))
               .groupBy("group", "first").count()
               .groupBy("group").agg(F.max_by("first", F.struct("count", "first")).alias("first")))
    near = (closest.join(heads, "group")
            .join(heads.toDF("first", "other"), "first").select(F.col("head").alias("a"), F.col("other").alias("b")))
    inside = sets.join(heads, "group").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    pairs = _distinct_pairs(near.union(inside))
    links = _links(pairs, _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), sets, docs))

    # What is left: candidates in different components.
    parts = _parts(sets, links)
    spread = parts.groupBy("group").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    open_keys = (shared.join(spread, "group").groupBy("key").agg(F.min("least").alias("x"), F.max("most").alias("y"))
                 .where("x != y").select("key"))
    # Sets of one group share their whole prefix, so the group itself serves as their key.
    within = spread.where("least != most").select(F.col("group").alias("key"), "group", F.lit(0).alias("at"))
    rest = shared.join(open_keys, "key").select("key", "group", "at").union(within).join(parts, "group").select(*PLACE)
    # Few sets have an open partner; only these get an outline.
    rest = stored(_in_runs(rest, _with_partner, "key long, at int, set_id long, n_shingles long, part long"), "open-places")
    whole = _whole_sets(rest.select("set_id"), sets, docs)
    more = _distinct_pairs(_in_runs(rest.join(whole.select("set_id", "outline"), "set_id"), _likely_pairs, "a long, b long"))
    parts = _parts(sets, links.union(_links(more, whole)))

    least = parts.join(sets.select("set_id", "sample_id"), "set_id")
    names = least.join(least.groupBy("part").agg(F.min("sample_id").alias("component_id")), "part").select("set_id", "component_id")
    return members.join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _parts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """(set_id, group, part): the component of every set by the ``links``."""
    found = components(links, "a", "b").toDF("set_id", "found")
    return stored(sets.join(found, "set_id", "left")
                  .select("set_id", "group", "n_shingles", F.coalesce("found", "set_id").alias("part")), "parts")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return with_components(read_documents(spark, folder).select("doc_id", "text"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller id.

    Rows that repeat an id stay or go together; a row without an id stays.
    """
    doubles = stored(with_components(docs).where("doc_id != component_id").select(F.col("doc_id").alias("double")).distinct(), "doubles")
    doubles = F.broadcast(doubles) if doubles.count() <= SMALL else doubles
    return docs.join(doubles, docs["doc_id"] == doubles["double"], "left_anti")
