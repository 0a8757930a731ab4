"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a digest of its values.  The rows of a tree stand in order; while
several nodes remain, every ``FANOUT`` consecutive ones become the digest of
their digests.  What remains is the tree's root, and the roots of all trees are
joined in the same way to that of the dataset.  A row's proof holds its siblings
at every level, so one row can be checked without reading any other.

A level is one aggregation: conditional aggregates spread the children of a
node over ``FANOUT`` columns, by their slots.  These columns together give the
node's digest, and without a child's own column they are its siblings.  Nodes
are grouped by their place, so no group has more than ``FANOUT`` rows, however
large a tree is, and each level has a ``FANOUT``-th of the rows below it.

Digests are SHA-256 in lower-case hexadecimal, taken over the digests' text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import stored
from tunestack.operators.keys import with_dense_id

FANOUT = 16
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value; ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the siblings in its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, step: digest(F.concat(step["left"], own, step["right"])))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, level by level and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _level(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (``tree``, ``place`` from 0, ``size`` of the tree's level, ``digest``).

    A node that is alone in its tree is its own parent.
    """
    slots = [F.max(F.when(F.col("place") % FANOUT == k, F.col("digest"))).alias(f"slot_{k}") for k in range(FANOUT)]
    joined = F.concat_ws("", *[f"slot_{k}" for k in range(FANOUT)])
    return (nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "size").agg(*slots)
            .withColumn("digest", F.when(F.col("size") == 1, F.col("slot_0")).otherwise(digest(joined)))
            .withColumn("alone", F.col("size") == 1)
            .withColumn("size", F.ceil(F.col("size") / FANOUT)))


def _under(children: DataFrame, parents: DataFrame, carried: list[str]) -> DataFrame:
    """``children`` with what their parents carry; their siblings go before the parent's proof."""
    slot, slots = F.col("place") % FANOUT, [f"slot_{k}" for k in range(FANOUT)]

    def others(chosen) -> Column:
        return F.concat_ws("", *[F.when(chosen(F.lit(k)), F.col(f"above.slot_{k}")) for k in range(FANOUT)])

    step = F.struct(others(lambda k: k < slot).alias("left"), others(lambda k: k > slot).alias("right"))
    above = parents.select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), F.struct("alone", *slots, *carried).alias("above"))
    own = [F.when(F.col("above.alone"), F.col("above.proof")).otherwise(F.concat(F.array(step), "above.proof")).alias("proof")]
    return children.join(above, (F.col("tree") == F.col("its_tree")) & (F.floor(F.col("place") / FANOUT) == F.col("its_place"))).select(
        *children.columns, *own, *[F.col("above")[c].alias(c) for c in carried if c != "proof"])


def _proved(leaves: DataFrame, tops: Callable[[DataFrame], DataFrame], carried: list[str]) -> DataFrame:
    """``leaves`` with the columns ``carried``, ``proof`` among them.

    ``tops`` is given the one node that is left of each tree (``tree``,
    ``digest``) and returns ``tree`` and these columns as they are above it.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    levels, nodes = [], leaves
    while largest > 1 or not levels:
        levels.append(stored(_level(nodes), "manifest-level"))
        nodes, largest = levels[-1], -(-largest // FANOUT)
    proved = levels[-1].join(tops(levels[-1].select("tree", "digest")), "tree")
    for level in reversed(levels[:-1]):
        proved = _under(level, proved, carried)
    return _under(leaves, proved, carried)


def with_proofs(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """``rows`` with a proof that each belongs to the dataset.

    ``rows`` has the digest of each row in ``leaf``.  There is a tree for every
    value of ``tree``, nulls included, whose rows stand by ``order`` (nulls
    first, ties by ``leaf``); trees stand by their value.  New columns:
    ``subroot`` (the tree's root), ``root`` (the dataset's) and ``proof``, the
    siblings to the left and right at every level.  Columns of ``rows`` with
    these names are replaced.  Equal rows are separate leaves, and no rows give
    none.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select(F.struct(*kept).alias("row"))
    numbered = with_dense_id(packed, [F.col(f"row.{c}").asc_nulls_first() for c in (tree, order, "leaf")], "number")
    trees = stored(with_dense_id(numbered.groupBy(F.col("row")[tree].alias("key")).agg(
        F.min("number").alias("first"), F.count("*").alias("size")), ["key"], "tree"), "manifest-trees")
    leaves = numbered.join(trees, F.col("row")[tree].eqNullSafe(F.col("key"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", F.col("row.leaf").alias("digest"), "row")

    def joined(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(trees.count()).alias("size"), "digest")
        whole = _proved(nodes, lambda top: top.select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof")),
                        ["root", "proof"])
        return whole.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    return _proved(leaves, joined, ["subroot", "root", "proof"]).select(
        *[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof")


def changed_rows(manifest: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Keys whose row no longer leads to the root of a stored manifest, by proof alone.

    ``manifest`` is what ``with_proofs`` gave and ``rows`` has today's digest in
    ``leaf``.  A row that is gone is listed, a row added since is not.  Keys
    must be unique; null keys are left out.
    """
    today = rows.select(key, F.col("leaf").alias("today"))
    return manifest.where(F.col(key).isNotNull()).join(today, key, "left").where(
        F.coalesce(fold("today", "proof") != F.col("root"), F.lit(True))).select(key)
