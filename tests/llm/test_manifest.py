"""The manifest against a plain Merkle tree, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tunestack.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """(root, siblings of each node as (left, right) by level) of digests in order."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for step, p in zip(steps, places):
            run = runs[p // 16]
            step.append(("".join(run[:p % 16]), "".join(run[p % 16 + 1:])))
        nodes, places = [sha("".join(run)) for run in runs], [p // 16 for p in places]
    return nodes[0], steps


def plain_manifest(rows):
    """{row number: (leaf, subroot, root, steps)} for rows of (tree, order, text)."""
    leaves = [sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows]
    trees = {}
    for k, (tree, order, _) in enumerate(rows):
        trees.setdefault(tree, []).append((order is not None, order or 0, leaves[k], k))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    parts = [plain_tree([x[2] for x in sorted(trees[t])]) for t in names]
    root, above = plain_tree([p[0] for p in parts])
    return {x[3]: (leaves[x[3]], part[0], root, part[1][i] + up)
            for t, part, up in zip(names, parts, above) for i, x in enumerate(sorted(trees[t]))}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 3, "é": 1, "z": 300}, {f"t{k}": k % 4 + 1 for k in range(40)}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(t, None if k == 5 else k * 7 % n, f"text {k // 2}" if k % 9 else None) for t, n in sizes.items() for k in range(n)]
    want = plain_manifest(rows)
    table = spark.createDataFrame([(k, *r, "clash", "clash") for k, r in enumerate(rows)],
                                  "row long, tree string, by long, text string, proof string, size string")
    got = manifest.with_proofs(table.withColumn("leaf", manifest.row_digest("tree", "by", "text")), "tree", "by")
    assert got.columns == ["row", "tree", "by", "text", "size", "leaf", "subroot", "root", "proof"]
    out = got.withColumn("folded", manifest.fold("leaf", "proof")).withColumn("all", manifest.siblings("proof")).collect()
    assert len(out) == len(rows)
    for r in out:
        leaf, subroot, root, steps = want[r["row"]]
        if sum(other[0] == leaf for other in want.values()) == 1:  # equal rows may stand in either order
            assert [tuple(s) for s in r["proof"]] == steps and r["all"] == "".join(a + b for a, b in steps)
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf, subroot, root, root)


def test_changed_and_missing_rows_are_found(spark):
    rows = spark.range(200).select("id", (F.col("id") % 3).cast("string").alias("tree"), F.concat(F.lit("t"), "id").alias("text"))
    stored = manifest.with_proofs(rows.withColumn("leaf", manifest.row_digest("id", "text")), "tree", "id")
    today = rows.where("id <> 8").withColumn("text", F.when(F.col("id") == 50, "other").otherwise(F.col("text")))
    changed = manifest.changed_rows(stored, today.withColumn("leaf", manifest.row_digest("id", "text")), "id")
    assert sorted(r["id"] for r in changed.collect()) == [8, 50]


def test_no_rows(spark):
    none = spark.createDataFrame([], "tree string, by long, leaf string")
    assert manifest.with_proofs(none, "tree", "by").count() == 0
