"""Graph operators: PageRank by power iteration over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.session import checkpoint_root


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-6, max_iter: int = 200) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``nodes(id long)``, ``edges(src long, dst long, weight double)``; self-loops
    count.  rank(v) = (1-d)/n + d * (sum_u rank(u) w(u,v)/out(u) + dangling/n),
    where ``dangling`` is the rank held by nodes without out-edges.

    Each iteration is one join of the edge list with the current ranks and one
    aggregation by destination; edges are normalized once and stay partitioned
    by source.  Ranks are checkpointed every iteration (the lineage would
    otherwise grow with the iteration count).  Iteration stops when no rank
    changes by more than ``tol`` relative to itself (an error is raised if that
    takes over ``max_iter`` steps); that number and the next
    dangling mass come from one aggregate per iteration, the only values that
    reach the driver.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    norm = (edges.join(out_w, "src")
            .select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
            .repartition("src").checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("__has_out"))
    flagged = (nodes.join(has_out, "id", "left")
               .select("id", F.coalesce("__has_out", F.lit(False)).alias("__has_out"))
               .checkpoint(eager=True))
    ranks = flagged.select("id", "__has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = ranks.where(~F.col("__has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (norm.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("__in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", "__has_out",
                       (F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("__old"))
               .checkpoint(eager=True))
        # One pass gives the convergence test and the next dangling mass.
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank")).alias("c"),
                        F.sum(F.when(~F.col("__has_out"), F.col("rank"))).alias("d")).first()
        change, dangling = stats["c"], stats["d"] or 0.0
        ranks = new.drop("__old")
        if change is None or change < tol:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still change by {change:.2g} after {max_iter} steps")
