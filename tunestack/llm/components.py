"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``larger``: from all neighbours, those above the node; else those below, and the node.
    """
    if larger:
        links = links.union(links.select("low", "node"))
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    joined = links.join(least.withColumn("least", F.least("node", "least")), "node")
    if larger:
        out = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        out = joined.select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return out.where("node > low").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of all nodes with a link; the component is its smallest node.

    Alternates between the two kinds of stars until nothing changes.  The number
    of links never grows, and the number of steps grows with the logarithm of
    the longest path.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    state = None
    while True:
        links = stored(_star(_star(links, True), False), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.union(roots.select("node", "node")).toDF("node", "component")
