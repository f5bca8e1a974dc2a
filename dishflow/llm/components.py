"""Connected components of a link table, computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.llm.written import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` holds pairs of integer nodes in its first two columns; order,
    repeats and loops do not matter, and rows with a null are no links. Returns
    ``node, component`` for nodes with at least one link to another node.

    Alternating large-star and small-star steps move every node to the smallest
    neighbour known so far until nothing changes, after a number of steps that
    grows with the logarithm of the longest chain. Minima are aggregated before
    the shuffle, and joins on a node with many links can be split.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = written(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = written(small.union(least).distinct(), "components")
    return edges.select("node", F.col("low").alias("component")).union(edges.select("low", "low").distinct())
