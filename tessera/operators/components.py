"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014): each round is a few joins and aggregations keyed by node, and the number of
rounds grows with the logarithm of the node count rather than with the graph's diameter. Every
round is checkpointed, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(mins, on="u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(mins, on="u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = mins.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hubs).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a node to its component's smallest node (one Spark job)."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    heads = oriented.select(F.col("u").alias("v")).distinct()
    chained = oriented.join(heads, on="v", how="left_semi").select(F.lit(1).alias("bad")).limit(1)
    multi = (oriented.groupBy("u").agg(F.count_distinct("v").alias("k")).where(F.col("k") > 1)
             .select(F.lit(1).alias("bad")).limit(1))
    return chained.unionByName(multi).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component): ``component`` is the smallest node id of the node's component.

    ``nodes`` has a column ``node`` and ``edges`` columns ``u`` and ``v`` (node ids, comparable).
    Raises if the rounds do not converge within ``max_rounds``.
    """
    # One direction per link: a pair given both ways would otherwise name its node twice.
    current = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .where(F.col("u") != F.col("v")).distinct().checkpoint())
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    return (nodes.select("node").distinct().join(roots, on="node", how="left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))
