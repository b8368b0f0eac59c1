"""Connected components of a large graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014).  Each round is a grouped minimum and a join, both
distributed on the node id; a round never gathers a node's neighbourhood into one task, so a
hub node touching a third of all edges is handled by partial aggregation and adaptive skew
splitting.  The rounds converge in O(log^2 n) steps to one star per component whose centre is
the component's smallest node id.

Lineage is cut after every step with a reliable ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes one step, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each undirected edge as (v, u) in both directions, self loops dropped."""
    fwd = edges.select(F.col("a").alias("v"), F.col("b").alias("u"))
    back = edges.select(F.col("b").alias("v"), F.col("a").alias("u"))
    return fwd.unionByName(back).filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of v to the smallest node of v's closed neighbourhood."""
    sym = _both_ways(edges)
    m = sym.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    return (sym.filter(F.col("u") > F.col("v")).join(m, "v")
            .select(F.col("u").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect v and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges).filter(F.col("u") < F.col("v"))
    m = sym.groupBy("v").agg(F.min("u").alias("m"))
    leaves = sym.join(m, "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(own).filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to a centre and each leaf has one centre."""
    centre_is_leaf = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
    if not centre_is_leaf.isEmpty():
        return False
    return edges.groupBy("a").agg(F.count_distinct("b").alias("n")).filter(F.col("n") > 1).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame,
                         max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has string columns ``a`` and ``b`` (undirected); ``nodes`` has a string column
    ``node`` listing every node, including those without edges.  Returns ``node, component``.
    The session must have a checkpoint folder (``spark.checkpoint.dir``).
    """
    current = (edges.select("a", "b").filter(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    for _ in range(max_rounds):
        current = _large_star(current).checkpoint()
        current = _small_star(current).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centre = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("centre"))
    return (nodes.select("node").distinct().join(centre, "node", "left")
            .select("node", F.coalesce("centre", "node").alias("component")))
