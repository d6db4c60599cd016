"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.session import checkpointed


def _stars(edges: DataFrame, node: str, other: str, above: bool = False) -> DataFrame:
    """Tie every ``other`` of a node, and the node itself, to the smallest of them all.

    ``above`` ties only those that are greater than the node. The smallest is
    found by a plain aggregate and joined back, so the neighbours of a hub never
    meet in one task.
    """
    smallest = edges.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("least"))
    around = edges.join(smallest, node).where(F.col(other) > F.col(node) if above else F.lit(True))
    own = smallest.select(F.col(node).alias("a"), F.col("least").alias("b"))
    return around.select(F.col(other).alias("a"), F.col("least").alias("b")).union(own).where("a > b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where(
        "up > 1 or (up = 1 and n > 1)").isEmpty()


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """``node`` and ``root``, the smallest node that edges lead to from it.

    ``edges`` has long columns ``a`` and ``b``; direction, loops and repeated
    rows don't matter. Nodes without an edge to another node are not returned.
    Large and small stars alternate until only stars are left; the number of
    steps grows with the logarithm of the longest path. Each is checkpointed.
    """
    state = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    for _ in range(rounds):
        if _settled(state):
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = state.union(state.select("b", "a"))
        state = checkpointed(_stars(_stars(both, "a", "b", above=True), "a", "b"))
    raise RuntimeError(f"components did not settle in {rounds} rounds")
