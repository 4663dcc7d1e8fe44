"""Connected components of a graph given as edges, as DataFrame joins.

Each step points every node at the smallest neighbour it can see; paths
shorten by about half a step, so long chains also end after a few steps. A
node with very many edges is pre-aggregated before its join, and the edges
never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.scratch import checkpointed, shuffles_removed


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges(a, b)``; root is the component's smallest node.

    Loops, repeated and reversed edges are allowed; an empty table gives an
    empty table.
    """
    stars = checkpointed(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = _both_ways(stars)
        upper = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        upper = upper.distinct()
        lowest = _smallest(upper)
        stars = (
            upper.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .distinct()
        )
        stars = checkpointed(stars)
        # done when each node has one edge and no node is both a root and below one
        below = stars.groupBy("a").agg(F.count("*").alias("edges")).where("edges > 1")
        with shuffles_removed(stars.sparkSession):
            done = below.isEmpty() and stars.join(stars.select(F.col("b").alias("a")).distinct(), "a").isEmpty()
        if done:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.unionByName(stars.select(F.col("a").alias("node"), F.col("b").alias("root")))
