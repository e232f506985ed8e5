"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.storage import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node, and the node, to the smallest one around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def _chains_to_stars(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node to the smallest of them (edges run from large to small)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two long columns. Alternates two star contractions: the number
    of rounds grows with the logarithm of the graph's size, and no round has more
    edges than the one before plus one for each node. Rows that repeat or link a
    node to itself are harmless; null nodes are left out.
    """
    now = edges.toDF("a", "b").filter("a != b").distinct()
    now = materialize(now)
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return now.toDF("node", "component").union(
                now.select("b", F.col("b").alias("component")).distinct())
        before = seen
        now = materialize(_chains_to_stars(_towards_smallest(now)))
