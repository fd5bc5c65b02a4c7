"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import stored


#: Edges that one task writes before a table gets more files than the cluster has cores.
EDGES_PER_FILE = 1_000_000


def _smallest_neighbour(edges: DataFrame, files: int) -> DataFrame:
    """``a`` and ``m``, the smallest of ``a`` and its neighbours; stored so that a hub's join can be split."""
    return stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "neighbours", files)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Alternates two steps until nothing changes: link larger neighbours to a
    node's smallest neighbour, then smaller ones.  Every component becomes a
    star after a number of rounds that grows with the logarithm of its size.
    Edges of a node with itself and repeated edges do no harm.  The steps never
    add edges, so the first count sizes the tables of all rounds.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    files = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // EDGES_PER_FILE)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both, files), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        large = stored(large, "edges", files)
        low = _smallest_neighbour(large, files)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        edges = stored(small, "edges", files)
        nodes = (edges.select(F.col("a").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("root"))
                 .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("root")))
                 .groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root")))
        if nodes.where(F.col("leaf") + F.col("root") > 1).isEmpty():  # nothing but separate stars
            return nodes.where("root = 1").select("node", F.col("node").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("b").alias("component")))
