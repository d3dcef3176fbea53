"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest node in a
logarithmic number of rounds.  Each round is written to the shared work
folder, which cuts the lineage so a lost executor recomputes one round.

The smallest neighbours are written before edges are joined with them.  Both
sides of that join are then plain tables, so adaptive execution can broadcast
the smaller one or split the edges of a hub over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")).union(edges.select("hi", "lo"))
    least = materialise(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "least")
    return edges.join(least, F.col("lo") == F.col("node")).select("hi", F.col("least").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges = materialise(edges, "edges")
    least = materialise(edges.groupBy("hi").agg(F.min("lo").alias("least")), "least")
    moved = (edges.join(least, "hi").where(F.col("lo") != F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(least).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, and is nobody's smaller neighbour itself."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("lo", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where(F.col("up") + F.col("down") > 1).agg(F.count("*")).first()[0] == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with the smallest node of each component as its label.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Nodes without edges are their own component.
    """
    e = materialise(edges.where(F.col("src") != F.col("dst"))
                    .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "edges")
    while not _is_stars(e):
        e = materialise(_small_star(_large_star(e)), "edges")
    # Every node now points straight at its component's smallest node.
    return (nodes.select("node").distinct().join(e.withColumnRenamed("hi", "node"), "node", "left")
            .select("node", F.coalesce("lo", "node").alias("component")))
