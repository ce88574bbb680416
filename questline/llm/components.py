"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.llm.tables import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` it ties the neighbours above the node, otherwise those below it.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger_only else both.where("b < a")
    smallest = sides.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    near = sides.where("b > a") if larger_only else sides
    tied = near.join(smallest, near.a == smallest.node).select(F.col("b").alias("x"), F.col("low").alias("y"))
    if not larger_only:
        tied = tied.union(smallest.select(F.col("node").alias("x"), F.col("low").alias("y")))
    return (tied.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Alternates two local steps, each a grouped minimum and a join, until every
    component is a star around its smallest node. Work per step is linear in
    the edges and the number of steps grows with the logarithm of the nodes.
    Nodes without an edge to another node are left out; null ends are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    mark = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = tuple(now)
