"""Connected components of a graph in Spark, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links the larger (``large``) or the other neighbours of each node to its smallest neighbour."""
    if large:
        edges = edges.union(edges.select("low", "high")).toDF("node", "near")
    else:
        edges = edges.toDF("node", "near")  # the node is the larger end
    smallest = edges.groupBy("node").agg(F.min("near").alias("best")).select("node", F.least("node", "best").alias("best"))
    near = edges.join(smallest, "node")
    linked = near.where("near > node" if large else "near < node").select("near", "best")
    if not large:
        linked = linked.union(smallest.select("node", "best"))
    return linked.where("near > best").distinct().toDF("high", "low")


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges(a, b)`` is linked to, without that one.

    Nodes may be of any type with an order. The rounds needed grow with the logarithm of the
    longest path; both halves of each are written to the checkpoint folder, which keeps their plans small.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while True:
        new = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if new == state:
            return edges.toDF("node", "component")
        state = new
        edges = _star(_star(edges, large=True).checkpoint(), large=False).checkpoint()
