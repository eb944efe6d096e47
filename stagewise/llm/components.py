"""Connected components of a graph that lives in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.session import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node, or the larger ones only, to the smallest among node and neighbours."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    linked = edges.join(smallest, "a")
    if larger_only:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", "root")
        )
    return found.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches: ``node``, ``component``.

    Large-star and small-star steps alternate: each hangs the nodes around a
    node on their smallest, until every component is one star. Their number
    grows with the logarithm of the graph's diameter. Edges count in both
    directions; nodes without an edge to another are left out.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    sign = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, edges.select(sign).first()
    while before != now:
        both = edges.union(edges.select("b", "a"))
        down = _to_smallest(both, larger_only=True)
        edges = stored(_to_smallest(down, larger_only=False), "components")
        before, now = now, edges.select(sign).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
