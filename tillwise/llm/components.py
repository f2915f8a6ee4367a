"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every node of ``edges`` (a, b).

    Each round points every node at its neighbour of the lowest hash, if that is lower
    than its own, and draws the edges between what was pointed at. Hashes differ from round
    to round, so chains shrink by a constant share too. Edges are joined from stored
    tables, which lets Spark split the rows of a node with very many neighbours.
    """
    left = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    steps = []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("h"), F.col(c).alias("n"))
        both = left.union(left.select("b", "a"))
        steps.append(stored(both.groupBy("a").agg(F.min(order("b")).alias("best")).select(
            F.col("a").alias("node"), F.least(F.col("best"), order("a"))["n"].alias("root")), "step"))
        new = lambda end: steps[-1].withColumnsRenamed({"node": end, "root": f"new_{end}"})
        left = stored(left.join(new("a"), "a").join(new("b"), "b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")).filter("a <> b").distinct(), "edges")
    if not steps:
        return left.withColumnsRenamed({"a": "node", "b": "root"})
    found = steps.pop()
    while steps:  # a node's root is that of the node it pointed at
        later = found.withColumnsRenamed({"node": "_node", "root": "_root"})
        found = steps.pop().join(later, F.col("root") == F.col("_node"), "left").select("node", F.coalesce("_root", "root").alias("root"))
    return stored(found, "components")
