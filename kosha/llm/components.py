"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.session import stored


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``larger_only`` the neighbours above the node are moved, otherwise those below it and
    the node itself. Alternating both keeps components and ends in one star for each.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = down.union(down.select("b", "a")) if larger_only else down
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Each step is a few joins and combining aggregations, written to the shared folder, so no
    component is ever held in one task. Nodes without an edge to another node are left out.
    """
    state = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    edges = stored(edges.where("a <> b").distinct(), "edges")
    before, now = None, state(edges)
    while before != now:
        edges = stored(_toward_smallest(_toward_smallest(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
