"""Connected components of a graph of long ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.joins import bounded_broadcast


def _large_star(edges: DataFrame, around: DataFrame, graph: list[str]) -> DataFrame:
    """Connect every larger neighbour of a node with the smallest node around it. Edges point from large to small."""
    return edges.join(around.withColumnRenamed("node", "v"), [*graph, "v"]).select(*graph, "u", F.col("component").alias("v"))


def _small_star(edges: DataFrame, graph: list[str], small: bool) -> DataFrame:
    """Connect a node and its smaller neighbours with the smallest of them. A join, so a hub's edges can be split."""
    least = edges.groupBy(*graph, "u").agg(F.min("v").alias("m"))
    moved = edges.join(F.broadcast(least) if small else least, [*graph, "u"]).where("v > m").select(*graph, "v", "m")
    return least.union(moved).toDF(*graph, "u", "v")


def connected_components(edges: DataFrame, graph: Sequence[str] = ()) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``edges`` with columns u and v.

    Columns named in ``graph``, never null, tell apart graphs that are solved together, in the steps of one.
    Nulls, loops and repeated edges add nothing; no edges give no rows. Every step's edges, never more than before,
    are written to the shared folder, and the steps end when each node has one neighbour or is the smallest of its own.
    """
    graph = list(graph)
    edges = staged(edges.where("u != v").select(*graph, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), "edges")
    while True:
        ends = edges.union(edges.select(*graph, "v", "u")).toDF(*graph, "node", "other")
        around = staged(ends.groupBy(*graph, "node").agg(F.least("node", F.min("other")).alias("component"), F.max("other").alias("most")), "neighbours")
        found = around.select(*graph, "node", "component")
        if around.where("component < node and component < most").isEmpty():
            return found
        lookup = bounded_broadcast(found)
        edges = staged(_small_star(_large_star(edges, lookup, graph), graph, small=lookup is not found), "edges")
