"""Connected components by contracting the graph.

Every round moves each node to the neighbour that comes first in a fixed
pseudo-random order of the nodes, follows that step once more, and keeps only
the links that still join two different nodes. The order does not depend on how
ids were handed out, so a chain shrinks by a constant factor each round and a
star is settled in two; the links left shrink with it. Nodes sharing a value
are linked to one of them, never to each other, so no pairs are formed. Rounds
are checkpointed: the lineage stays short and a lost executor recomputes one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(node: Column) -> Column:
    """A node with its place in the order, as a value that min() compares."""
    return F.struct(F.xxhash64(node).alias("place"), node.alias("node"))


def link_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Rows ``(node, component)`` for every node of a link; ``component`` is its smallest node.

    Links of a node with itself and links with a NULL end count for nothing.
    """
    return _contract(links, left, right)[0]


def _contract(links: DataFrame, left: str, right: str) -> tuple[DataFrame, int]:
    edges = (links.select(F.col(left).alias("a"), F.col(right).alias("b"))
             .where("a <> b").distinct().checkpoint())
    steps = []
    while not steps or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = (both.groupBy("a").agg(F.min(_place(F.col("b"))).alias("near"))
                 .select(F.col("a").alias("node"),
                         F.least("near", _place(F.col("a")))["node"].alias("to"))
                 .checkpoint())
        ahead = first.select(F.col("node").alias("to"), F.col("to").alias("then"))
        moved = (first.join(ahead, "to", "left")
                 .select("node", F.coalesce("then", "to").alias("to")).checkpoint())
        steps.append(moved)
        edges = (edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                 .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                 .where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().checkpoint())

    def onward(later: DataFrame, earlier: DataFrame) -> DataFrame:
        rest = later.select(F.col("node").alias("to"), F.col("to").alias("end"))
        return (earlier.join(rest, "to", "left")
                .select("node", F.coalesce("end", "to").alias("to")))

    ends = reduce(onward, reversed(steps))
    names = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(names, "to").select("node", "component"), len(steps)


def connected_components(edges: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """Rows ``(node, component)`` where nodes belong together if they share a ``via`` value.

    ``edges`` holds ``(node, via)`` pairs; a node with no via value of its own
    must still appear once with a NULL via. ``component`` is the smallest node
    of the component.
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(via).alias("via")).distinct()
    hubs = pairs.where("via IS NOT NULL").groupBy("via").agg(F.min("node").alias("hub"))
    links = pairs.join(hubs, "via").select("node", "hub")
    found = link_components(links, "node", "hub")
    return (pairs.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
