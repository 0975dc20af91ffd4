"""Connected components by alternating star contractions.

Every edge points from a larger node to a smaller one.  A large-star step hangs
each larger neighbour on the smallest neighbour of the node between them; a
small-star step hangs a node's smaller neighbours on the smallest of them.  The
two steps keep connectivity, never lengthen a path, and turn any graph, long
chains included, into stars around each component's smallest node within about
log-squared rounds.  The loop ends when a round changes nothing, so no chain is
too long for it.

All steps are joins and min-aggregations that combine map-side: a link shared
by a third of all nodes costs one partial row per task, never a list.  Every
round is written to the shared work folder and the round before it removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.storage import StoredTable, redealt


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str) -> DataFrame:
    """Component label of every node: the smallest node of its component.

    ``nodes`` holds a column ``node`` (NULLs ignored); ``links`` holds (``node``,
    ``link``) pairs: nodes that share a link value are connected.  Returns
    columns ``node`` and ``component_id``.
    """
    pairs = links.where(F.col(node).isNotNull() & F.col(link).isNotNull()).select(node, link)
    smallest = redealt(pairs.groupBy(link).agg(F.min(node).alias("_to")), link)
    edges = pairs.join(smallest, link).select(F.col(node).alias("_from"), "_to")
    labels = edge_components(edges, "_from", "_to").withColumnRenamed("node", node)
    everyone = nodes.where(F.col(node).isNotNull()).select(node).distinct()
    return everyone.join(labels, node, "left").select(
        node, F.coalesce(F.col("component_id"), F.col(node)).alias("component_id")
    )


def edge_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label of every node that has an edge to another node.

    Returns columns ``node`` and ``component_id``, the smallest node reachable,
    for all nodes but those smallest ones themselves.  Edges with a NULL end and
    edges from a node to itself connect nothing.
    """
    a, b = F.col(left), F.col(right)
    current = StoredTable(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "stars"
    )
    before = _fingerprint(current.df)
    while True:
        wide = StoredTable(_large_star(current.df), "stars")
        current.drop()
        current = StoredTable(_small_star(wide.df), "stars")
        wide.drop()
        after = _fingerprint(current.df)
        if after == before:
            return current.df.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = after


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return redealt(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    below = _smallest_neighbour(edges).withColumnRenamed("a", "b")
    return edges.join(below, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centres = _smallest_neighbour(edges)
    moved = edges.join(centres, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(centres.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
