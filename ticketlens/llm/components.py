"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored


def _to_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Point the neighbours ``b`` of each node ``a`` (the larger ones, or all and itself) at the least node among them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if only_larger else (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    )
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the least node of its component) for every node of ``edges`` (``a``, ``b``) but that least one.

    Each round points all nodes at smaller ones, alternating between the
    larger neighbours and the smaller ones of a node, until nothing moves; a
    chain of n nodes takes about log n rounds. Every round is written down.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_least(_to_least(both, True), False), "components")
