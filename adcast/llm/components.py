"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.session import checkpointed


def _to_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the least ``v`` of each ``u`` beside it."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("least")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_to_least(both).filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    found = _to_least(edges)
    return (found.filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(found.select("u", F.col("least").alias("v"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node that has a link.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    links of a node with itself don't matter.  Each node ends as the leaf of a
    star around its component's least node; rounds grow with the logarithm of
    the longest chain.  The lineage is cut after each round.
    """
    edges = checkpointed(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if tuple(seen) == state:
            break
        state = tuple(seen)
        if not seen["n"]:
            break
        edges = checkpointed(_small_star(_large_star(edges)))
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
