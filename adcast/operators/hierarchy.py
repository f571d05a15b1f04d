"""Rolling delivery up the ad-unit and place hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.session import checkpointed
from adcast.sources.tables import file_position


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """(node_id, ancestor_id, level) for every node and each node on its way to the root.

    ``nodes`` has ``node_id`` and ``parent_id``.  Each node is its own
    ancestor at level 0.  Parent links are followed one level per step with
    a join against the node table; a link back to a node
    already on the way stops that chain, so a cycle cannot loop.  The loop
    ends when no chain grew, which takes as many steps as the deepest chain.
    """
    links = nodes.select(F.col("node_id").alias("_next"), F.col("parent_id").alias("_next_parent"))
    frontier = nodes.select(
        "node_id", F.col("node_id").alias("ancestor_id"), F.lit(0).alias("level"),
        F.array("node_id").alias("_path"), F.col("parent_id").alias("_next"))
    done = [frontier.select("node_id", "ancestor_id", "level")]
    while True:
        # Cutting the lineage keeps each step as cheap as the first.
        frontier = checkpointed(frontier.filter(F.col("_next").isNotNull()
                                    & ~F.array_contains("_path", F.col("_next")))
                    .join(links, "_next")
                    .select("node_id", F.col("_next").alias("ancestor_id"),
                            (F.col("level") + 1).alias("level"),
                            F.array_append("_path", F.col("_next")).alias("_path"),
                            F.col("_next_parent").alias("_next")))
        if frontier.isEmpty():
            break
        done.append(frontier.select("node_id", "ancestor_id", "level"))
    pairs = done[0]
    for part in done[1:]:
        pairs = pairs.unionByName(part)
    return pairs


def rollup_tree(nodes: DataFrame, own: DataFrame) -> DataFrame:
    """Own and subtree impressions plus depth below the root for every node.

    ``own`` holds ``node_id`` and ``own_impressions``; nodes without delivery
    get 0.
    """
    pairs = ancestor_pairs(nodes)
    levels = pairs.groupBy("node_id").agg(F.max("level").cast("int").alias("levels"))
    own_all = (nodes.select("node_id")
               .join(own, "node_id", "left")
               .select("node_id", F.coalesce("own_impressions", F.lit(0)).alias("own_impressions")))
    totals = (pairs.join(own_all, "node_id")
              .groupBy(F.col("ancestor_id").alias("node_id"))
              .agg(F.sum("own_impressions").alias("total_impressions")))
    return own_all.join(levels, "node_id").join(totals, "node_id")


def ad_unit_nodes(ad_unit_export: DataFrame) -> DataFrame:
    """Nodes of the ad-unit tree from the export's 'Name (id) » ...' paths.

    When paths disagree on a node's name, parent or depth, the export row
    latest in file order wins.
    """
    segments = ad_unit_export.select(
        file_position(ad_unit_export).alias("_pos"),
        F.posexplode(F.split("ad_unit", "»")).alias("depth", "segment"))
    segments = segments.select(
        "_pos", "depth",
        F.regexp_extract("segment", r"\(([0-9]+)\)\s*$", 1).alias("_id"),
        F.trim(F.substring_index("segment", "(", 1)).alias("name"))
    ids = segments.select("_pos", "depth", F.col("_id").try_cast("long").alias("node_id"), "name")
    with_parent = (ids.alias("c")
                   .join(ids.alias("p"), (F.col("c._pos") == F.col("p._pos"))
                         & (F.col("p.depth") == F.col("c.depth") - 1), "left")
                   .select(F.col("c._pos").alias("_pos"), F.col("c.depth").alias("depth"),
                           F.col("c.node_id").alias("node_id"), F.col("c.name").alias("name"),
                           F.col("p.node_id").alias("parent_id")))
    return (with_parent.filter(F.col("node_id").isNotNull())
            .groupBy("node_id")
            .agg(F.max_by(F.struct("name", "parent_id", "depth"), "_pos").alias("w"))
            .select("node_id", "w.name", "w.parent_id", F.col("w.depth").cast("int").alias("depth")))
