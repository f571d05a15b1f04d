"""Merkle manifest of a table: one root digest for all rows, a proof for each row, and what the root becomes if a row changes.

Rows are leaves, ordered within their group; every 16 neighbours hash to a node
until one is left, and the groups' roots hash to the table's root in the same way.
The tree is persistent: a changed row gives a version of it that shares every node
with the old one, except for the changed row's ancestors, which are copied.

A task holds one aligned block of at most 4,096 nodes, three levels high.  The
blocks' tops form the next, much smaller tree, so each step upwards is a job of
its own, and a group of any size spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.llm.common import staged

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
#: Rows that a task hands on at once, each with a proof of a few kilobytes.
ROWS_AT_ONCE = 2_000

#: The siblings to the left and right of a node and of each of its ancestors, as joined digests.
PATH = "array<struct<left: string, right: string>>"
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
NODE = ["tree", "block", "pos", "total", "digest", "id", "later", "above", "subroot", "root"]
CLIMBED = {"tree": pa.string(), "pos": pa.int64(), "id": pa.int64(), "digest": pa.string(), "path": _ARROW_PATH,
           "subroot": pa.string(), "root": pa.string(), "later_root": pa.string()}


def row_digest(fields: list[str | Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or '-' if it is null."""
    texts = [F.col(f) if isinstance(f, str) else f for f in fields]
    texts = [t.cast("string") for t in texts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place by ``order`` within their ``tree``, and ``total``, the tree's size.

    Rows are dealt by ranges, so a tree with most rows is many tasks' work.
    """
    dealt = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-rows")
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    shifts = parts.select("tree", "part", F.sum("n").over(whole).alias("total"),
                          (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return dealt.join(shifts, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(digests: list[str], total: int) -> list[list[str]]:
    """A block's digests level by level, in a tree of ``total`` nodes."""
    levels = [digests]
    while total > 1 and len(levels) <= BLOCK_LEVELS:
        last = levels[-1]
        levels.append([sha("".join(last[k:k + FAN_OUT])) for k in range(0, len(last), FAN_OUT)])
        total = -(-total // FAN_OUT)
    return levels


def paths_in(levels: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Each lowest node's siblings up to the root; ``above`` are those of the block's top."""
    paths = [above]
    for nodes in reversed(levels[:-1]):
        paths = [[("".join(nodes[k - k % FAN_OUT:k]), "".join(nodes[k + 1:k - k % FAN_OUT + FAN_OUT])), *paths[k // FAN_OUT]]
                 for k in range(len(nodes))]
    return paths


def copied_ancestors(digest: str, path: list[tuple[str, str]]) -> Iterator[str]:
    """The nodes that a version with another ``digest`` has for itself, from the node up to the root."""
    yield digest
    for left, right in path:
        digest = sha(left + digest + right)
        yield digest


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[tuple]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, block in groupby(rows, itemgetter(0, 1)):
        yield key, list(block)


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top of every block, as nodes of the next tree."""
    def tops(batches):
        found = [(tree, block, -(-rows[0][3] // BLOCK), levels_of([r[4] for r in rows], rows[0][3])[-1][0])
                 for (tree, block), rows in _read_blocks(batches)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                             ["tree", "pos", "total", "digest"])
    rows = nodes.select("tree", F.floor(F.col("pos") / BLOCK).alias("block"), "pos", "total", "digest")
    return staged(_blocks(rows).mapInArrow(tops, "tree string, pos long, total long, digest string"), "manifest-tops")


def climb(nodes: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every node's ``path`` to the ``root``, and ``later_root``, the root of the version in which it is ``later``.

    ``heads`` describe what lies above each block; without them, blocks are whole trees.
    """
    def climbed(batches):
        out = []
        for (tree, _), rows in _read_blocks(batches):
            above, subroot, root = [], None, None
            if rows[0][2] < 0:  # the block's head stands first
                above, subroot, root = [(x["left"], x["right"]) for x in rows[0][7]], *rows[0][8:10]
                rows = rows[1:]
            levels = levels_of([r[4] for r in rows], rows[0][3])
            for row, path in zip(rows, paths_in(levels, above)):
                *_, later_root = copied_ancestors(row[6] or row[4], path)
                out.append((tree, row[2], row[5], row[4], path, subroot, root or levels[-1][0], later_root))
                if len(out) == ROWS_AT_ONCE:
                    yield _climbed_batch(out)
                    out = []
        if out:
            yield _climbed_batch(out)
    have = set(nodes.columns)
    types = {"id": "long", "later": "string", "above": PATH, "subroot": "string", "root": "string"}
    rows = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).select(
        *[F.col(c) if c in have or c == "block" else F.lit(None).cast(types[c]).alias(c) for c in NODE])
    if heads is not None:
        null = F.lit(None)
        rows = rows.unionByName(heads.select(
            "tree", "block", F.lit(-1).cast("long").alias("pos"), null.cast("long").alias("total"), null.cast("string").alias("digest"),
            null.cast("long").alias("id"), null.cast("string").alias("later"), "above", "subroot", "root"))
    return _blocks(rows).mapInArrow(climbed, "tree string, pos long, id long, digest string, path " + PATH
                                    + ", subroot string, root string, later_root string")


def _climbed_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [[[{"left": a, "right": b} for a, b in p] for p in c] if name == "path" else c
               for name, c in zip(CLIMBED, zip(*rows))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CLIMBED.values())], list(CLIMBED))


def paths_of(nodes: DataFrame) -> DataFrame:
    """``tree``, ``pos``, ``above`` and ``root`` of every node; trees higher than a block take several steps."""
    heads = None
    if (nodes.agg(F.max("total")).first()[0] or 0) > BLOCK:
        heads = paths_of(block_tops(nodes)).select("tree", F.col("pos").alias("block"), "above", F.lit(None).cast("string").alias("subroot"),
                                                   "root")
    return staged(climb(nodes, heads).select("tree", "pos", F.col("path").alias("above"), "root"), "manifest-paths")


def prove_rows(rows: DataFrame, fields: list[str], group: str, key: str, later: dict[str, str] | None = None) -> DataFrame:
    """Digests and proof of every row, and the root of the version in which the row has its later values.

    ``later`` names, for some ``fields``, the columns that hold a later state of
    them.  Returns the ``key``, ``leaf``, ``subroot`` (of the row's ``group``),
    ``root``, ``proof`` (siblings from the leaf to the root) and ``later_root``,
    which equals ``root`` just if the row is unchanged.

    Groups are ordered by their bytes, a null group first; rows by ``key``, a null
    key first, and rows with the same key by their digest.  An empty table gives no rows.
    """
    changed = row_digest([(later or {}).get(f, f) for f in fields])
    name = F.col(group).cast("string")
    leaves = staged(rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).cast("long").alias("id"),
                                row_digest(fields).alias("digest"), changed.alias("later")), "manifest-leaves")
    leaves = in_order(leaves, ["id", "digest"])
    blocks = paths_of(block_tops(leaves))
    groups = in_order(blocks.filter("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    over = groups.select("pos", "name").join(paths_of(groups).withColumnRenamed("root", "whole"), "pos").select(
        F.col("name").alias("tree"), F.col("above").alias("over"), "whole")
    heads = blocks.join(over, "tree").select("tree", F.col("pos").alias("block"), F.concat("above", "over").alias("above"),
                                             F.col("root").alias("subroot"), F.col("whole").alias("root"))
    return climb(leaves, heads).select(F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root",
                                       F.col("path").alias("proof"), "later_root")


def verify_rows(rows: DataFrame, fields: list[str], group: str, key: str, later: dict[str, str]) -> DataFrame:
    """:func:`prove_rows` with proofs as checksums, and whether each row's later values still give the root."""
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    return prove_rows(rows, fields, group, key, later).select(
        key, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), F.col("later_root").alias("folded_root"),
        (F.col("later_root") == F.col("root")).alias("verified"))
