"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each bit position of a fingerprint has a nonzero vector of radius + 1 bits.
For every nonzero vector v of that length there is a table, whose mask keeps
the positions whose vector has an odd product with v.  The vectors of at most
``radius`` differing positions can't span the whole space, so some v has an
even product with each of them: its mask keeps none of these positions, and the
two fingerprints share a bucket of that table for certain, not just probably.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import ROW_KEY, broadcast_if_small, join_in_parts, map_texts, row_key, staged, table, text_bytes
from adcast.llm.components import connected_components
from adcast.session import checkpointed

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
#: Buckets with more fingerprints than this are linked through common neighbours instead of pair by pair.
PAIRWISE_MOST = 256
#: Shared buckets may be broadcast up to this many (about 10 MB); beyond it they are joined by a shuffle.
BROADCAST_ROWS = 300_000
_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased; words are split at ASCII white space.  A bit is set if
    it is set in over half of the shingles' XXH64 values (seed 42).
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes, digest, join = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest, b" ".join
    for start in range(0, n, _BLOCK):
        hashes = np.array([digest(join(words[k:k + shingle_words]), 42) for k in range(start, min(start + _BLOCK, n))],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(k) for k in np.flatnonzero(2 * votes > n))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys`` (longs) and ``fp``, the fingerprint as a signed long, for every row; a null text counts as empty."""
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], dtype=np.uint64)
            return pa.RecordBatch.from_arrays([*[batch[k] for k in keys], pa.array(found.view(np.int64))], [*keys, "fp"])
        return work
    texts = docs.select(*[F.col(k).cast("long").alias(k) for k in keys], F.col("text").cast("string").alias("text"))
    return map_texts(texts, "".join(f"{k} long, " for k in keys) + "fp long", make)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one keeps no differing position of any pair within ``radius``."""
    vectors = [1 + k % (2 ** (radius + 1) - 1) for k in range(bits)]
    return [sum(1 << k for k, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_in_crowds(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints of crowded buckets, as many as there are fingerprints times a constant.

    Two fingerprints that share a neighbour at half the radius are within it,
    and any two within it share one.  All that share a neighbour are linked to
    the least of them, which keeps every connection.
    """
    if radius % 2:
        raise ValueError("crowded buckets need an even radius")
    near = {0}
    for _ in range(radius // 2):
        near |= {x ^ (1 << k) for x in near for k in range(BITS)}
    steps = F.lit(np.array(sorted(_signed(x) for x in near), dtype=np.int64))
    around = (crowded.select("fp", F.explode(steps).alias("step"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("step")).alias("neighbour")))
    least = around.groupBy("neighbour").agg(F.min("fp").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return around.join(least, "neighbour").filter("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def similar_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``radius`` bits, directly or by others between."""
    keys = F.array(*[F.struct(F.lit(t).cast("tinyint").alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for t, m in enumerate(covering_masks(radius))])
    dealt = distinct.select("fp", F.explode(keys).alias("at")).select("fp", "at.mask", "at.key")
    shared = checkpointed(dealt.groupBy("mask", "key")
                          .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).filter("n > 1"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    links = shared.filter(F.col("n") == 2).filter(apart <= radius).select("a", "b")
    larger = shared.filter(F.col("n") > 2).select("mask", "key", "n")
    if rows := larger.count():
        members = checkpointed(dealt.join(broadcast_if_small(larger, rows, BROADCAST_ROWS), ["mask", "key"]))
        few = members.filter(F.col("n") <= PAIRWISE_MOST)
        pairs = (few.select("mask", "key", F.col("fp").alias("a"))
                 .join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"]).filter("a < b"))
        links = links.unionByName(pairs.filter(apart <= radius).select("a", "b"))
        crowded = members.filter(F.col("n") > PAIRWISE_MOST).select("fp").distinct()
        if not crowded.isEmpty():
            links = links.unionByName(_links_in_crowds(crowded, radius))
    return links.distinct()


def _with_first(found: DataFrame, radius: int, order: Column) -> DataFrame:
    """``found`` with ``first``: the least ``order`` in the group of each row's fingerprint ``fp``."""
    distinct = staged(found.groupBy("fp").agg(F.min(order).alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    linked = connected_components(similar_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    least = staged(linked.join(distinct.drop("n"), "fp").groupBy("component")
                   .agg(F.min("first").alias("least"), F.count("*").alias("n")), "least-of-groups")
    labels = staged(distinct.join(join_in_parts(linked, least, ["component"], F.xxhash64("fp")).select("fp", "least"), "fp", "left")
                    .select("fp", "n", F.coalesce("least", "first").alias("first")), "fingerprint-groups")
    return join_in_parts(found, labels, ["fp"], F.xxhash64("doc_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id reachable by links.

    Rows link if their fingerprints differ in at most ``radius`` bits.  Texts
    without words have fingerprint 0 and link like any other.  Repeated rows
    each give a row; a null ``doc_id`` never names a component that has others.
    """
    found = staged(fingerprints(docs, shingle_words), "fingerprints")
    return (_with_first(found, radius, F.col("doc_id"))
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(table(spark, tables, "documents"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the least ``doc_id``.

    A row without ``doc_id`` stays only if its whole group has none.  Rows that
    share a ``doc_id`` are told apart by their texts; of equal rows one stays.
    """
    keyed = docs.withColumn(ROW_KEY, row_key())
    found = staged(fingerprints(keyed, shingle_words, ["doc_id", ROW_KEY]), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW_KEY)
    judged = staged(_with_first(found, radius, order).select(ROW_KEY, (F.col(ROW_KEY) == F.col(f"first.{ROW_KEY}")).alias("stays")),
                    "rows-of-groups")
    kept = keyed.join(judged.filter("not stays").select(ROW_KEY), ROW_KEY, "left_anti")
    repeated = staged(judged.filter("stays").groupBy(ROW_KEY).agg(F.count("*").alias("n")).filter("n > 1").select(ROW_KEY), "equal-rows")
    if not repeated.isEmpty():
        kept = (kept.join(repeated, ROW_KEY, "left_anti")
                .unionByName(kept.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])))
    return kept.select(docs.columns)
