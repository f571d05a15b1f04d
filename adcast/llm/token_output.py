"""Tokenized documents as ORC files in document order.

ORC stores the ids with integer run-length encoding; its row indexes and the
Bloom filters on ``doc_id`` let a reader skip stripes, and each stripe can be
read by a task of its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.llm.common import map_texts, new_folder, table
from adcast.llm.tokenizing import piece_encoder, vocabulary

TOKENS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def tokenize_in_order(docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool = True) -> DataFrame:
    """Ids of every document, dealt by ranges of ``doc_id`` and sorted in each part.

    ``start_in_part`` counts the ids before the document in its part.  A null
    text has only the end id; rows repeated under one ``doc_id`` each count,
    ordered by a hash of their text; a null ``doc_id`` comes first.
    """
    text = F.col("text").cast("string")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                           F.xxhash64(text).alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))

    def make():
        encoder, part, before = piece_encoder(tokenizer, keeps_space), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal before
            ids = [x + end for x in encoder.encode([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()])]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            ends = np.cumsum(lengths)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
            starts = before + ends - lengths
            before += int(ends[-1])
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(starts),
                 pa.array(lengths), lists], ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
        return encode
    return map_texts(ordered, TOKENS, make)


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write ORC files with a Bloom filter on ``doc_id`` and a row index every 1,000 rows."""
    (tokens.write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with ``start``, the number of ids before each in the whole corpus.

    Filter on ``doc_id`` to read only the stripes that may hold a document.
    """
    files = spark.read.schema(TOKENS).orc(path)
    # One short row for each task that wrote, so the running total is over a few rows and fits a broadcast.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .withColumn("before", F.sum("total").over(Window.orderBy("part")) - F.col("total")))
    return (files.join(F.broadcast(parts.select("part", "before")), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their CRC-32 as little-endian unsigned 32-bit integers."""
    def make():
        def check(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch["ids"]
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
            ends = ends - ends[0]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            return pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"],
                                               pa.array(sums, pa.int64())],
                                              ["doc_id", "start", "n_tokens", "ids_crc32"])
        return check
    return map_texts(tokens, "doc_id long, start long, n_tokens long, ids_crc32 long", make)


def tokenize_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize all documents into ORC files and describe each from the files: place, length, checksum."""
    path = new_folder(spark, "tokens")
    write_tokens(tokenize_in_order(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), 2), path)
    return with_checksum(read_tokens(spark, path))
