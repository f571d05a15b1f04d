"""Packing documents into fixed-length training sequences by cutting-stock column generation.

Documents longer than a sequence fill whole sequences; what remains of each is
an item.  A histogram of item lengths (bounded by the sequence length, whatever
the corpus holds) goes to a linear program over cutting patterns; a knapsack
dynamic program prices new patterns.  The rounded patterns then have a slot for
every item, and items ranked within their length class take the slots.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.llm.common import map_texts, staged, table
from adcast.llm.tokenizing import piece_encoder, vocabulary

SEQUENCE = 4096
#: Item lengths are rounded up to multiples of this for the linear program.
GRAIN = 16
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces_of(docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool = False,
              sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Every document's ids cut into pieces of at most ``sequence``; only the last piece may be shorter.

    ``with_ids`` adds the ids themselves, for writing the sequences.  Null and
    empty texts are one piece holding the end id.
    """
    def make():
        encoder, end = piece_encoder(tokenizer, keeps_space), np.array([end_id], dtype="<u4").tobytes()

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            rows, ids = [], []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                found += end
                for start in range(0, len(found), 4 * sequence):
                    piece = found[start:start + 4 * sequence]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(found) // 4))
                    if with_ids:
                        ids.append(np.frombuffer(piece, dtype="<i4"))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)
        return cut
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(texts, PIECES + ", ids array<int>" * with_ids, make)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the item counts of the largest value that fit; ``values[i]`` is that of size i + 1."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(values))
        gains = best[room - n:room][::-1] + values[:n]
        k = int(gains.argmax())
        best[room], last[room] = (gains[k], k + 1) if gains[k] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(len(values), dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            counts[last[room] - 1] += 1
        room -= max(int(last[room]), 1)
    return float(best[capacity]), counts


def solve_patterns(demand: np.ndarray, gap: float = 0.0005, most_rounds: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and their fractional multiplicities covering ``demand`` with about the fewest sequences.

    ``demand[i]`` items have size i + 1; the capacity is ``len(demand)``.  The
    simplex method keeps the basis inverse.  It ends when the pricing bound
    proves the solution within ``gap`` of the optimum.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return np.zeros((0, capacity), dtype=np.int64), np.zeros(0)
    basis = np.diag(capacity // sizes).astype(np.int64)  # a column for each size, filled with that size alone
    inverse, amounts = np.diag(1.0 / (capacity // sizes)), demand[sizes - 1] / (capacity // sizes)
    for _ in range(most_rounds):
        prices = np.zeros(capacity)
        prices[sizes - 1] = np.maximum(inverse.sum(axis=0), 0)
        value, counts = best_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        column = counts[sizes - 1]
        step = inverse @ column
        rising = step > 1e-9
        ratios = np.where(rising, amounts / np.where(rising, step, 1), np.inf)
        leaves = int(ratios.argmin())
        moved = ratios[leaves]
        amounts = np.maximum(amounts - moved * step, 0)
        amounts[leaves] = moved
        pivot = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, pivot)
        inverse[leaves] = pivot
        basis[:, leaves] = column
    patterns = np.zeros((len(sizes), capacity), dtype=np.int64)
    patterns[:, sizes - 1] = basis.T
    return patterns, amounts


def whole_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole multiplicities that have at least ``demand`` slots.

    Multiplicities are rounded down; the few items left over fill further
    sequences, the largest first.
    """
    patterns, amounts = solve_patterns(demand)
    times = np.floor(amounts + 1e-6).astype(np.int64)
    chosen = [(p, int(n)) for p, n in zip(patterns, times) if n]
    left = np.maximum(demand - sum((p * n for p, n in chosen), np.zeros_like(demand)), 0)
    while left.any():
        room, pattern = len(demand), np.zeros_like(demand)
        while room and left[:room].any():
            size = int(np.flatnonzero(left[:room])[-1]) + 1
            count = min(room // size, int(left[size - 1] - pattern[size - 1]))
            if not count:  # all of this size are in the pattern: go on with smaller ones
                smaller = np.flatnonzero((left - pattern)[:min(size - 1, room)])
                if not len(smaller):
                    break
                size = int(smaller[-1]) + 1
                count = min(room // size, int(left[size - 1] - pattern[size - 1]))
            pattern[size - 1] += count
            room -= size * count
        used = pattern > 0
        repeats = int((left[used] // pattern[used]).min())
        chosen.append((pattern, repeats))
        left = left - pattern * repeats
    return chosen


@dataclass
class Slots:
    """For one length class: where each run of slots begins, and the sequences that hold them."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray


def slots_by_class(chosen: list[tuple[np.ndarray, int]]) -> dict[int, Slots]:
    """The slots of every class (length rounded up, in grains), in the order of ranks."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, repeats in chosen:
        for k in np.flatnonzero(pattern):
            size, count = int(k) + 1, int(pattern[k])
            runs.setdefault(size, []).append((taken.get(size, 0), sequence, count))
            taken[size] = taken.get(size, 0) + count * repeats
        sequence += repeats
    return {size: Slots(*(np.array(x, dtype=np.int64) for x in zip(*rows))) for size, rows in runs.items()}


def pack(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN, bucket_rows: int = 50_000) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences are gapless from 0 and hold at most ``sequence``.

    ``pieces`` is read several times, so pass a stored table.  Ranks within a
    class are counted by buckets, so a class that holds most pieces is dealt to
    many tasks.
    """
    size = F.ceil(F.col("length") / grain).cast("int")
    histogram = {r["size"]: r["n"] for r in pieces.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()}
    demand = np.zeros(sequence // grain, dtype=np.int64)
    for k, n in histogram.items():
        demand[k - 1] = n
    slots = slots_by_class(whole_patterns(demand))
    buckets = int(demand.sum()) // bucket_rows + 1
    dealt = pieces.withColumns({
        "size": size, "bucket": F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)).cast("int")})
    before = (dealt.groupBy("size", "bucket").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("bucket")) - F.col("n"))
              .drop("n"))
    within = Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(before, ["size", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "bucket"))

    def assign(batches):
        for batch in batches:
            sizes, ranks = batch["size"].to_numpy(), batch["rank"].to_numpy()
            found = np.zeros(len(sizes), dtype=np.int64)
            for k in np.unique(sizes):
                mine, s = sizes == k, slots[int(k)]
                run = np.searchsorted(s.first_rank, ranks[mine], side="right") - 1
                found[mine] = s.first_sequence[run] + (ranks[mine] - s.first_rank[run]) // s.per_sequence[run]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "sequence_id"])

    fields = ", ".join(f"`{n}` {t}" for n, t in ranked.dtypes)
    placed = ranked.mapInArrow(assign, fields + ", sequence_id long")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).drop("size", "rank"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, from pieces that carry ``ids``; a sequence is bounded, so one row holds it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of 4096 ids, each document ended by id 2."""
    pieces = staged(pieces_of(docs, vocabulary("word_bpe_49k.json"), 2), "pieces")
    return pack(pieces)


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences: a row for each piece with its place."""
    return pack_documents(table(spark, tables, "documents"))
