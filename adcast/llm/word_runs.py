"""Periodic runs: stretches of words that repeat with a fixed period, as stuck generators and copied tables leave them.

The suffixes of a text fall into classes that share a common prefix.  Classes are
united in order of falling prefix length, as Kruskal's algorithm unites trees,
and each class keeps its positions in order.  Two positions that become
neighbours in a class, closer together than their common prefix is long, are one
period apart in a run, and every run shows itself by such a pair at its start.

Suffixes are ranked by doubling, for all texts of a batch at once.  Only places
whose next words occur twice in their text take part: a run that counts has so
many words in common with itself one period later.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.llm.common import balanced, map_texts, text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3
#: Texts are searched together up to about this many bytes.
BATCH_BYTES = 4_000_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
Run = tuple[int, int, int]  # start, length, period


def least_overlap(min_words: int, min_periods: int) -> int:
    """How many words a run of the least length shares with itself one period later, at least."""
    return min(max(min_words, min_periods * p) - p for p in range(1, min_words + 1))


def prefix_ranks(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: equal numbers for places whose next words, so many, are equal.

    Larger numbers stand for larger prefixes; ``words`` ends with a number of its
    own.  Ranking stops early once no two places are equal.
    """
    ranks, size, different = [words.astype(np.int32)], 1, 0
    while size < longest and different < len(words):
        last = ranks[-1].astype(np.int64)
        later = np.zeros_like(last)
        later[:-size] = last[size:] + 1
        distinct, rank = np.unique(last * (len(last) + 1) + later, return_inverse=True)
        ranks.append(rank.astype(np.int32))
        size, different = 2 * size, len(distinct)
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][a] == ranks[k][b]
        for place in (a, b, shared):
            place[same] += 1 << k
    return shared


def neighbours(places: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions that become neighbours in a class, with the length of their common prefix.

    ``places`` are suffixes in sorted order, and ``shared`` is each one's common
    prefix with the next.  Pairs that share fewer than ``least`` words are left out.
    """
    head = list(range(len(places)))
    members: list[list[int]] = [[p] for p in places.tolist()]

    def find(x: int) -> int:
        while head[x] != x:
            head[x] = head[head[x]]
            x = head[x]
        return x
    order = np.argsort(-shared, kind="stable")
    for k, length in zip(order.tolist(), shared[order].tolist()):
        if length < least:
            break
        a, b = find(k), find(k + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        places_in_large = [bisect_left(large, p) for p in small]
        for k, (p, at) in enumerate(zip(small, places_in_large)):
            if at and (k == 0 or places_in_large[k - 1] < at):  # no other of its own class stands between
                yield large[at - 1], p, length
            if at < len(large) and (k + 1 == len(small) or places_in_large[k + 1] > at):
                yield p, large[at], length
        for before, (p, at) in enumerate(zip(small, places_in_large)):
            large.insert(at + before, p)
        head[b] = a
        members[b] = []


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[list[Run]]:
    """The runs of each text (given as words), by start and period."""
    found: list[list[Run]] = [[] for _ in texts]
    least = least_overlap(min_words, min_periods)
    lengths = np.array(list(map(len, texts)), dtype=np.int64)
    flat = [w for words in texts for w in words]
    if not flat:
        return found
    # Every text ends with a number of its own, so nothing is common across texts.
    ends = np.cumsum(lengths + 1) - 1
    encoded = pa.array(flat, pa.binary()).dictionary_encode()
    words = np.empty(len(flat) + len(texts), dtype=np.int64)
    is_word = np.ones(len(words), dtype=bool)
    is_word[ends] = False
    words[is_word] = encoded.indices.to_numpy()
    words[ends] = len(encoded.dictionary) + np.arange(len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths + 1)

    again = repeated_places(words, owner, least)
    if not len(again):
        return found
    # Only texts with such places are ranked further.
    kept = np.isin(owner, owner[again])
    moved = np.cumsum(kept) - 1
    words, owner, places = np.unique(words[kept], return_inverse=True)[1], owner[kept], moved[again]
    ranks = prefix_ranks(words, int(lengths[owner[places]].max()))
    places = places[np.argsort(ranks[-1][places], kind="stable")]
    shared = common_prefixes(ranks, places[:-1], places[1:])
    starts = np.append(0, np.cumsum(np.bincount(owner)))  # of each text among the kept words
    for left, right, length in neighbours(places, shared, least):
        period = right - left
        if length + period < max(min_words, min_periods * period):
            continue
        text = int(owner[left])
        first = int(starts[text])
        if left == first or words[left - 1] != words[right - 1]:
            found[text].append((left - first, length + period, period))
    return [sorted(set(runs), key=lambda r: (r[0], r[2])) for runs in found]


def repeated_places(words: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Places whose next ``size`` words occur elsewhere in the same text; a clash of hashes only adds places."""
    if len(words) <= size:
        return np.empty(0, dtype=np.int64)
    h = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    h ^= h >> np.uint64(29)
    sums = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        sums = sums * np.uint64(0xC2B2AE3D27D4EB4F) + h[k:len(h) - size + 1 + k]
    sums = (sums ^ (sums >> np.uint64(31))) + owner[:len(sums)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(sums, kind="stable")
    equal = sums[order[1:]] == sums[order[:-1]]
    twice = np.append(equal, False) | np.append(False, equal)
    return np.sort(order[twice])


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run repeats after its first period."""
    if not runs:
        return words
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(drop).tolist()) if not covered]


def mark_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of every text and its ``collapsed`` words.

    A run is a stretch of at least ``min_words`` words and ``min_periods`` times
    its smallest period, which no neighbouring word continues.  ``runs`` holds its
    first word (from 0), length and period, by start and period.  ``collapsed`` is
    the text without the words that a run repeats after its first period, joined by
    spaces.  Words are split at ASCII white space.  A null text has no words, no
    runs and an empty ``collapsed``; repeated rows are each marked.
    """
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, lengths, runs, collapsed = text_bytes(batch["text"]), [], [], []
            for some in balanced(list(map(len, found)), BATCH_BYTES):
                words = [t.split() for t in found[some]]
                now = find_runs(words, min_words, min_periods)
                lengths += map(len, words)
                runs += [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in now]
                collapsed += [b" ".join(without_repeats(w, r)).decode("utf-8", "replace") for w, r in zip(words, now)]
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                                              ["doc_id", "n_words", "runs", "collapsed"])
        return work
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(texts, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     make)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs, the one with most periods, and checksums of all runs and of what remains.

    Of runs with equally many periods the first counts, then the shorter period.
    Without a run, its four columns are null.
    """
    marked = mark_runs(docs)
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return marked.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
