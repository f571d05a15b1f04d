"""Quality rules: size and repetition counts, and bands of n-gram perplexity for each language.

Spark counts the character n-grams of all texts.  From the counts, a language
gets a modified Kneser-Ney model, stored in sorted arrays of packed n-grams.
Characters fall into 32 symbols, so an n-gram of four packs into 20 bits, and a
language's model has at most 2^20 entries, however large the corpus.

That model judges spelling, for ASCII text at least.  Whether words exist and
follow each other as they should is judged by word pairs, counted over the whole
corpus.  Their counts grow with it, so each block of texts gets those of its own
pairs only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import broadcast_if_small, staged, table
from adcast.llm.key_totals import KEY_BITS, combined, mixed, numbered, one_by_one, short, unpacked

ORDER = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A text is rejected if its log perplexity is further than this many quartile distances from its language's quartiles;
#: texts shorter than the median get more room.
BAND_WIDTH = 3.0
#: How many pairs of a word the frequency of the next word alone counts for.
PRIOR_PAIRS = 5.0
#: Bytes of text whose word pairs a worker counts at once, and the most texts that these may be.
BLOCK_BYTES = 10 << 20
BLOCK_TEXTS = 1 << 16
#: Characters that are judged together when a text may hold several languages.
BLOCK = 256
#: Bands of up to this many languages are broadcast (under 1 MB), so a language with most texts isn't one task's work.
BROADCAST_LANGUAGES = 10_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
_BITS = 5
_SYMBOL_OF = np.full(256, 30, dtype=np.int64)  # other signs
_SYMBOL_OF[list(range(97, 123))] = np.arange(26)
_SYMBOL_OF[list(range(65, 91))] = 26
_SYMBOL_OF[list(range(48, 58))] = 27
_SYMBOL_OF[list(WHITE_SPACE)] = 28
_SYMBOL_OF[list(b".,;:!?'\"-()")] = 29
_SYMBOL_OF[128:] = 31
_IN_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
_LETTERS = np.where(_IN_WORD, mixed(np.arange(1, 257, dtype=np.uint64), 3), np.uint64(0))


def packed_grams(text: bytes) -> np.ndarray:
    """The text's n-grams as integers, the last character in the lowest bits; white space stands before the text."""
    symbols = _SYMBOL_OF[np.frombuffer(b" " * (ORDER - 1) + text, dtype=np.uint8)]
    codes = symbols[:len(text)]
    for k in range(1, ORDER):
        codes = (codes << _BITS) | symbols[k:k + len(text)]
    return codes


def text_rows(docs: DataFrame, *columns: str) -> RDD:
    """The columns and then the text as bytes.

    The steps that read texts this way share Python workers.  Arrow functions have
    others, whose memory stays taken for a while after they have run.
    """
    return docs.select(*columns, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).rdd


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and its ``count`` over all texts; a null ``lang`` counts as ''."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):  # one text at a time in Python's memory
                if lang not in totals:
                    totals[lang] = np.zeros(1 << _BITS * ORDER, dtype=np.int64)
                np.add.at(totals[lang], packed_grams(text.as_py() or b""), 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(total[seen])], ["lang", "gram", "count"])
    return (docs.select("lang", "text").mapInArrow(count, "lang string, gram int, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off each count: one amount for 1, 2 and more."""
    n = np.array([np.count_nonzero(counts == k) for k in range(1, 5)], dtype=float)
    if not n.all():
        return np.minimum(counts, 3) * 0.5
    ratio = n[0] / (n[0] + 2 * n[1])
    off = np.array([k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)])
    return np.clip(off, 0.05, np.array([0.95, 1.9, 2.9]))[np.minimum(counts, 3) - 1]


@dataclass
class GramModel:
    """For each order, from 1: sorted n-grams with log probabilities, sorted contexts with log back-off weights."""

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]

    usual: float = 0.0  # mean negative log probability of a character that it has learned from

    def log_probabilities(self, wanted: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram, given those before it."""
        out, left = np.zeros(len(wanted)), np.arange(len(wanted))
        for k in range(ORDER, 0, -1):
            at, found = _lookup(self.grams[k - 1], wanted)
            out[left[found]] += self.log_p[k - 1][at[found]]
            wanted, left = wanted[~found], left[~found]
            if not len(wanted):
                break
            at, found = _lookup(self.contexts[k - 1], wanted >> _BITS)
            out[left[found]] += self.log_rest[k - 1][at[found]]
            wanted = wanted & ((1 << _BITS * (k - 1)) - 1)
        return out

    @cached_property
    def costs(self) -> np.ndarray:
        """Negative log probabilities of all possible n-grams (4 MB), worked out on first use in a process."""
        return -self.log_probabilities(np.arange(1 << _BITS * ORDER)).astype(np.float32)


def log_perplexity(text: bytes, lang: str, models: dict[str, GramModel]) -> float:
    """Mean negative log probability of a text's characters in its language.

    A block that is unusual in that language counts by the language that fits it
    best, so a quotation or a bilingual text isn't taken for noise.
    """
    grams, own = packed_grams(text), models[lang]
    starts = np.arange(0, len(grams), BLOCK)
    sizes = np.diff(np.append(starts, len(grams)))
    cost = np.add.reduceat(own.costs[grams], starts, dtype=np.float64)
    odd = cost > 1.1 * own.usual * sizes
    if odd.any() and len(models) > 1:
        part = grams[np.repeat(odd, sizes)]
        begins = np.append(0, np.cumsum(sizes[odd])[:-1])
        others = [np.add.reduceat(m.costs[part], begins, dtype=np.float64) * (own.usual / m.usual)
                  for k, m in models.items() if k != lang and m.usual]
        cost[odd] = np.minimum.reduce([cost[odd], *others])
    return float(cost.sum() / len(grams))


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> GramModel:
    """The interpolated model of sorted n-grams; below the top order, an n-gram counts the characters seen before it."""
    levels = [(grams, counts)]
    for k in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & ((1 << _BITS * k) - 1), return_counts=True))
    model, lower_keys, lower = GramModel([], [], [], []), None, None
    for keys, seen in reversed(levels):
        off = _discounts(seen)
        contexts, which = np.unique(keys >> _BITS, return_inverse=True)
        total, rest = np.bincount(which, seen), np.bincount(which, off)
        below = 1 / (1 << _BITS) if lower is None else lower[_lookup(lower_keys, keys & ((1 << _BITS * len(model.grams)) - 1))[0]]
        p = (seen - off) / total[which] + (rest / total)[which] * below
        if lower is None:  # every single character gets a probability
            full = np.full(1 << _BITS, rest[0] / total[0] / (1 << _BITS))
            full[keys] = p
            keys, p = np.arange(1 << _BITS), full
        for part, new in zip((model.grams, model.log_p, model.contexts, model.log_rest),
                             (keys, np.log(p), contexts, np.log(rest / total))):
            part.append(new)
        lower_keys, lower = keys, p
    model.usual = float(-(model.log_p[-1] * counts).sum() / counts.sum())
    return model


def language_models(docs: DataFrame) -> dict[str, GramModel]:
    """A model for each language of ``docs``."""
    counted = count_grams(docs).toPandas()
    return {lang: kneser_ney(*(rows.sort_values("gram")[c].to_numpy() for c in ("gram", "count")))
            for lang, rows in counted.groupby("lang")}


def word_windows(words: list[bytes]) -> np.ndarray:
    """Hashes of all three-word windows, the same in every process."""
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]


def likeness(windows: np.ndarray) -> int:
    """A number that copies of a text share, and most of its near copies: two min-hashes of its three-word windows."""
    if not len(windows):
        return 0
    least = windows.min(), (windows * np.uint64(0xD6E8FEB86659FD93)).min()
    return xxhash.xxh64_intdigest(np.array(least).tobytes()) - (1 << 63)


def text_blocks(texts: DataFrame) -> RDD:
    """The texts in lists, each with a number for its language: ``BLOCK_BYTES`` and ``BLOCK_TEXTS`` at most, or one longer text."""
    def fill(rows: Iterator) -> Iterator:
        found, size = [], 0
        for lang, text in rows:
            if not text:
                continue
            if found and (size + len(text) > BLOCK_BYTES or len(found) == BLOCK_TEXTS):
                yield found
                found, size = [], 0
            found.append((zlib.crc32(lang.encode()), bytes(text)))
            size += len(text)
        yield found
    spark, texts = texts.sparkSession, texts.select("lang", "text")
    missing = int(spark.conf.get("spark.sql.shuffle.partitions")) - texts.rdd.getNumPartitions()
    if missing > 0:  # few large files: totals are still added up in as many tasks as other shuffles have
        texts = texts.union(spark.createDataFrame(spark.sparkContext.parallelize([], missing), texts.schema))
    return one_by_one(text_rows(texts, "lang").mapPartitions(fill))


@dataclass
class WordPairs:
    """The different pairs of adjacent words of each group of copies, in the order of the pairs.

    Words are those of one language, so the same word of another language is a different one.
    """

    words: np.ndarray  # hashes of the different words
    first: np.ndarray  # of each pair: the places of its words
    second: np.ndarray
    group: np.ndarray  # and the group's number

    def where(self, chosen: np.ndarray) -> WordPairs:
        return WordPairs(self.words, self.first[chosen], self.second[chosen], self.group[chosen])

    def hashes(self) -> np.ndarray:
        return mixed(self.words[self.first], self.words[self.second])

    def starts(self) -> np.ndarray:
        """Where the rows of each pair start."""
        return np.flatnonzero(np.append(True, (self.first[1:] != self.first[:-1]) | (self.second[1:] != self.second[:-1]))[:len(self.first)])

    def used(self) -> np.ndarray:
        """Whether each word is in a pair."""
        used = np.zeros(len(self.words), dtype=bool)
        used[self.first] = used[self.second] = True
        return used

    def keys(self) -> np.ndarray:
        """Keys of the different pairs, of the used words and of everything."""
        return np.concatenate([short(self.where(self.starts()).hashes()), short(mixed(self.words[self.used()], 1)), [1 << KEY_BITS]])

    def counts(self) -> np.ndarray:
        """For each key, how often it occurs; for a word, how often it stands first and second."""
        starts, used = self.starts(), self.used()
        counts = np.zeros((2, len(starts) + np.count_nonzero(used) + 1), dtype=np.int32)
        counts[0, :len(starts)] = np.diff(starts, append=len(self.first))
        for row, places in zip(counts, (self.first, self.second)):
            row[len(starts):-1] = np.bincount(places, minlength=len(used))[used]
        counts[0, -1] = len(self.first)
        return counts

    def costs(self, totals: np.ndarray) -> np.ndarray:
        """The cost of each row's second word after the first, from the keys' ``totals``."""
        starts, (first, second) = self.starts(), np.zeros((2, len(self.words)))
        used = self.used()
        first[used], second[used] = totals[:, len(starts):-1]
        p = PRIOR_PAIRS / totals[0, -1] * (second - 0.5)[self.second[starts]]
        p += totals[0, :len(starts)] - 1
        p /= (first - 1 + PRIOR_PAIRS)[self.first[starts]]
        return np.repeat(-np.log(p), np.diff(starts, append=len(self.first)))


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of each text's words: sums of a number for each byte, times a factor for its place in the word."""
    longest, factor = max(map(len, texts), default=0), 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.full(longest, x, dtype=np.uint64)) for x in (factor, pow(factor, -1, 1 << 64)))
    for text in texts:
        letters = np.frombuffer(text, dtype=np.uint8)
        inside = _IN_WORD[letters]
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])) if len(text) else []
        yield np.add.reduceat(_LETTERS[letters] * up[:len(text)], starts) * down[starts] if len(starts) else np.zeros(0, dtype=np.uint64)


def word_pairs(texts: list[tuple[int, bytes]], group: np.ndarray, chosen: np.ndarray) -> WordPairs:
    """The pairs of the ``chosen`` texts of a block, of which ``group`` has the groups' numbers, from 0."""
    chosen = np.flatnonzero(chosen)
    hashes = [mixed(h, texts[k][0]) for k, h in zip(chosen, word_hashes([texts[k][1] for k in chosen]))]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    which, words = numbered(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]))
    del hashes
    # Three numbers fit into 64 bits: a block has at most 2^24 words and 2^16 texts, or one text.
    word_bits, group_bits = np.uint64(len(words).bit_length()), np.uint64(int(group.max(initial=0)).bit_length())
    pairs = which[:-1].astype(np.uint64)
    pairs <<= word_bits
    pairs |= which[1:].astype(np.uint64)
    pairs <<= group_bits
    pairs |= np.repeat(group[chosen].astype(np.uint64), sizes)[:-1]
    within = np.ones(len(which), dtype=bool)
    within[np.cumsum(sizes)[sizes > 0] - 1] = False  # a text's last word has none after it
    del which
    pairs = pairs[within[:-1]]
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]

    def part(shift, bits):
        return ((pairs >> shift) & np.uint64((1 << int(bits)) - 1)).astype(np.int32)
    return WordPairs(words, part(word_bits + group_bits, word_bits), part(group_bits, word_bits), part(np.uint64(0), group_bits))


def unsorted(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """What ``values`` was before ``order`` sorted it."""
    out = np.empty_like(values)
    out[..., order] = values
    return out


def word_costs(texts: DataFrame) -> DataFrame:
    """``alike`` and ``word_cost``: the mean negative log probability of a word after the one before it.

    A group of copies is judged by the pairs of all other texts, so noise can't
    vouch for itself.  Of the blocks that have a group's pair, the first counts it.
    """
    def each(blocks, work):
        return blocks.mapPartitionsWithIndex(lambda k, elements: (work((k << 32) + n, x) for n, x in enumerate(elements)))

    def ask_groups(number, block):
        """A group's first and last block, and the lowest and highest hash of its texts."""
        alike = np.array([likeness(word_windows(text.split())) for _, text in block], dtype=np.int64)
        text = np.array([xxhash.xxh64_intdigest(text, seed) >> 1 for seed, text in block], dtype=np.int64)
        here = np.full(len(block), number)
        keys = short(alike.view(np.uint64))
        order = np.argsort(keys)
        return keys[order], np.stack([here, -here, text, -text])[:, order], (alike, order)

    def shared_keys(pairs, alike):
        """Keys that tell a group's pair from all others."""
        return short(mixed(pairs.hashes(), alike.view(np.uint64)[pairs.group]))

    def ask_owners(number, element):
        block, (found, (alike, order)) = element
        first, last, low, high = unsorted(unpacked(found), order) * np.array([[1], [-1], [1], [-1]])
        split = (first < last) & (low < high)  # different texts in several blocks
        group, alike = numbered(alike)
        keys = np.sort(shared_keys(word_pairs(block, group, split), alike))
        return keys, np.full(len(keys), number), (group, alike, split, split | (first == number))

    def own_pairs(block, mine, group, alike, split, chosen):
        pairs = word_pairs(block, group, chosen)
        in_split = np.zeros(len(alike), dtype=bool)
        in_split[group[split]] = True
        asked = np.flatnonzero(in_split[pairs.group])
        if not len(asked):
            return pairs
        own = np.ones(len(pairs.group), dtype=bool)
        own[asked] = unsorted(mine, np.argsort(shared_keys(pairs.where(asked), alike)))
        return pairs.where(own)

    def ask_totals(number, element):
        block, (owners, groups) = element
        mine = unpacked(owners) == number
        pairs = own_pairs(block, mine, *groups)
        keys, counts = pairs.keys(), pairs.counts()
        del pairs
        order = np.argsort(keys)
        return keys[order], counts[:, order], (mine, groups)

    def costs(_, element):
        block, (totals, (mine, groups)) = element
        pairs = own_pairs(block, mine, *groups)
        cost = pairs.costs(unsorted(unpacked(totals), np.argsort(pairs.keys())))
        found = np.bincount(pairs.group)
        there = np.flatnonzero(found)
        return list(zip(groups[1][there].tolist(), np.bincount(pairs.group, cost)[there].tolist(), found[there].tolist()))

    blocks = text_blocks(texts)
    groups = combined(each(blocks, ask_groups), np.minimum)
    owners = combined(each(blocks.zip(groups), ask_owners), np.minimum)
    totals = combined(each(blocks.zip(owners), ask_totals), np.add)
    found = texts.sparkSession.createDataFrame(each(blocks.zip(totals), costs).flatMap(lambda x: x), "alike long, cost double, n long")
    found = staged(found.groupBy("alike").agg((F.sum("cost") / F.sum("n")).alias("word_cost")), "word-costs")
    for answers in (groups, owners, totals):
        answers.unpersist()
    return found


def repeated_words(windows: np.ndarray) -> int:
    """How many words stand in three-word windows that the text has twice or more."""
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    again = np.flatnonzero(np.isin(windows, repeated))
    inside = np.zeros(len(windows) + 2, dtype=bool)
    for k in range(3):
        inside[again + k] = True
    return int(np.count_nonzero(inside))


def text_counts(text: bytes, windows: np.ndarray | None = None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines that repeat an earlier one, words in repeated three-word windows."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(text.translate(None, WHITE_SPACE + bytes(range(0x80, 0xC0)))),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(word_windows(words) if windows is None else windows))


def counts_and_likeness(text: bytes) -> tuple[int, ...]:
    windows = word_windows(text.split())
    return *text_counts(text, windows), likeness(windows)


def judge_texts(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """The counts, ``log_perplexity`` and its band, ``word_cost`` and its limit, and the verdicts for every row.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated windows.  ``kept`` is false for them and for texts outside
    their language's band or above its limit for words.  Copies and near copies count once for the band, and it
    is at least as wide as that of the median text's language.  Null texts count as
    empty; a null language is one of its own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    costs = word_costs(texts)
    shared = docs.sparkSession.sparkContext.broadcast(language_models(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(rows: Iterator) -> Iterator:
        models = shared.value
        for doc_id, lang, text in rows:
            yield doc_id, lang, *counts_and_likeness(text), log_perplexity(text, lang, models) if text else None
    scored = staged(docs.sparkSession.createDataFrame(
        text_rows(texts, "doc_id", "lang").mapPartitions(score),
        "doc_id long, lang string, " + "".join(f"{n} long, " for n in names) + "alike long, log_perplexity double", verifySchema=False), "text-counts")
    scored = scored.join(costs, "alike", "left")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    scored = scored.withColumn("base_failed", failed)
    quartiles, word_quartiles = (F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), 10_000)
                                 for c in ("log_perplexity", "word_cost"))
    different = (scored.filter("not base_failed").groupBy("lang", "alike")
                 .agg(F.min("log_perplexity").alias("log_perplexity"), F.min("word_chars").alias("word_chars"),
                      F.min("word_cost").alias("word_cost")))
    usual = staged(different.groupBy("lang")
                   .agg(quartiles.alias("q"), word_quartiles.alias("wq"), F.percentile_approx("word_chars", 0.5, 10_000).alias("usual_chars"),
                        F.count("*").alias("n")), "language-bands")
    distance, word_distance = F.col("q")[1] - F.col("q")[0], F.col("wq")[1] - F.col("wq")[0]
    least = usual.agg(F.percentile(distance, 0.5, F.col("n")).alias("least_distance"),
                      F.percentile(word_distance, 0.5, F.col("n")).alias("least_word_distance"))
    # A mean over fewer characters strays further, by the root of their number.
    stray = F.greatest(F.lit(1.0), F.sqrt(F.col("usual_chars") / F.greatest("word_chars", F.lit(1))))
    width = band_width * F.greatest(distance, F.col("least_distance")) * stray + 1e-9
    word_width = band_width * F.greatest(word_distance, F.col("least_word_distance")) * stray + 1e-9
    inside = (F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
              & (F.col("word_cost") <= F.col("highest_word_cost")))
    bands = usual.crossJoin(F.broadcast(least))  # one row
    return (scored.join(broadcast_if_small(bands, usual.count(), BROADCAST_LANGUAGES), "lang", "left")
            .withColumns({"lowest": F.col("q")[0] - width, "highest": F.col("q")[1] + width,
                          "highest_word_cost": F.col("wq")[1] + word_width})
            .select("doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
                    "log_perplexity", "lowest", "highest", "word_cost", "highest_word_cost"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The rules' counts and verdicts for all documents."""
    return judge_texts(table(spark, tables, "documents"))
