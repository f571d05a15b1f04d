"""Benchmark passages in training texts, found by spaced seeds.

A seed is the hash of a few words at fixed distances; the positions between
them are ignored, so a passage with substituted words still shares seeds with
its source.  Seeds of texts and benchmark items are joined, and each shared seed
fixes an alignment of the two, whose words are then compared one by one.

Short items leave little room for such seeds.  They are cut into one run of words
more than the substitutions allowed, so one run at least is unchanged in any leak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import ROW_KEY, broadcast_if_small, row_key, staged, table

#: Word positions that each seed takes, from its start.
SEEDS = ((0, 1, 2, 3, 5), (0, 1, 4, 6, 7))
#: Items of fewer words are searched by runs of words, each at most so long.
SHORT_ITEM = 16
LONGEST_RUN = 3
#: Items of fewer words are too common in any text to be evidence of a leak.
MIN_ITEM_WORDS = 3
#: A stretch of an item this long, or all of a shorter item, is a leak if enough of its words agree.
MIN_WORDS = 20
MIN_SIMILARITY = 0.8
#: Tables of up to this many rows may be broadcast (about 50 MB of seeds); larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-case words, which are runs of letters and digits."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: F.xxhash64(x))


def _seeds(words: str, masks: list[tuple[int, ...]]) -> str:
    """SQL for the seeds of an array of word hashes, mask by mask; the mask is hashed with the words."""
    kinds = []
    for mask in masks:
        at = ", ".join(f"{words}[i + {k}]" for k in mask[1:])
        kinds.append(f"transform(slice({words}, 1, greatest(size({words}) - {mask[-1]}, 0)), "
                     f"(x, i) -> xxhash64({10 * mask[-1] + len(mask)}, x, {at}))")
    return f"array({', '.join(kinds)})"


def _with_seeds(rows: DataFrame, keys: list[str], masks: list[tuple[int, ...]]) -> DataFrame:
    """A row for each seed of ``words``: ``seed`` and its first word's position ``at``."""
    kinds = rows.select(*keys, F.explode(F.expr(_seeds("words", masks))).alias("seeds"))
    return kinds.select(*keys, F.posexplode("seeds").alias("at", "seed"))


def _item_seeds(items: DataFrame, min_similarity: float) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """``item_id``, ``seed`` and ``item_at`` of all items, and the masks that texts need to meet them."""
    size = F.size("words")
    seeds = _with_seeds(items.filter(size >= SHORT_ITEM), ["item_id"], list(SEEDS))
    runs = F.floor(size * (1 - min_similarity) + 1e-9).cast("int") + 1
    short = (items.filter(size.between(MIN_ITEM_WORDS, SHORT_ITEM - 1)).withColumn("apart", F.floor(size / runs).cast("int"))
             .withColumn("starts", F.transform(F.sequence(F.lit(0), runs - 1), lambda k: k * F.col("apart"))))
    # Which lengths occur is at most LONGEST_RUN numbers.
    lengths = [r[0] for r in short.select(F.least("apart", F.lit(LONGEST_RUN))).distinct().collect()]
    masks = {n: tuple(range(n)) for n in lengths}
    for n, mask in masks.items():
        own = _with_seeds(short.filter(F.least("apart", F.lit(LONGEST_RUN)) == n), ["item_id", "starts"], [mask])
        seeds = seeds.unionByName(own.filter(F.array_contains("starts", F.col("at"))).drop("starts"))
    return seeds.withColumnRenamed("at", "item_at"), [*SEEDS, *masks.values()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    An item leaks if, in some alignment, ``min_words`` words of it in a row (or
    the whole item, if shorter) agree with the document in a share of at least
    ``min_similarity``.  ``first_word`` is the word of the document where that
    stretch begins, ``similarity`` its share.  The best alignment is given, the
    first on ties.  Null and empty texts and items never match, nor do items of
    fewer than ``MIN_ITEM_WORDS`` words.  Repeated rows give one result.
    """
    doc = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                                    _words(F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")).alias("words"))
                   .filter("words is not null").distinct(), "benchmark-words")
    seeds, masks = _item_seeds(items, min_similarity)
    seeds = staged(seeds, "benchmark-seeds")
    texts = doc.withColumn("row", F.xxhash64("text"))
    hits = (_with_seeds(texts.select("doc_id", "row", _words(F.col("text")).alias("words")), ["doc_id", "row"], masks)
            .join(broadcast_if_small(seeds, seeds.count(), BROADCAST_ROWS), "seed")
            .select("doc_id", "row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = staged(hits, "seed-hits")
    rows = hits.select("doc_id", "row").distinct()
    same = (F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))) & (F.col("d.row") == F.col("k.row"))
    found = (texts.alias("d").join(broadcast_if_small(rows, rows.count(), BROADCAST_ROWS).alias("k"), same)
             .select("d.doc_id", "d.row", _words(F.col("d.text")).alias("doc_words")).dropDuplicates(["doc_id", "row"]))
    same = (F.col("w.doc_id").eqNullSafe(F.col("h.doc_id"))) & (F.col("w.row") == F.col("h.row"))
    aligned = (found.alias("w").join(hits.alias("h"), same).join(items, "item_id")
               .select("w.doc_id", "item_id", "shift", F.least(F.size("words"), F.lit(min_words)).alias("n_words"),
                       F.expr("transform(words, (x, i) -> if(shift + i >= 0 and get(doc_words, shift + i) = x, 1, 0))")
                       .alias("equal")))
    best = F.expr("""array_max(transform(sequence(0, size(equal) - n_words), i -> struct(
        aggregate(slice(equal, i + 1, n_words), 0, (n, x) -> n + coalesce(x, 0)) as agreed, -i as back)))""")
    return (aligned.withColumn("best", best)
            .filter(F.col("best.agreed") >= min_similarity * F.col("n_words"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct((F.col("best.agreed") / F.col("n_words")).alias("similarity"),
                                (F.col("best.back") - F.col("shift")).alias("back"), "n_words")).alias("top"))
            .select("doc_id", "item_id", (-F.col("top.back")).cast("long").alias("first_word"),
                    F.col("top.n_words").cast("long").alias("n_words"), "top.similarity"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that leaked into documents."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whether or not they have a doc_id of their own."""
    keyed = docs.withColumn(ROW_KEY, row_key())
    leaks = find_leaks(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(leaks, ROW_KEY, "left_anti").select(docs.columns)
