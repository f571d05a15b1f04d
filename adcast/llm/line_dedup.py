"""Removal of repeated line runs by suffix ranks from distributed prefix doubling.

Documents are sequences of line ids.  A line that occurs once can't be in a
repeated run, so only repeated lines stay.  Doubling then ranks every position
by its next 1, 2, 4, ... lines: the rank for 2k lines comes from the two ranks
for k lines.  Positions of equal rank are an interval of the suffix array whose
longest common prefix has at least that many lines.  Only the equality of ranks
matters, so they are 128-bit hashes, which need no sort of the whole corpus.

A run counts from ``min_words`` words on.  From each position, forwards and
backwards, the shortest stretch with that many words is looked up by the ranks
of its two overlapping halves.  A maximal repeated run is the union of such
stretches, so deleting the later copies of each stretch deletes the later copies
of each maximal run, however long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.llm.common import join_in_parts, staged, table

MIN_WORDS = 50
#: A line with the blank lines after it: cut at each line end before a line that isn't blank.
LINE_END = r"\n(?=[\t\x0B\f\r ]*\S)"
ROW = ["doc", "row"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc`` and ``row`` tell documents apart, also where doc_id is null or repeated; ``text`` is never null."""
    text, doc_id = F.col("text").cast("string"), F.col("doc_id").cast("long")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"),
                       F.coalesce(doc_id, F.lit(-1)).alias("doc"), F.xxhash64(doc_id, text).alias("row"),
                       F.coalesce(text, F.lit("")).alias("text"))


def repeated_lines(keyed: DataFrame) -> DataFrame:
    """Positions ``at`` of lines that occur more than once: 128-bit line id (p, q), ``words``, and its segment.

    A segment is a stretch of adjacent repeated lines.
    """
    line = F.rtrim(F.col("line"), F.lit(" \t\r\n"))
    lines = (keyed.select(*ROW, F.posexplode(F.split("text", LINE_END)).alias("at", "line"))
             .select(*ROW, "at", F.xxhash64(line).alias("p"), F.xxhash64(F.lit(7), line).alias("q"),
                     F.regexp_count("line", F.lit(r"\S+")).alias("words")).filter("words > 0"))
    often = staged(lines.groupBy("p", "q").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-lines")
    order = Window.partitionBy(*ROW).orderBy("at")
    return (join_in_parts(lines, often, ["p", "q"], F.xxhash64(*ROW)).repartition(*ROW).dropDuplicates([*ROW, "at"])
            .withColumn("segment", F.col("at") - F.row_number().over(order)))


def _with_ranks(lines: DataFrame, levels: int) -> DataFrame:
    """Add ``ranks``: for k = 0, 1, ... the rank of the next 2^k lines, null where the segment ends before."""
    order = Window.partitionBy(*ROW, "segment").orderBy("at")
    out = lines.withColumn("r0", F.struct("p", "q"))
    for k in range(1, levels + 1):
        near, far = F.col(f"r{k - 1}"), F.col("far")
        pair = F.struct(F.xxhash64(near["p"], far["p"]).alias("p"), F.xxhash64(F.lit(7), near["q"], far["q"]).alias("q"))
        out = (out.withColumn("far", F.lead(near, 2 ** (k - 1)).over(order))
               .withColumn(f"r{k}", F.when(near.isNotNull() & far.isNotNull(), pair)).drop("far"))
    names = [f"r{k}" for k in range(levels + 1)]
    return out.withColumn("ranks", F.array(*names)).drop(*names, "p", "q")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches with ``min_words`` words from (or up to) each line: first line ``at``, ``n`` lines."""
    order = Window.partitionBy(*ROW, "segment").orderBy("at")
    summed = lines.withColumn("upto", F.sum("words").over(order)).withColumn("before", F.col("upto") - F.col("words"))
    # A line has a word at least, so min_words lines always suffice.
    ahead = F.collect_list("upto").over(order.rowsBetween(0, min_words - 1))
    behind = F.collect_list("before").over(order.rowsBetween(1 - min_words, 0))
    both = summed.select(*ROW, "at", "upto", "before", ahead.alias("ahead"), behind.alias("behind"))
    short = {"ahead": f"size(filter(ahead, x -> x - before < {min_words})) + 1",
             "behind": f"size(filter(behind, x -> upto - x < {min_words})) + 1"}
    found = [both.withColumn("n", F.expr(n)).filter(F.col("n") <= F.size(way))
             .select(*ROW, (F.col("at") if way == "ahead" else F.col("at") - F.col("n") + 1).alias("at"), "n")
             for way, n in short.items()]
    return reduce(DataFrame.unionByName, found).distinct()


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: ``doc``, ``row`` and ``cuts``, sorted disjoint ranges (a, b), both included, from 0.

    The first copy is that with the least (doc, row, line).  A copy that
    overlaps the first one loses only the lines beyond it.
    """
    levels = min_words.bit_length() - 1
    lines = staged(_with_ranks(repeated_lines(_keyed(docs)), levels), "line-ranks")
    ranks = lines.select(*ROW, "at", "ranks")
    level = F.floor(F.log2("n")).cast("int")
    halves = (_stretches(lines, min_words).withColumn("level", level)
              .join(ranks.withColumnRenamed("ranks", "head"), [*ROW, "at"])
              .withColumn("mid", F.col("at") + F.col("n") - F.pow(F.lit(2), F.col("level")).cast("int"))
              .join(ranks.select(*ROW, F.col("at").alias("mid"), F.col("ranks").alias("tail")), [*ROW, "mid"]))
    head, tail = F.get("head", "level"), F.get("tail", "level")
    named = staged(halves.select(*ROW, "at", "n", F.xxhash64("n", head["p"], tail["p"]).alias("p"),
                                 F.xxhash64(F.lit(7), "n", head["q"], tail["q"]).alias("q")), "line-stretches")
    first = staged(named.groupBy("p", "q").agg(F.min(F.struct(*ROW, "at")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1"), "first-copies")
    same = (F.col("first.doc") == F.col("doc")) & (F.col("first.row") == F.col("row"))
    start = F.when(same, F.greatest("at", F.col("first.at") + F.col("n"))).otherwise(F.col("at"))
    last = F.col("at") + F.col("n") - 1
    ranges = (join_in_parts(named, first, ["p", "q"], F.xxhash64(*ROW)).select(*ROW, start.alias("a"), last.alias("b")).filter("a <= b"))
    order = Window.partitionBy(*ROW).orderBy("a", "b")
    reach = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (ranges.withColumn("new", F.when(F.col("a") <= reach + 1, 0).otherwise(1))
               .withColumn("island", F.sum("new").over(order))
               .groupBy(*ROW, "island").agg(F.min("a").alias("a"), F.max("b").alias("b")))
    return islands.groupBy(*ROW).agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("cuts"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more, and ``removed_lines`` (long).

    All rows stay; a text that only repeats others becomes empty, and null stays
    null.  Texts without repeated runs are unchanged to the byte.  Rows equal in
    doc_id and text count as one document.  Lines are compared without white
    space at their ends; blank lines go with the line before them.  A column
    ``n_chars`` is counted anew.
    """
    cuts = later_copies(docs, min_words)
    kept = F.expr("""array_join(flatten(concat(
        transform(cuts, (x, i) -> slice(lines, if(i = 0, 0, cuts[i - 1].b + 1) + 1,
                                        x.a - if(i = 0, 0, cuts[i - 1].b + 1))),
        array(slice(lines, element_at(cuts, -1).b + 2, size(lines))))), '\n')""")
    gone = F.expr("aggregate(cuts, 0L, (n, x) -> n + x.b - x.a + 1)")
    found = (_keyed(docs).join(cuts, ROW, "left")
             .withColumn("lines", F.when(F.col("cuts").isNotNull(), F.split("text", LINE_END)))
             .withColumn("kept", F.when(F.col("cuts").isNotNull(), kept).otherwise(F.col("whole.text"))))
    new = {"text": F.col("kept"), "n_chars": F.when(F.col("cuts").isNull(), F.col("whole")["n_chars"]).otherwise(
        F.length("kept"))} if "n_chars" in docs.columns else {"text": F.col("kept")}
    columns = [new.get(c, F.col("whole")[c]).alias(c) for c in docs.columns if c != "removed_lines"]
    return found.select(*columns, F.coalesce(gone, F.lit(0)).cast("long").alias("removed_lines"))


def dedup_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the later copies of repeated passages."""
    return drop_repeated_lines(table(spark, tables, "documents"))
