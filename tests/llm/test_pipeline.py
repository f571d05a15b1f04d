"""The corpus pipeline from documents to packed sequences, on tables made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from adcast.llm.common import join_in_parts, staged
from adcast.llm.decontaminate import without_leaks
from adcast.llm.simhash import one_of_each_group


def write_tables(spark, folder, docs, labels, items):
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))
    texts = {k: prose(80) if k % 2 else " | ".join(prose(60).upper().split()) for k in range(200)}
    item, passage = prose(30), prose(60)
    texts |= {301: prose(60) + " " + item, 303: texts[1], 305: prose(90) + "\n" + passage, 307: prose(90) + "\n" + passage}
    docs = [(k, t, "en", "web", len(t)) for k, t in texts.items()]
    write_tables(spark, tmp_path, docs, [(k, k % 2, 0) for k in range(200)], [(1, item)])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    size = {r["doc_id"]: r["doc_tokens"] for r in rows}
    assert set(size) ^ {k for k in texts if k % 2} == {301}  # the leak is gone
    assert size[303] == 1  # of a later copy, line dedup leaves only the end of the document
    assert sum(r["length"] for r in rows) == sum(size.values()) and size[307] < 0.75 * size[305]  # the passage is cut from its later copy


def test_rows_without_an_id_of_their_own(spark):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))
    a, b, c, d, item = (prose(70) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (4, a), (3, a), (None, b), (None, b), (7, c), (7, c), (7, d), (8, None), (9, ""), (None, c + " " + item), (7, item)],
                                 "doc_id long, text string").withColumn("_part", F.lit(1))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 10 and clean.filter(F.contains("text", F.lit(item))).isEmpty()
    kept = [(r["doc_id"], r["text"]) for r in one_of_each_group(clean).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (None, b), (7, c), (7, d), (8, None)], key=str)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [(1, 1, 0), (2, 0, 0)], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_common_keys_are_joined_in_parts(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("k"))
    found = staged(rows.filter("k % 7 != 0").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least")), "least")
    got = join_in_parts(rows, found, ["k"], F.xxhash64("id"))
    want = rows.join(found.drop("n"), "k")
    assert got.columns == ["k", "id", "least"] and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
