"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of tables.  Its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcast.llm.common import staged, table
from adcast.llm.decontaminate import without_leaks
from adcast.llm.line_dedup import drop_repeated_lines
from adcast.llm.packing import pack_documents
from adcast.llm.quality_model import good_documents, learn_quality
from adcast.llm.simhash import one_of_each_group


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, learn_quality(docs, table(spark, tables, "labels")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete later copies of repeated line runs; every document stays."""
    return drop_repeated_lines(docs).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return staged(STAGES[-1][1](spark, docs, tables), STAGES[-1][0])
