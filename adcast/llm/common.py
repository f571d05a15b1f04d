"""Helpers shared by the corpus operators: tables, staged results, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.session import shared_dir


#: A key with more than one in this many rows is common.  So there are fewer common keys than this, however many rows.
COMMON_ONE_IN = 2000
#: Tasks that the rows of a common key are dealt to.
PARTS = 32


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


#: Name of the column that holds :func:`row_key`.
ROW_KEY = "_row"


def row_key() -> Column:
    """A number that tells a document's row from others, also where ``doc_id`` is null or repeated; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for files of this run in the shared folder; removed when the session's JVM ends."""
    path = f"{shared_dir(spark).rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    Used where several jobs read one intermediate result: it is computed once,
    and the files outlive the executors that wrote them.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column's UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def balanced(sizes: list[int], limit: int) -> Iterator[slice]:
    """Runs of neighbours whose sizes add up to ``limit`` at most, or single larger ones."""
    start = total = 0
    for k, size in enumerate(sizes):
        if total + size > limit and k > start:
            yield slice(start, k)
            start, total = k, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def map_texts(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              ) -> DataFrame:
    """Run ``make()`` once per task and its result on every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield work(batch)
    return df.mapInArrow(run, schema)


def broadcast_if_small(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are at most ``most``; else left to a shuffled join."""
    return F.broadcast(df) if rows <= most else df


def join_in_parts(rows: DataFrame, found: DataFrame, keys: list[str], spread: Column) -> DataFrame:
    """Inner join of many ``rows`` with ``found``, which has one row for each key, so that no key is one task's work.

    ``found.n`` says how many rows have the key; it is left out of the result.
    Common keys are broadcast, being few.  Their rows are dealt to parts by the
    hash ``spread``, and what was found for them is repeated for each part.
    ``found`` is read several times, so pass a stored table.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > total // COMMON_ONE_IN + 1
    common = found.filter(is_common).select(*keys, F.lit(PARTS).alias("parts"))
    dealt = (rows.join(F.broadcast(common), keys, "left")
             .withColumn("part", F.pmod(spread, F.coalesce("parts", F.lit(1))).cast("int")).drop("parts"))
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(found.withColumn("part", F.explode(parts)).drop("n"), [*keys, "part"]).drop("part")
