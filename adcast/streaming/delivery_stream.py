"""Structured Streaming over delivery report rows.

Report rows arrive in any order and batching.  Each stream keeps its result
in a day-partitioned Parquet table and, per micro-batch, rewrites only the
day partitions the batch touches:

1. read the table's rows of the touched days (partition pruning through a
   semi join on the batch's days);
2. merge them with the batch (settle, distinct, ...), an operation that is
   associative and idempotent, so merging the same batch twice changes
   nothing;
3. stage the merged days under the batch id, then replace exactly those
   day partitions with a dynamic partition overwrite.

The stream's checkpoint records which batches committed.  A batch replayed
after a stop recomputes the same staged days from the table, whichever of
its partitions were already replaced, so a restart neither loses nor double
counts rows.  No row is ever dropped for lateness: a late row simply touches
an older day.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from adcast.operators.settle import GRAIN, SETTLED_COLUMNS, settle, valid_rows
from adcast.session import checkpointed
from adcast.sources.tables import DELIVERY, table_path


def read_delivery_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """The delivery table of ``root`` as a stream of new files.

    The table may be a folder of part files (``delivery.parquet/``) or files
    named ``delivery*.parquet`` that land in ``root``.
    """
    reader = spark.readStream.schema(DELIVERY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "delivery"))
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(folder):
        return reader.parquet(table_path(root, "delivery"))
    return reader.option("pathGlobFilter", "delivery*.parquet").parquet(root)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def upsert_days(batch: DataFrame, table: str, schema: T.StructType,
                merge: Callable[[DataFrame], DataFrame], staging: str, batch_id: int,
                keys: Sequence[str] = ("day",)) -> DataFrame:
    """Replace the touched partitions of ``table`` with ``merge(old ∪ batch)``.

    ``keys`` are the table's partition columns (day, optionally a bucket).
    Returns the distinct partition keys the batch touched.
    """
    spark = batch.sparkSession
    keys = list(keys)
    touched = batch.select(*keys).distinct()
    current = read_table(spark, table, schema)
    rows = batch if current is None else \
        current.join(touched, keys, "left_semi").unionByName(batch)
    stage = os.path.join(staging, f"batch={batch_id}")
    merge(rows).write.mode("overwrite").parquet(stage)
    (spark.read.parquet(stage).select(*[f.name for f in schema.fields])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(table))
    return touched


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


SETTLED_SCHEMA = T.StructType([DELIVERY[c] for c in SETTLED_COLUMNS])
# Stored settled rows: partitioned by day and a hash bucket of the grain.
SETTLED_TABLE_SCHEMA = T.StructType([*SETTLED_SCHEMA.fields,
                                     T.StructField("bucket", T.LongType())])


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the grain's bucket: a hash of its non-day columns modulo ``buckets``.

    Day partitions of a stream table are split into buckets so that a batch
    of late rows rewrites only the buckets it touches, not whole days.
    """
    others = [c for c in GRAIN if c != "day"]
    return df.withColumn("bucket", F.pmod(F.xxhash64(*others), F.lit(buckets)))


def _settled_rows_upsert(rows: DataFrame, table: str, staging: str, batch_id: int,
                         buckets: int) -> DataFrame:
    return upsert_days(with_bucket(rows, buckets), table, SETTLED_TABLE_SCHEMA,
                       lambda df: with_bucket(settle(df.drop("bucket")), buckets),
                       staging, batch_id, keys=("day", "bucket"))


def settle_stream(stream: DataFrame, out_dir: str, buckets: int = 1) -> str:
    """Keep the settled delivery table current from a stream of report rows.

    Invalid rows go to a quarantine folder per batch.  Returns the table path
    (partitioned by day and bucket; see :func:`with_bucket`).
    """
    table = os.path.join(out_dir, "settled")

    def handle(batch: DataFrame, batch_id: int) -> None:
        from adcast.operators.settle import quarantined_rows
        quarantined_rows(batch).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch={batch_id}"))
        _settled_rows_upsert(valid_rows(batch).select(*SETTLED_COLUMNS), table,
                             os.path.join(out_dir, "_staging"), batch_id, buckets)

    run_stream(stream, handle, os.path.join(out_dir, "_checkpoint"))
    return table


def closing(lateness_days: int) -> F.Column:
    """When a day closes: its end plus the allowed lateness."""
    return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1 + lateness_days))


LAST_REPORT_SCHEMA = T.StructType([T.StructField("reported_at", DELIVERY["reported_at"].dataType),
                                   T.StructField("batch", T.LongType())])
TOTALS_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                              T.StructField("line_item_id", T.LongType()),
                              T.StructField("impressions", T.LongType())])


def daily_totals_stream(stream: DataFrame, out_dir: str, lateness_days: int = 3,
                        buckets: int = 1, ended: bool = False) -> str:
    """Daily impressions per line item from rows reported before their day closed.

    Rows reported after the day closed are not counted (the late-row audit
    covers them).  Accepted rows are settled among themselves.  A day's totals
    are published once a row reported after its closing has been read; an
    accepted row read later corrects them.  ``ended`` tells that no more rows will
    come, so days still open are published too.  Returns the totals table path.
    """
    accepted = os.path.join(out_dir, "accepted")
    totals = os.path.join(out_dir, "totals")
    reports = os.path.join(out_dir, "last_report")

    def last_report(spark: SparkSession, before: int | None = None) -> dt.datetime | None:
        """The latest report time read so far, or by the batches before one."""
        seen = read_table(spark, reports, LAST_REPORT_SCHEMA)
        if seen is None:
            return None
        return (seen if before is None else seen.filter(F.col("batch") < before)).agg(F.max("reported_at")).first()[0]

    def publish(days: DataFrame, name: str) -> None:
        spark = days.sparkSession
        daily = (spark.read.schema(SETTLED_TABLE_SCHEMA).parquet(accepted).join(days, "day", "left_semi")
                 .groupBy("day", "line_item_id").agg(F.sum("impressions").alias("impressions")))
        stage = os.path.join(out_dir, "_staging_totals", name)
        daily.write.mode("overwrite").parquet(stage)
        (spark.read.parquet(stage).select("day", "line_item_id", "impressions")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(totals))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.agg(F.max("reported_at").alias("reported_at")).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(reports))
        rows = (valid_rows(batch).filter(F.col("reported_at") <= closing(lateness_days)).select(*SETTLED_COLUMNS))
        touched = checkpointed(_settled_rows_upsert(rows, accepted, os.path.join(out_dir, "_staging_rows"),
                                                    batch_id, buckets).select("day").distinct())
        now, earlier = last_report(spark), last_report(spark, batch_id)
        if now is None:
            return
        days = spark.read.schema(SETTLED_TABLE_SCHEMA).parquet(accepted).select("day").distinct()
        closed = days.filter(closing(lateness_days) < F.lit(now).cast("timestamp_ntz"))
        newly = closed if earlier is None else closed.filter(
            closing(lateness_days) >= F.lit(earlier).cast("timestamp_ntz"))
        publish(newly.unionByName(closed.join(touched, "day", "left_semi")).distinct(), f"batch={batch_id}")

    run_stream(stream, handle, os.path.join(out_dir, "_checkpoint"))
    spark = stream.sparkSession
    if ended and (now := last_report(spark)) is not None:
        days = spark.read.schema(SETTLED_TABLE_SCHEMA).parquet(accepted).select("day").distinct()
        publish(days.filter(closing(lateness_days) >= F.lit(now).cast("timestamp_ntz")), "end")
    return totals


PRESENCE_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                T.StructField("line_item_id", T.LongType()),
                                T.StructField("order_id", T.LongType())])
ACTIVE_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                              T.StructField("active_line_items", T.LongType()),
                              T.StructField("active_orders", T.LongType())])


def active_line_items_stream(stream: DataFrame, out_dir: str, window_days: int = 8) -> str:
    """Per delivery day, distinct line items and orders active in the window ending that day.

    The stream keeps which (day, line item, order) delivered.  A batch that
    touches day x changes the counts of days x to x + window_days, so those
    days are recounted from the presence table.  Returns the counts table path.
    """
    presence = os.path.join(out_dir, "presence")
    active = os.path.join(out_dir, "active")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.filter(F.col("day").isNotNull() & F.col("line_item_id").isNotNull())
                .select("day", "line_item_id", "order_id"))
        days = upsert_days(rows, presence, PRESENCE_SCHEMA, lambda df: df.distinct(),
                           os.path.join(out_dir, "_staging_presence"), batch_id)
        affected = days.select(F.explode(F.sequence(
            F.col("day"), F.date_add("day", window_days))).alias("day")).distinct()
        seen = spark.read.schema(PRESENCE_SCHEMA).parquet(presence)
        targets = seen.select("day").distinct().join(affected, "day", "left_semi")
        sources = affected.select(F.explode(F.sequence(
            F.date_sub("day", window_days), F.col("day"))).alias("day")).distinct()
        contributions = (seen.join(sources, "day", "left_semi")
                         .select(F.explode(F.sequence(F.col("day"), F.date_add("day", window_days)))
                                 .alias("target"), "line_item_id", "order_id"))
        counts = (contributions.join(targets.withColumnRenamed("day", "target"),
                                     "target", "left_semi")
                  .groupBy(F.col("target").alias("day"))
                  .agg(F.count_distinct("line_item_id").alias("active_line_items"),
                       F.count_distinct("order_id").alias("active_orders")))
        stage = os.path.join(out_dir, "_staging_active", f"batch={batch_id}")
        counts.write.mode("overwrite").parquet(stage)
        (spark.read.parquet(stage).select("day", "active_line_items", "active_orders")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(active))

    run_stream(stream, handle, os.path.join(out_dir, "_checkpoint"))
    return active
