"""Alerts when line items reach parts of their goal, raised while delivery is read.

Each batch keeps its report rows in a folder of its own and works out the
milestones of the line items in it anew, from all their reports so far.  What
differs from the alerts of earlier batches is written to the log of alerts under
the batch's number: new alerts, corrected ones, and withdrawn ones without a
time.  A batch that is replayed after a stop replaces its own two folders, so no
alert is lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcast.functions.text import digits_to_long
from adcast.operators.settle import GRAIN, SETTLED_COLUMNS, valid_rows
from adcast.sources.tables import DELIVERY
from adcast.streaming.delivery_stream import read_table, run_stream

MILESTONES = (25, 50, 75, 100)
_BATCH = T.StructField("batch", T.LongType())
REPORTS_SCHEMA = T.StructType([*[DELIVERY[c] for c in SETTLED_COLUMNS], _BATCH])
ALERTS_SCHEMA = T.StructType([
    T.StructField("line_item_id", T.LongType()), T.StructField("milestone", T.IntegerType()), T.StructField("goal", T.LongType()),
    T.StructField("reached_at", T.TimestampNTZType()), T.StructField("impressions", T.LongType()), _BATCH])


def reached_milestones(reports: DataFrame, line_items: DataFrame, milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """When each line item's known total first reached each part (in percent) of its goal.

    A report changes the total by its difference from the one before it of the
    same grain.  The changes are summed by report time, then added up within each
    hour, and the hours one after the other.  So a line item with a large share of
    all reports is spread over many tasks.
    """
    goals = line_items.select("line_item_id", digits_to_long("goal_quantity").alias("goal")).filter("goal > 0")
    # Never null, so that no filter on it keeps Spark from using one shuffle of the changes twice.
    hour = F.coalesce(F.unix_date(F.col("reported_at").cast("date")) * 24 + F.hour("reported_at"), F.lit(0))
    last = F.lag("impressions", 1, 0).over(Window.partitionBy(*GRAIN).orderBy("reported_at"))
    changes = (reports.repartition(*GRAIN).groupBy(*GRAIN, "reported_at").agg(F.max("impressions").alias("impressions"))
               .withColumn("change", F.col("impressions") - last)
               .groupBy("line_item_id", "reported_at").agg(F.sum("change").alias("change"))
               .withColumn("hour", hour))
    earlier = Window.partitionBy("line_item_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (changes.groupBy("line_item_id", "hour").agg(F.sum("change").alias("change")).join(goals, "line_item_id")
             .select("line_item_id", "hour", "goal", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    within = F.sum("change").over(Window.partitionBy("line_item_id", "hour").orderBy("reported_at"))
    totals = (changes.withColumn("within", within).join(hours, ["line_item_id", "hour"])
              .withColumn("total", F.col("before") + F.col("within")))
    part = F.col("milestone").cast("decimal(10,0)") * F.col("goal")
    return (totals.withColumn("milestone", F.explode(F.array(*[F.lit(m) for m in milestones])))
            .filter(F.col("total").cast("decimal(20,0)") * 100 >= part)
            .groupBy("line_item_id", "milestone", "goal")
            .agg(F.min("reported_at").alias("reached_at"), F.min_by("total", "reported_at").alias("impressions")))


def standing_alerts(log: DataFrame) -> DataFrame:
    """The last word of the log on each line item and milestone, without withdrawn alerts."""
    return (log.groupBy("line_item_id", "milestone").agg(F.max_by(F.struct("goal", "reached_at", "impressions"), "batch").alias("last"))
            .select("line_item_id", "milestone", "last.*").filter("reached_at is not null"))


def goal_milestones_stream(stream: DataFrame, line_items: DataFrame, out_dir: str,
                           milestones: Sequence[int] = MILESTONES) -> str:
    """Raise an alert for each milestone as the stream's reports reach it; returns the path of the log of alerts."""
    reports, alerts = os.path.join(out_dir, "reports"), os.path.join(out_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Sorted, so that later batches skip the files' parts without their line items.
        (valid_rows(batch).select(*SETTLED_COLUMNS).distinct().sortWithinPartitions("line_item_id")
         .write.mode("overwrite").parquet(os.path.join(reports, f"batch={batch_id}")))
        seen = spark.read.schema(REPORTS_SCHEMA).parquet(reports).filter(F.col("batch") <= batch_id)
        new, earlier = seen.filter(F.col("batch") == batch_id), seen.filter(F.col("batch") < batch_id)
        touched = new.select("line_item_id").distinct()
        now = reached_milestones(new.unionByName(earlier.join(touched, "line_item_id", "left_semi")), line_items, milestones)
        log = read_table(spark, alerts, ALERTS_SCHEMA)
        if log is not None:
            before = standing_alerts(log.filter(F.col("batch") < batch_id)).join(touched, "line_item_id", "left_semi")
            values = ["goal", "reached_at", "impressions"]
            was = before.select("line_item_id", "milestone", F.struct(*values).alias("was"))
            is_now = now.select("line_item_id", "milestone", F.struct(*values).alias("now"))
            now = (is_now.join(was, ["line_item_id", "milestone"], "full").filter(~F.col("now").eqNullSafe(F.col("was")))
                   .select("line_item_id", "milestone", F.coalesce("now.goal", "was.goal").alias("goal"), "now.reached_at", "now.impressions"))
        now.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id}"))

    run_stream(stream, handle, os.path.join(out_dir, "_checkpoint"))
    return alerts
