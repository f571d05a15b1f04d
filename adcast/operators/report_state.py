"""Report state per delivery day, so that long reports never read all delivery again.

Two tables, both partitioned by day, belong to a state folder: the settled rows,
which late and restated rows are merged into, and per day and channel the sum of
impressions with sketches of the line items and creatives.  Taking in new rows
renews only the days they touch.  Sums and sketches merge, so reports over months
and years come from a few small rows per day.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.operators.settle import SETTLED_COLUMNS, settle, valid_rows
from adcast.session import checkpointed
from adcast.streaming.delivery_stream import SETTLED_SCHEMA, upsert_days

#: Sketches of 2^13 registers estimate within 1.2 % (one standard error).
SKETCH_BITS = 13
PERIODS = ("MONTH", "QUARTER", "YEAR")


def take_in(rows: DataFrame, root: str) -> None:
    """Merge reported ``rows`` into the state under ``root``; rows taken in before change nothing."""
    table, spark = os.path.join(root, "settled"), rows.sparkSession
    new = checkpointed(valid_rows(rows).select(*SETTLED_COLUMNS))
    if new.isEmpty():
        return
    touched = upsert_days(new, table, SETTLED_SCHEMA, settle, os.path.join(root, "_staging", uuid.uuid4().hex), 0)
    (spark.read.schema(SETTLED_SCHEMA).parquet(table).join(touched, "day", "left_semi").groupBy("day", "ad_unit_id")
     .agg(F.sum("impressions").alias("impressions"), F.hll_sketch_agg("line_item_id", SKETCH_BITS).alias("line_items"),
          F.hll_sketch_agg("creative_id", SKETCH_BITS).alias("creatives"))
     .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(os.path.join(root, "days")))


def channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, active days and estimated line items and creatives per channel and calendar month, quarter and year."""
    days = spark.read.schema("day date, ad_unit_id long, impressions long, line_items binary, creatives binary").parquet(os.path.join(root, "days"))
    months = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start_day")) for p in PERIODS])
    return (days.select("*", F.explode(months).alias("p")).groupBy("ad_unit_id", "p.period", "p.start_day")
            .agg(F.sum("impressions").alias("impressions"), F.count("*").alias("active_days"),
                 *[F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(f"{c}_estimate") for c in ("line_items", "creatives")]))
