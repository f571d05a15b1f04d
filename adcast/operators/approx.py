"""Sketch-based and exact-but-cheap summaries of delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.operators.delivery import month_of


def approx_distinct_creatives_by_channel(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct creatives per channel and month.

    Repeats and restatements cannot change a distinct count, so the raw rows
    are sketched directly without settling them first: one partial aggregate
    per task, one small shuffle of sketches.
    """
    return (raw.filter(F.col("day").isNotNull() & F.col("ad_unit_id").isNotNull())
            .groupBy(month_of(), "ad_unit_id")
            .agg(F.approx_count_distinct("creative_id", rsd=rsd).cast("double")
                 .alias("creatives_estimate")))


def approx_impression_quantiles(settled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each line item's daily totals.

    A line item has at most one value per calendar day, so each group is
    bounded by the number of days in the data, not by its row count.
    """
    daily = (settled.groupBy("line_item_id", "day")
             .agg(F.sum("impressions").alias("impressions")))
    return (daily.groupBy("line_item_id")
            .agg(F.count("*").alias("days"),
                 F.percentile_approx(F.col("impressions").cast("double"),
                                     [0.5, 0.95], accuracy).alias("_q"))
            .select("line_item_id", "days", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def heavy_line_items(settled: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Line items taking at least ``threshold`` of a month's impressions.

    Monthly totals per line item are exact here: after map-side partial
    aggregation they are no larger than a counting sketch would be, and
    exact values meet any error bound.  The month totals are one row per
    month and meet the line items in an ordinary join.
    """
    per_item = (settled.groupBy(month_of(), "line_item_id")
                .agg(F.sum("impressions").alias("impressions")))
    totals = per_item.groupBy("month").agg(F.sum("impressions").alias("_total"))
    return (per_item.join(totals, "month")
            .filter((F.col("_total") > 0) & (F.col("impressions") >= F.col("_total") * threshold))
            .select("month", "line_item_id",
                    F.col("impressions").cast("double").alias("impressions_estimate"),
                    (F.col("impressions") / F.col("_total")).alias("share_estimate")))
