"""Settling raw delivery report rows.

The ad server reports each delivery grain (day, order, line item, creative,
ad unit, device, place) possibly several times: exact repeats, and
restatements with a later ``reported_at`` and another count.  The settled
count of a grain is the one reported last; equal report times take the
larger count, so the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAIN = ("day", "order_id", "line_item_id", "creative_id", "ad_unit_id",
         "device_category_id", "location_id")
REQUIRED = ("day", "order_id", "line_item_id", "creative_id", "ad_unit_id",
            "device_category_id", "impressions", "reported_at")
SETTLED_COLUMNS = GRAIN + ("impressions", "reported_at")


def quarantine_reason() -> Column:
    """Why a raw row cannot be settled, or null when it is valid.

    Every column except ``location_id`` (unknown place) must be present and
    impressions must not be negative.
    """
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"NULL_{c.upper()}")) if reason is None \
            else reason.when(cond, F.lit(f"NULL_{c.upper()}"))
    return reason.when(F.col("impressions") < 0, F.lit("NEGATIVE_IMPRESSIONS"))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows that can be settled, as a plain conjunction so the scan can push it down."""
    cond = F.col("impressions") >= 0
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return raw.filter(cond)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def latest_report(reported_at: str = "reported_at", impressions: str = "impressions") -> Column:
    """Aggregate picking the last report of a grain; ties take the larger count."""
    return F.max(F.struct(F.col(reported_at).alias("reported_at"),
                          F.col(impressions).alias("impressions")))


def settle_for_day_files(raw: DataFrame) -> DataFrame:
    """Settled rows gathered by day for a day-partitioned write, large days in several tasks.

    Rows are settled first: the partial aggregate collapses repeated copies
    inside each task, so even a huge group of copies never reaches one task
    whole.  The rebalance hint then lets adaptive execution split days beyond
    the advisory partition size and join small ones.
    """
    return settle(raw).hint("rebalance", "day")


def settle(raw: DataFrame) -> DataFrame:
    """One row per grain with its settled count; invalid rows left out.

    A single hash shuffle on the seven-column grain.  The grain includes day,
    creative, ad unit, device and place, so even a line item holding a large
    share of all rows spreads over many keys; exact repeats collapse in the
    map-side partial aggregate before the shuffle.
    """
    return (valid_rows(raw)
            .groupBy(*GRAIN)
            .agg(latest_report().alias("_last"))
            .select(*GRAIN, F.col("_last.impressions").alias("impressions"),
                    F.col("_last.reported_at").alias("reported_at")))
