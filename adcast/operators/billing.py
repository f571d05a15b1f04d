"""What late and restated delivery changes in months that have been invoiced."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.operators.settle import GRAIN, valid_rows


def billing_adjustments(delivery: DataFrame, line_items: DataFrame, closing_days: int = 5) -> DataFrame:
    """Months and orders of which a line item's count has changed since the invoice.

    A month's invoice knows the reports from before ``closing_days`` days into the
    next month.  Both counts, the invoice's and today's, come from one settlement:
    each grain keeps its last report and its last one before the invoice.  Amounts
    are exact decimals; line items that aren't sold by thousand impressions, or
    aren't known, cost nothing here.
    """
    month = F.trunc("day", "month")
    closes = F.date_add(F.add_months(month, 1), closing_days).cast("timestamp_ntz")
    report = F.struct("reported_at", "impressions")
    grains = (valid_rows(delivery).groupBy(*GRAIN)
              .agg(F.max(F.when(F.col("reported_at") < closes, report)).alias("invoiced"), F.max(report).alias("current")))
    items = (grains.groupBy(month.alias("month"), "order_id", "line_item_id")
             .agg(*[F.coalesce(F.sum(f"{c}.impressions"), F.lit(0)).alias(c) for c in ("invoiced", "current")]))
    # 18 + 19 + 1 digits are all that a decimal holds, so no product is rounded.
    price = (F.col("cost_per_unit_micros").cast("decimal(19,0)") * F.lit(Decimal("0.000000001"))).cast("decimal(19,9)")
    prices = line_items.filter("cost_type = 'CPM'").select("line_item_id", price.alias("price"))

    def amount(count: str):
        return F.coalesce(F.sum(F.col(count).cast("decimal(18,0)") * F.col("price")), F.lit(0)).cast("decimal(37,9)")  # a digit less, so that differences keep all decimals
    return (items.join(prices, "line_item_id", "left").groupBy("month", "order_id")
            .agg(F.sum("invoiced").alias("invoiced_impressions"), F.sum("current").alias("current_impressions"),
                 amount("invoiced").alias("invoiced_amount"), amount("current").alias("current_amount"),
                 F.bool_or(F.col("invoiced") != F.col("current")).alias("changed"))
            .filter("changed")
            .select("month", "order_id", "invoiced_impressions", "current_impressions",
                    F.col("invoiced_amount").cast("decimal(38,9)").alias("invoiced_amount"),
                    (F.col("current_amount") - F.col("invoiced_amount")).cast("decimal(38,9)").alias("adjustment")))
