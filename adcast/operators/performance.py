"""How orders do from period to period, and how evenly a line item's creatives rotate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.periods import NAMED_RANGES, named_range


def order_performance_by_period(settled: DataFrame, as_of: dt.date, names: Sequence[str] = NAMED_RANGES) -> DataFrame:
    """Each order's impressions in the named date ranges, beside the period before.

    The ranges overlap, so all their sums come from one pass over the days that
    any of them covers; no row is copied for each range.
    """
    ranges = {n: (named_range(n, as_of), named_range(n, as_of, 1)) for n in names}
    days = [d for pair in ranges.values() for r in pair for d in r]
    day, sums = F.col("day"), []
    for n, (current, previous) in ranges.items():
        now, before = (day.between(F.lit(a), F.lit(b)) for a, b in (current, previous))
        sums += [F.sum(F.when(now, F.col("impressions"))).alias(f"{n}_now"), F.sum(F.when(before, F.col("impressions"))).alias(f"{n}_before")]
    totals = settled.filter(day.between(F.lit(min(days)), F.lit(max(days)))).groupBy("order_id").agg(*sums)
    rows = F.array(*[F.struct(F.lit(n).alias("range"), F.lit(current[0]).alias("start_day"), F.lit(current[1]).alias("end_day"),
                              F.col(f"{n}_now").alias("now"), F.col(f"{n}_before").alias("before"))
                     for n, (current, _) in ranges.items()])
    now, before = F.coalesce("r.now", F.lit(0)), F.coalesce("r.before", F.lit(0))
    # A sum is null only where no row falls into its days.
    return (totals.select("order_id", F.explode(rows).alias("r")).filter("r.now is not null or r.before is not null")
            .select("r.range", "order_id", "r.start_day", "r.end_day", now.alias("impressions"), before.alias("previous_impressions"),
                    (F.try_divide(now.cast("double"), before) - 1).alias("change")))


def creative_rotation_skew(settled: DataFrame, min_skew: float = 0.3) -> DataFrame:
    """Line items whose creatives deliver far from an even rotation.

    A creative is in rotation from its first to its last day of delivery.  Each
    day's impressions are due in equal parts to the creatives in rotation then.
    Running sums over a line item's days tell how many those are and what they are
    due since its start, so a creative's due share is the difference between two
    days, and no interval is spread out to its days.
    """
    daily = settled.groupBy("line_item_id", "creative_id", "day").agg(F.sum("impressions").alias("impressions"))
    creatives = daily.groupBy("line_item_id", "creative_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("impressions").alias("actual"))
    edges = creatives.select("line_item_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("joins"), F.lit(0).alias("leaves")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("joins"), F.lit(1).alias("leaves")))).alias("e"))
    days = (daily.select("line_item_id", "day", "impressions", F.lit(0).alias("joins"), F.lit(0).alias("leaves"))
            .unionByName(edges.select("line_item_id", "e.day", F.lit(0).cast("long").alias("impressions"), "e.joins", "e.leaves"))
            .groupBy("line_item_id", "day").agg(*[F.sum(c).alias(c) for c in ("impressions", "joins", "leaves")]))
    so_far = Window.partitionBy("line_item_id").orderBy("day")
    rotating = F.sum(F.col("joins") - F.col("leaves")).over(so_far) + F.col("leaves")  # a creative still counts on its last day
    due = (days.withColumn("part", F.col("impressions") / rotating)
           .select("line_item_id", "day", "part", F.sum("part").over(so_far).alias("due")))
    at_first = due.select("line_item_id", F.col("day").alias("first"), (F.col("due") - F.col("part")).alias("due_before"))
    at_last = due.select("line_item_id", F.col("day").alias("last"), F.col("due").alias("due_then"))
    expected = (creatives.join(at_first, ["line_item_id", "first"]).join(at_last, ["line_item_id", "last"])
                .withColumn("expected", F.col("due_then") - F.col("due_before")))
    over = F.col("actual") - F.col("expected")
    return (expected.groupBy("line_item_id")
            .agg(F.count("*").alias("creatives"), F.sum("actual").alias("impressions"), (F.sum(F.abs(over)) / 2).alias("moved"),
                 # Rounded, so that equal surpluses tie whatever the order of the sums.
                 F.max_by(F.struct("creative_id", "actual", "expected"), F.struct(F.round(over, 6), -F.col("creative_id"))).alias("top"))
            .filter((F.col("creatives") > 1) & (F.col("impressions") > 0))
            .withColumn("skew", F.col("moved") / F.col("impressions")).filter(F.col("skew") >= min_skew)
            .select("line_item_id", "creatives", "impressions", "skew", F.col("top.creative_id").alias("top_creative_id"),
                    F.col("top.actual").alias("top_impressions"), F.col("top.expected").alias("top_expected")))


def campaign_delivery_report(settled: DataFrame, creative_tab: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly delivery by the catalog's short names, with subtotals by segment, campaign and month.

    Delivery is first summed to one row per month, order, line item and creative,
    and only then named and grouped at all four levels.  Pairs that the catalog
    lacks have no names; a missing name is a group of its own on its level.
    """
    names = ["short_campaign_name", "short_segment_name", "short_creative_name"]
    items = (settled.filter(F.col("day") <= F.lit(as_of))
             .groupBy(F.trunc("day", "month").alias("month"), "order_id", "line_item_id", "creative_id")
             .agg(F.sum("impressions").alias("impressions"))
             .join(creative_tab.select("line_item_id", "creative_id", *names), ["line_item_id", "creative_id"], "left"))
    level = (F.when(F.grouping(names[0]) == 1, "TOTAL").when(F.grouping(names[1]) == 1, "CAMPAIGN")
             .when(F.grouping(names[2]) == 1, "SEGMENT").otherwise("CREATIVE"))
    return (items.groupingSets([["month", *names[:k]] for k in range(4)], "month", *names)
            .agg(level.alias("level"), F.sum("impressions").alias("impressions"), F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("line_item_id").alias("line_items"), F.count_distinct("creative_id").alias("creatives"))
            .select("month", "level", *names, "impressions", "orders", "line_items", "creatives"))
