"""Reports over settled delivery.

Every operator takes the settled fact table (see :mod:`adcast.operators.settle`)
and aggregates before it joins: facts are first reduced to the grain of the
answer (map-side partial aggregation), and only then meet the ad-server
tables.  Growing tables and dimensions are joined without broadcast hints, so adaptive
execution broadcasts a side only after measuring it under its threshold and
otherwise keeps a sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.text import cut_date, iso_date, digits_to_long


def in_range(start: dt.date | None, end: dt.date | None):
    """Whether ``day`` is in [start, end]; a null bound leaves that side open."""
    cond = F.col("day").isNotNull()
    if start is not None:
        cond = cond & (F.col("day") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("day") <= F.lit(end))
    return cond


def month_of(c: str = "day"):
    return F.trunc(F.col(c), "month").alias("month")


def report(facts: DataFrame, dimensions: list[str], metrics: list[str],
           start: dt.date | None = None, end: dt.date | None = None,
           attributes: list[tuple[DataFrame, str]] = (), where=None) -> DataFrame:
    """Metrics summed by dimensions over an inclusive day range, with attributes.

    ``attributes`` pairs a lookup table with its key, joined left after the
    aggregate so lookups meet one row per group; ``where`` is an optional
    filter applied before aggregating.
    """
    rows = facts.filter(in_range(start, end))
    if where is not None:
        rows = rows.filter(where)
    out = rows.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in metrics])
    for table, key in attributes:
        out = out.join(table, key, "left")
    return out


def delivery_report(settled: DataFrame, orders: DataFrame, line_items: DataFrame,
                    creatives: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Impressions by order, line item and creative over [start, end], with names."""
    totals = (settled.filter(in_range(start, end))
              .groupBy("order_id", "line_item_id", "creative_id")
              .agg(F.sum("impressions").alias("impressions")))
    return (totals
            .join(orders.select("order_id", "order_name"), "order_id", "left")
            .join(line_items.select("line_item_id", "line_item_name"), "line_item_id", "left")
            .join(creatives.select("creative_id", "creative_name"), "creative_id", "left")
            .select("order_id", "line_item_id", "creative_id", "order_name",
                    "line_item_name", "creative_name", "impressions"))


def active_entities(settled: DataFrame, as_of: dt.date, days: int = 8) -> DataFrame:
    """Order, line item and creative triples that delivered in [as_of - days, as_of]."""
    start = as_of - dt.timedelta(days=days)
    return (settled.filter(in_range(start, as_of))
            .groupBy("order_id", "line_item_id", "creative_id")
            .agg(F.sum("impressions").alias("impressions_in_window")))


def channel_names(ad_unit_export: DataFrame) -> DataFrame:
    """Channel name per ad-unit id: the last path segment without its '(id)'.

    The export is a fixed-size dimension; when a code repeats, the row latest
    in the export wins.
    """
    from adcast.sources.tables import file_position
    named = ad_unit_export.select(
        F.col("ad_unit_code").try_cast("long").alias("ad_unit_id"),
        F.trim(F.substring_index(F.substring_index("ad_unit", "»", -1), "(", 1)).alias("channel"),
        file_position(ad_unit_export).alias("_pos"))
    return (named.filter(F.col("ad_unit_id").isNotNull())
            .groupBy("ad_unit_id").agg(F.max_by("channel", "_pos").alias("channel")))


def daily_delivery_by_channel(settled: DataFrame, ad_unit_export: DataFrame) -> DataFrame:
    """Daily impressions and distinct line items per channel, with its name."""
    per_line_item = (settled.groupBy("day", "ad_unit_id", "line_item_id")
                     .agg(F.sum("impressions").alias("impressions")))
    daily = (per_line_item.groupBy("day", "ad_unit_id")
             .agg(F.sum("impressions").alias("impressions"),
                  F.count("*").alias("line_items")))
    return (daily.join(channel_names(ad_unit_export), "ad_unit_id", "left")
            .select("day", "ad_unit_id", "channel", "impressions", "line_items"))


def state_of_place(geo_places: DataFrame) -> DataFrame:
    """location_id -> state id: states map to themselves, cities to their parent."""
    places = geo_places.dropDuplicates(["location_id"])
    return places.select(
        "location_id",
        F.when(F.col("location_type") == "STATE", F.col("location_id"))
        .when(F.col("location_type") == "CITY", F.col("canonical_parent_id"))
        .alias("state_id"))


def delivery_by_state_device(settled: DataFrame, geo_places: DataFrame,
                             start: dt.date, end: dt.date) -> DataFrame:
    """Impressions by state and device over [start, end]; cities counted in their state."""
    by_place = (settled.filter(in_range(start, end))
                .groupBy("location_id", "device_category_id")
                .agg(F.sum("impressions").alias("impressions")))
    places = geo_places.dropDuplicates(["location_id"])
    names = places.select(F.col("location_id").alias("state_id"),
                          F.col("display_name").alias("state_name"))
    by_state = (by_place.join(state_of_place(geo_places), "location_id", "left")
                .groupBy("state_id", "device_category_id")
                .agg(F.sum("impressions").alias("impressions")))
    # The grouped result has at most (places + 1) x devices rows, a bound set by
    # the fixed place dimension, so the grand total is a window over a small set.
    total = F.sum("impressions").over(Window.partitionBy())
    return (by_state.join(names, "state_id", "left")
            .select("state_id", "state_name", "device_category_id", "impressions",
                    F.try_divide(F.col("impressions").cast("double"), total).alias("share")))


def top_channels_by_month(settled: DataFrame, k: int = 5) -> DataFrame:
    """The k ad units with most impressions per month, ties by lower id."""
    monthly = (settled.groupBy(month_of(), "ad_unit_id")
               .agg(F.sum("impressions").alias("impressions")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(
        F.desc("impressions"), F.asc("ad_unit_id")))
    return (monthly.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("month", "rank", "ad_unit_id", "impressions"))


def advertiser_share_by_channel(settled: DataFrame, orders: DataFrame) -> DataFrame:
    """Each advertiser's share of a channel's monthly impressions."""
    per_order = (settled.groupBy(month_of(), "ad_unit_id", "order_id")
                 .agg(F.sum("impressions").alias("impressions")))
    grouped = (per_order.join(orders.select("order_id", "advertiser_id"), "order_id")
               .groupBy("month", "ad_unit_id", "advertiser_id")
               .agg(F.sum("impressions").alias("impressions")))
    total = F.sum("impressions").over(Window.partitionBy("month", "ad_unit_id"))
    return grouped.select("month", "ad_unit_id", "advertiser_id", "impressions",
                          F.try_divide(F.col("impressions").cast("double"), total).alias("share"))


def creative_share_by_line_item(settled: DataFrame, creatives: DataFrame) -> DataFrame:
    """How each line item's impressions split across its creatives."""
    pairs = (settled.groupBy("line_item_id", "creative_id")
             .agg(F.sum("impressions").alias("impressions")))
    total = F.sum("impressions").over(Window.partitionBy("line_item_id"))
    return (pairs.join(creatives.select("creative_id", "creative_name"), "creative_id", "left")
            .select("line_item_id", "creative_id", "creative_name", "impressions",
                    F.try_divide(F.col("impressions").cast("double"), total).alias("share")))


def order_delivery_totals(settled: DataFrame, orders: DataFrame, line_items: DataFrame,
                          directory: DataFrame) -> DataFrame:
    """Lifetime impressions, active days, line items and revenue per order."""
    daily = (settled.groupBy("order_id", "line_item_id", "day")
             .agg(F.sum("impressions").alias("impressions")))
    per_line_item = (daily.groupBy("order_id", "line_item_id")
                     .agg(F.sum("impressions").alias("impressions")))
    prices = line_items.select(
        "line_item_id",
        F.when(F.col("cost_type") == "CPM", F.col("cost_per_unit_micros")).alias("cpm_micros"))
    revenue = F.coalesce(F.col("impressions") / 1000.0 * F.col("cpm_micros") / 1_000_000.0,
                         F.lit(0.0))
    by_order = (per_line_item.join(prices, "line_item_id", "left")
                .groupBy("order_id")
                .agg(F.sum("impressions").alias("impressions"),
                     F.count("*").alias("line_items"),
                     F.sum(revenue).alias("revenue")))
    days = (daily.select("order_id", "day").distinct()
            .groupBy("order_id").agg(F.count("*").alias("active_days")))
    advertisers = directory.select(F.col("party_id").alias("advertiser_id"),
                                   F.col("name").alias("advertiser_name"))
    return (orders.select("order_id", "order_name", "advertiser_id")
            .join(by_order, "order_id", "left")
            .join(days, "order_id", "left")
            .join(advertisers, "advertiser_id", "left")
            .select("order_id", "order_name", "advertiser_id", "advertiser_name",
                    F.coalesce("impressions", F.lit(0)).alias("impressions"),
                    F.coalesce("active_days", F.lit(0)).alias("active_days"),
                    F.coalesce("line_items", F.lit(0)).alias("line_items"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def revenue_by_month(settled: DataFrame, orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Booked CPM revenue and impressions per advertiser and month.

    Facts are reduced to (month, order, line item) before meeting the order
    and line-item tables; line items of other cost types add impressions
    but no revenue, and facts of unknown orders are left out.
    """
    per_item = (settled.groupBy(month_of(), "order_id", "line_item_id")
                .agg(F.sum("impressions").alias("impressions")))
    prices = line_items.select(
        "line_item_id",
        F.when(F.col("cost_type") == "CPM", F.col("cost_per_unit_micros")).alias("cpm_micros"))
    revenue = F.coalesce(F.col("impressions") / 1000.0 * F.col("cpm_micros") / 1_000_000.0,
                         F.lit(0.0))
    return (per_item.join(orders.select("order_id", "advertiser_id"), "order_id")
            .join(prices, "line_item_id", "left")
            .groupBy("month", "advertiser_id")
            .agg(F.sum("impressions").alias("impressions"), F.sum(revenue).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def flight_dates(line_items: DataFrame) -> DataFrame:
    """Flight start and end dates of each line item; null end for 'Unlimited'."""
    return line_items.select(
        "line_item_id", "order_id",
        iso_date(cut_date("line_item_start")).alias("start_date"),
        iso_date(cut_date("line_item_end")).alias("end_date"))


def line_item_pacing(settled: DataFrame, line_items: DataFrame, as_of: dt.date) -> DataFrame:
    """Delivery to date against booked goal and elapsed share of the flight."""
    delivered = (settled.filter(F.col("day") <= F.lit(as_of))
                 .groupBy("line_item_id").agg(F.sum("impressions").alias("delivered")))
    flights = line_items.select(
        "line_item_id", "order_id",
        digits_to_long("goal_quantity").alias("goal"),
        iso_date(cut_date("line_item_start")).alias("start_date"),
        iso_date(cut_date("line_item_end")).alias("end_date"))
    run = F.datediff(F.least(F.lit(as_of), F.col("end_date")), F.col("start_date")) + 1
    span = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    elapsed = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(run.cast("double"), span)))
    return (flights.join(delivered, "line_item_id", "left")
            .withColumn("delivered", F.coalesce("delivered", F.lit(0)))
            .withColumn("elapsed", F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(), elapsed))
            .select("line_item_id", "order_id", "delivered", "goal", "start_date", "end_date",
                    "elapsed",
                    F.try_divide(F.col("delivered").cast("double"),
                                 F.col("goal") * F.col("elapsed")).alias("pacing")))


def flight_violations(settled: DataFrame, line_items: DataFrame) -> DataFrame:
    """Delivery on days before a line item's flight starts or after it ends."""
    daily = (settled.groupBy("line_item_id", "day")
             .agg(F.sum("impressions").alias("impressions")))
    flights = flight_dates(line_items).drop("order_id")
    before = F.col("day") < F.col("start_date")
    after = F.col("end_date").isNotNull() & (F.col("day") > F.col("end_date"))
    return (daily.join(flights, "line_item_id")
            .filter(before | after)
            .groupBy("line_item_id")
            .agg(F.count(F.when(before, 1)).alias("days_before"),
                 F.count(F.when(after, 1)).alias("days_after"),
                 F.sum("impressions").alias("impressions")))


def off_target_delivery(settled: DataFrame, line_items: DataFrame,
                        geo_places: DataFrame) -> DataFrame:
    """Delivery outside the line item's channel, device or place targeting."""
    cells = (settled.groupBy("line_item_id", "ad_unit_id", "device_category_id", "location_id")
             .agg(F.sum("impressions").alias("impressions"), F.count("*").alias("rows")))
    parents = geo_places.dropDuplicates(["location_id"]).select(
        "location_id", F.col("canonical_parent_id").alias("parent_id"))
    targets = line_items.select("line_item_id", "targeted_ad_unit_ids", "device_category_ids",
                                "location_ids")
    off_channel = ~F.coalesce(F.array_contains("targeted_ad_unit_ids", F.col("ad_unit_id")),
                              F.lit(False))
    off_device = ~F.coalesce(F.array_contains("device_category_ids", F.col("device_category_id")),
                             F.lit(False))
    in_place = (F.coalesce(F.array_contains("location_ids", F.col("location_id")), F.lit(False))
                | F.coalesce(F.array_contains("location_ids", F.col("parent_id")), F.lit(False)))
    off_place = (F.size("location_ids") > 0) & (F.col("location_id").isNull() | ~in_place)
    flagged = (cells.join(parents, "location_id", "left")
               .join(targets, "line_item_id")
               .select("line_item_id", "impressions", "rows",
                       off_channel.alias("c"), off_device.alias("d"), off_place.alias("p")))
    return (flagged.groupBy("line_item_id")
            .agg(F.sum(F.when(F.col("c"), F.col("impressions")).otherwise(0)).alias("off_channel_impressions"),
                 F.sum(F.when(F.col("d"), F.col("impressions")).otherwise(0)).alias("off_device_impressions"),
                 F.sum(F.when(F.col("p"), F.col("impressions")).otherwise(0)).alias("off_place_impressions"),
                 F.sum("impressions").alias("total_impressions"),
                 F.max(F.col("c") | F.col("d") | F.col("p")).alias("_any"))
            .filter("_any").drop("_any"))


def late_delivery_rows(settled: DataFrame, lag_days: int = 3) -> DataFrame:
    """Per day: settled rows, those reported more than lag_days after the day closed."""
    day_start = F.col("day").cast("timestamp_ntz")
    late = F.col("reported_at") > day_start + F.make_dt_interval(F.lit(1 + lag_days))
    return (settled.groupBy("day")
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.sum(F.when(late, F.col("impressions")).otherwise(0)).alias("late_impressions"),
                 F.max(F.timestamp_diff("HOUR", day_start, F.col("reported_at"))).alias("max_lag_hours")))
