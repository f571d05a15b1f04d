"""Data-quality audits of delivery and the ad-server tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.functions.text import cut_date, trim_ws
from adcast.operators.settle import GRAIN


def delivery_restatements(raw: DataFrame) -> DataFrame:
    """Grains whose count was reported more than once with different values.

    Exact repeats collapse first; what remains per grain are distinct
    (count, report time) versions.
    """
    # The distinct runs as a partial aggregate before its shuffle, so a large
    # group of identical copies collapses inside each task first.
    versions = raw.dropDuplicates()
    return (versions.groupBy(*GRAIN)
            .agg(F.count("*").alias("versions"),
                 F.min(F.struct("reported_at", "impressions")).alias("_first"),
                 F.max(F.struct("reported_at", "impressions")).alias("_last"))
            .filter(F.col("versions") >= 2)
            .select("day", "line_item_id", "creative_id", "ad_unit_id", "device_category_id",
                    "location_id", "order_id", "versions",
                    F.col("_first.impressions").alias("first_impressions"),
                    F.col("_last.impressions").alias("last_impressions"),
                    F.col("_first.reported_at").alias("first_reported"),
                    F.col("_last.reported_at").alias("last_reported")))


def orphan_delivery_keys(raw: DataFrame, orders: DataFrame, line_items: DataFrame,
                         creatives: DataFrame, ad_unit_export: DataFrame,
                         geo_places: DataFrame) -> DataFrame:
    """Delivery rows pointing at ids the ad-server tables or dimensions do not know.

    Distinct rows are first reduced to their key combination with a row count
    and impression sum, so each lookup joins a table far smaller than the facts.
    """
    key_cols = ["order_id", "line_item_id", "creative_id", "ad_unit_id", "location_id"]
    # Copies collapse in the distinct's map-side partial aggregate; the
    # grouping then combines map-side again before its own shuffle.
    keys = (raw.dropDuplicates()
            .groupBy(*key_cols)
            .agg(F.count("*").alias("rows"), F.sum("impressions").alias("impressions")))
    known_orders = orders.select("order_id", F.lit(True).alias("_order_known"))
    owners = line_items.select("line_item_id", F.col("order_id").alias("_owner"))
    known_creatives = creatives.select("creative_id", F.lit(True).alias("_creative_known"))
    units = (ad_unit_export.select(F.col("ad_unit_code").try_cast("long").alias("ad_unit_id"))
             .filter(F.col("ad_unit_id").isNotNull()).distinct()
             .withColumn("_unit_known", F.lit(True)))
    places = (geo_places.select("location_id").distinct()
              .withColumn("_place_known", F.lit(True)))
    checked = (keys.join(known_orders, "order_id", "left")
               .join(owners, "line_item_id", "left")
               .join(known_creatives, "creative_id", "left")
               .join(units, "ad_unit_id", "left")
               .join(places, "location_id", "left"))
    def problem(cond, name, id_col):
        return F.when(cond, F.struct(F.lit(name).alias("problem"), F.col(id_col).alias("id")))

    problems = F.array(
        problem(F.col("_order_known").isNull(), "ORDER", "order_id"),
        problem(F.col("_owner").isNull(), "LINE_ITEM", "line_item_id"),
        problem(F.col("_owner").isNotNull() & (F.col("_owner") != F.col("order_id")),
                "ORDER_MISMATCH", "line_item_id"),
        problem(F.col("_creative_known").isNull(), "CREATIVE", "creative_id"),
        problem(F.col("_unit_known").isNull(), "AD_UNIT", "ad_unit_id"),
        problem(F.col("location_id").isNotNull() & F.col("_place_known").isNull(),
                "LOCATION", "location_id"),
    )
    return (checked.select(F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"),
                           "rows", "impressions")
            .groupBy(F.col("p.problem").alias("problem"), F.col("p.id").alias("id"))
            .agg(F.sum("rows").alias("rows"), F.sum("impressions").alias("impressions")))


def ambiguous_order_names(orders: DataFrame) -> DataFrame:
    """Trimmed order names held by two or more orders; lookups take the lowest id."""
    pairs = orders.select(trim_ws("order_name").alias("order_name"), "order_id").distinct()
    return (pairs.groupBy("order_name")
            .agg(F.count("*").alias("orders"),
                 F.min("order_id").alias("chosen_order_id"),
                 F.array_sort(F.collect_list("order_id")).alias("order_ids"))
            .filter(F.col("orders") >= 2))


def first_catalog_rows(catalog_tabs: DataFrame, tab: str, key: list[str]) -> DataFrame:
    """The lowest-row_no row of a catalog tab per key; rows with a null key part dropped."""
    rows = catalog_tabs.filter(F.col("tab") == tab)
    for k in key:
        rows = rows.filter(F.col(k).isNotNull())
    first = rows.groupBy(*key).agg(F.min("row_no").alias("row_no"))
    return rows.join(first, [*key, "row_no"], "left_semi").dropDuplicates([*key])


def stale_catalog_rows(catalog_tabs: DataFrame, delivery: DataFrame, as_of: dt.date,
                       quiet_days: int = 30) -> DataFrame:
    """Catalog line items that ended before as_of and stayed quiet for quiet_days."""
    rows = first_catalog_rows(catalog_tabs, "LineItems", ["line_item_id"])
    ended = rows.select("line_item_id", "line_item_end_date").filter(
        F.col("line_item_end_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & (F.try_to_date("line_item_end_date", "yyyy-MM-dd") < F.lit(as_of)))
    last = (delivery.filter(F.col("day") <= F.lit(as_of))
            .groupBy("line_item_id").agg(F.max("day").alias("last_day")))
    quiet_from = as_of - dt.timedelta(days=quiet_days)
    return (ended.join(last, "line_item_id", "left")
            .filter(F.col("last_day").isNull() | (F.col("last_day") < F.lit(quiet_from)))
            .select("line_item_id", "line_item_end_date", "last_day"))


def catalog_drift(catalog_tabs: DataFrame, line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalog line-item fields that no longer match the ad server."""
    rows = first_catalog_rows(catalog_tabs, "LineItems", ["line_item_id"])
    server = (line_items.select(
        "line_item_id", "order_id", "line_item_name",
        cut_date("line_item_start").alias("s_start"),
        cut_date("line_item_end").alias("s_end"),
        F.coalesce("goal_quantity", F.lit("0")).alias("s_goal"),
        F.lit(True).alias("_known"))
        .join(orders.select("order_id", F.col("order_name").alias("s_order_name")),
              "order_id", "left")
        .drop("order_id")
        .withColumnRenamed("line_item_name", "s_line_item_name"))
    fields = [("order_name", "order_name", "s_order_name"),
              ("line_item_name", "line_item_name", "s_line_item_name"),
              ("line_item_start_date", "line_item_start_date", "s_start"),
              ("line_item_end_date", "line_item_end_date", "s_end"),
              ("line_item_goal_quantity", "line_item_goal_quantity", "s_goal")]
    joined = rows.join(server, "line_item_id", "left")
    diffs = F.array(*[
        F.when(F.col("_known") & ~F.col(cat).eqNullSafe(F.col(srv)),
               F.struct(F.lit(name).alias("field"), F.col(cat).alias("catalog_value"),
                        F.col(srv).alias("server_value")))
        for name, cat, srv in fields])
    missing = F.array(F.struct(F.lit("MISSING").alias("field"),
                               F.lit(None).cast("string").alias("catalog_value"),
                               F.lit(None).cast("string").alias("server_value")))
    return (joined.select("line_item_id", F.explode(
        F.when(F.col("_known").isNull(), missing)
        .otherwise(F.filter(diffs, lambda d: d.isNotNull()))).alias("d"))
        .select("line_item_id", "d.field", "d.catalog_value", "d.server_value"))
