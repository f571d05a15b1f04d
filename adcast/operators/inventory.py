"""What targeting can yield, and how much of each channel is sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.text import cut_date, digits_to_long, iso_date, is_digits
from adcast.operators.hierarchy import ancestor_pairs
from adcast.operators.payloads import listed_ids
from adcast.session import checkpointed

# --------------------------------------------------------------------------
# booking feasibility

ANYWHERE = "any"


def _value(id_column: str) -> Column:
    """An id as text; 'none' where it is unknown."""
    return F.coalesce(F.col(id_column).cast("string"), F.lit("none"))


def _admitted(wanted: DataFrame, values: DataFrame, ancestors: DataFrame | None) -> DataFrame:
    """The ``value``s that each ``key`` (a pair of targeted and excluded ids) admits.

    A value stands for itself, for all ids above it and for 'any', which an
    empty list of targets asks for.
    """
    names = values.select("value", F.explode(F.array("value", F.lit(ANYWHERE))).alias("id"))
    if ancestors is not None:
        above = ancestors.filter("level > 0").select(_value("node_id").alias("value"), _value("ancestor_id").alias("id"))
        names = names.unionByName(values.join(above, "value"))

    def listed(ids: Column) -> DataFrame:
        return (wanted.select("key", F.explode(F.transform(ids, lambda i: i.cast("string"))).alias("id"))
                .join(names, "id").select("key", "value").distinct())
    targets = F.when(F.size("key.targeted") == 0, F.array(F.lit(ANYWHERE))).otherwise(F.col("key.targeted").cast("array<string>"))
    return listed(targets).join(listed(F.col("key.excluded")), ["key", "value"], "left_anti")


def booking_feasibility(records: DataFrame, settled: DataFrame, units: DataFrame, places: DataFrame, last_day: dt.date,
                        history_days: int = 28) -> DataFrame:
    """How much of each record's goal past delivery that fits its targeting would cover.

    ``units`` and ``places`` are trees (``node_id``, ``parent_id``); a listed node
    covers all below it.  Delivery is first reduced to one row per ad unit, device
    and place.  Then one dimension after the other is summed over what a targeting
    admits, once for each different list, so records with equal lists share the work.
    """
    ids = listed_ids("targeting")

    def lists(name: str) -> Column:
        return F.struct(*[F.array_sort(F.array_distinct(ids[n])).alias(a) for n, a in ((name, "targeted"), (f"not_{name}", "excluded"))])
    # Read once for each dimension, so it is worked out beforehand.
    wanted = checkpointed(records.select(
        "sheet", "row_no", "startDateTime", "endDateTime", "lineItemType", "primaryGoal",
        lists("ad_units").alias("unit_key"), lists("devices").alias("device_key"), lists("places").alias("place_key")))
    first_day = last_day - dt.timedelta(days=history_days - 1)
    left = checkpointed(settled.filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
                        .groupBy(_value("ad_unit_id").alias("unit"), _value("device_category_id").alias("device"),
                                 _value("location_id").alias("place"))
                        .agg(F.sum("impressions").alias("impressions")))
    keys: list[str] = []
    for part, tree in (("unit", units), ("device", None), ("place", places)):
        key = f"{part}_key"
        admitted = _admitted(wanted.select(F.col(key).alias("key")).distinct(), left.select(F.col(part).alias("value")).distinct(),
                             ancestor_pairs(tree) if tree is not None else None)
        asked = wanted.select(*keys, key).distinct().join(admitted.withColumnsRenamed({"key": key, "value": part}), key)
        rest = [c for c in left.columns if c not in (*keys, part, "impressions")]
        left = left.join(asked, [*keys, part]).groupBy(*keys, key, *rest).agg(F.sum("impressions").alias("impressions"))
        keys.append(key)
    date = {end: F.make_date(F.col(f"{end}.date.year"), F.col(f"{end}.date.month"), F.col(f"{end}.date.day")) for end in ("startDateTime", "endDateTime")}
    flight = F.greatest(F.datediff(date["endDateTime"], date["startDateTime"]) + 1, F.lit(0)).cast("long")
    required = F.when(F.col("lineItemType") != "SPONSORSHIP", F.col("primaryGoal.units") * F.when(
        F.col("primaryGoal.goalType") == "DAILY", F.col("flight_days")).otherwise(1))
    return (wanted.join(left, keys, "left").withColumn("flight_days", flight)
            .select("sheet", "row_no", "flight_days",
                    (F.coalesce("impressions", F.lit(0)) / F.lit(float(history_days)) * F.col("flight_days")).alias("available"),
                    required.alias("required"))
            .withColumn("coverage", F.try_divide("available", F.col("required").cast("double"))))


# --------------------------------------------------------------------------
# sell-through

def channel_sell_through(forecast: DataFrame, line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each channel's forecast per day, and what approved line items have booked of it.

    ``forecast`` has ``ad_unit_id``, ``day`` and ``predicted``.  A goal counts in equal
    parts for each day of its flight and each targeted channel.  A booking adds to its
    channel on its first day and is taken off after its last; running sums give every
    day's bookings, so no flight is spread out to its days.
    """
    approved = line_items.join(orders.filter(F.col("status") == "APPROVED").select("order_id"), "order_id", "left_semi")
    start, end = iso_date(cut_date("line_item_start")), iso_date(cut_date("line_item_end"))
    units = F.array_distinct("targeted_ad_unit_ids")
    sponsored = is_digits(F.coalesce("sponsorship_goal_pct", F.lit("")))
    daily = F.when(~sponsored, F.try_divide(digits_to_long("goal_quantity").cast("double"), (F.datediff("end", "start") + 1) * F.size(units)))
    bookings = (approved.withColumns({"start": start, "end": end})
                .filter(F.col("start").isNotNull() & (F.col("end").isNull() & (F.col("line_item_end") == "Unlimited") | (F.col("end") >= F.col("start"))))
                .select(F.explode(units).alias("ad_unit_id"), "start", F.date_add("end", 1).alias("after"),
                        F.coalesce(daily, F.lit(0.0)).alias("booked"),
                        F.when(sponsored, F.col("sponsorship_goal_pct").try_cast("long")).otherwise(0).alias("sponsored_pct"))
                .filter("booked > 0 or sponsored_pct > 0"))
    steps = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("after").alias("day"), F.lit(-1).alias("sign")))
    changes = (bookings.select("*", F.explode(steps).alias("s")).filter("s.day is not null").groupBy("ad_unit_id", "s.day")
               .agg(F.sum(F.col("booked") * F.col("s.sign")).alias("booked"), F.sum(F.col("sponsored_pct") * F.col("s.sign")).alias("sponsored_pct"),
                    F.sum(F.when(F.col("booked") > 0, F.col("s.sign")).otherwise(0)).alias("goals")))
    none = F.lit(None)
    so_far = Window.partitionBy("ad_unit_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = (changes.join(forecast.select("ad_unit_id").distinct(), "ad_unit_id", "left_semi").withColumn("forecast", none.cast("double"))
               .unionByName(forecast.select("ad_unit_id", "day", none.cast("double").alias("booked"), none.cast("long").alias("sponsored_pct"),
                                            none.cast("long").alias("goals"), F.col("predicted").alias("forecast")))
               .select("ad_unit_id", "day", "forecast", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
                                                          for c in ("booked", "sponsored_pct", "goals")]))
    # Where no goal runs, nothing is left of rounding.
    booked = F.when(F.col("goals") > 0, F.col("booked")).otherwise(0.0)
    return (running.filter(F.col("forecast").isNotNull()).withColumn("booked", booked)
            .select("ad_unit_id", "day", "forecast", "booked", "sponsored_pct",
                    (F.try_divide("booked", "forecast") + F.col("sponsored_pct") / 100).alias("sell_through")))
