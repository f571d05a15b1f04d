"""Configuration sheets: loading, gating and previewing hand-kept rows.

Sheet cells are text exactly as typed.  A cell that was never typed is null,
one that was cleared is ''.  Loaders fill the optional cells with '' and
reject a row when a required cell is null, so a rejected row is never lost:
it carries the list of its missing columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.functions.terms import line_item_type
from adcast.functions.text import (blank, digits_to_long, remove_spaces, status_actionable,
                                   status_pending, trimmed_digits_to_long)
from adcast.functions.timeparse import day_first_timestamp, wall_clock, whole_days_between
from adcast.sources.tables import EVENT_SHEET_COLUMNS, REGULAR_SHEET_COLUMNS

ORDER_REQUIRED = ("status", "order_name", "advertiser_name", "salesperson_name",
                  "trafficker_name")
ORDER_OPTIONAL = ("order_id", "advertiser_id", "salesperson_id", "trafficker_id", "order_url",
                  "comments", "update_date")
REGULAR_OPTIONAL = ("update_date", "comments", "line_item_url", "segmento", "ad_type",
                    "line_item_id", "order_id", "ad_unit", "preset", "creative_ids",
                    "ad_unit_exclude", "geography_exclude")
EVENT_OPTIONAL = ("update_date", "comments", "line_item_url", "boletin", "jornada", "visitante",
                  "dia", "ad_type", "line_item_id", "line_item_name", "creative_ids",
                  "geography_exclude", "contracted_units")


def fill_and_require(sheet: DataFrame, columns: Sequence[str],
                     optional: Sequence[str]) -> DataFrame:
    """Fill optional cells with '' and flag rows missing a required cell.

    Adds ``missing`` (the required columns that are null, in sheet order)
    and ``accepted``.
    """
    required = [c for c in columns if c not in optional]
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda m: m.isNotNull())
    return (sheet.withColumn("missing", missing)
            .na.fill("", list(optional))
            .withColumn("accepted", F.size("missing") == 0))


def load_order_sheet(sheet: DataFrame) -> DataFrame:
    return fill_and_require(sheet, ORDER_REQUIRED + ORDER_OPTIONAL, ORDER_OPTIONAL)


def _with_flight(df: DataFrame) -> DataFrame:
    return (df.withColumn("start_ts", day_first_timestamp("start_date", "start_time"))
            .withColumn("end_ts", day_first_timestamp("end_date", "end_time"))
            .withColumn("line_item_type", line_item_type("line_item_type")))


def load_regular_sheet(sheet: DataFrame) -> DataFrame:
    """Accepted flag, flight timestamps, comma-free goal and typed line-item type."""
    loaded = fill_and_require(sheet, REGULAR_SHEET_COLUMNS, REGULAR_OPTIONAL)
    return _with_flight(loaded).withColumn("goal", F.replace(F.col("goal"), F.lit(","), F.lit("")))


def load_event_sheet(sheet: DataFrame) -> DataFrame:
    """Accepted flag, flight timestamps and typed line-item type of event rows."""
    return _with_flight(fill_and_require(sheet, EVENT_SHEET_COLUMNS, EVENT_OPTIONAL))


def normalize_order_names(c: str = "order_name"):
    """Order names as the ad server keeps them: spaces to '_', no apostrophes, upper case."""
    return F.upper(F.translate(F.col(c), " '", "_"))


def pending_preview(orders: DataFrame, regular: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of the three sheets that still need attention (status not OK or IGNORE)."""
    parts = [
        orders.select(F.lit("orders").alias("sheet"), "row_no", "status", "order_name",
                      F.lit(None).cast("string").alias("line_item_name")),
        regular.select(F.lit("regular").alias("sheet"), "row_no", "status", "order_name",
                       "line_item_name"),
        events.select(F.lit("events").alias("sheet"), "row_no", "status", "order_name",
                      "line_item_name"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(status_pending("status"))


# Columns of the single-sheet preview of event rows, in display order.
PREVIEW_COLUMNS = ("status", "update_date", "order_name", "start_date", "start_time", "end_date",
                   "end_time", "goal", "cpm", "ad_unit", "geography", "geography_exclude",
                   "devices")


def pending_rows(sheet: DataFrame, columns: tuple[str, ...] = PREVIEW_COLUMNS) -> DataFrame:
    """One sheet's rows still needing attention, projected to ``columns`` plus row_no."""
    return sheet.filter(status_pending("status")).select("row_no", *columns)


def plan_line_item_changes(sheet: DataFrame) -> DataFrame:
    """CREATE or UPDATE for each actionable line-item row, by whether it has an id."""
    return (sheet.filter(status_actionable("status"))
            .select("row_no",
                    F.when(blank("line_item_id"), F.lit("CREATE")).otherwise(F.lit("UPDATE"))
                    .alias("action"),
                    trimmed_digits_to_long("line_item_id").alias("line_item_id")))


def due_rows(loaded: DataFrame, sheet_name: str, as_of: dt.datetime,
             lead_days: int) -> DataFrame:
    """Whole days to start and whether an actionable row is due within lead_days."""
    days = whole_days_between(wall_clock(as_of), F.col("start_ts"))
    return (loaded.filter(F.col("accepted") & F.col("start_ts").isNotNull()
                          & status_actionable("status"))
            .select(F.lit(sheet_name).alias("sheet"), "row_no", days.alias("days_to_start"),
                    (days <= lead_days).alias("due")))


def creative_links(sheet: DataFrame, sheet_name: str) -> DataFrame:
    """One link per listed creative id of each actionable row, in order, repeats kept."""
    rows = sheet.filter(status_actionable("status") & ~blank("creative_ids"))
    tokens = F.split(remove_spaces("creative_ids"), ",", -1)
    exploded = rows.select("row_no", digits_to_long("line_item_id").alias("line_item_id"),
                           F.posexplode(tokens).alias("pos", "token"))
    return exploded.select(
        F.lit(sheet_name).alias("sheet"), "row_no", (F.col("pos") + 1).cast("int").alias("pos"),
        "line_item_id", digits_to_long("token").alias("creative_id"),
        F.when(digits_to_long("token").isNull(), F.lit("BAD_CREATIVE_ID")).alias("error"))
