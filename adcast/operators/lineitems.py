"""Line-item rows of the regular and event sheets: checks, gate and records.

:func:`checked_regular` and :func:`checked_events` put every check of a row
side by side (flight, channels, devices, places, order, terms, name), each
computed once as a set-wide join or expression.  The gate then reads the
first failing check in a fixed order, so one bad row never stops the others,
and the record builders read only rows whose checks passed.  All per-row
results are keyed and hash-partitioned by ``row_no``, so joining them back
together reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcast.functions import terms as TM
from adcast.functions.text import blank, digits_to_long, status_actionable
from adcast.functions.timeparse import wall_clock, whole_days_between
from adcast.operators import naming, resolve, sheets


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select("row_no", F.col("ids").alias(f"{name}_ids"),
                     F.col("error").alias(f"{name}_error"))


def _join_all(base: DataFrame, parts: list[DataFrame]) -> DataFrame:
    out = base
    for p in parts:
        out = out.join(p, "row_no", "left")
    return out


def regular_terms(df: DataFrame) -> DataFrame:
    """Typed price, goal, size and delivery rate of regular rows, first failure flagged."""
    width, height = TM.regular_size()
    cpm, goal = TM.regular_cpm(), TM.regular_goal()
    bad = TM.first_error((cpm.isNull(), "BAD_CPM"), (goal.isNull(), "BAD_GOAL"),
                         (width.isNull() | height.isNull(), "BAD_SIZE"))
    return df.select("row_no", cpm.alias("cpm"), goal.alias("goal_units"), width.alias("width"),
                     height.alias("height"), TM.regular_delivery_rate().alias("delivery_rate_type"),
                     TM.line_item_type().alias("line_item_type"), bad.alias("error"))


def event_terms(df: DataFrame) -> DataFrame:
    """Typed price, goal and size of event rows, first failure flagged."""
    width, height = TM.event_size()
    cpm, goal = TM.event_cpm(), TM.event_goal()
    bad = TM.first_error((cpm.isNull(), "BAD_CPM"), (goal.isNull(), "BAD_GOAL"),
                         (width.isNull() | height.isNull(), "BAD_SIZE"))
    return df.select("row_no", cpm.alias("cpm"), goal.alias("goal_units"), width.alias("width"),
                     height.alias("height"), TM.line_item_type().alias("line_item_type"),
                     bad.alias("error"))


def _terms_columns(terms: DataFrame) -> DataFrame:
    rate = [F.col("delivery_rate_type").alias("rate")] if "delivery_rate_type" in terms.columns else []
    return terms.select("row_no", F.col("cpm").alias("cpm_value"), "goal_units", "width", "height",
                        *rate, F.col("error").alias("terms_error"))


def _terms_input(loaded: DataFrame) -> DataFrame:
    return loaded.filter(F.col("cpm").isNotNull() & F.col("goal").isNotNull()
                         & F.col("expected_creatives").isNotNull())


def checked_regular(raw: DataFrame, orders: DataFrame, ad_unit_dim: DataFrame, geo: DataFrame,
                    presets: DataFrame, lone_dash: bool = True,
                    use_given_order_id: bool = True) -> DataFrame:
    """Every regular row with all its check results (loader fill applied).

    ``use_given_order_id=False`` finds every row's order by name, ignoring a
    typed order id (the standalone upload's rule).
    """
    loaded = sheets.load_regular_sheet(raw)
    order_rows = loaded if use_given_order_id else \
        loaded.withColumn("order_id", F.lit(None).cast("string"))
    # The loader already removed the goal's commas; the regular goal rule
    # removes commas and percent signs, so the loaded cell types the same.
    terms_in = loaded
    return _join_all(loaded, [
        _ids(resolve.resolve_channels(loaded, "ad_unit", ad_unit_dim, lone_dash=lone_dash), "ad_unit"),
        _ids(resolve.resolve_channels(loaded, "ad_unit_exclude", ad_unit_dim, lone_dash=lone_dash),
             "ad_unit_exclude"),
        _ids(resolve.resolve_devices(loaded), "device"),
        _ids(resolve.resolve_locations(loaded, "geography", geo), "geo"),
        _ids(resolve.resolve_locations(loaded, "geography_exclude", geo), "geo_exclude"),
        resolve.resolve_order_ids(order_rows, orders).withColumnRenamed("order_id", "resolved_order_id"),
        _terms_columns(regular_terms(_terms_input(terms_in))).drop("line_item_type"),
        resolve.apply_presets(loaded, presets).withColumnRenamed("preset_id", "preset_found")
        .select("row_no", "preset_found", F.col("ad_unit_ids").alias("preset_ad_unit_ids"),
                F.col("location_ids").alias("preset_location_ids"),
                F.col("device_ids").alias("preset_device_ids"), "platform"),
    ])


def checked_events(raw: DataFrame, orders: DataFrame, ad_unit_dim: DataFrame, geo: DataFrame,
                   channel_codes: DataFrame | None = None, media: str = "NET", space: str = "",
                   lone_dash: bool = True, drop_unknown_channels: bool = False,
                   use_given_order_id: bool = True) -> DataFrame:
    """Every event row with its check results and refreshed name."""
    loaded = sheets.load_event_sheet(raw)
    codes = channel_codes if channel_codes is not None else naming.default_channel_codes(ad_unit_dim)
    names = naming.standard_names(raw, codes, media, space)
    refreshed = naming.refresh_event_names(raw, names).select(
        "row_no", F.col("line_item_name").alias("refreshed_name"), "renamed", "_name_failed",
        "_name_error")
    order_rows = loaded if use_given_order_id else loaded.withColumn("order_id", F.lit(None).cast("string"))
    return _join_all(loaded, [
        _ids(resolve.resolve_channels(loaded, "ad_unit", ad_unit_dim, lone_dash=lone_dash,
                                      drop_unknown=drop_unknown_channels), "ad_unit"),
        _ids(resolve.resolve_devices(loaded), "device"),
        _ids(resolve.resolve_locations(loaded, "geography", geo), "geo"),
        _ids(resolve.resolve_locations(loaded, "geography_exclude", geo), "geo_exclude"),
        resolve.resolve_order_ids(order_rows, orders).withColumnRenamed("order_id", "resolved_order_id"),
        _terms_columns(event_terms(_terms_input(loaded))),
        refreshed,
    ])


def _days(as_of: dt.datetime) -> Column:
    return whole_days_between(wall_clock(as_of), F.col("start_ts"))


def _skip() -> Column:
    return F.col("status").isin("OK", "CANCELED", "IGNORE", "")


def regular_gate(checked: DataFrame, as_of: dt.datetime, lead_days: int) -> DataFrame:
    """Outcome SKIP, DEFER, INVALID or VALID and the first failing check of accepted rows."""
    has_preset = ~blank("preset")
    invalid = TM.first_error(
        (F.col("ad_unit_error").isNotNull(), "UNKNOWN_CHANNEL"),
        (F.col("ad_unit_exclude_error").isNotNull(), "UNKNOWN_CHANNEL"),
        (~has_preset & F.col("device_error").isNotNull(), "UNKNOWN_DEVICE"),
        (~has_preset & F.col("geo_error").isNotNull(), "UNKNOWN_LOCATION"),
        (~has_preset & F.col("geo_exclude_error").isNotNull(), "UNKNOWN_LOCATION"),
        (F.col("resolved_order_id").isNull(), "ORDER_NOT_FOUND"),
        (F.col("terms_error").isNotNull(), F.col("terms_error")))
    return _gate(checked, invalid, None, as_of, lead_days)


def event_gate(checked: DataFrame, as_of: dt.datetime, lead_days: int) -> DataFrame:
    """Outcome and first failing check of accepted event rows, naming included."""
    invalid = TM.first_error(
        (F.col("ad_unit_error").isNotNull(), "UNKNOWN_CHANNEL"),
        (F.col("device_error").isNotNull(), "UNKNOWN_DEVICE"),
        (F.col("geo_error").isNotNull(), "UNKNOWN_LOCATION"),
        (F.col("geo_exclude_error").isNotNull(), "UNKNOWN_LOCATION"),
        (F.col("resolved_order_id").isNull(), "ORDER_NOT_FOUND"),
        (F.col("terms_error").isNotNull(), F.col("terms_error")))
    name_error = F.when(F.col("_name_failed"), F.coalesce("_name_error", F.lit("NO_NAME")))
    return _gate(checked, invalid, name_error, as_of, lead_days)


def _gate(checked: DataFrame, invalid: Column, name_error: Column | None, as_of: dt.datetime,
          lead_days: int) -> DataFrame:
    bad_dates = F.col("start_ts").isNull() | F.col("end_ts").isNull()
    defer = _days(as_of) > lead_days
    # A check's code may itself be a column (the terms error).
    outcome = (F.when(_skip(), F.lit("SKIP"))
               .when(bad_dates, F.lit("INVALID")))
    error = F.when(_skip(), F.lit(None)).when(bad_dates, F.lit("BAD_DATES"))
    if name_error is not None:
        outcome = outcome.when(name_error.isNotNull(), F.lit("INVALID"))
        error = error.when(name_error.isNotNull(), name_error)
    outcome = outcome.when(defer, F.lit("DEFER"))
    error = error.when(defer, F.lit(None))
    outcome = outcome.when(invalid.isNotNull(), F.lit("INVALID")).otherwise(F.lit("VALID"))
    error = error.otherwise(invalid)
    return checked.filter("accepted").withColumn("outcome", outcome) \
        .withColumn("error", error.cast("string"))


# --------------------------------------------------------------------------
# records

def event_records(checked: DataFrame, contracted_from_sheet: bool = False) -> DataFrame:
    """Line-item records of event rows whose flight, targeting, order, name and terms are valid.

    Contracted units are 0 unless ``contracted_from_sheet`` takes them from
    the sheet's column (a blank cell counting 0).
    """
    ok = (F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
          & F.col("ad_unit_ids").isNotNull() & F.col("device_ids").isNotNull()
          & F.col("geo_ids").isNotNull() & F.col("geo_exclude_ids").isNotNull()
          & F.col("resolved_order_id").isNotNull()
          & ~blank("refreshed_name") & F.col("cpm_value").isNotNull() & F.col("terms_error").isNull())
    return checked.filter(ok).select(
        "row_no", digits_to_long("line_item_id").alias("line_item_id"),
        F.col("resolved_order_id").alias("order_id"), F.col("refreshed_name").alias("name"),
        "line_item_type", "start_ts", "end_ts", TM.micros("cpm_value").alias("cost_micros"),
        F.lit("DAILY").alias("goal_type"), "goal_units", "width", "height",
        (F.coalesce(TM.whole_number_cell("contracted_units"), F.lit(0)).cast("long")
         if contracted_from_sheet else F.lit(0).cast("long")).alias("contracted_units"),
        F.lit("MXN").alias("currency"),
        F.lit(None).cast("string").alias("delivery_rate_type"))


def regular_records(checked: DataFrame) -> DataFrame:
    """Line-item records of accepted regular rows whose checks passed.

    A row naming a preset takes the preset's targeting; an unknown preset
    leaves the record without targeting.
    """
    has_preset = ~blank("preset")
    own_ok = (F.col("device_ids").isNotNull() & F.col("geo_ids").isNotNull()
              & F.col("geo_exclude_ids").isNotNull())
    ok = (F.col("accepted") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
          & F.col("ad_unit_ids").isNotNull() & F.col("ad_unit_exclude_ids").isNotNull()
          & (has_preset | own_ok) & F.col("resolved_order_id").isNotNull()
          & F.col("cpm_value").isNotNull() & F.col("terms_error").isNull())
    has_targeting = ~has_preset | F.col("preset_found").isNotNull()
    return checked.filter(ok).select(
        "row_no", digits_to_long("line_item_id").alias("line_item_id"),
        F.col("resolved_order_id").alias("order_id"), F.col("line_item_name").alias("name"),
        "line_item_type", "start_ts", "end_ts", TM.micros("cpm_value").alias("cost_micros"),
        F.lit("LIFETIME").alias("goal_type"), "goal_units", "width", "height",
        F.col("rate").alias("delivery_rate_type"), F.col("preset_found").alias("preset_id"),
        has_targeting.alias("has_targeting"))
