"""Sheet jobs: load, check and plan the hand-kept order and line-item sheets.

The SQL statements these jobs are checked against live in
:mod:`adcast.plans.sheet_sql`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.operators import lineitems as LI
from adcast.operators import naming, payloads as P, resolve, sheets, sync
from adcast.plans import defaults as D
from adcast.session import checkpointed, job_dir
from adcast.sources.tables import Tables


def _work(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``/name, or a fresh run folder in the shared folder."""
    return os.path.join(out_dir or job_dir(spark, "sheets"), name)


# --------------------------------------------------------------------------
# loaders

def load_order_sheet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Order sheet with optional cells filled; rejected rows written with their missing columns."""
    loaded = sheets.load_order_sheet(Tables(spark, root).order_sheet)
    loaded.filter(~F.col("accepted")).write.mode("overwrite").parquet(
        _work(spark, out_dir, "order_sheet_rejects"))
    return loaded.select("row_no", "accepted", "missing", "status", "order_name", "order_id",
                         "advertiser_id", "comments")


def load_regular_sheet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Regular sheet with flights parsed day-first; rejected rows written aside."""
    loaded = sheets.load_regular_sheet(Tables(spark, root).regular_sheet)
    loaded.filter(~F.col("accepted")).write.mode("overwrite").parquet(
        _work(spark, out_dir, "regular_sheet_rejects"))
    return loaded.select("row_no", "accepted", "start_ts", "end_ts", "goal", "line_item_type")


def load_event_sheet(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Event sheet with flights parsed day-first; rejected rows written aside."""
    loaded = sheets.load_event_sheet(Tables(spark, root).event_sheet)
    loaded.filter(~F.col("accepted")).write.mode("overwrite").parquet(
        _work(spark, out_dir, "event_sheet_rejects"))
    return loaded.select("row_no", "accepted", "start_ts", "end_ts", "line_item_type",
                         "line_item_name")


def pending_preview(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the three sheets that still need attention before an upload."""
    t = Tables(spark, root)
    return sheets.pending_preview(t.order_sheet, t.regular_sheet, t.event_sheet)


def plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """CREATE or UPDATE for each actionable regular line-item row."""
    return sheets.plan_line_item_changes(Tables(spark, root).regular_sheet)


def due_line_items(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                   lead_days: int = D.LEAD_DAYS) -> DataFrame:
    """Actionable line-item rows due for upload within lead_days of as_of."""
    t = Tables(spark, root)
    return (sheets.due_rows(sheets.load_regular_sheet(t.regular_sheet), "regular", as_of, lead_days)
            .unionByName(sheets.due_rows(sheets.load_event_sheet(t.event_sheet), "events",
                                         as_of, lead_days)))


def creative_links(spark: SparkSession, root: str) -> DataFrame:
    """One creative link per listed creative id of actionable line-item rows."""
    t = Tables(spark, root)
    return (sheets.creative_links(t.regular_sheet, "regular")
            .unionByName(sheets.creative_links(t.event_sheet, "events")))


# --------------------------------------------------------------------------
# dimensions and lookups

def build_ad_unit_dim(spark: SparkSession, root: str, network: str = D.NETWORK,
                      overrides: tuple = ()) -> DataFrame:
    """Channel key -> ad-unit id of the network's ad units."""
    return resolve.ad_unit_dim(Tables(spark, root).ad_unit_export, network, overrides)


def build_geo_dim(spark: SparkSession, root: str) -> DataFrame:
    """Folded place key -> place, states and country before cities."""
    return resolve.geo_dim(Tables(spark, root).geo_places)


def parse_presets(spark: SparkSession, root: str) -> DataFrame:
    """Saved targeting presets as typed id lists, unknown keys kept as JSON."""
    return resolve.parse_presets(Tables(spark, root).presets)


def apply_presets(spark: SparkSession, root: str) -> DataFrame:
    """Preset targeting of regular rows that name one."""
    t = Tables(spark, root)
    return resolve.apply_presets(t.regular_sheet, t.presets)


def resolve_ad_units(spark: SparkSession, root: str) -> DataFrame:
    """Ad-unit ids of each regular row's channel list."""
    t = Tables(spark, root)
    dim = resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK)
    return (resolve.resolve_channels(t.regular_sheet, "ad_unit", dim)
            .withColumnRenamed("ids", "ad_unit_ids"))


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location ids of each regular row's geography text."""
    t = Tables(spark, root)
    return (resolve.resolve_locations(t.regular_sheet, "geography", resolve.geo_dim(t.geo_places))
            .withColumnRenamed("ids", "location_ids"))


def resolve_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device-category ids of each regular row's device text."""
    return (resolve.resolve_devices(Tables(spark, root).regular_sheet)
            .withColumnRenamed("ids", "device_ids"))


def resolve_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ad-server order of each line-item sheet row."""
    t = Tables(spark, root)
    regular = resolve.resolve_order_ids(t.regular_sheet, t.ad_orders)
    events = resolve.resolve_order_ids(t.event_sheet, t.ad_orders)
    return (regular.select(F.lit("regular").alias("sheet"), "*")
            .unionByName(events.select(F.lit("events").alias("sheet"), "*")))


def resolve_parties(spark: SparkSession, root: str) -> DataFrame:
    """Directory ids of each order row's advertiser, salesperson and trafficker."""
    t = Tables(spark, root)
    out = resolve.resolve_parties(t.order_sheet, t.directory)
    return out.select("row_no", *[F.col(f"{p}_resolved").alias(f"{p}_id")
                                  for p, _ in resolve.PARTIES])


def preset_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each preset name is used in the regular sheet, and unknown names."""
    t = Tables(spark, root)
    return resolve.preset_usage(t.regular_sheet, t.presets)


def lookup_line_items_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Ad-server line items named like each regular row's trimmed name."""
    t = Tables(spark, root)
    return resolve.lookup_line_items_by_name(t.regular_sheet, t.ad_line_items)


# --------------------------------------------------------------------------
# terms and names

def parse_terms_event(spark: SparkSession, root: str) -> DataFrame:
    """Typed price, goal and size of event rows by the event rules."""
    rows = Tables(spark, root).event_sheet
    return LI.event_terms(LI._terms_input(rows))


def parse_terms_regular(spark: SparkSession, root: str) -> DataFrame:
    """Typed price, goal, size and delivery rate of regular rows."""
    rows = Tables(spark, root).regular_sheet
    return LI.regular_terms(LI._terms_input(rows))


def _channel_codes(t: Tables) -> DataFrame:
    return naming.default_channel_codes(resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK))


def name_event_line_items(spark: SparkSession, root: str, media: str = D.MEDIA) -> DataFrame:
    """The thirteen-field standard name of every event row."""
    t = Tables(spark, root)
    return naming.standard_names(t.event_sheet, _channel_codes(t), media)


def refresh_event_names(spark: SparkSession, root: str, media: str = D.MEDIA) -> DataFrame:
    """Event rows' names after putting the standard name where one is needed."""
    t = Tables(spark, root)
    names = naming.standard_names(t.event_sheet, _channel_codes(t), media)
    return naming.refresh_event_names(t.event_sheet, names).select(
        "row_no", "line_item_name", "renamed")


# --------------------------------------------------------------------------
# checks, gates and records

def checked_regular(t: Tables) -> DataFrame:
    dim = resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK)
    return LI.checked_regular(t.regular_sheet, t.ad_orders, dim, resolve.geo_dim(t.geo_places),
                              t.presets)


def checked_events(t: Tables, **options) -> DataFrame:
    dim = resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK)
    return LI.checked_events(t.event_sheet, t.ad_orders, dim, resolve.geo_dim(t.geo_places),
                             media=D.MEDIA, **options)


def validate_regular_rows(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                          lead_days: int = D.LEAD_DAYS, out_dir: str | None = None) -> DataFrame:
    """Gate outcome and first failing check of every accepted regular row."""
    gated = LI.regular_gate(checked_regular(Tables(spark, root)), as_of, lead_days)
    return _write_gate(spark, gated, _work(spark, out_dir, "regular_gate"))


def _write_gate(spark: SparkSession, gated: DataFrame, path: str) -> DataFrame:
    """Write the gate once; invalid rows (for write-back) are a filter of that copy."""
    gated.select("row_no", "outcome", "error").write.mode("overwrite").parquet(
        os.path.join(path, "outcomes"))
    result = spark.read.parquet(os.path.join(path, "outcomes"))
    result.filter(F.col("outcome") == "INVALID").write.mode("overwrite").parquet(
        os.path.join(path, "invalid"))
    return result


def validate_event_rows(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                        lead_days: int = D.LEAD_DAYS, out_dir: str | None = None) -> DataFrame:
    """Gate outcome and first failing check of every accepted event row."""
    gated = LI.event_gate(checked_events(Tables(spark, root)), as_of, lead_days)
    return _write_gate(spark, gated, _work(spark, out_dir, "event_gate"))


EVENT_RECORD_COLUMNS = ["row_no", "line_item_id", "order_id", "name", "line_item_type", "start_ts",
                        "end_ts", "cost_micros", "goal_type", "goal_units", "width", "height",
                        "contracted_units", "currency", "delivery_rate_type"]
REGULAR_RECORD_COLUMNS = ["row_no", "line_item_id", "order_id", "name", "line_item_type",
                          "start_ts", "end_ts", "cost_micros", "goal_type", "goal_units", "width",
                          "height", "delivery_rate_type", "preset_id", "has_targeting"]


def build_event_line_item_records(spark: SparkSession, root: str) -> DataFrame:
    """Line-item records of valid event rows."""
    return LI.event_records(checked_events(Tables(spark, root))).select(*EVENT_RECORD_COLUMNS)


def build_regular_line_item_records(spark: SparkSession, root: str) -> DataFrame:
    """Line-item records of valid regular rows."""
    return LI.regular_records(checked_regular(Tables(spark, root))).select(*REGULAR_RECORD_COLUMNS)


def sync_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order sheet's plan: normalized name, action, error and party ids per row."""
    t = Tables(spark, root)
    return sync.plan_orders(t.order_sheet, t.directory).select(
        "row_no", "order_name", "action", "error", "advertiser_id", "salesperson_id",
        "trafficker_id")


def build_order_records(spark: SparkSession, root: str) -> DataFrame:
    """The ad-server order record of each row to create or update."""
    t = Tables(spark, root)
    return sync.order_records(sync.plan_orders(t.order_sheet, t.directory))


# --------------------------------------------------------------------------
# outbox

def change_outbox(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                  lead_days: int = D.LEAD_DAYS, out_dir: str | None = None) -> DataFrame:
    """Write every planned change of the three sheets to the outbox, keys deterministic."""
    return sync.write_outbox(planned_changes(spark, root, as_of, lead_days),
                             _work(spark, out_dir, "outbox"))


def planned_changes(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                    lead_days: int = D.LEAD_DAYS) -> DataFrame:
    """Changes of all three sheets: orders, due valid line items, and links of line items that exist.

    Links of line items still to be created wait for their new ids.
    """
    t = Tables(spark, root)
    changes = sync.order_changes(sync.plan_orders(t.order_sheet, t.directory))
    for sheet, payloads in _payloads(t, as_of, lead_days).items():
        payloads = checkpointed(payloads)
        links = (sheets.creative_links(getattr(t, f"{'event' if sheet == 'events' else sheet}_sheet"), sheet)
                 .join(payloads.filter(F.col("id").isNotNull()).select("row_no", F.col("id").alias("_id")), "row_no")
                 .withColumn("line_item_id", F.col("_id")).drop("_id"))
        changes = changes.unionByName(sync.line_item_outbox(payloads, sheet)).unionByName(sync.link_outbox(links, sheet))
    return changes


# --------------------------------------------------------------------------
# ad-server records

def _geo(t: Tables) -> DataFrame:
    return resolve.geo_dim(t.geo_places)


def regular_payloads(t: Tables, checked: DataFrame, gated: DataFrame) -> DataFrame:
    """Ad-server records of the regular rows that are ready to send."""
    records = LI.regular_records(checked)
    return P.line_item_payloads(gated, records, P.line_item_targeting(checked, records, _geo(t), t.presets), "regular")


def event_payloads(t: Tables, checked: DataFrame, gated: DataFrame) -> DataFrame:
    """Ad-server records of the event rows that are ready to send."""
    records = LI.event_records(checked)
    return P.line_item_payloads(gated, records, P.line_item_targeting(checked, records, _geo(t)), "events")


def _payloads(t: Tables, as_of: dt.datetime, lead_days: int) -> dict[str, DataFrame]:
    regular, events = checkpointed(checked_regular(t)), checkpointed(checked_events(t))
    return {"regular": regular_payloads(t, regular, LI.regular_gate(regular, as_of, lead_days)),
            "events": event_payloads(t, events, LI.event_gate(events, as_of, lead_days))}


def line_item_payloads(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                       lead_days: int = D.LEAD_DAYS, out_dir: str | None = None) -> DataFrame:
    """The complete record of every line item ready to send; rows with an unreadable id go to a rejects output."""
    t, work = Tables(spark, root), _work(spark, out_dir, "line_item_payloads")
    out = None
    for sheet, checked, gate, build in (
            ("regular", checked_regular(t), LI.regular_gate, regular_payloads),
            ("events", checked_events(t), LI.event_gate, event_payloads)):
        checked = checkpointed(checked)
        gated = gate(checked, as_of, lead_days)
        (gated.filter((F.col("outcome") == "VALID") & ~P.readable_id()).select("row_no", "line_item_id", "order_name")
         .write.mode("overwrite").parquet(f"{work}/rejects/sheet={sheet}"))
        part = build(t, checked, gated)
        out = part if out is None else out.unionByName(part)
    return out


def line_item_targeting(spark: SparkSession, root: str) -> DataFrame:
    """The full targeting of every line-item record of both sheets, as JSON."""
    t = Tables(spark, root)
    regular, events = checkpointed(checked_regular(t)), checkpointed(checked_events(t))
    return (P.line_item_targeting(regular, LI.regular_records(regular), _geo(t), t.presets)
            .select(F.lit("regular").alias("sheet"), "row_no", "targeting")
            .unionByName(P.line_item_targeting(events, LI.event_records(events), _geo(t))
                         .select(F.lit("events").alias("sheet"), "row_no", "targeting")))
