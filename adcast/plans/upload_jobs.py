"""Uploads: sync the configuration sheets with the ad server.

Each upload plans its changes from the sheet, writes them to the outbox,
sends them through a caller-supplied transport (see
:mod:`adcast.operators.sync` for the retry rules) and writes every row's
outcome back to the sheet once, replacing it fully in row order.  Line
items are sent before their creative links, because a link needs the id of
a line item that may only just have been created.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.terms import line_item_type
from adcast.functions.timeparse import wall_clock
from adcast.operators import lineitems as LI
from adcast.operators import resolve, sheets, sync
from adcast.operators.payloads import readable_id
from adcast.plans import defaults as D
from adcast.plans.sheet_jobs import checked_events, checked_regular, event_payloads, regular_payloads
from adcast.session import checkpointed, shared_dir, small_broadcasts
from adcast.sources import versioned
from adcast.sources.tables import (EVENT_SHEET_COLUMNS, ORDER_SHEET_COLUMNS,
                                   REGULAR_SHEET_COLUMNS, Tables)


def work_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or os.path.join(shared_dir(spark), "adcast", "uploads")


def _publish(changes: DataFrame, transport: sync.Transport, work: str, in_order: bool = False) -> DataFrame:
    sync.write_outbox(changes, work)
    return sync.publish_changes(changes, transport, work, in_order=in_order)


# --------------------------------------------------------------------------
# orders

def upload_orders(spark: SparkSession, root: str, transport: sync.Transport,
                  as_of: dt.date = D.SHEET_AS_OF.date(), out_dir: str | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Sync the order sheet; returns (written-back sheet, per-row outcomes)."""
    t = Tables(spark, root)
    work = work_dir(spark, out_dir)
    plan = sync.plan_orders(t.order_sheet, t.directory)
    plan.filter(F.col("action") == "REJECT").write.mode("overwrite").parquet(
        os.path.join(work, "order_rejects"))
    changes = sync.order_changes(plan)
    outcomes = _publish(changes, transport, work)
    sent = sync.outcomes_by_row(changes, outcomes).drop("sheet", "failed")
    failed = plan.filter(F.col("action") == "FAIL").select(
        "row_no", F.lit(None).cast("long").alias("entity_id"), "error")
    per_row = sent.unionByName(failed).unionByName(sync.unreadable_orders(plan))
    resolved = plan.filter(F.col("action").isin("CREATE", "UPDATE")).select(
        "row_no", *[F.col(f"{p}_id").cast("string").alias(f"_{p}_id") for p, _ in resolve.PARTIES])
    sheet = (t.order_sheet.join(resolved, "row_no", "left")
             .withColumn("order_name", sheets.normalize_order_names("order_name")))
    for p, _ in resolve.PARTIES:
        sheet = sheet.withColumn(f"{p}_id", F.coalesce(f"_{p}_id", f"{p}_id")).drop(f"_{p}_id")
    written = checkpointed(sync.record_outcomes(sheet, per_row, as_of, D.ORDER_URL))
    sync.write_sheet(written, list(ORDER_SHEET_COLUMNS), os.path.join(work, "order_sheet"))
    return written, per_row.join(sent.select("row_no"), "row_no", "left_semi")


def apply_created_orders(orders: DataFrame, sheet: DataFrame, per_row: DataFrame) -> DataFrame:
    """The order table with the orders this upload created or renamed."""
    names = sheet.select("row_no", "order_name", "order_id")
    changed = per_row.filter(F.col("error").isNull() & F.col("entity_id").isNotNull()).join(
        names, "row_no")
    known = orders.select("order_id", F.lit(True).alias("_known"))
    rows = (changed.select("row_no", F.col("entity_id").alias("order_id"), "order_name")
            .join(known, "order_id", "left")
            .select("row_no", "order_id", "order_name",
                    F.col("_known").isNull().alias("created")))
    return sync.apply_order_changes(orders, rows)


# --------------------------------------------------------------------------
# line items

def store_line_items(line_items: DataFrame, sent: DataFrame, work: str) -> DataFrame:
    """Publish the line-item table with the ``sent`` records in it; earlier uploads to ``work`` are kept.

    ``line_items`` is the table to begin with, ``sent`` the accepted records with
    their ``line_item_id``.
    """
    root = os.path.join(work, "ad_line_items")
    current = versioned.read_latest(sent.sparkSession, root)
    changed = sync.apply_line_item_changes(line_items if current is None else current, sent)
    return sent.sparkSession.read.parquet(versioned.publish(changed, root))


def _line_item_outcomes(spark: SparkSession, sheet_name: str, gated: DataFrame,
                        payloads: DataFrame, raw: DataFrame, line_items: DataFrame, transport: sync.Transport,
                        work: str, links: bool) -> DataFrame:
    """Send line items then their links; per-row (row_no, entity_id, error).

    VALID rows whose line-item id can't be read are rejected, never sent as creates.
    """
    rejects = gated.filter((F.col("outcome") == "VALID") & ~readable_id())
    rejects.select(*raw.columns).write.mode("overwrite").parquet(os.path.join(work, f"{sheet_name}_rejects"))
    li_changes = sync.line_item_outbox(payloads, sheet_name)
    li_out = _publish(li_changes, transport, work)
    per_row = sync.outcomes_by_row(li_changes, li_out).drop("sheet", "failed")
    accepted = per_row.filter(F.col("error").isNull()).select("row_no", F.col("entity_id").alias("line_item_id"))
    store_line_items(line_items, payloads.join(accepted, "row_no"), work)
    if links:
        ok = per_row.filter(F.col("error").isNull()).select("row_no", F.col("entity_id").alias("_li"))
        link_rows = (sheets.creative_links(raw, sheet_name).join(ok, "row_no")
                     .withColumn("line_item_id", F.coalesce("line_item_id", "_li")).drop("_li"))
        link_changes = sync.link_outbox(link_rows, sheet_name)
        link_out = _publish(link_changes, transport, work, in_order=True)
        sync.store_links(link_changes, link_out, os.path.join(work, "creative_links"))
        link_errors = (sync.outcomes_by_row(link_changes, link_out)
                       .select("row_no", F.col("error").alias("_link_error")))
        bad_links = (link_rows.filter(F.col("error").isNotNull())
                     .groupBy("row_no").agg(F.min_by("error", "pos").alias("_bad_link")))
        per_row = (per_row.join(link_errors, "row_no", "left").join(bad_links, "row_no", "left")
                   .select("row_no", "entity_id",
                           F.coalesce("error", "_link_error", "_bad_link").alias("error")))
    invalid = gated.filter(F.col("outcome") == "INVALID").select(
        "row_no", F.lit(None).cast("long").alias("entity_id"), "error")
    unreadable = rejects.select("row_no", F.lit(None).cast("long").alias("entity_id"),
                                F.lit("BAD_LINE_ITEM_ID").alias("error"))
    return per_row.unionByName(invalid).unionByName(unreadable)


def upload_regular(spark: SparkSession, root: str, transport: sync.Transport,
                   as_of: dt.datetime = D.SHEET_AS_OF, lead_days: int = D.LEAD_DAYS,
                   out_dir: str | None = None, orders: DataFrame | None = None,
                   use_given_order_id: bool = True) -> DataFrame:
    """Sync the regular sheet; returns the written-back sheet.

    The standalone rules are ``lead_days=365, use_given_order_id=False``.
    """
    with small_broadcasts(spark):
        t = Tables(spark, root)
        work = work_dir(spark, out_dir)
        raw = t.regular_sheet
        # The checks feed the gate, the records and the write-back; materialize
        # them once in the shared checkpoint folder instead of re-running them.
        checked = checkpointed(LI.checked_regular(raw, orders if orders is not None else t.ad_orders,
                                                  resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK),
                                                  resolve.geo_dim(t.geo_places), t.presets,
                                                  use_given_order_id=use_given_order_id))
        gated = LI.regular_gate(checked, as_of, lead_days)
        payloads = checkpointed(regular_payloads(t, checked, gated))
        per_row = _line_item_outcomes(spark, "regular", gated, payloads, raw, t.ad_line_items, transport, work, True)
        # Only rows that were sent get their order, type and goal as they went out.
        sent = payloads.select("row_no", F.col("orderId").cast("string").alias("_order"))
        went = F.col("_order").isNotNull()
        sheet = (raw.join(sent, "row_no", "left").withColumns({
            "order_id": F.coalesce("_order", "order_id"),
            "line_item_type": F.when(went, line_item_type("line_item_type")).otherwise(F.col("line_item_type")),
            "goal": F.when(went, F.replace(F.col("goal"), F.lit(","), F.lit(""))).otherwise(F.col("goal"))}).drop("_order"))
        written = checkpointed(sync.record_outcomes(sheet, per_row, as_of.date(), D.LINE_ITEM_URL,
                                       id_column="line_item_id", url_column="line_item_url"))
        sync.write_sheet(written, list(REGULAR_SHEET_COLUMNS), os.path.join(work, "regular_sheet"))
    return written


def upload_events(spark: SparkSession, root: str, transport: sync.Transport,
                  as_of: dt.datetime = D.SHEET_AS_OF, lead_days: int | None = None,
                  out_dir: str | None = None, orders: DataFrame | None = None,
                  legacy: bool = False) -> DataFrame:
    """Sync the event sheet; returns the written-back sheet.

    ``legacy`` applies the older rules: unknown channels are dropped instead
    of failing the row, a given order id is ignored (the order is found by
    name), rows are due 3 days ahead, and no creative links are sent.
    """
    with small_broadcasts(spark):
        if lead_days is None:
            lead_days = D.LEGACY_LEAD_DAYS if legacy else D.LEAD_DAYS
        t = Tables(spark, root)
        work = work_dir(spark, out_dir)
        raw = t.event_sheet
        options = dict(drop_unknown_channels=True, use_given_order_id=False, lone_dash=False) \
            if legacy else {}
        table = Tables(spark, root)
        if orders is not None:
            table._cache["ad_orders"] = orders
        checked = checkpointed(checked_events(table, **options))
        gated = LI.event_gate(checked, as_of, lead_days)
        payloads = checkpointed(event_payloads(t, checked, gated))
        per_row = _line_item_outcomes(spark, "events", gated, payloads, raw, t.ad_line_items, transport, work,
                                      links=not legacy)
        names = checked.select("row_no", "refreshed_name")
        sheet = (raw.join(names, "row_no", "left")
                 .withColumn("line_item_name", F.col("refreshed_name")).drop("refreshed_name")
                 .withColumn("line_item_type", line_item_type("line_item_type")))
        written = checkpointed(sync.record_outcomes(sheet, per_row, as_of.date(), D.LINE_ITEM_URL,
                                       id_column="line_item_id", url_column="line_item_url"))
        sync.write_sheet(written, list(EVENT_SHEET_COLUMNS), os.path.join(work, "event_sheet"))
    return written


def upload_all(spark: SparkSession, root: str, transport: sync.Transport,
               as_of: dt.datetime = D.SHEET_AS_OF, lead_days: int = D.LEAD_DAYS,
               out_dir: str | None = None) -> DataFrame:
    """Orders first, then their new ids in the order table, then line items; then the preview.

    Line items can therefore name orders created earlier in the same run.
    The updated order table is published as a new version.
    """
    with small_broadcasts(spark):
        t = Tables(spark, root)
        work = work_dir(spark, out_dir)
        order_sheet, per_row = upload_orders(spark, root, transport, as_of.date(), work)
        orders = apply_created_orders(t.ad_orders, order_sheet, per_row)
        path = versioned.publish(orders, os.path.join(work, "ad_orders"))
        orders = spark.read.parquet(path)
        regular = upload_regular(spark, root, transport, as_of, lead_days, work, orders)
        events = upload_events(spark, root, transport, as_of, lead_days, work, orders)
    return sheets.pending_preview(order_sheet, regular, events)


# --------------------------------------------------------------------------
# run log

RUN_LOG_COLUMNS = ["run_id", "job", "as_of", "rows_read", "rows_changed", "rows_failed",
                   "logged_at"]


def run_counts(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
               lead_days: int = D.LEAD_DAYS) -> DataFrame:
    """Rows read, to change and failing of each sheet upload, as one row per job."""
    t = Tables(spark, root)
    plan = sync.plan_orders(t.order_sheet, t.directory)
    regular = LI.regular_gate(checked_regular(t), as_of, lead_days)
    events = LI.event_gate(checked_events(t), as_of, lead_days)

    def counts(job: str, read: DataFrame, changed: F.Column, failed: F.Column,
               gated: DataFrame) -> DataFrame:
        rows = read.select("row_no").join(gated, "row_no", "left")
        return rows.agg(F.count("*").alias("rows_read"),
                        F.count(F.when(changed, 1)).alias("rows_changed"),
                        F.count(F.when(failed, 1)).alias("rows_failed")) \
            .select(F.lit(job).alias("job"), "rows_read", "rows_changed", "rows_failed")

    orders = counts("sync_orders", t.order_sheet, F.col("action").isin("CREATE", "UPDATE"),
                    F.col("action").isin("FAIL", "REJECT"), plan)
    reg = counts("sync_regular_line_items", t.regular_sheet, F.col("outcome") == "VALID",
                 F.col("outcome") == "INVALID", regular)
    ev = counts("sync_event_line_items", t.event_sheet, F.col("outcome") == "VALID",
                F.col("outcome") == "INVALID", events)
    return orders.unionByName(reg).unionByName(ev)


def append_run_log(spark: SparkSession, root: str, as_of: dt.datetime = D.SHEET_AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Append one row per sheet job of this run to the run log; returns this run's rows."""
    log = os.path.join(work_dir(spark, out_dir), "run_log")
    run_id = uuid.uuid4().hex
    rows = run_counts(spark, root, as_of).select(
        F.lit(run_id).alias("run_id"), "job", wall_clock(as_of).alias("as_of"),
        "rows_read", "rows_changed", "rows_failed",
        F.localtimestamp().alias("logged_at"))
    rows.coalesce(1).write.mode("append").parquet(log)
    return spark.read.parquet(log).filter(F.col("run_id") == run_id).select(*RUN_LOG_COLUMNS)
