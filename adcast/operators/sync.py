"""Planning, sending and recording ad-server changes.

The upload of a sheet is split so that retries are safe:

1. **Plan**: every sheet row gets an action (REJECT, SKIP, FAIL, CREATE,
   UPDATE) from set-wide joins; nothing is sent yet.
2. **Outbox**: each CREATE or UPDATE becomes one change with a
   deterministic ``change_key`` (a hash of sheet, row and payload), written
   once before anything is sent.
3. **Publish**: changes go to a caller-supplied transport inside tasks.
   Spark may run a task twice, so the transport must treat ``change_key`` as
   an idempotency key.  Outcomes are appended once per run.  A rerun sends
   failed changes again and skips those whose last success is the same
   change, so nothing is created twice.
4. **Write-back**: outcomes are joined back onto the sheet by ``row_no``
   and the whole sheet is written once, in row order.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcast.functions.text import (blank, digits_to_long, status_actionable, trim_ws,
                                   trimmed_digits_to_long)
from adcast.operators import payloads as P
from adcast.operators import resolve, sheets
from adcast.session import checkpointed
from adcast.sources import versioned

OUTCOME_SCHEMA = T.StructType([
    T.StructField("change_key", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("error", T.StringType()),
])

CHANGE_COLUMNS = ["change_key", "sheet", "row_no", "entity", "action", "entity_id", "payload"]

# Stored outcomes: also what was changed, the key it was sent under and when the run began.
OUTCOME_LOG_SCHEMA = T.StructType([
    *OUTCOME_SCHEMA.fields,
    T.StructField("target", T.StringType()),
    T.StructField("sent_key", T.StringType()),
    T.StructField("sent_at", T.LongType()),
])

Transport = Callable[[pd.DataFrame], pd.DataFrame]


# --------------------------------------------------------------------------
# orders

def plan_orders(sheet: DataFrame, directory: DataFrame) -> DataFrame:
    """Action, error and resolved party ids of every order-sheet row."""
    loaded = sheets.load_order_sheet(sheet)
    parties = resolve.resolve_parties(loaded, directory, trim_ids=False)
    unresolved = [(F.col(f"{p}_resolved").isNull(), f"{p.upper()}_NOT_FOUND")
                  for p, _ in resolve.PARTIES]
    action = F.when(~F.col("accepted"), F.lit("REJECT")) \
        .when(F.col("status").isin("OK", "CANCELED", "IGNORE", ""), F.lit("SKIP"))
    fail = None
    for cond, code in unresolved:
        fail = F.when(cond, F.lit(code)) if fail is None else fail.when(cond, F.lit(code))
    action = action.when(fail.isNotNull(), F.lit("FAIL")) \
        .when(F.col("order_id") != "", F.lit("UPDATE")).otherwise(F.lit("CREATE"))
    planned = parties.withColumn("action", action)
    error = (F.when(F.col("action") == "REJECT", F.lit("MISSING"))
             .when(F.col("action") == "FAIL", fail))
    sends = F.col("action").isin("CREATE", "UPDATE")
    return planned.select(
        "row_no", sheets.normalize_order_names("order_name").alias("order_name"), "action",
        error.alias("error"),
        *[F.when(sends, F.col(f"{p}_resolved")).alias(f"{p}_id") for p, _ in resolve.PARTIES],
        F.col("order_id").alias("order_id_cell"), "missing")


def _order_rows(plan: DataFrame) -> DataFrame:
    return plan.filter(F.col("action").isin("CREATE", "UPDATE")).select(
        "row_no", "action",
        F.struct(F.when(F.col("action") == "UPDATE", trimmed_digits_to_long("order_id_cell"))
                 .alias("id"),
                 F.col("order_name").alias("name"), "advertiser_id", "trafficker_id",
                 "salesperson_id").alias("record"))


def order_records(plan: DataFrame) -> DataFrame:
    """The ad-server order record of each row to create or update."""
    return _order_rows(plan).select("row_no", "record")


def _lost_update():
    return (F.col("action") == "UPDATE") & F.col("record.id").isNull()


def order_changes(plan: DataFrame) -> DataFrame:
    """One change per row to create or update, as planned; updates without a readable id are left out."""
    return outbox(_order_rows(plan).filter(~_lost_update()), "orders", "ORDER", action=F.col("action"))


def unreadable_orders(plan: DataFrame) -> DataFrame:
    """Failed outcomes of rows whose order id can't be read, so that no order is created in their place."""
    return _order_rows(plan).filter(_lost_update()).select(
        "row_no", F.lit(None).cast("long").alias("entity_id"), F.lit("BAD_ORDER_ID").alias("error"))


# --------------------------------------------------------------------------
# outbox

def change_key(sheet: str, entity: str) -> F.Column:
    return F.sha2(F.concat_ws("|", F.lit(sheet), F.lit(entity), F.col("row_no").cast("string"),
                              F.col("action"), F.col("payload")), 256)


def outbox(records: DataFrame, sheet: str, entity: str, record_col: str = "record",
           action: F.Column | None = None, entity_id: F.Column | None = None) -> DataFrame:
    """Changes with JSON payloads and deterministic keys."""
    action = action if action is not None else \
        F.when(F.col(f"{record_col}.id").isNull(), F.lit("CREATE")).otherwise(F.lit("UPDATE"))
    entity_id = entity_id if entity_id is not None else F.col(f"{record_col}.id")
    staged = records.select("row_no", action.alias("action"), entity_id.alias("entity_id"),
                            F.to_json(F.col(record_col)).alias("payload"))
    return staged.select(change_key(sheet, entity).alias("change_key"), F.lit(sheet).alias("sheet"),
                         "row_no", F.lit(entity).alias("entity"), "action", "entity_id", "payload")


def line_item_outbox(payloads: DataFrame, sheet: str) -> DataFrame:
    """Line-item changes: the nested record, its targeting as JSON inside, is the payload."""
    record = F.to_json(F.struct(*[c for c in payloads.columns if c not in ("sheet", "row_no", "targeting")]))
    payload = F.concat(F.substring(record, 1, F.length(record) - 1), F.lit(',"targeting":'),
                       F.coalesce("targeting", F.lit("null")), F.lit("}"))
    action = F.when(F.col("id").isNull(), F.lit("CREATE")).otherwise(F.lit("UPDATE"))
    rows = payloads.select("row_no", action.alias("action"), F.col("id").alias("entity_id"), payload.alias("payload"))
    return rows.select(change_key(sheet, "LINE_ITEM").alias("change_key"), F.lit(sheet).alias("sheet"), "row_no",
                       F.lit("LINE_ITEM").alias("entity"), "action", "entity_id", "payload")


def link_outbox(links: DataFrame, sheet: str) -> DataFrame:
    """Creative-link changes of rows whose line item is known."""
    rec = links.filter(F.col("error").isNull()).select(
        "row_no", F.lit("LINK").alias("action"),
        F.struct("pos", "line_item_id", "creative_id").alias("record"))
    return outbox(rec, sheet, "CREATIVE_LINK", action=F.col("action"), entity_id=F.col("record.creative_id"))


def write_outbox(changes: DataFrame, root: str) -> DataFrame:
    """Write the changes once; a rerun with the same changes adds nothing new."""
    path = os.path.join(root, "outbox")
    spark = changes.sparkSession
    try:
        seen = spark.read.parquet(path).select("change_key")
        fresh = changes.join(seen, "change_key", "left_anti")
    except AnalysisException:
        fresh = changes
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# publishing

def _answers(transport: Transport, batch: pd.DataFrame) -> pd.DataFrame:
    """The transport's answers; if it raises, each change is sent alone and the raising ones fail."""
    try:
        found = transport(batch[CHANGE_COLUMNS])[["change_key", "entity_id", "error"]]
    except Exception as problem:
        if len(batch) > 1:
            return pd.concat([_answers(transport, batch.iloc[k:k + 1]) for k in range(len(batch))])
        found = pd.DataFrame({"change_key": batch["change_key"], "entity_id": [None],
                              "error": [f"{type(problem).__name__}: {problem}"]})
    return found


def _dispatched(transport: Transport, batch: pd.DataFrame) -> pd.DataFrame:
    """Send ``batch`` under its sent keys; a change without an answer counts as failed."""
    sent = batch.assign(change_key=batch["sent_key"])
    found = _answers(transport, sent).rename(columns={"change_key": "sent_key"}).drop_duplicates("sent_key")
    out = batch[["change_key", "target", "sent_key", "sent_at"]].merge(found, on="sent_key", how="left", indicator=True)
    out.loc[out["_merge"] == "left_only", "error"] = "NO_ANSWER"
    return out[OUTCOME_LOG_SCHEMA.names].astype({"entity_id": "Int64", "error": "object"})


def publish_changes(changes: DataFrame, transport: Transport, root: str,
                    parallelism: int | None = None, in_order: bool = False) -> DataFrame:
    """Send pending changes and return the last outcome of every change sent so far.

    A change is pending unless it is the last one that succeeded for its target,
    so failures are retried, and a value that returns to an earlier one is sent
    again, under a key of its own.  A failing change, or a transport that
    raises, gives an error outcome and doesn't stop the others.  ``in_order``
    sends a row's changes one by one by their payload's ``pos`` and stops that row at its
    first failure.  ``parallelism`` (default: the cluster's) bounds concurrent
    senders, by which a caller respects the ad server's rate limits.
    """
    spark = changes.sparkSession
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    path = os.path.join(root, "outcomes")
    target = F.concat_ws("|", "sheet", "entity", F.col("row_no").cast("string"),
                         F.when(F.col("entity") == "CREATIVE_LINK", F.col("payload")))
    pending = changes.withColumn("target", target)
    try:
        last = (spark.read.schema(OUTCOME_LOG_SCHEMA).parquet(path).filter(F.col("error").isNull())
                .groupBy("target").agg(F.max_by(F.struct("change_key", "sent_key"), "sent_at").alias("last")))
        pending = (pending.join(last, "target", "left")
                   .filter(F.col("last").isNull() | (F.col("last.change_key") != F.col("change_key")))
                   .withColumn("sent_key", F.when(F.col("last").isNull(), F.col("change_key")).otherwise(
                       F.sha2(F.concat("last.sent_key", "change_key"), 256))).drop("last"))
    except AnalysisException:
        pending = pending.withColumn("sent_key", F.col("change_key"))
    pending = pending.withColumn("sent_at", F.lit(time.time_ns()))

    def dispatch(batches):
        for batch in batches:
            if len(batch):
                yield _dispatched(transport, batch)

    def one_by_one(rows: pd.DataFrame) -> pd.DataFrame:
        place = rows["payload"].map(lambda p: json.loads(p).get("pos") or 0)
        out = []
        for k in place.sort_values(kind="stable").index:
            out.append(_dispatched(transport, rows.loc[[k]]))
            if out[-1]["error"].notna().any():
                break
        return pd.concat(out)

    if in_order:
        sent = (pending.repartition(parallelism, "sheet", "row_no").groupBy("sheet", "row_no")
                .applyInPandas(one_by_one, OUTCOME_LOG_SCHEMA))
    else:
        sent = pending.repartition(parallelism, "change_key").mapInPandas(dispatch, OUTCOME_LOG_SCHEMA)
    sent.write.mode("append").parquet(path)
    # Fixed now: the folder grows with every call, and a plan that reads it twice may take the older listing for both.
    return checkpointed(spark.read.schema(OUTCOME_LOG_SCHEMA).parquet(path).groupBy("change_key")
                        .agg(F.max_by(F.struct("entity_id", "error"), "sent_at").alias("last"))
                        .select("change_key", "last.entity_id", "last.error"))


def store_links(link_changes: DataFrame, outcomes: DataFrame, table_root: str) -> DataFrame:
    """Add the successfully sent creative links to the link table, each pair once.

    The table is versioned: the new version is the old pairs plus the new
    ones, distinct, and is published only after it is written.
    """
    link = F.from_json("payload", "pos int, line_item_id long, creative_id long")
    sent = (link_changes.drop("entity_id").join(outcomes, "change_key")
            .filter(F.col("error").isNull())
            .select(link["line_item_id"].alias("line_item_id"),
                    link["creative_id"].alias("creative_id")))
    return add_links(sent, table_root)


def add_links(links: DataFrame, table_root: str) -> DataFrame:
    """The link table after adding ``links``, each (line item, creative) pair once, as a new version."""
    current = versioned.read_latest(links.sparkSession, table_root)
    pairs = links if current is None else current.select("line_item_id", "creative_id").unionByName(links)
    return links.sparkSession.read.parquet(versioned.publish(pairs.distinct(), table_root))


def outcomes_by_row(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per sheet row: the entity id and the first error of its changes.

    A row whose entity was created keeps the new id even when a later
    creative link failed, so a retry updates instead of creating again.
    """
    joined = changes.drop("entity_id").join(outcomes, "change_key")
    return (joined.groupBy("sheet", "row_no")
            .agg(F.max(F.when(F.col("entity").isin("ORDER", "LINE_ITEM"), F.col("entity_id")))
                 .alias("entity_id"),
                 F.min_by("error", F.when(F.col("error").isNotNull(),
                                          F.struct(F.col("entity") != "CREATIVE_LINK", "change_key")))
                 .alias("error"),
                 F.max(F.col("error").isNotNull()).alias("failed")))


# --------------------------------------------------------------------------
# write-back

def record_outcomes(sheet: DataFrame, outcomes: DataFrame, as_of: dt.date, url_template: str,
                    id_column: str = "order_id", url_column: str = "order_url") -> DataFrame:
    """Status, id, link, comment and date of each attempted row, others unchanged.

    ``outcomes`` has ``row_no``, ``entity_id`` and ``error``.  Success sets
    status OK, the id, the link and 'Successful'; failure sets FAIL and the
    error text, keeping a newly created id and leaving the link alone.
    """
    prefix, _, suffix = url_template.partition("{id}")
    joined = sheet.join(outcomes.select("row_no", "entity_id", "error"), "row_no", "left")
    attempted = status_actionable("status") & (F.col("entity_id").isNotNull()
                                               | F.col("error").isNotNull())
    ok = attempted & F.col("error").isNull()
    failed = attempted & F.col("error").isNotNull()
    new_id = F.col("entity_id").cast("string")
    stamp = F.lit(as_of.isoformat())
    return joined.select(
        *[c for c in sheet.columns if c not in ("status", id_column, url_column, "comments",
                                                "update_date")],
        F.when(ok, F.lit("OK")).when(failed, F.lit("FAIL")).otherwise(F.col("status")).alias("status"),
        F.when(attempted & F.col("entity_id").isNotNull(), new_id)
        .otherwise(F.col(id_column)).alias(id_column),
        F.when(ok, F.concat(F.lit(prefix), new_id, F.lit(suffix)))
        .otherwise(F.col(url_column)).alias(url_column),
        F.when(ok, F.lit("Successful")).when(failed, F.col("error"))
        .otherwise(F.col("comments")).alias("comments"),
        F.when(attempted, stamp).otherwise(F.col("update_date")).alias("update_date"))


def write_sheet(df: DataFrame, columns: list[str], path: str) -> None:
    """Replace a sheet fully: all its columns as text, rows in sheet order."""
    out = df.select("row_no", *[F.col(c).cast("string").alias(c) for c in columns])
    out.orderBy("row_no").write.mode("overwrite").parquet(path)


# --------------------------------------------------------------------------
# upserts

def line_item_rows(sent: DataFrame) -> DataFrame:
    """The ad server's line-item rows as the sent records describe them.

    ``sent`` holds the records with their ``line_item_id``.  Of several records
    for one line item the last sent counts: regular rows go before event rows,
    each in sheet order.
    """
    last = (sent.groupBy("line_item_id")
            .agg(F.max_by(F.struct(*[c for c in sent.columns if c != "line_item_id"]),
                          F.struct((F.col("sheet") == "events").alias("later"), "row_no")).alias("r"))
            .select("line_item_id", "r.*"))
    targeted = P.listed_ids("targeting")
    return last.select(
        "line_item_id", F.col("orderId").alias("order_id"), F.col("name").alias("line_item_name"),
        F.col("lineItemType").alias("line_item_type"), P.server_time("startDateTime").alias("line_item_start"),
        P.server_time("endDateTime").alias("line_item_end"), F.col("primaryGoal.units").cast("string").alias("goal_quantity"),
        F.col("costType").alias("cost_type"), F.col("costPerUnit.microAmount").alias("cost_per_unit_micros"),
        F.col("deliveryRateType").alias("delivery_rate_type"), targeted["ad_units"].alias("targeted_ad_unit_ids"),
        targeted["devices"].cast("array<int>").alias("device_category_ids"), targeted["places"].alias("location_ids"))


def apply_line_item_changes(line_items: DataFrame, sent: DataFrame) -> DataFrame:
    """``line_items`` with the sent records put in: created ones added, updated ones replaced, none deleted.

    ``id`` is null in a record that creates a line item.  An update of an unknown
    line item does nothing.  The sponsorship percentage stays as it was, because
    records don't carry it.
    """
    known = line_items.select("line_item_id", F.col("sponsorship_goal_pct").alias("_pct"), F.lit(True).alias("_known"))
    creates = sent.groupBy("line_item_id").agg(F.bool_or(F.col("id").isNull()).alias("_created"))
    changed = (line_item_rows(sent).join(creates, "line_item_id").join(known, "line_item_id", "left")
               .filter(F.col("_created") | F.col("_known")).withColumnRenamed("_pct", "sponsorship_goal_pct"))
    return (line_items.join(changed.select("line_item_id"), "line_item_id", "left_anti")
            .unionByName(changed.select(*line_items.columns)))


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed orders: ``changes`` has order_id, order_name, row_no and ``created``.

    Several changes to one order: the highest row_no wins.  Updates touch only
    the name; created orders get null for every other column.  No order is
    ever deleted.
    """
    last = (changes.groupBy("order_id")
            .agg(F.max_by(F.struct("order_name", "created"), "row_no").alias("c"))
            .select("order_id", F.col("c.order_name").alias("_new_name"),
                    F.col("c.created").alias("_created")))
    updated = (orders.join(last.filter(~F.col("_created")), "order_id", "left")
               .withColumn("order_name", F.coalesce("_new_name", "order_name"))
               .drop("_new_name", "_created"))
    created = (last.filter(F.col("_created"))
               .join(orders.select("order_id"), "order_id", "left_anti")
               .select("order_id", F.col("_new_name").alias("order_name")))
    return updated.unionByName(created, allowMissingColumns=True).select(*orders.columns)


def order_sheet_changes(sheet: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name changes and creations the order sheet asks for (status NEW or UPDATE).

    Returns (updates, creates).  A digit id naming a known order updates its
    name; a blank id asks for a new order, whose id the ad server assigns
    (creates carry no ``order_id`` yet); other ids do nothing.
    """
    rows = sheet.filter(F.col("status").isin("NEW", "UPDATE") & F.col("order_name").isNotNull())
    known = orders.select("order_id", F.lit(True).alias("_known"))
    updates = (rows.select("row_no", digits_to_long("order_id").alias("order_id"),
                           trim_ws("order_name").alias("order_name"))
               .join(known, "order_id").drop("_known").withColumn("created", F.lit(False)))
    creates = rows.filter(blank("order_id")).select(
        "row_no", trim_ws("order_name").alias("order_name"), F.lit(True).alias("created"))
    return updates, creates
