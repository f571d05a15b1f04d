"""Catalog refresh: keep the hand-kept order, line-item and creative tabs current.

A refresh stacks up to three sources per key:

* **A**, the recent report: what delivered in the nine days ending on as_of;
* **F**, the history report: what delivered since the catalog's earliest
  start, limited to orders the catalog already holds;
* **E**, the existing catalog tab.

Columns a person edits by hand (order ids, booked goals, short names) are
*frozen*: the existing value wins.  All other columns are *updatable*: the
freshest source wins.  Both picks happen in a single aggregate over the
stacked sources, so the merge costs one shuffle on the catalog key and never
joins the sources with each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcast.functions.names import with_short_name
from adcast.functions.text import cut_date
from adcast.operators.delivery import in_range
from adcast.session import checkpointed

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _iso(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def catalog_tab(catalog_tabs: DataFrame, tab: str) -> DataFrame:
    return catalog_tabs.filter(F.col("tab") == tab)


# --------------------------------------------------------------------------
# Which orders a refresh must re-read

def classify_refresh(line_item_tab: DataFrame, as_of: dt.date) -> DataFrame:
    """Class each order name as UNLIMITED, RUNNING (ends after as_of) or STORED.

    The name's lowest-row_no row decides.
    """
    first = (line_item_tab.filter(F.col("order_name").isNotNull())
             .groupBy("order_name")
             .agg(F.min_by("order_end_date", "row_no").alias("order_end_date")))
    end = _iso("order_end_date")
    return first.select(
        "order_name", "order_end_date",
        F.when(F.col("order_end_date") == "Unlimited", F.lit("UNLIMITED"))
        .when(end.isNotNull() & (end > F.lit(as_of)), F.lit("RUNNING"))
        .otherwise(F.lit("STORED")).alias("refresh_class"))


def split_by_refresh(line_item_tab: DataFrame, classes: DataFrame) -> DataFrame:
    """Label each catalog row REFETCH (order running or unlimited) or CARRY."""
    refetch = classes.filter(F.col("refresh_class") != "STORED").select(
        "order_name", F.lit(True).alias("_refetch"))
    return (line_item_tab.join(refetch, "order_name", "left")
            .select("row_no", "line_item_id", "order_name",
                    F.when(F.col("_refetch"), F.lit("REFETCH")).otherwise(F.lit("CARRY"))
                    .alias("part")))


def refetch_order_ids(line_item_tab: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct order ids found on rows of running or unlimited orders."""
    live = classes.filter(F.col("refresh_class") != "STORED").select("order_name")
    return (line_item_tab.join(live, "order_name", "left_semi")
            .filter(F.col("order_id").isNotNull())
            .select("order_id").distinct())


def refresh_start(line_item_tab: DataFrame, classes: DataFrame, min_date: dt.date) -> dt.date:
    """First day of an incremental refresh: min_date or the earliest running start.

    The value is one date, computed by a small aggregate and returned as a
    literal so the delivery scan can prune on it.
    """
    running = classes.filter(F.col("refresh_class") == "RUNNING").select("order_name")
    earliest = (line_item_tab.join(running, "order_name", "left_semi")
                .agg(F.min(_iso("order_start_date")).alias("d")).first()["d"])
    return max(min_date, earliest) if earliest else min_date


def earliest_start(tab: DataFrame, min_date: dt.date) -> dt.date:
    """max(min_date, earliest parseable order start in the tab)."""
    earliest = tab.agg(F.min(_iso("order_start_date")).alias("d")).first()["d"]
    return max(min_date, earliest) if earliest else min_date


# --------------------------------------------------------------------------
# Reports: what delivered in a day range

def delivered_keys(delivery: DataFrame, orders: DataFrame, keys: Sequence[str],
                   start: dt.date | None, end: dt.date | None, order_ids: DataFrame | None = None,
                   blocked_order_ids: Sequence[int] = ()) -> DataFrame:
    """Distinct keys with delivery rows in [start, end], test orders left out.

    An order is a test order when its name contains 'test' in any case (which
    also catches 'Contest').  ``order_ids`` limits the report to those orders;
    ``blocked_order_ids`` are always left out.  The day range is a literal
    filter, so a day-partitioned fact table is pruned at the scan.
    """
    rows = delivery.filter(in_range(start, end))
    if blocked_order_ids:
        rows = rows.filter(~F.col("order_id").isin(list(blocked_order_ids)))
    real = orders.filter(~F.lower("order_name").contains("test")).select("order_id")
    found = rows.select(*keys).distinct().join(real, "order_id", "left_semi")
    return found if order_ids is None else found.join(order_ids, "order_id", "left_semi")


def windowed_keys(delivery: DataFrame, orders: DataFrame, keys: Sequence[str],
                  recent: tuple[dt.date, dt.date], history: tuple[dt.date, dt.date],
                  history_orders: DataFrame | None = None) -> DataFrame:
    """Keys that delivered in the recent or the history window, flagged per window.

    One scan over the union of both day ranges and one aggregate serve both
    reports; ``_in_recent`` and ``_in_history`` say which window a key
    belongs to.  The history window only counts orders in ``history_orders``.
    """
    lo, hi = min(recent[0], history[0]), max(recent[1], history[1])
    rows = delivery.filter(F.col("day").between(F.lit(lo), F.lit(hi)))
    in_recent = F.col("day").between(F.lit(recent[0]), F.lit(recent[1]))
    in_history = F.col("day").between(F.lit(history[0]), F.lit(history[1]))
    real = orders.filter(~F.lower("order_name").contains("test")).select("order_id")
    found = (rows.groupBy(*keys)
             .agg(F.max(in_recent).alias("_in_recent"), F.max(in_history).alias("_in_history"))
             .join(real, "order_id", "left_semi"))
    if history_orders is not None:
        known = history_orders.select("order_id", F.lit(True).alias("_hist"))
        found = (found.join(known, "order_id", "left")
                 .withColumn("_in_history", F.col("_in_history") & F.col("_hist").isNotNull()).drop("_hist"))
    # The keys feed the tab's recent and history rows: computed once.
    return checkpointed(found.filter(F.col("_in_recent") | F.col("_in_history")))


def order_report(delivery: DataFrame, orders: DataFrame, line_items: DataFrame,
                 start: dt.date, end: dt.date, order_ids: DataFrame | None = None) -> DataFrame:
    """Orders that delivered in the range with their summed line-item goals.

    Goals are summed over the order's line items that delivered; a missing
    goal counts 0 and 'Unlimited' counts -1.
    """
    from adcast.functions.text import goal_as_number
    pairs = delivered_keys(delivery, orders, ["order_id", "line_item_id"], start, end, order_ids)
    goals = (pairs.join(line_items.select("line_item_id", "goal_quantity"), "line_item_id", "left")
             .groupBy("order_id").agg(F.sum(goal_as_number("goal_quantity")).alias("goal_total")))
    return (goals.join(orders, "order_id")
            .select("order_id", "order_name",
                    cut_date("order_start").alias("order_start_date"),
                    cut_date("order_end").alias("order_end_date"),
                    "goal_total"))


def clean_line_item_report(delivery: DataFrame, orders: DataFrame, line_items: DataFrame,
                           directory: DataFrame, start: dt.date, end: dt.date,
                           order_ids: DataFrame | None = None,
                           blocked_order_ids: Sequence[int] = ()) -> DataFrame:
    """Line items that delivered in the range, with report values cleaned.

    Dates are cut before 'T', a missing goal becomes '0', the price is in
    currency units and a non-sponsorship '-' percentage becomes '0'.
    """
    keys = delivered_keys(delivery, orders, ["order_id", "line_item_id"], start, end, order_ids,
                          blocked_order_ids)
    return line_item_rows(keys, orders, line_items, directory)


def _flags(keys: DataFrame) -> list[str]:
    return [c for c in keys.columns if c.startswith("_in_")]


def line_item_rows(keys: DataFrame, orders: DataFrame, line_items: DataFrame,
                   directory: DataFrame) -> DataFrame:
    """Cleaned report values of (order_id, line_item_id) keys; window flags kept.

    A key that the ad server's tables lack keeps its row.
    """
    rows = (keys.join(orders.select("order_id", "order_name", "advertiser_id", "order_start",
                                    "order_end"), "order_id")
            .join(line_items.select("line_item_id", "line_item_name", "line_item_start",
                                    "line_item_end", "goal_quantity", "cost_type",
                                    "cost_per_unit_micros", "sponsorship_goal_pct"),
                  "line_item_id", "left")
            .join(directory.select(F.col("party_id").alias("advertiser_id"),
                                   F.col("name").alias("advertiser_name")),
                  "advertiser_id", "left"))
    cleaned = rows.select(
        "line_item_id", "order_id", "order_name", "line_item_name", "advertiser_name",
        "advertiser_id",
        cut_date("order_start").alias("order_start_date"),
        cut_date("order_end").alias("order_end_date"),
        cut_date("line_item_start").alias("line_item_start_date"),
        cut_date("line_item_end").alias("line_item_end_date"),
        F.coalesce("goal_quantity", F.lit("0")).alias("line_item_goal_quantity"),
        F.col("cost_type").alias("line_item_cost_type"),
        (F.col("cost_per_unit_micros") / 1_000_000.0).alias("line_item_cost_per_unit"),
        F.when(F.col("sponsorship_goal_pct") == "-", F.lit("0"))
        .otherwise(F.col("sponsorship_goal_pct")).alias("line_item_sponsorship_goal_percentage"),
        *_flags(keys))
    return cleaned


def creative_rows(keys: DataFrame, orders: DataFrame, line_items: DataFrame,
                  creatives: DataFrame, stop_codes: Sequence[str]) -> DataFrame:
    """Report values and short names of (order, line item, creative) keys; flags and unknown keys kept."""
    rows = (keys.join(orders.select("order_id", "order_name", "order_start", "order_end"),
                      "order_id")
            .join(line_items.select("line_item_id", "line_item_name", "line_item_start",
                                    "line_item_end"), "line_item_id", "left")
            .join(creatives.select("creative_id", "creative_name"), "creative_id", "left"))
    cleaned = rows.select(
        "line_item_id", "creative_id", "order_id", "order_name", "line_item_name",
        "creative_name",
        cut_date("order_start").alias("order_start_date"),
        cut_date("order_end").alias("order_end_date"),
        cut_date("line_item_start").alias("line_item_start_date"),
        cut_date("line_item_end").alias("line_item_end_date"),
        *_flags(keys))
    named = with_short_names(cleaned, stop_codes, segment_context=())
    return with_creative_short_names(named, stop_codes)


# --------------------------------------------------------------------------
# Short names, computed once per distinct input

def campaign_short_names(names: DataFrame, stop_codes: Sequence[str]) -> DataFrame:
    """(order_name, short_campaign_name) for the distinct order names given."""
    distinct = names.select("order_name").filter(F.col("order_name").isNotNull()).distinct()
    return with_short_name(distinct, "order_name", "order", stop_codes, "short_campaign_name")


def segment_short_names(rows: DataFrame, stop_codes: Sequence[str],
                        context: Sequence[str]) -> DataFrame:
    """Short segment names per distinct (line-item name, context...) combination."""
    cols = ["line_item_name", *context]
    distinct = rows.select(*cols).filter(F.col("line_item_name").isNotNull()).distinct()
    return with_short_name(distinct, "line_item_name", "line_item", stop_codes,
                           "short_segment_name", context)


def with_short_names(rows: DataFrame, stop_codes: Sequence[str],
                     segment_context: Sequence[str]) -> DataFrame:
    """Add short campaign and segment names to report rows.

    The segment's context is ``segment_context`` (e.g. the advertiser name)
    followed by the short campaign name.  Context values may be null, so the
    distinct results are joined back null-safely.
    """
    with_campaign = rows.join(campaign_short_names(rows, stop_codes), "order_name", "left")
    cols = ["line_item_name", *segment_context, "short_campaign_name"]
    segments = segment_short_names(with_campaign, stop_codes, cols[1:])
    w, s = with_campaign.alias("w"), segments.alias("s")
    cond = [F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols]
    return w.join(s, cond, "left").select("w.*", F.col("s.short_segment_name"))


def with_creative_short_names(rows: DataFrame, stop_codes: Sequence[str]) -> DataFrame:
    names = rows.select("creative_name").filter(F.col("creative_name").isNotNull()).distinct()
    short = with_short_name(names, "creative_name", "creative", stop_codes, "short_creative_name")
    return rows.join(short, "creative_name", "left")


# --------------------------------------------------------------------------
# Merge

def report_ranks() -> tuple[Column, Column]:
    """Ranks of a report row that may be in the recent report (0), in the history report (1) or in both."""
    return F.when(F.col("_in_recent"), 0).otherwise(1), F.when(F.col("_in_history"), 1).otherwise(0)


def merge_sources(sources: Sequence[tuple[DataFrame, int | tuple[Column, Column]]], key: Sequence[str],
                  frozen: Sequence[str], updatable: Sequence[str]) -> DataFrame:
    """One row per key from ranked sources.

    ``sources`` pairs each DataFrame with its freshness rank (0 = freshest), or,
    where a row stands for equal rows of several sources, with the columns of its
    freshest and its stalest rank.
    Updatable columns come whole from the freshest source holding the key
    (its lowest row_no when a source repeats a key); frozen columns come
    whole from the stalest source (its highest row_no).  A null in the
    winning row is kept, never filled from another source.
    """
    cols = [*key, *frozen, *updatable]
    stacked = None
    for df, rank in sources:
        freshest, stalest = rank if isinstance(rank, tuple) else (F.lit(rank), F.lit(rank))
        part = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols],
                         freshest.alias("_rank"), stalest.alias("_stalest"),
                         (F.col("row_no") if "row_no" in df.columns else F.lit(0).cast("long"))
                         .alias("_row"))
        stacked = part if stacked is None else stacked.unionByName(part)
    merged = stacked.groupBy(*key).agg(
        F.min_by(F.struct(*updatable), F.struct("_rank", "_row")).alias("_u"),
        F.min_by(F.struct(*frozen), F.struct(F.negative("_stalest"), F.negative("_row"))).alias("_f"))
    return merged.select(*key, *[F.col(f"_f.{c}").alias(c) for c in frozen],
                         *[F.col(f"_u.{c}").alias(c) for c in updatable])


# --------------------------------------------------------------------------
# Refreshes

ORDER_FROZEN = ["line_item_goal_quantity"]
ORDER_UPDATABLE = ["order_name", "order_start_date", "order_end_date"]
LINE_ITEM_FROZEN = ["order_id", "short_campaign_name", "short_segment_name"]
LINE_ITEM_UPDATABLE = ["order_name", "line_item_name", "advertiser_name", "advertiser_id",
                       "order_start_date", "order_end_date", "line_item_start_date",
                       "line_item_end_date", "line_item_goal_quantity", "line_item_cost_type",
                       "line_item_cost_per_unit", "line_item_sponsorship_goal_percentage"]
CREATIVE_FROZEN = ["order_id", "short_campaign_name", "short_segment_name", "short_creative_name"]
CREATIVE_UPDATABLE = ["order_name", "line_item_name", "creative_name", "order_start_date",
                      "order_end_date", "line_item_start_date", "line_item_end_date"]


def _recent(as_of: dt.date, days: int = 8) -> tuple[dt.date, dt.date]:
    return as_of - dt.timedelta(days=days), as_of


def _existing_ids(tab: DataFrame) -> DataFrame:
    return tab.select("order_id").filter(F.col("order_id").isNotNull()).distinct()


def refresh_orders(catalog_tabs: DataFrame, delivery: DataFrame, orders: DataFrame,
                   line_items: DataFrame, as_of: dt.date, min_date: dt.date) -> DataFrame:
    """The refreshed 'OrderData' tab: new orders appear, the hand-kept goal stays."""
    from adcast.functions.text import goal_as_number
    existing = catalog_tab(catalog_tabs, "OrderData").filter(F.col("order_id").isNotNull())
    start = earliest_start(existing, min_date)
    keys = windowed_keys(delivery, orders, ["order_id", "line_item_id"], _recent(as_of),
                         (start, as_of), _existing_ids(existing))
    goal = goal_as_number("goal_quantity")
    per_order = (keys.join(line_items.select("line_item_id", "goal_quantity"), "line_item_id", "left")
                 .groupBy("order_id")
                 .agg(F.sum(F.when(F.col("_in_recent"), goal)).alias("_recent_goal"),
                      F.sum(F.when(F.col("_in_history"), goal)).alias("_history_goal"),
                      F.max("_in_recent").alias("_in_recent"),
                      F.max("_in_history").alias("_in_history"))
                 .join(orders.select("order_id", "order_name", "order_start", "order_end"),
                       "order_id")
                 .select("order_id", "order_name",
                         cut_date("order_start").alias("order_start_date"),
                         cut_date("order_end").alias("order_end_date"),
                         "_recent_goal", "_history_goal", "_in_recent", "_in_history"))

    def report(flag: str, goal_col: str) -> DataFrame:
        return per_order.filter(F.col(flag)).withColumn(
            "line_item_goal_quantity", F.col(goal_col).cast("string"))

    return merge_sources([(report("_in_recent", "_recent_goal"), 0),
                          (report("_in_history", "_history_goal"), 1),
                          (existing, 2)],
                         ["order_id"], ORDER_FROZEN, ORDER_UPDATABLE)


def refresh_line_items(catalog_tabs: DataFrame, delivery: DataFrame, orders: DataFrame,
                       line_items: DataFrame, directory: DataFrame, as_of: dt.date,
                       min_date: dt.date, stop_codes: Sequence[str],
                       history_start: dt.date | None = None,
                       history_orders: DataFrame | None = None) -> DataFrame:
    """The refreshed 'LineItems' tab: report values win, hand edits survive.

    By default the history report covers every order of the tab from its
    earliest start; an incremental refresh passes a narrower start and the
    orders still running instead.
    """
    existing = catalog_tab(catalog_tabs, "LineItems").filter(F.col("line_item_id").isNotNull())
    start = history_start or earliest_start(existing, min_date)
    ids = history_orders if history_orders is not None else _existing_ids(existing)
    keys = windowed_keys(delivery, orders, ["order_id", "line_item_id"], _recent(as_of),
                         (start, as_of), ids)
    rows = with_short_names(line_item_rows(keys, orders, line_items, directory), stop_codes,
                            segment_context=("advertiser_name",))
    return merge_sources([(rows, report_ranks()), (existing, 2)],
                         ["line_item_id"], LINE_ITEM_FROZEN, LINE_ITEM_UPDATABLE)


def refresh_creatives(catalog_tabs: DataFrame, delivery: DataFrame, orders: DataFrame,
                      line_items: DataFrame, creatives: DataFrame, as_of: dt.date,
                      min_date: dt.date, stop_codes: Sequence[str]) -> DataFrame:
    """The refreshed 'CreativeTab' at line-item and creative grain."""
    existing = (catalog_tab(catalog_tabs, "CreativeTab")
                .filter(F.col("line_item_id").isNotNull() & F.col("creative_id").isNotNull()))
    start = earliest_start(existing, min_date)
    keys = windowed_keys(delivery, orders, ["order_id", "line_item_id", "creative_id"],
                         _recent(as_of), (start, as_of), _existing_ids(existing))
    rows = creative_rows(keys, orders, line_items, creatives, stop_codes)
    return merge_sources([(rows, report_ranks()), (existing, 2)],
                         ["line_item_id", "creative_id"], CREATIVE_FROZEN, CREATIVE_UPDATABLE)


SORT_KEYS = {
    "OrderData": ["order_start_date", "order_name"],
    "LineItems": ["line_item_start_date", "order_name", "line_item_name"],
    "CreativeTab": ["line_item_start_date", "order_name", "line_item_name"],
}


def sort_catalog(df: DataFrame, tab: str) -> DataFrame:
    """The tab's sheet order: its sort keys, all descending."""
    return df.orderBy(*[F.desc_nulls_last(c) for c in SORT_KEYS[tab]])


def sort_workbook(book: DataFrame) -> DataFrame:
    """Stacked tabs, one after the other, each in its sheet order."""
    longest = max(map(len, SORT_KEYS.values()))
    keys = []
    for k in range(longest):
        own = [F.when(F.col("tab") == tab, F.col(names[k])) for tab, names in SORT_KEYS.items() if k < len(names)]
        keys.append(F.desc_nulls_last(F.coalesce(*own)))
    return book.orderBy("tab", *keys)


KEY_COLUMNS = {"OrderData": ("order_id",), "LineItems": ("line_item_id",), "CreativeTab": ("line_item_id", "creative_id")}


def _as_text(df: DataFrame, name: str) -> Column:
    """A value as text, numbers as plain decimals without trailing zeros."""
    if df.schema[name].dataType.typeName() != "double":
        return F.col(name).cast("string")
    return F.regexp_replace(F.col(name).cast("decimal(38,9)").cast("string"), r"\.?0+$", "")


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two versions of the workbook, matched by each tab's key.

    Both versions are stacked and each key's rows meet in one aggregate, so
    neither version is joined with the other.  A changed row gives one row per
    column that differs.  Rows with a null in their key are left out.
    """
    def keyed(book: DataFrame, version: str) -> DataFrame:
        ids = sorted({c for key in KEY_COLUMNS.values() for c in key})
        own = {c: F.when(F.col("tab").isin(*[t for t, key in KEY_COLUMNS.items() if c in key]), F.col(c)) for c in ids}
        whole = [F.when(F.col("tab") == t, F.array_size(F.array_compact(F.array(*key))) == len(key)) for t, key in KEY_COLUMNS.items()]
        values = [F.when(own[c].isNull(), _as_text(book, c)) if c in own else _as_text(book, c) for c in fields]
        return book.filter(F.coalesce(*whole)).select("tab", *[own[c].alias(c) for c in ids], F.lit(version).alias("version"),
                                                      F.array(*values).alias("values"))
    fields = [c for c in old.columns if c != "tab"]
    keys = ["tab", "order_id", "line_item_id", "creative_id"]
    met = (keyed(old, "old").unionByName(keyed(new, "new")).groupBy(*keys)
           .agg(*[F.max(F.when(F.col("version") == v, F.col("values"))).alias(v) for v in ("old", "new")]))
    both = F.zip_with("old", "new", lambda a, b: F.struct(a.alias("old"), b.alias("new")))
    named = F.transform(both, lambda x, k: F.struct(F.get(F.lit(fields), k).alias("field"), x["old"].alias("old"), x["new"].alias("new")))
    differing = F.filter(named, lambda x: ~x["old"].eqNullSafe(x["new"]))
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("field", "old", "new")]))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    return (met.select(*keys, change.alias("change"), F.explode(F.when(change == "CHANGED", differing).otherwise(nothing)).alias("d"))
            .select(*keys, "change", "d.field", F.col("d.old").alias("old_value"), F.col("d.new").alias("new_value")))


def dedupe_catalog_rows(catalog_tabs: DataFrame) -> DataFrame:
    """One whole row per key and tab, the one with the lowest row_no."""
    key = (F.when(F.col("tab") == "OrderData", F.col("order_id"))
           .otherwise(F.col("line_item_id")))
    sub = F.when(F.col("tab") == "CreativeTab", F.col("creative_id"))
    valid = ((F.col("tab") == "OrderData") & F.col("order_id").isNotNull()) | \
            ((F.col("tab") == "LineItems") & F.col("line_item_id").isNotNull()) | \
            ((F.col("tab") == "CreativeTab") & F.col("line_item_id").isNotNull()
             & F.col("creative_id").isNotNull())
    rows = catalog_tabs.filter(valid).withColumn("_k", key).withColumn("_s", sub)
    cols = [c for c in catalog_tabs.columns]
    first = (rows.groupBy("tab", "_k", "_s")
             .agg(F.min_by(F.struct(*cols), "row_no").alias("r")))
    return first.select("r.*")
