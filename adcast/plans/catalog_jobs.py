"""Catalog jobs: refresh the hand-kept order, line-item and creative tabs.

Refreshes publish each new tab as a new version of a versioned table (see
:mod:`adcast.sources.versioned`) in the session's shared folder, or in
``out_dir`` when given; the job returns the published rows.  The SQL
statements these jobs are checked against live in
:mod:`adcast.plans.catalog_sql`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.operators import catalog as C
from adcast.plans import defaults as D
from adcast.session import shared_dir
from adcast.sources import versioned
from adcast.sources.tables import Tables, table_path


def _catalog_root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return os.path.join(out_dir or os.path.join(shared_dir(spark), "adcast", "catalog"), name)


def publish_tab(df: DataFrame, tab: str, table_root: str, version: str | None = None) -> DataFrame:
    """Write a refreshed tab as a new version, in sheet order, and read it back."""
    path = versioned.publish(C.sort_catalog(df, tab), table_root, version, label=tab)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------
# short names

def short_campaign_names(spark: SparkSession, root: str,
                         stop_codes: Sequence[str] = D.STOP_CODES) -> DataFrame:
    """Short campaign name of every distinct ad-server order name."""
    return C.campaign_short_names(Tables(spark, root).ad_orders, stop_codes)


def short_creative_names(spark: SparkSession, root: str,
                         stop_codes: Sequence[str] = D.STOP_CODES) -> DataFrame:
    """Short creative name of every distinct creative name (no context words)."""
    t = Tables(spark, root)
    names = t.ad_creatives.select("creative_name")
    return C.with_creative_short_names(names.distinct(), stop_codes)


def short_segment_names(spark: SparkSession, root: str,
                        stop_codes: Sequence[str] = D.STOP_CODES) -> DataFrame:
    """Short segment name of each line item, advertiser and campaign words removed."""
    t = Tables(spark, root)
    rows = (t.ad_line_items.select("line_item_id", "line_item_name", "order_id")
            .join(t.ad_orders.select("order_id", "order_name", "advertiser_id"), "order_id", "left")
            .join(t.directory.select(F.col("party_id").alias("advertiser_id"),
                                     F.col("name").alias("advertiser_name")),
                  "advertiser_id", "left"))
    named = C.with_short_names(rows, stop_codes, segment_context=("advertiser_name",))
    return named.select("line_item_id", "short_segment_name")


# --------------------------------------------------------------------------
# catalog structure

def dedupe_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """One whole row per key in each tab, the first by sheet position."""
    rows = C.dedupe_catalog_rows(Tables(spark, root).catalog_tabs)
    return rows.select("tab", "row_no", "order_id", "line_item_id", "creative_id", "order_name",
                       "line_item_name", "creative_name", "short_campaign_name",
                       "short_segment_name", "short_creative_name", "line_item_goal_quantity")


def _line_item_tab(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_tab(Tables(spark, root).catalog_tabs, "LineItems")


def classify_refresh(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Each catalog order as UNLIMITED, RUNNING or STORED on as_of."""
    return C.classify_refresh(_line_item_tab(spark, root), as_of)


def split_by_refresh(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Catalog line-item rows to fetch again (REFETCH) or carry over (CARRY)."""
    tab = _line_item_tab(spark, root)
    return C.split_by_refresh(tab, C.classify_refresh(tab, as_of))


def refresh_scope(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                  min_date: dt.date = D.MIN_DATE) -> DataFrame:
    """Report date range and order ids of an incremental refresh."""
    tab = _line_item_tab(spark, root)
    classes = C.classify_refresh(tab, as_of)
    start = C.refresh_start(tab, classes, min_date)
    return C.refetch_order_ids(tab, classes).select(
        "order_id", F.lit(start).alias("range_start"), F.lit(as_of).alias("range_end"))


# --------------------------------------------------------------------------
# reports

def rollup_order_goals(spark: SparkSession, root: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Goals of the line items that delivered in range, summed up to their order."""
    t = Tables(spark, root)
    return (C.order_report(t.delivery, t.ad_orders, t.ad_line_items, start, end)
            .select("order_name", "order_id", "order_start_date", "order_end_date", "goal_total"))


def clean_line_item_report(spark: SparkSession, root: str, start: dt.date | None = None,
                           end: dt.date | None = None,
                           blocked_order_ids: Sequence[int] = ()) -> DataFrame:
    """Cleaned line-item report over [start, end] (by default all days), test and blocked orders removed."""
    t = Tables(spark, root)
    return C.clean_line_item_report(t.delivery, t.ad_orders, t.ad_line_items, t.directory,
                                    start, end, blocked_order_ids=blocked_order_ids)


# --------------------------------------------------------------------------
# refreshes

def refresh_order_catalog(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                          min_date: dt.date = D.MIN_DATE, out_dir: str | None = None) -> DataFrame:
    """Refresh and publish the 'OrderData' tab."""
    t = Tables(spark, root)
    tab = C.refresh_orders(t.catalog_tabs, t.delivery, t.ad_orders, t.ad_line_items,
                           as_of, min_date)
    out = publish_tab(tab, "OrderData", _catalog_root(spark, out_dir, "OrderData"))
    return out.select("order_id", "order_name", "order_start_date", "order_end_date",
                      "line_item_goal_quantity")


def refresh_line_item_catalog(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                              min_date: dt.date = D.MIN_DATE,
                              stop_codes: Sequence[str] = D.STOP_CODES,
                              out_dir: str | None = None) -> DataFrame:
    """Refresh and publish the 'LineItems' tab."""
    t = Tables(spark, root)
    tab = C.refresh_line_items(t.catalog_tabs, t.delivery, t.ad_orders, t.ad_line_items,
                               t.directory, as_of, min_date, stop_codes)
    out = publish_tab(tab, "LineItems", _catalog_root(spark, out_dir, "LineItems"))
    return out.select("line_item_id", *C.LINE_ITEM_FROZEN[:1], *C.LINE_ITEM_UPDATABLE,
                      *C.LINE_ITEM_FROZEN[1:])


def refresh_creative_catalog(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                             min_date: dt.date = D.MIN_DATE,
                             stop_codes: Sequence[str] = D.STOP_CODES,
                             out_dir: str | None = None) -> DataFrame:
    """Refresh and publish the 'CreativeTab' tab."""
    t = Tables(spark, root)
    tab = C.refresh_creatives(t.catalog_tabs, t.delivery, t.ad_orders, t.ad_line_items,
                              t.ad_creatives, as_of, min_date, stop_codes)
    out = publish_tab(tab, "CreativeTab", _catalog_root(spark, out_dir, "CreativeTab"))
    return out.select("line_item_id", "creative_id", "order_id", *C.CREATIVE_UPDATABLE,
                      *C.CREATIVE_FROZEN[1:])


def incremental_catalog_refresh(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                                min_date: dt.date = D.MIN_DATE,
                                stop_codes: Sequence[str] = D.STOP_CODES,
                                out_dir: str | None = None) -> DataFrame:
    """Refresh the 'LineItems' tab re-reading only running and unlimited orders.

    Rows of finished orders are carried over unchanged unless they delivered
    recently; the history report reads only the days from the earliest
    running start, so a day-partitioned fact table is pruned at the scan.
    """
    t = Tables(spark, root)
    tab = C.catalog_tab(t.catalog_tabs, "LineItems")
    classes = C.classify_refresh(tab, as_of)
    start = C.refresh_start(tab, classes, min_date)
    ids = C.refetch_order_ids(tab, classes)
    refreshed = C.refresh_line_items(t.catalog_tabs, t.delivery, t.ad_orders, t.ad_line_items,
                                     t.directory, as_of, min_date, stop_codes,
                                     history_start=start, history_orders=ids)
    out = publish_tab(refreshed, "LineItems", _catalog_root(spark, out_dir, "LineItemsIncremental"))
    return out.select("line_item_id", "order_id", "order_name", "line_item_name",
                      "order_end_date", "line_item_goal_quantity", "short_campaign_name",
                      "short_segment_name")


ALL_COLUMNS = [
    "tab", "order_id", "line_item_id", "creative_id", "order_name", "line_item_name",
    "creative_name", "advertiser_name", "advertiser_id", "order_start_date", "order_end_date",
    "line_item_start_date", "line_item_end_date", "line_item_goal_quantity",
    "line_item_cost_type", "line_item_cost_per_unit", "line_item_sponsorship_goal_percentage",
    "short_campaign_name", "short_segment_name", "short_creative_name"]
TABS = ("OrderData", "LineItems", "CreativeTab")


def _refreshed_tabs(spark: SparkSession, root: str, as_of: dt.date, min_date: dt.date,
                    stop_codes: Sequence[str]) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {
        "OrderData": C.refresh_orders(t.catalog_tabs, t.delivery, t.ad_orders, t.ad_line_items,
                                      as_of, min_date),
        "LineItems": C.refresh_line_items(t.catalog_tabs, t.delivery, t.ad_orders,
                                          t.ad_line_items, t.directory, as_of, min_date,
                                          stop_codes),
        "CreativeTab": C.refresh_creatives(t.catalog_tabs, t.delivery, t.ad_orders,
                                           t.ad_line_items, t.ad_creatives, as_of, min_date,
                                           stop_codes),
    }


def _as_workbook_rows(df: DataFrame, tab: str) -> DataFrame:
    schema = {"order_id": "long", "line_item_id": "long", "creative_id": "long",
              "advertiser_id": "long", "line_item_cost_per_unit": "double"}
    return df.select(*[
        F.lit(tab).alias(c) if c == "tab" else
        (F.col(c) if c in df.columns else F.lit(None).cast(schema.get(c, "string")).alias(c))
        for c in ALL_COLUMNS])


def publish_workbook(spark: SparkSession, root: str, as_of: dt.date, min_date: dt.date, stop_codes: Sequence[str],
                     out_dir: str | None = None) -> DataFrame:
    """Refresh all three tabs with one as_of and publish them as one workbook version; its rows in no order."""
    tabs = _refreshed_tabs(spark, root, as_of, min_date, stop_codes)
    book = None
    for name in TABS:
        part = _as_workbook_rows(tabs[name], name)
        book = part if book is None else book.unionByName(part)
    path = versioned.publish(book, _catalog_root(spark, out_dir, "Workbook"),
                             partition_by=["tab"], label=str(as_of))
    return spark.read.parquet(path).select(*ALL_COLUMNS)


def refresh_all_catalogs(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                         min_date: dt.date = D.MIN_DATE, stop_codes: Sequence[str] = D.STOP_CODES,
                         out_dir: str | None = None) -> DataFrame:
    """Refresh and publish the workbook; returns its rows in sheet order."""
    return C.sort_workbook(publish_workbook(spark, root, as_of, min_date, stop_codes, out_dir))


def catalog_version_changes(spark: SparkSession, root: str, new_as_of: dt.date | None = None, old_as_of: dt.date | None = None,
                            min_date: dt.date = D.MIN_DATE, stop_codes: Sequence[str] = D.STOP_CODES,
                            out_dir: str | None = None) -> DataFrame:
    """What a refresh changes in the workbook since an earlier date, by default 30 days before the latest delivery.

    Both versions are stored as workbook versions of their own.
    """
    new_as_of = new_as_of or Tables(spark, root).delivery.agg(F.max("day")).first()[0]
    old_as_of = old_as_of or new_as_of - dt.timedelta(days=30)
    old, new = (publish_workbook(spark, root, as_of, min_date, stop_codes, out_dir) for as_of in (old_as_of, new_as_of))
    return C.version_changes(old, new)


class RefreshStopped(RuntimeError):
    """Raised when a restartable refresh is told to stop after some tabs."""


INPUTS = ("catalog_tabs", "delivery", "ad_orders", "ad_line_items", "ad_creatives", "directory")


def input_state(spark: SparkSession, root: str) -> str:
    """Size and last change of every file of the tables that a refresh reads."""
    found = []
    for name in INPUTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return ",".join(sorted(found))


def run_key(root: str, as_of: dt.date, min_date: dt.date, stop_codes: Sequence[str], inputs: str) -> str:
    """Deterministic identity of one refresh run: same input files, parameters and code, same key."""
    from adcast import __version__
    text = "|".join([__version__, os.path.abspath(root), str(as_of), str(min_date),
                     ",".join(stop_codes), inputs])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def restartable_refresh(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                        min_date: dt.date = D.MIN_DATE, stop_codes: Sequence[str] = D.STOP_CODES,
                        out_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Refresh the workbook tab by tab so a stopped run resumes where it stopped.

    Each tab is staged under the run's key; a progress table records a tab
    as complete only after its stage is committed.  A resumed run skips the
    complete tabs and rewrites a half-written one from scratch.  Only when
    all three are complete is the workbook published, as one version, so
    readers never see tabs from different as_of dates.  ``stop_after``
    simulates a stop after that many tabs.
    """
    base = _catalog_root(spark, out_dir, "Workbook")
    key = run_key(root, as_of, min_date, stop_codes, input_state(spark, root))
    stage_root = os.path.join(base, "_runs", key)
    progress_path = os.path.join(base, "_progress")
    done_rows = versioned.manifest(spark, progress_path).filter(
        F.col("label").startswith(key + ":")).select("label").collect()
    done = {r["label"].split(":", 1)[1] for r in done_rows}
    tabs = _refreshed_tabs(spark, root, as_of, min_date, stop_codes)
    written = 0
    for name in TABS:
        if name in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise RefreshStopped(f"stopped before tab {name}")
        _as_workbook_rows(tabs[name], name).write.mode("overwrite").parquet(
            os.path.join(stage_root, name))
        versioned.publish(spark.createDataFrame([(name,)], "tab string"), progress_path,
                          version=f"{key}-{name}", label=f"{key}:{name}")
        written += 1
    book = None
    for name in TABS:
        part = spark.read.parquet(os.path.join(stage_root, name))
        book = part if book is None else book.unionByName(part)
    path = versioned.publish(book, base, version=f"run-{key}", partition_by=["tab"],
                             label=str(as_of))
    return C.sort_workbook(spark.read.parquet(path).select(*ALL_COLUMNS))


def catalog_refresh_restart(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The workbook a restartable refresh publishes, in its checked columns."""
    book = restartable_refresh(spark, root, out_dir=out_dir)
    return book.select("tab", "order_id", "line_item_id", "creative_id", "order_name",
                       "line_item_goal_quantity", "short_campaign_name", "short_segment_name")
