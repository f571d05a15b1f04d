"""Upload checks, report state and workbook changes: against SQL over the tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adcast.operators import catalog, report_state
from adcast.plans import catalog_jobs
from adcast.sources.tables import AD_CREATIVES, AD_LINE_ITEMS, AD_ORDERS, DELIVERY, Tables


def rows_of(spark, schema, rows):
    """Rows with null for every column not given."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_only_touched_days_are_renewed(spark, scratch):
    def reported(day, hour, impressions, unit=5):
        return dict(day=dt.date(2024, 1, day), order_id=1, line_item_id=2, creative_id=3, ad_unit_id=unit, device_category_id=4,
                    impressions=impressions, reported_at=dt.datetime(2024, 2, 1, hour))

    def files():
        days = os.path.join(scratch, "days")
        return {d: sorted(os.listdir(os.path.join(days, d))) for d in os.listdir(days) if d.startswith("day=")}
    first = rows_of(spark, DELIVERY, [reported(1, 1, 10), reported(2, 1, 20)])
    report_state.take_in(first, scratch)
    before = files()
    later = rows_of(spark, DELIVERY, [reported(2, 2, 25), reported(3, 1, 7, unit=6)])
    for _ in range(2):  # the second time changes nothing
        report_state.take_in(later, scratch)
        assert files()["day=2024-01-01"] == before["day=2024-01-01"]
        found = report_state.channel_report(spark, scratch).filter("period = 'YEAR'").collect()
        assert sorted((r["ad_unit_id"], r["impressions"], r["active_days"]) for r in found) == [(5, 35, 2), (6, 7, 1)]


def test_workbook_changes_by_hand(spark):
    schema = "tab string, order_id long, line_item_id long, creative_id long, order_name string, line_item_cost_per_unit double"
    old = spark.createDataFrame([("OrderData", 1, None, None, "A", None), ("OrderData", 2, None, None, "B", None), ("OrderData", None, None, None, "C", None),
                                 ("LineItems", 1, 7, None, "A", 230.0), ("CreativeTab", 1, 7, 8, None, None)], schema)
    new = spark.createDataFrame([("OrderData", 1, None, None, "A", None), ("OrderData", 3, None, None, "B", None),
                                 ("LineItems", 2, 7, None, "A", 230.5), ("CreativeTab", 1, 7, 8, "", None)], schema)
    expected = {("OrderData", 2, None, None, "REMOVED", None, None, None), ("OrderData", 3, None, None, "ADDED", None, None, None),
                ("LineItems", None, 7, None, "CHANGED", "order_id", "1", "2"), ("LineItems", None, 7, None, "CHANGED", "line_item_cost_per_unit", "230", "230.5"),
                ("CreativeTab", None, 7, 8, "CHANGED", "order_name", None, "")}
    assert {tuple(r) for r in catalog.version_changes(old, new).collect()} == expected
    swap = {"ADDED": "REMOVED", "REMOVED": "ADDED", "CHANGED": "CHANGED"}
    assert {tuple(r) for r in catalog.version_changes(new, old).collect()} == {(*r[:4], swap[r[4]], r[5], r[7], r[6]) for r in expected}


def test_workbook_changes_and_order(spark, small_root, scratch):
    changes = catalog_jobs.catalog_version_changes(spark, small_root, out_dir=scratch)
    assert {r["change"] for r in changes.select("change").distinct().collect()} <= {"ADDED", "REMOVED", "CHANGED"}
    assert changes.groupBy("tab", "order_id", "line_item_id", "creative_id", "field").count().filter("count > 1").isEmpty()
    book = catalog_jobs.refresh_all_catalogs(spark, small_root, out_dir=scratch)
    starts = [(r["tab"], r["order_start_date"] if r["tab"] == "OrderData" else r["line_item_start_date"]) for r in book.collect()]
    for tab in catalog_jobs.TABS:
        own = [s or "" for t, s in starts if t == tab]
        assert own and own == sorted(own, reverse=True)


def test_unknown_line_items_and_creatives_keep_their_catalog_rows(spark):
    keys = spark.createDataFrame([(1, 7, 8), (1, 70, 80)], "order_id long, line_item_id long, creative_id long")
    orders = rows_of(spark, AD_ORDERS, [dict(order_id=1, order_name="A")])
    items = rows_of(spark, AD_LINE_ITEMS, [dict(line_item_id=7, line_item_name="L")])
    creatives = rows_of(spark, AD_CREATIVES, [dict(creative_id=8, creative_name="C")])
    found = catalog.creative_rows(keys, orders, items, creatives, ()).collect()
    assert {(r["line_item_id"], r["creative_id"], r["line_item_name"], r["creative_name"]) for r in found} == {(7, 8, "L", "C"), (70, 80, None, None)}


def test_pacing_of_a_flight_without_a_start(spark):
    from adcast.operators.delivery import line_item_pacing
    items = rows_of(spark, AD_LINE_ITEMS, [dict(line_item_id=1, goal_quantity="5", line_item_end="2024-01-31T00:00:00-06:00")])
    row = line_item_pacing(rows_of(spark, DELIVERY, []), items, dt.date(2024, 1, 10)).first()
    assert (row["elapsed"], row["pacing"]) == (None, None)


def test_open_days_wait_until_the_table_ends(spark, scratch):
    from adcast.plans.stream_jobs import stream_daily_line_item_totals
    rows = [dict(day=dt.date(2024, 1, d), order_id=1, line_item_id=2, creative_id=3, ad_unit_id=4, device_category_id=5, impressions=d,
                 reported_at=dt.datetime(2024, 1, d + 1)) for d in (1, 9)]
    rows_of(spark, DELIVERY, rows).write.parquet(os.path.join(scratch, "in", "delivery.parquet"))
    for ended, days in ((False, {1}), (True, {1, 9})):
        found = stream_daily_line_item_totals(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), ended=ended)
        assert {r["impressions"] for r in found.collect()} == days
