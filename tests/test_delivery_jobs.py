"""Delivery jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from adcast.plans import delivery_jobs as J
from tests.compare import assert_same

CASES = [
    (J.delivery_report, J.DELIVERY_REPORT_SQL),
    (J.active_entities, J.ACTIVE_ENTITIES_SQL),
    (J.daily_delivery_by_channel, J.DAILY_DELIVERY_BY_CHANNEL_SQL),
    (J.delivery_by_state_device, J.DELIVERY_BY_STATE_DEVICE_SQL),
    (J.top_channels_by_month, J.TOP_CHANNELS_BY_MONTH_SQL),
    (J.advertiser_share_by_channel, J.ADVERTISER_SHARE_BY_CHANNEL_SQL),
    (J.creative_share_by_line_item, J.CREATIVE_SHARE_BY_LINE_ITEM_SQL),
    (J.order_delivery_totals, J.ORDER_DELIVERY_TOTALS_SQL),
    (J.line_item_pacing, J.LINE_ITEM_PACING_SQL),
    (J.flight_violations, J.FLIGHT_VIOLATIONS_SQL),
    (J.off_target_delivery, J.OFF_TARGET_DELIVERY_SQL),
    (J.late_delivery_rows, J.LATE_DELIVERY_ROWS_SQL),
    (J.delivery_restatements, J.DELIVERY_RESTATEMENTS_SQL),
    (J.orphan_delivery_keys, J.ORPHAN_DELIVERY_KEYS_SQL),
    (J.ambiguous_order_names, J.AMBIGUOUS_ORDER_NAMES_SQL),
    (J.stale_catalog_rows, J.STALE_CATALOG_ROWS_SQL),
    (J.catalog_drift, J.CATALOG_DRIFT_SQL),
    (J.approx_impression_quantiles, J.IMPRESSION_QUANTILES_SQL),
    (J.approx_heavy_line_items, J.HEAVY_LINE_ITEMS_SQL),
    (J.revenue_by_month, J.REVENUE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_root, job, sql):
    assert_same(job(spark, tables_root), tables_root, sql)


def test_reports_read_published_settled_table(spark, small_root, scratch):
    import contextlib
    import datetime as dt
    import io
    import os
    J.ingest_delivery(spark, small_root, out_dir=scratch)
    spark.conf.set("adcast.settled.path", os.path.join(scratch, "settled"))
    spark.conf.set("adcast.settled.root", small_root)
    try:
        start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
        df = J.delivery_report(spark, small_root, start, end)
        sql = J.DELIVERY_REPORT_SQL.replace("day IS NOT NULL", f"day BETWEEN DATE '{start}' AND DATE '{end}'")
        assert_same(df, small_root, sql)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            df.explain(mode="formatted")
        assert "PartitionFilters: [isnotnull(day" in plan.getvalue()
    finally:
        spark.conf.unset("adcast.settled.path")


def test_ingest_publishes_settled_table(spark, small_root, scratch):
    first = J.ingest_delivery(spark, small_root, out_dir=scratch)
    assert_same(first, small_root, J.SETTLED_DELIVERY_SQL)
    again = J.ingest_delivery(spark, small_root, out_dir=scratch)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
