"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from adcast.plans import catalog_jobs, delivery_jobs, sheet_jobs

JOBS = [
    delivery_jobs.delivery_report, delivery_jobs.active_entities,
    delivery_jobs.daily_delivery_by_channel, delivery_jobs.top_channels_by_month,
    delivery_jobs.advertiser_share_by_channel, delivery_jobs.creative_share_by_line_item,
    delivery_jobs.order_delivery_totals, delivery_jobs.line_item_pacing,
    delivery_jobs.flight_violations, delivery_jobs.off_target_delivery,
    delivery_jobs.late_delivery_rows, delivery_jobs.delivery_restatements,
    delivery_jobs.orphan_delivery_keys, delivery_jobs.ambiguous_order_names,
    delivery_jobs.stale_catalog_rows, delivery_jobs.catalog_drift,
    delivery_jobs.approx_distinct_creatives_by_channel, delivery_jobs.approx_impression_quantiles,
    delivery_jobs.approx_heavy_line_items,
    catalog_jobs.short_segment_names, catalog_jobs.dedupe_catalog_rows,
    catalog_jobs.split_by_refresh, catalog_jobs.rollup_order_goals,
    catalog_jobs.clean_line_item_report,
    sheet_jobs.pending_preview, sheet_jobs.creative_links, sheet_jobs.resolve_ad_units,
    sheet_jobs.resolve_locations, sheet_jobs.resolve_order_ids, sheet_jobs.resolve_parties,
    sheet_jobs.apply_presets, sheet_jobs.name_event_line_items,
    sheet_jobs.build_event_line_item_records, sheet_jobs.build_regular_line_item_records,
    sheet_jobs.sync_orders,
]

# Jobs whose final step is a window over a result bounded by a fixed dimension.
BOUNDED_SINGLE_PARTITION = {"delivery_by_state_device"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_or_python_rows(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{job.__name__}: {bad}"
    if job.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, job.__name__


def test_hot_copies_collapse_before_the_shuffle(spark, small_root):
    from pyspark.sql import functions as F
    from adcast.operators.settle import settle_for_day_files
    from adcast.sources.tables import Tables
    raw = Tables(spark, small_root).delivery
    n = raw.count()
    # Made-up skew: one row copied until its copies are a third of all rows.
    row = raw.first()
    hot = spark.range(n // 2).select(
        *[F.lit(row[c]).cast(raw.schema[c].dataType).alias(c) for c in raw.columns])
    out = settle_for_day_files(raw.unionByName(hot))
    assert out.count() == settle_for_day_files(raw).count()
    out_plan = io.StringIO()
    with contextlib.redirect_stdout(out_plan):
        out.explain()
    text = out_plan.getvalue()
    # The deepest exchange sits above a map-side partial aggregate.
    assert "partial_max" in text[text.rfind("Exchange"):]


def test_delivery_scan_is_pruned(spark, small_root):
    import datetime as dt
    plan = _plan(delivery_jobs.delivery_report(spark, small_root, dt.date(2024, 1, 1),
                                               dt.date(2024, 1, 31)))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(day" in scan
