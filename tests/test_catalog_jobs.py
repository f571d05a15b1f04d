"""Catalog jobs against their SQL statements, plus refresh properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcast.plans import catalog_jobs as J
from adcast.plans import catalog_sql as S
from tests.compare import assert_same

CASES = [
    (J.short_campaign_names, S.SHORT_CAMPAIGN_NAMES_SQL),
    (J.short_creative_names, S.SHORT_CREATIVE_NAMES_SQL),
    (J.short_segment_names, S.SHORT_SEGMENT_NAMES_SQL),
    (J.dedupe_catalog_rows, S.DEDUPE_CATALOG_ROWS_SQL),
    (J.classify_refresh, S.CLASSIFY_REFRESH_SQL),
    (J.split_by_refresh, S.SPLIT_BY_REFRESH_SQL),
    (J.refresh_scope, S.REFRESH_SCOPE_SQL),
    (J.rollup_order_goals, S.ROLLUP_ORDER_GOALS_SQL),
    (J.clean_line_item_report, S.CLEAN_LINE_ITEM_REPORT_SQL),
]

REFRESHES = [
    (J.refresh_order_catalog, S.REFRESH_ORDER_CATALOG_SQL),
    (J.refresh_line_item_catalog, S.REFRESH_LINE_ITEM_CATALOG_SQL),
    (J.refresh_creative_catalog, S.REFRESH_CREATIVE_CATALOG_SQL),
    (J.incremental_catalog_refresh, S.INCREMENTAL_CATALOG_REFRESH_SQL),
    (J.refresh_all_catalogs, S.REFRESH_ALL_CATALOGS_SQL),
    (J.catalog_refresh_restart, S.CATALOG_REFRESH_RESTART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_root, job, sql):
    assert_same(job(spark, tables_root), tables_root, sql)


@pytest.mark.parametrize("job,sql", REFRESHES, ids=[c[0].__name__ for c in REFRESHES])
def test_refresh_matches_sql(spark, tables_root, scratch, job, sql):
    assert_same(job(spark, tables_root, out_dir=scratch), tables_root, sql)


def test_hand_edits_survive_refresh(spark, small_root, scratch):
    tabs = spark.read.parquet(f"{small_root}/catalog_tabs.parquet")
    edited = (tabs.filter("tab = 'LineItems' AND short_segment_name IS NOT NULL")
              .groupBy("line_item_id").agg(F.max_by("short_segment_name", "row_no").alias("kept")))
    out = J.refresh_line_item_catalog(spark, small_root, out_dir=scratch)
    lost = edited.join(out, "line_item_id").filter(~F.col("kept").eqNullSafe(F.col("short_segment_name")))
    assert lost.isEmpty()
    # No line item of the old tab disappears.
    old = tabs.filter("tab = 'LineItems' AND line_item_id IS NOT NULL").select("line_item_id")
    assert old.join(out, "line_item_id", "left_anti").isEmpty()


def test_restart_resumes_without_rewriting(spark, small_root, scratch):
    with pytest.raises(J.RefreshStopped):
        J.restartable_refresh(spark, small_root, out_dir=scratch, stop_after=1)
    resumed = J.restartable_refresh(spark, small_root, out_dir=scratch)
    once = J.refresh_all_catalogs(spark, small_root, out_dir=scratch + "/once")
    assert resumed.exceptAll(once).isEmpty() and once.exceptAll(resumed).isEmpty()


def test_versions_are_compared_unsorted(spark, small_root, scratch):
    changes = J.catalog_version_changes(spark, small_root, out_dir=scratch)
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [tab" in plan and "Sort [" not in plan
