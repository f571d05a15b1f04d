"""Sheet jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from adcast.plans import sheet_jobs as J
from adcast.plans import sheet_sql as S
from tests.compare import assert_same

CASES = [
    (J.load_order_sheet, S.LOAD_ORDER_SHEET_SQL),
    (J.load_regular_sheet, S.LOAD_REGULAR_SHEET_SQL),
    (J.load_event_sheet, S.LOAD_EVENT_SHEET_SQL),
    (J.pending_preview, S.PENDING_PREVIEW_SQL),
    (J.plan_changes, S.PLAN_CHANGES_SQL),
    (J.due_line_items, S.DUE_LINE_ITEMS_SQL),
    (J.creative_links, S.CREATIVE_LINKS_SQL),
    (J.build_ad_unit_dim, S.BUILD_AD_UNIT_DIM_SQL),
    (J.build_geo_dim, S.BUILD_GEO_DIM_SQL),
    (J.parse_presets, S.PARSE_PRESETS_SQL),
    (J.apply_presets, S.APPLY_PRESETS_SQL),
    (J.resolve_ad_units, S.RESOLVE_AD_UNITS_SQL),
    (J.resolve_locations, S.RESOLVE_LOCATIONS_SQL),
    (J.resolve_devices, S.RESOLVE_DEVICES_SQL),
    (J.resolve_order_ids, S.RESOLVE_ORDER_IDS_SQL),
    (J.resolve_parties, S.RESOLVE_PARTIES_SQL),
    (J.lookup_line_items_by_name, S.LOOKUP_LINE_ITEMS_BY_NAME_SQL),
    (J.preset_usage, S.PRESET_USAGE_SQL),
    (J.parse_terms_event, S.PARSE_TERMS_EVENT_SQL),
    (J.parse_terms_regular, S.PARSE_TERMS_REGULAR_SQL),
    (J.name_event_line_items, S.NAME_EVENT_LINE_ITEMS_SQL),
    (J.refresh_event_names, S.REFRESH_EVENT_NAMES_SQL),
    (J.validate_regular_rows, S.VALIDATE_REGULAR_ROWS_SQL),
    (J.validate_event_rows, S.VALIDATE_EVENT_ROWS_SQL),
    (J.build_event_line_item_records, S.BUILD_EVENT_LINE_ITEM_RECORDS_SQL),
    (J.build_regular_line_item_records, S.BUILD_REGULAR_LINE_ITEM_RECORDS_SQL),
    (J.sync_orders, S.SYNC_ORDERS_SQL),
    (J.build_order_records, S.BUILD_ORDER_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_root, job, sql):
    assert_same(job(spark, tables_root), tables_root, sql)
