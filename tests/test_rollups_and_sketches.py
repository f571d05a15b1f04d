"""Queries without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import os
import re

import duckdb
from pyspark.sql import functions as F

from adcast.plans import delivery_jobs, sheet_jobs, upload_jobs
from tests.compare import duckdb_result


def _settled_by(root: str, column: str) -> dict:
    cols, rows = duckdb_result(root, f"WITH {delivery_jobs.SETTLED_CTE} "
                                     f"SELECT {column}, sum(impressions) FROM settled GROUP BY 1")
    return {r[0]: int(r[1]) for r in rows}


def _totals(parent: dict, own: dict) -> tuple[dict, dict]:
    """Subtree totals and depth below the root, following parents until a repeat."""
    total = {n: 0 for n in parent}
    levels = {}
    for node in parent:
        seen = [node]
        cur = parent[node]
        while cur is not None and cur in parent and cur not in seen:
            seen.append(cur)
            cur = parent[cur]
        levels[node] = len(seen) - 1
        for ancestor in seen:
            total[ancestor] += own.get(node, 0)
    return total, levels


def test_ad_unit_tree_matches_brute_force(spark, tables_root):
    _, rows = duckdb_result(tables_root, "SELECT ad_unit FROM ad_unit_export")
    parent, name, depth = {}, {}, {}
    for (path,) in rows:  # file order: later rows win
        ids = []
        for d, seg in enumerate(path.split("»")):
            m = re.search(r"\(([0-9]+)\)\s*$", seg)
            node = int(m.group(1)) if m else None
            if node is not None:
                parent[node] = ids[-1] if ids and ids[-1] is not None else None
                name[node] = seg.split("(")[0].strip()
                depth[node] = d
            ids.append(node)
    own = _settled_by(tables_root, "ad_unit_id")
    total, _ = _totals(parent, own)
    got = {r["ad_unit_id"]: r for r in delivery_jobs.ad_unit_tree_rollup(spark, tables_root).collect()}
    assert set(got) == set(parent)
    for node, r in got.items():
        assert (r["name"], r["parent_id"], r["depth"]) == (name[node], parent[node], depth[node])
        assert r["own_impressions"] == own.get(node, 0)
        assert r["total_impressions"] == total[node]


def test_place_tree_matches_brute_force(spark, tables_root):
    _, rows = duckdb_result(tables_root, "SELECT DISTINCT location_id, canonical_parent_id FROM geo_places")
    ids = {r[0] for r in rows}
    parent = {r[0]: (r[1] if r[1] in ids and r[1] != r[0] else None) for r in rows}
    own = {k: v for k, v in _settled_by(tables_root, "location_id").items() if k in ids}
    total, levels = _totals(parent, own)
    got = delivery_jobs.place_tree_rollup(spark, tables_root).collect()
    assert {r["location_id"] for r in got} == ids
    for r in got:
        assert r["own_impressions"] == own.get(r["location_id"], 0)
        assert r["total_impressions"] == total[r["location_id"]]
        assert r["levels"] == levels[r["location_id"]]


def test_distinct_creative_estimate_within_bounds(spark, tables_root):
    _, rows = duckdb_result(tables_root, """
        SELECT date_trunc('month', day)::DATE, ad_unit_id, count(DISTINCT creative_id)
        FROM delivery WHERE day IS NOT NULL AND ad_unit_id IS NOT NULL GROUP BY ALL""")
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = delivery_jobs.approx_distinct_creatives_by_channel(spark, tables_root).collect()
    assert len(got) == len(exact)
    errors = [abs(r["creatives_estimate"] - exact[(r["month"], r["ad_unit_id"])])
              / max(exact[(r["month"], r["ad_unit_id"])], 1) for r in got]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_outbox_keys_are_deterministic_and_written_once(spark, small_root, scratch):
    first = sheet_jobs.change_outbox(spark, small_root, out_dir=scratch)
    n = first.count()
    again = sheet_jobs.change_outbox(spark, small_root, out_dir=scratch)
    assert again.count() == n
    assert again.select("change_key").distinct().count() == n
    kinds = {r["entity"] for r in again.select("entity").distinct().collect()}
    assert "ORDER" in kinds


def test_run_log_appends(spark, small_root, scratch):
    first = upload_jobs.append_run_log(spark, small_root, out_dir=scratch)
    second = upload_jobs.append_run_log(spark, small_root, out_dir=scratch)
    assert first.count() == 3 and second.count() == 3
    log = spark.read.parquet(os.path.join(scratch, "run_log"))
    assert log.select("run_id").distinct().count() == 2
    read = {r["job"]: r["rows_read"] for r in first.collect()}
    assert read["sync_orders"] == spark.read.parquet(f"{small_root}/order_sheet.parquet").count()
    assert first.filter(F.col("rows_changed") + F.col("rows_failed") > F.col("rows_read")).isEmpty()
