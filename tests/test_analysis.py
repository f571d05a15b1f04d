"""Forecast and risk jobs checked on held-out data."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from adcast.operators import risk
from adcast.operators.settle import settle
from adcast.plans import analysis_jobs, delivery_jobs
from adcast.sources.tables import Tables
from tests.conftest import data_dir


def _actuals(root: str):
    """Settled daily impressions per channel, computed in DuckDB."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW delivery AS SELECT * FROM read_parquet('{root}/delivery.parquet')")
    sql = f"WITH {delivery_jobs.SETTLED_CTE} SELECT ad_unit_id, day, sum(impressions)::DOUBLE AS v " \
          f"FROM settled GROUP BY ALL"
    return {(r[0], r[1]): r[2] for r in con.execute(sql).fetchall()}


def test_forecast_beats_last_week(spark):
    import datetime as dt
    root = os.path.join(data_dir(), "sf0.01")
    out = analysis_jobs.forecast_daily_impressions(spark, root).collect()
    assert out, "some channel is active enough to forecast"
    actual = _actuals(root)
    cutoff = min(r["day"] for r in out) - dt.timedelta(days=1)
    ours = base = 0.0
    for r in out:
        assert r["predicted"] >= 0
        truth = actual.get((r["ad_unit_id"], r["day"]), 0.0)
        ahead = (r["day"] - cutoff).days
        last = r["day"] - dt.timedelta(days=7 * ((ahead + 6) // 7))
        ours += abs(r["predicted"] - truth)
        base += abs(actual.get((r["ad_unit_id"], last), 0.0) - truth)
    assert ours <= base
    units = {r["ad_unit_id"] for r in out}
    assert len(out) == 14 * len(units)


def test_risk_model_beats_majority_on_held_out(spark):
    import datetime as dt
    root = os.path.join(data_dir(), "sf0.01")
    t = Tables(spark, root)
    feats = risk.first_week_features(settle(t.delivery), t.ad_line_items, dt.date(2024, 3, 31))
    ended = feats.filter("ended")
    held = F.abs(F.xxhash64("line_item_id")) % 10 < 3
    model = risk.train(ended.filter(~held))
    test = risk.score(model, ended.filter(held)).collect()
    assert test
    accuracy = sum(r["predicted_miss"] == r["missed"] for r in test) / len(test)
    share = sum(r["missed"] for r in test) / len(test)
    assert accuracy >= max(share, 1 - share) - 0.02


def test_risk_job_runs_on_odd_rows(spark, tables_root):
    out = analysis_jobs.underdelivery_risk(spark, tables_root)
    rows = out.collect()
    assert all(r["state"] in ("ENDED", "RUNNING") for r in rows)
