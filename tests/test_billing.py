"""Billing, duplicates, campaign reports and goal alerts: against SQL, and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from adcast.operators import billing
from adcast.operators.performance import campaign_delivery_report
from adcast.sources.tables import DELIVERY
from adcast.streaming import milestones
from adcast.streaming.delivery_stream import read_table

DAY, TIME = dt.date, dt.datetime


def report(day, item, count, reported_at, order=1, creative=5):
    return (day, order, item, creative, 7, 30000, None, count, reported_at)


def delivery(spark, rows):
    return spark.createDataFrame(rows, DELIVERY)


def test_only_changes_after_the_invoice_are_adjusted(spark):
    jan, feb = DAY(2024, 1, 31), DAY(2024, 2, 1)
    rows = [
        report(jan, 1, 100, TIME(2024, 2, 1)), report(jan, 1, 40, TIME(2024, 2, 6)),  # restated when the invoice was out
        report(jan, 2, 7, TIME(2024, 2, 5, 23, 59)),  # just in time, unchanged
        report(jan, 3, 50, TIME(2024, 2, 9), order=2),  # late, not sold by impressions
        report(jan, 4, 0, TIME(2024, 2, 9), order=3),  # late, but counts nothing
        report(jan, 5, 9, TIME(2024, 3, 1), order=4),  # late, of an unknown line item
        report(feb, 1, 10, TIME(2024, 2, 6)), report(feb, 1, 10, TIME(2024, 4, 1)),  # restated to the same count
    ]
    items = spark.createDataFrame([(1, "CPM", 230_500_001), (2, "CPM", 1_000_000), (3, "CPD", 5_000_000)],
                                  "line_item_id long, cost_type string, cost_per_unit_micros long")
    got = {tuple(r) for r in billing.billing_adjustments(delivery(spark, rows), items).collect()}
    month, none = DAY(2024, 1, 1), Decimal(0)
    assert got == {(month, 1, 107, 47, Decimal("23.057000100"), Decimal("-13.830000060")),
                   (month, 2, 0, 50, none, none), (month, 4, 0, 9, none, none)}


def test_missing_names_are_groups_of_their_own(spark):
    settled = delivery(spark, [report(DAY(2024, 1, d), item, 10, TIME(2024, 2, 1), creative=c)
                               for d, item, c in ((1, 1, 5), (2, 1, 6), (3, 2, 5), (4, 3, 5))] + [report(DAY(2024, 2, 1), 1, 99, TIME(2024, 2, 2))])
    tab = spark.createDataFrame([(1, 5, "Camp", "Seg", "A"), (1, 6, "Camp", "Seg", ""), (2, 5, "Camp", None, "A")],
                                "line_item_id long, creative_id long, short_campaign_name string, short_segment_name string, short_creative_name string")
    got = {tuple(r)[1:] for r in campaign_delivery_report(settled, tab, DAY(2024, 1, 31)).collect()}
    assert got == {
        ("CREATIVE", "Camp", "Seg", "A", 10, 1, 1, 1), ("CREATIVE", "Camp", "Seg", "", 10, 1, 1, 1), ("CREATIVE", "Camp", None, "A", 10, 1, 1, 1),
        ("CREATIVE", None, None, None, 10, 1, 1, 1), ("SEGMENT", "Camp", "Seg", None, 20, 1, 1, 2), ("SEGMENT", "Camp", None, None, 10, 1, 1, 1),
        ("SEGMENT", None, None, None, 10, 1, 1, 1), ("CAMPAIGN", "Camp", None, None, 30, 1, 2, 2), ("CAMPAIGN", None, None, None, 10, 1, 1, 1),
        ("TOTAL", None, None, None, 40, 1, 3, 2)}


DAY_1 = DAY(2024, 1, 1)
PARTS = [
    [report(DAY_1, 1, 60, TIME(2024, 1, 2)), report(DAY_1, 2, 1000, TIME(2024, 1, 2))],
    [report(DAY_1, 1, 50, TIME(2024, 1, 4), creative=6)],  # 110 in all, unless the first was restated before
    [report(DAY_1, 1, 20, TIME(2024, 1, 3))],
]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_alerts_do_not_depend_on_the_order_of_reading(spark, tmp_path, order):
    items = spark.createDataFrame([(1, "100"), (2, "Unlimited")], "line_item_id long, goal_quantity string")
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    counts = []
    for part in order:  # each run takes up where the last one stopped
        delivery(spark, PARTS[part]).coalesce(1).write.mode("append").parquet(inbox)
        log = milestones.goal_milestones_stream(spark.readStream.schema(DELIVERY).parquet(inbox), items, out)
        alerts = read_table(spark, log, milestones.ALERTS_SCHEMA)
        counts.append(milestones.standing_alerts(alerts).count())
    got = {tuple(r) for r in milestones.standing_alerts(alerts).collect()}
    first = TIME(2024, 1, 2)
    assert got == {(1, 25, 100, first, 60), (1, 50, 100, first, 60)}
    if order == (0, 1, 2):  # alerts of 75 and 100 percent were raised, then withdrawn
        assert counts == [2, 4, 2] and alerts.filter("reached_at is null").count() == 2


def test_totals_of_a_large_line_item_are_spread_over_hours(spark):
    rows = [report(DAY_1, 1, 1, TIME(2024, 1, 2 + k // 24, k % 24, m), creative=60 * k + m) for k in range(48) for m in range(0, 60, 20)]
    rows.append(report(DAY_1, 1, 0, TIME(2024, 1, 2, 12, 10), creative=0))  # restated to nothing: one less from then on
    items = spark.createDataFrame([(1, "100")], "line_item_id long, goal_quantity string")
    found = milestones.reached_milestones(delivery(spark, rows), items)
    assert {tuple(r) for r in found.collect()} == {
        (1, 25, 100, TIME(2024, 1, 2, 8), 25), (1, 50, 100, TIME(2024, 1, 2, 16, 40), 50),
        (1, 75, 100, TIME(2024, 1, 3, 1), 75), (1, 100, 100, TIME(2024, 1, 3, 9, 20), 100)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    in_order = [line for line in plan.splitlines() if "Window [sum(change" in line and "reported_at" in line]
    assert in_order and all("hour#" in line for line in in_order)
