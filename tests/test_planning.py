"""Planning jobs: against SQL over the tables, and against plain calculations on rows made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from adcast.functions.periods import named_range
from adcast.operators import corrections, inventory, performance
from adcast.plans import planning_jobs as J
from tests.compare import assert_same

DAY = dt.date
CASES = [
    (J.order_performance_by_period, J.ORDER_PERFORMANCE_SQL),
    (J.creative_rotation_skew, J.CREATIVE_ROTATION_SQL),
    (J.suggest_sheet_corrections, J.SHEET_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_root, job, sql):
    assert_same(job(spark, tables_root), tables_root, sql)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


# --------------------------------------------------------------------------
# names

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(3)
    known = sorted({"".join(rng.choice("abñ") for _ in range(rng.randint(1, 7))) for _ in range(120)} | {"Canal Uno", "canaluno", "CÁNAL  UNO"})
    asked = sorted({"".join(rng.choice("abñ") for _ in range(rng.randint(1, 9))) for _ in range(80)} | {"canaluna", "zzzzzz"})
    found = corrections.nearest_names(spark.createDataFrame([("K", a) for a in asked], "kind string, name string"),
                                      spark.createDataFrame([("K", k) for k in known] + [("OTHER", "zzzzzz")], "kind string, suggestion string"))
    assert "Cartesian" not in plan_of(found) and "NestedLoop" not in plan_of(found)
    folded = {k: k.lower().replace("á", "a").replace("ñ", "n").replace(" ", "") for k in known}
    want = set()
    for a in asked:
        distance = {k: edits(a, f) for k, f in folded.items()}
        least = min(distance.values())
        want |= {("K", a, k, least) for k, d in distance.items() if d == least <= 2}
    assert {tuple(r) for r in found.collect()} == want


def test_shortened_forms_are_never_broadcast(spark):
    # Few and short names look small enough for a broadcast, but each has hundreds of forms.
    names = spark.range(50).select(F.lit("K").alias("kind"), F.concat(F.lit("campaign"), "id").alias("name"))
    found = corrections.nearest_names(names, names.withColumnRenamed("name", "suggestion"))
    assert {r["distance"] for r in found.collect()} == {0}
    joins = [line for line in plan_of(found).splitlines() if "Join" in line and "form#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


# --------------------------------------------------------------------------
# periods

def test_named_ranges_across_months_and_years():
    assert named_range("LAST_MONTH", DAY(2024, 3, 31)) == (DAY(2024, 2, 1), DAY(2024, 2, 29))
    assert named_range("LAST_MONTH", DAY(2024, 1, 1), 1) == (DAY(2023, 11, 1), DAY(2023, 11, 30))
    assert named_range("LAST_3_MONTHS", DAY(2024, 2, 10)) == (DAY(2023, 11, 1), DAY(2024, 1, 31))
    assert named_range("LAST_3_MONTHS", DAY(2024, 2, 10), 1) == (DAY(2023, 8, 1), DAY(2023, 10, 31))
    assert named_range("LAST_WEEK", DAY(2024, 1, 1)) == (DAY(2023, 12, 25), DAY(2023, 12, 31))
    assert named_range("LAST_WEEK", DAY(2024, 1, 7), 1) == (DAY(2023, 12, 18), DAY(2023, 12, 24))
    assert named_range("YESTERDAY", DAY(2024, 3, 1)) == (DAY(2024, 2, 29),) * 2
    assert named_range("TODAY", DAY(2024, 3, 1), 1) == (DAY(2024, 2, 29),) * 2


def test_delivery_report_of_a_named_range(spark, small_root):
    from adcast.plans.delivery_jobs import delivery_report
    named = delivery_report(spark, small_root, period="LAST_MONTH", as_of=DAY(2024, 3, 31))
    assert named.count() and named.exceptAll(delivery_report(spark, small_root, DAY(2024, 2, 1), DAY(2024, 2, 29))).isEmpty()


def test_all_periods_come_from_one_scan(spark, small_root):
    assert plan_of(J.order_performance_by_period(spark, small_root, DAY(2024, 3, 31))).count("FileScan") == 1


# --------------------------------------------------------------------------
# rotation

def settled(spark, rows):
    return spark.createDataFrame(rows, "line_item_id long, creative_id long, day date, impressions long")


def test_late_joiner_is_not_flagged(spark):
    first = [(1, 10, DAY(2024, 1, d), 100 if d < 20 else 50) for d in range(1, 30)]
    late = [(1, 11, DAY(2024, 1, d), 50) for d in range(20, 30)]
    favourite = [(2, c, DAY(2024, 1, d), 90 if c == 12 else 10) for c in (12, 13) for d in (1, 9)]
    rows = performance.creative_rotation_skew(settled(spark, first + late + favourite)).collect()
    assert [tuple(r) for r in rows] == [(2, 2, 200, pytest.approx(0.4), 12, 180, pytest.approx(100.0))]


# --------------------------------------------------------------------------
# feasibility

MOMENT = "struct<date: struct<year: int, month: int, day: int>>"
RECORD = (f"sheet string, row_no long, startDateTime {MOMENT}, endDateTime {MOMENT}, lineItemType string, "
          "primaryGoal struct<goalType: string, units: long>, targeting string")


def targeting(units=(), not_units=(), places=(), not_places=(), devices=()):
    import json
    return json.dumps({
        "inventoryTargeting": {"targetedAdUnits": [{"adUnitId": str(u)} for u in units], "excludedAdUnits": [{"adUnitId": str(u)} for u in not_units]},
        "geoTargeting": {"targetedLocations": [{"id": p} for p in places], "excludedLocations": [{"id": p} for p in not_places]},
        "technologyTargeting": {"deviceCategoryTargeting": {"targetedDeviceCategories": [{"id": d} for d in devices]}}})


def test_feasibility_of_nested_targeting(spark):
    units = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 1)], "node_id long, parent_id long")
    places = spark.createDataFrame([(50, None), (51, 50), (52, 51)], "node_id long, parent_id long")
    # One power of two for each row, so that a sum tells which rows it took.
    rows = [(2, 7, 51), (3, 7, 52), (4, 8, 51), (1, 7, None), (9, 8, 52), (3, 8, 50)]
    facts = spark.createDataFrame([(DAY(2024, 1, 2), u, d, p, 2 ** k) for k, (u, d, p) in enumerate(rows)] + [(DAY(2023, 12, 1), 2, 7, 51, 10 ** 6)],
                                  "day date, ad_unit_id long, device_category_id int, location_id long, impressions long")
    wants = {
        1: (targeting(), 63), 2: (None, 63), 3: (targeting(units=[1]), 1 + 2 + 4 + 8 + 32), 4: (targeting(units=[1, 1], not_units=[2]), 4 + 8),
        5: (targeting(places=[51]), 1 + 2 + 4 + 16), 6: (targeting(not_places=[51]), 8 + 32), 7: (targeting(units=[2], places=[50], devices=[7]), 1 + 2),
        8: (targeting(units=[77]), 0)}

    def record(row, text, kind="BULK", goal=("LIFETIME", 10), end=2):
        return ("regular", row, ((2024, 1, 1),), ((2024, 1, end),), kind, goal, text)
    records = [record(k, text) for k, (text, _) in wants.items()]
    records += [record(9, None, goal=("DAILY", 10)), record(10, None, kind="SPONSORSHIP"), ("regular", 11, ((2024, 1, 5),), ((2024, 1, 1),), "BULK", ("DAILY", 5), None)]
    found = inventory.booking_feasibility(spark.createDataFrame(records, RECORD), facts, units, places, DAY(2024, 1, 3), history_days=2).collect()
    found = {r["row_no"]: tuple(r)[2:] for r in found}
    assert {k: found[k][1] for k in wants} == {k: float(total) for k, (_, total) in wants.items()}  # two days of history, two of flight
    assert found[1] == (2, 63.0, 10, 6.3) and found[9] == (2, 63.0, 20, 3.15) and found[10] == (2, 63.0, None, None) and found[11] == (0, 0.0, 0, None)


# --------------------------------------------------------------------------
# sell-through

def test_sell_through_equals_a_calculation_by_day(spark):
    rng = random.Random(8)
    start = DAY(2024, 2, 20)
    forecast = [(u, start + dt.timedelta(days=k), 0.0 if u == 3 else 100.0 * u) for u in (1, 2, 3) for k in range(14)]
    items = []
    for k in range(120):
        first = start + dt.timedelta(days=rng.randint(-30, 20))
        last = first + dt.timedelta(days=rng.randint(-1, 25))
        items.append((k, rng.randint(1, 2), f"{first}T00:00:00-06:00", rng.choice([f"{last}T10:00:00-06:00", "Unlimited"]),
                      rng.choice(["700", "Unlimited", None, "33"]), rng.choice(["-", "-", "20"]), rng.choices([1, 2, 3, 4], k=rng.randint(0, 4))))
    found = inventory.channel_sell_through(
        spark.createDataFrame(forecast, "ad_unit_id long, day date, predicted double"),
        spark.createDataFrame(items, "line_item_id long, order_id long, line_item_start string, line_item_end string, goal_quantity string, "
                                     "sponsorship_goal_pct string, targeted_ad_unit_ids array<long>"),
        spark.createDataFrame([(1, "APPROVED"), (2, "DRAFT")], "order_id long, status string")).collect()
    assert len(found) == len(forecast)
    for unit, day, predicted, booked, sponsored, share in found:
        want = percent = 0
        for _, order, first, last, goal, pct, units in items:
            if order == 1 and unit in units and first[:10] <= str(day) and (last == "Unlimited" or str(day) <= last[:10]):
                if pct.isdigit():
                    percent += int(pct)
                elif last != "Unlimited" and (goal or "").isdigit():
                    want += int(goal) / ((DAY.fromisoformat(last[:10]) - DAY.fromisoformat(first[:10])).days + 1) / len(set(units))
        assert (booked, sponsored) == (pytest.approx(want, abs=1e-9), percent)
        assert share == (pytest.approx(want / predicted + percent / 100) if predicted else None)
