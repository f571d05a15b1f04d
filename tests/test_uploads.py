"""Sending changes: retries, planned actions, link order and the nested record (rows made up for the tests)."""

from __future__ import annotations

import json

import pytest

from adcast.operators import sync
from adcast.plans import upload_jobs

CHANGE = "change_key string, sheet string, row_no long, entity string, action string, entity_id long, payload string"


def by_value(error_of):
    """A transport that answers each change with ``error_of(row_no, entity_id)``."""
    def send(batch):
        import pandas
        errors = [error_of(r, e) for r, e in zip(batch["row_no"], batch["entity_id"])]
        return pandas.DataFrame({"change_key": batch["change_key"], "entity_id": 100 + batch["row_no"], "error": errors})
    return send


def servers():
    """Transports that accept all, time out, and raise at row 2; made here so that tasks get them by value."""
    def gone_at_two(row, _):
        if row == 2:
            raise ConnectionError("gone")
    return by_value(lambda *_: None), by_value(lambda *_: "TIMEOUT"), by_value(gone_at_two)


ACCEPT, TIME_OUT, GONE_AT_TWO = servers()


def _outcomes(df):
    return {r["change_key"]: r["error"] for r in df.collect()}


def _successes(spark, root):
    return spark.read.parquet(f"{root}/outcomes").filter("error is null").count()


def test_failures_are_retried_and_successes_are_not(spark, scratch):
    changes = spark.createDataFrame([("a", "orders", 1, "ORDER", "CREATE", None, "{}")], CHANGE)
    assert _outcomes(sync.publish_changes(changes, TIME_OUT, scratch)) == {"a": "TIMEOUT"}
    assert _outcomes(sync.publish_changes(changes, ACCEPT, scratch)) == {"a": None}
    assert _outcomes(sync.publish_changes(changes, TIME_OUT, scratch)) == {"a": None}
    assert _successes(spark, scratch) == 1


def test_exception_fails_only_its_change(spark, scratch):
    changes = spark.createDataFrame([(k, "orders", n, "ORDER", "CREATE", None, "{}") for n, k in enumerate("abc", 1)], CHANGE)
    found = _outcomes(sync.publish_changes(changes, GONE_AT_TWO, scratch, parallelism=1))
    assert found == {"a": None, "b": "ConnectionError: gone", "c": None}


def test_value_changed_back_is_sent_again(spark, scratch):
    def change(key):
        return spark.createDataFrame([(key, "orders", 1, "ORDER", "UPDATE", 7, "{}")], CHANGE)
    for key in ("a", "b", "a", "a"):
        sync.publish_changes(change(key), ACCEPT, scratch)
    assert _successes(spark, scratch) == 3


def test_links_of_a_row_stop_at_the_first_failure(spark, scratch):
    rows = [(f"{r}{p}", "regular", r, "CREATIVE_LINK", "LINK", p, json.dumps({"pos": p})) for r in (1, 2) for p in (1, 2, 3)]

    second_of_first_fails = by_value(lambda row, link: "NO_CREATIVE" if (row, link) == (1, 2) else None)
    found = _outcomes(sync.publish_changes(spark.createDataFrame(rows, CHANGE), second_of_first_fails, scratch, in_order=True))
    assert found == {"11": None, "12": "NO_CREATIVE", "21": None, "22": None, "23": None}


def test_unreadable_order_id_is_never_a_create(spark):
    plan = spark.createDataFrame([(1, "A", "UPDATE", " 12 ", 1, 2, 3), (2, "B", "UPDATE", "12x", 1, 2, 3),
                                  (3, "C", "CREATE", "", 1, 2, 3)],
                                 "row_no long, order_name string, action string, order_id_cell string, advertiser_id long, "
                                 "salesperson_id long, trafficker_id long")
    assert {(r["row_no"], r["action"], r["entity_id"]) for r in sync.order_changes(plan).collect()} == {
        (1, "UPDATE", 12), (3, "CREATE", None)}
    assert [r["row_no"] for r in sync.unreadable_orders(plan).collect()] == [2]


GEO = [("mexico", 1, "COUNTRY", None, "México"), ("jalisco", 2, "STATE", 1, "Jalisco")]
CELLS = ("row_no long, ad_unit_ids array<long>, ad_unit_exclude_ids array<long>, geography string, geography_exclude string, "
         "devices string, preset string, preset_found long")
PLATFORM = '"requestPlatformTargeting":{"targetedRequestPlatforms":["VIDEO_PLAYER"]}'


@pytest.mark.parametrize("levels", [70])
def test_deep_tree_totals(spark, levels):
    from adcast.operators.hierarchy import rollup_tree
    nodes = spark.createDataFrame([(k, k - 1 if k else None) for k in range(levels)], "node_id long, parent_id long")
    own = spark.createDataFrame([(levels - 1, 5)], "node_id long, own_impressions long")
    assert {r["total_impressions"] for r in rollup_tree(nodes, own).collect()} == {5}


MOMENT = "struct<date: struct<year: int, month: int, day: int>, hour: int, minute: int, second: int, timeZoneId: string>"
SENT = (f"sheet string, row_no long, id long, line_item_id long, orderId long, name string, startDateTime {MOMENT}, endDateTime {MOMENT}, "
        "lineItemType string, costType string, costPerUnit struct<microAmount: long>, primaryGoal struct<units: long>, "
        "deliveryRateType string, targeting string")


def moment(year, month, day):
    return ((year, month, day), 19, 0, 5, "America/Mexico_City")


def test_line_item_table_by_hand(spark):
    from adcast.sources.tables import AD_LINE_ITEMS
    known = [(k, 1, "old", "STANDARD", "2020-01-01", "Unlimited", "5", "CPD", 9, "50", "EVENLY", [1], [2], [3]) for k in (10, 11)]
    table = spark.createDataFrame(known, AD_LINE_ITEMS)
    units = json.dumps({"inventoryTargeting": {"targetedAdUnits": [{"adUnitId": "7"}, {"adUnitId": "5"}, {"adUnitId": "7"}]}})

    def sent(sheet, row, given, line_item, name, targeting=None):
        return (sheet, row, given, line_item, 2, name, moment(2022, 7, 1), moment(2023, 7, 1), "BULK", "CPM", (1500,), (80,), None, targeting)
    rows = [sent("events", 3, 10, 10, "event row"), sent("regular", 4, 10, 10, "regular row"), sent("regular", 5, None, 99, "new", units),
            sent("regular", 6, 12, 12, "unknown")]
    after = sync.apply_line_item_changes(table, spark.createDataFrame(rows, SENT))
    expected = {
        10: (10, 2, "event row", "BULK", "2022-07-01T19:00:05-05:00", "2023-07-01T19:00:05-06:00", "80", "CPM", 1500, "50", None, [], [], []),
        11: known[1],
        99: (99, 2, "new", "BULK", "2022-07-01T19:00:05-05:00", "2023-07-01T19:00:05-06:00", "80", "CPM", 1500, None, None, [7, 5, 7], [], [])}
    assert {r[0]: tuple(r) for r in after.collect()} == expected
    again = sync.apply_line_item_changes(after, spark.createDataFrame(rows, SENT))
    assert {r[0]: tuple(r) for r in again.collect()} == expected


def test_only_small_tables_are_broadcast_in_uploads(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    seen = []

    def transport(batch):
        return batch.assign(error=None)[["change_key", "entity_id", "error"]]

    def noted(*args, **kwargs):
        seen.append(int(spark.conf.get(name)))
        raise InterruptedError
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(upload_jobs, "Tables", noted)
        for upload in (upload_jobs.upload_regular, upload_jobs.upload_events, upload_jobs.upload_all):
            with pytest.raises(InterruptedError):
                upload(spark, "unused", transport)
    assert len(seen) == 3 and max(seen) < 1 << 20 and spark.conf.get(name) == before
