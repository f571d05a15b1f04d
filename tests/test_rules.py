"""Hand-traced cases for the naming, parsing and lookup rules (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adcast.functions.terms import (event_cpm, event_goal, event_size, micros, regular_cpm,
                                    regular_goal, regular_size)
from adcast.functions.text import goal_as_number
from adcast.operators import naming, resolve, sheets

SHORT_CASES = [
    ("order", "A-B-C-D-E-F-miVerano-H-I-J-K", None, None, "miVerano"),
    ("order", "NET-VD-Gran_Venta-ENE23-CPM", None, None, "Gran Venta"),
    ("order", "NET-VD-VD-X1-CPM", None, None, "Vd X1"),
    ("order", "NET-Promo-DEC22-CPM", None, None, "Promo Dec22"),
    ("order", "Solo", None, None, ""),
    ("order", "NET-Gran (COPIA10)_Venta (Copy)_Sol (COPIA11)-CPM", None, None, "Gran Venta Sol(copia11)"),
    ("line_item", "NET-ACME-Gran_Venta-Norte_Norte-CPM (Copia 2)", "Acme", "Gran Venta", "Norte"),
    ("line_item", "NET-ACME-CPM", "Acme", "Promo", "Acme"),
    ("line_item", "NET-Girasoles-CPM", "Sol", "Promo", "Giraes"),
]


def test_standard_names(spark):
    events = spark.createDataFrame([
        (1, "Deportes 1", "Acme", "12", "Copa Norte", "J 3", "León", "Querétaro", "5/3/2023",
         "19:00:00", "Set Top Box", "Futbol"),
        (2, "Deportes 1, Cine", "Acme", "", "Copa Norte", "", "León", "", "1/12/2023",
         "19:00:00", "Tablet, Desktop", "Futbol"),
        (3, "Deportes 1", "Acme", "", "Copa", "", "León", "", "1/12/2023", "19:00:00",
         "Connected TV", "Futbol"),
    ], "row_no long, ad_unit string, advertiser string, boletin string, torneo string, "
       "jornada string, local_team string, visitante string, start_date string, "
       "start_time string, devices string, tipo_evento string")
    codes = spark.createDataFrame([("deportes1", "DP1")], "channel_key string, code string")
    got = {r["row_no"]: (r["generated_name"], r["error"])
           for r in naming.standard_names(events, codes, "NET").collect()}
    assert got[1] == ("NET-DP1-Acme-Boletin12_CopaNorte_J3-Leon_vs_Queretaro-MAR23-VD-SB-NC-ROS-IMP-CPM-Futbol", None)
    assert got[2] == ("NET-MIX-Acme-CopaNorte_-Leon-DEC23-VD-ALL-NC-ROS-IMP-CPM-Futbol", None)
    assert got[3] == (None, "NO_DEVICE_CODE")


def test_due_uses_floored_days(spark):
    as_of = dt.datetime(2024, 1, 10, 12, 0, 0)
    rows = spark.createDataFrame([
        (1, "NEW", True, dt.datetime(2024, 1, 14, 11, 0, 0)),   # 3 days 23 hours ahead
        (2, "NEW", True, dt.datetime(2024, 1, 14, 12, 0, 0)),   # exactly 4 days ahead
        (3, "NEW", True, dt.datetime(2024, 1, 9, 12, 0, 0)),    # yesterday
    ], "row_no long, status string, accepted boolean, start_ts timestamp_ntz")
    got = {r["row_no"]: (r["days_to_start"], r["due"])
           for r in sheets.due_rows(rows, "regular", as_of, 3).collect()}
    assert got == {1: (3, True), 2: (4, False), 3: (-1, True)}


def test_order_name_normalization(spark):
    df = spark.createDataFrame([("Joe's summer sale",)], "order_name string")
    assert df.select(sheets.normalize_order_names()).first()[0] == "JOES_SUMMER_SALE"


def test_terms_rules(spark):
    df = spark.createDataFrame([("MX$230", "100 %", "1920x1080x2"), ("230$", "1,500", "640X480"),
                                ("$1,200", "100%", "HD")],
                               "cpm string, goal string, expected_creatives string")
    ew, eh = event_size()
    rw, rh = regular_size()
    got = [tuple(r) for r in df.select(event_cpm(), regular_cpm(), event_goal(), regular_goal(),
                                       ew, eh, rw, rh).collect()]
    assert got == [(230.0, None, 100, 100, 1920, 1080, 1920, 1080),
                   (None, 230.0, None, 1500, None, None, 640, 480),
                   (None, None, 100, 100, None, None, None, None)]


def test_channel_lists(spark):
    dim = spark.createDataFrame([("cine", 41), ("deportes1", 40)], "key string, ad_unit_id long")
    rows = spark.createDataFrame([(1, "Cine, Deportes 1, Cine"), (2, ""), (3, "-"), (4, "Cine,")],
                                 "row_no long, ad_unit string")
    got = {r["row_no"]: (r["ids"], r["error"])
           for r in resolve.resolve_channels(rows, "ad_unit", dim).collect()}
    assert got == {1: ([41, 40, 41], None), 2: ([], None), 3: ([-1], None),
                   4: (None, "UNKNOWN_CHANNEL")}


def test_unlimited_goal_counts_minus_one(spark):
    df = spark.createDataFrame([("1000",), (None,), ("Unlimited",)], "g string")
    assert df.agg(F.sum(goal_as_number("g"))).first()[0] == 999


def test_regular_order_found_by_name_when_given_ids_are_ignored(spark, small_root):
    from adcast.operators import lineitems
    from adcast.sources.tables import Tables
    t = Tables(spark, small_root)
    args = (t.regular_sheet, t.ad_orders, resolve.ad_unit_dim(t.ad_unit_export, "Red Aurora"),
            resolve.geo_dim(t.geo_places), t.presets)
    by_name = lineitems.checked_regular(*args, use_given_order_id=False)
    names = resolve.resolve_order_ids(
        t.regular_sheet.withColumn("order_id", F.lit(None).cast("string")), t.ad_orders)
    got = by_name.select("row_no", F.col("resolved_order_id").alias("order_id"))
    assert got.exceptAll(names.select("row_no", "order_id")).isEmpty()


def test_single_sheet_preview(spark, small_root):
    from adcast.sources.tables import Tables
    events = Tables(spark, small_root).event_sheet
    rows = sheets.pending_rows(events)
    assert rows.columns == ["row_no", *sheets.PREVIEW_COLUMNS]
    expected = events.filter(F.col("status").isNull() | ~F.col("status").isin("OK", "IGNORE"))
    assert rows.count() == expected.count()


def test_micros_truncation_and_exact_option(spark):
    df = spark.createDataFrame([(230.0,), (8.2,)], "cpm double")
    assert [tuple(r) for r in df.select(micros("cpm"), micros("cpm", exact=True)).collect()] == \
        [(230000000, 230000000), (8199999, 8200000)]
