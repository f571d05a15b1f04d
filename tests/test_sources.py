"""File sources and sinks: exact round trips on rows the tests build."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from pyspark.sql import functions as F

from adcast.operators import delivery
from adcast.operators.settle import settle
from adcast.sources import files, versioned
from adcast.sources.tables import ORDER_SHEET_COLUMNS, Tables


def test_sheet_round_trip_keeps_rows_order_and_blanks(spark, scratch):
    # Made-up sheet rows: an interior null (never typed), a cleared cell and
    # a trailing null, plus a comma and quotes inside cells.
    cols = ["status", "order_name", "comments", "update_date"]
    rows = [(3, "NEW", "Acme, \"Verano\"", None, "1/2/2024"),
            (4, "", "Beta", "ok", None),
            (5, None, None, None, None),
            (6, "OK", "Gamma", "", "2/2/2024")]
    df = spark.createDataFrame(rows, ["row_no", *cols])
    path = os.path.join(scratch, "sheet")
    files.write_config_table(df, cols, {"status": "Estado", "order_name": "Nombre"}, path)
    back = files.read_config_table(spark, path)
    got = sorted(tuple(r) for r in back.select("row_no", *cols).collect())
    # Interior nulls come back as '' (blank cells before a typed one); row 5
    # is all blank and so stays null.
    assert got == [(3, "NEW", "Acme, \"Verano\"", "", "1/2/2024"),
                   (4, "", "Beta", "ok", None),
                   (5, None, None, None, None),
                   (6, "OK", "Gamma", "", "2/2/2024")]
    assert files.descriptions_of(spark, path)["status"] == "Estado"


def test_real_sheet_round_trip(spark, small_root, scratch):
    sheet = Tables(spark, small_root).order_sheet
    path = os.path.join(scratch, "orders")
    files.write_config_table(sheet, list(ORDER_SHEET_COLUMNS), {}, path)
    back = files.read_config_table(spark, path)
    assert back.count() == sheet.count()
    assert back.select("row_no").exceptAll(sheet.select("row_no")).isEmpty()


def test_report_csv_prefixes_and_types(spark, scratch):
    path = os.path.join(scratch, "report.csv.gz")
    with gzip.open(path, "wt") as f:
        f.write("Dimension.ORDER_NAME,Dimension.ORDER_ID,Column.TOTAL_LINE_ITEM_LEVEL_IMPRESSIONS\n")
        f.write("Acme Verano,3200000001,1500\n\"Beta, Inc\",3200000002,0\n")
    df = files.read_report(spark, path)
    assert df.columns == ["ORDER_NAME", "ORDER_ID"]
    assert sorted(tuple(r) for r in df.collect()) == [("Acme Verano", 3200000001),
                                                     ("Beta, Inc", 3200000002)]
    with_metric = files.read_report(spark, path, keep_metric=True)
    assert with_metric.schema["TOTAL_LINE_ITEM_LEVEL_IMPRESSIONS"].dataType.typeName() == "long"


def test_locations_tiers_and_missing_city_file(spark, scratch):
    # Made-up places.
    states = {"Nuevo León": {"id": 21, "type": "STATE", "canonicalParentId": 1,
                             "displayName": "Nuevo León"},
              "Patria": {"id": 1, "type": "COUNTRY", "canonicalParentId": None,
                         "displayName": "Patria"}}
    path = os.path.join(scratch, "states.json")
    with open(path, "w") as f:
        json.dump(states, f)
    rows = files.read_locations(spark, [path, os.path.join(scratch, "missing_cities.json")])
    got = sorted((r["place_key"], r["tier"], r["location_id"]) for r in rows.collect())
    assert got == [("nuevoleon", 1, 21), ("patria", 1, 1)]


def test_generic_report_equals_delivery_report(spark, small_root):
    t = Tables(spark, small_root)
    s = settle(t.delivery)
    generic = delivery.report(s, ["order_id", "line_item_id", "creative_id"], ["impressions"],
                              dt.date(2023, 1, 1), dt.date(2023, 6, 30))
    fixed = delivery.delivery_report(s, t.ad_orders, t.ad_line_items, t.ad_creatives,
                                     dt.date(2023, 1, 1), dt.date(2023, 6, 30))
    a = generic.select("order_id", "line_item_id", "creative_id", "impressions")
    b = fixed.select("order_id", "line_item_id", "creative_id", "impressions")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_versioned_publish_is_atomic_and_idempotent(spark, scratch):
    root = os.path.join(scratch, "table")
    assert versioned.latest(spark, root) is None
    first = versioned.publish(spark.range(3).withColumn("v", F.lit(1)), root, version="a")
    again = versioned.publish(spark.range(5).withColumn("v", F.lit(2)), root, version="a")
    assert first == again and spark.read.parquet(first).count() == 3
    second = versioned.publish(spark.range(4).withColumn("v", F.lit(3)), root, version="b")
    assert versioned.latest(spark, root) == second


def test_write_tables_refuses_existing(spark, scratch):
    paths = files.write_tables({"a": spark.range(2), "b": spark.range(3)}, scratch)
    assert spark.read.parquet(paths["b"]).count() == 3
    try:
        files.write_tables({"a": spark.range(1)}, scratch)
    except Exception:
        return
    raise AssertionError("existing table was overwritten")
