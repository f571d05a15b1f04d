"""Declared schemas of the ad-operations tables and their readers.

Every table is read with its declared schema instead of an inferred one, so
a file written with a drifting type fails at the scan instead of deep inside
a job.  Sheet tables are all strings plus ``row_no`` (the sheet row).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


DELIVERY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("order_id", _L),
    T.StructField("line_item_id", _L),
    T.StructField("creative_id", _L),
    T.StructField("ad_unit_id", _L),
    T.StructField("device_category_id", _I),
    T.StructField("location_id", _L),
    T.StructField("impressions", _L),
    T.StructField("reported_at", T.TimestampNTZType()),
])

AD_ORDERS = T.StructType([
    T.StructField("order_id", _L),
    T.StructField("order_name", _S),
    T.StructField("advertiser_id", _L),
    T.StructField("salesperson_id", _L),
    T.StructField("trafficker_id", _L),
    T.StructField("order_start", _S),
    T.StructField("order_end", _S),
    T.StructField("status", _S),
    T.StructField("last_modified", T.TimestampNTZType()),
])

AD_LINE_ITEMS = T.StructType([
    T.StructField("line_item_id", _L),
    T.StructField("order_id", _L),
    *_strings("line_item_name", "line_item_type", "line_item_start", "line_item_end",
              "goal_quantity", "cost_type"),
    T.StructField("cost_per_unit_micros", _L),
    *_strings("sponsorship_goal_pct", "delivery_rate_type"),
    T.StructField("targeted_ad_unit_ids", T.ArrayType(_L)),
    T.StructField("device_category_ids", T.ArrayType(_I)),
    T.StructField("location_ids", T.ArrayType(_L)),
])

AD_CREATIVES = T.StructType([
    T.StructField("creative_id", _L),
    T.StructField("advertiser_id", _L),
    T.StructField("creative_name", _S),
    T.StructField("width", _I),
    T.StructField("height", _I),
    T.StructField("duration_ms", _I),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIRECTORY = T.StructType([
    T.StructField("party_id", _L),
    *_strings("kind", "role", "name", "email"),
])

AD_UNIT_EXPORT = T.StructType(_strings("ad_unit", "ad_unit_code", "total_impressions"))

GEO_PLACES = T.StructType([
    T.StructField("tier", _I),
    T.StructField("place_key", _S),
    T.StructField("location_id", _L),
    T.StructField("location_type", _S),
    T.StructField("canonical_parent_id", _L),
    T.StructField("display_name", _S),
])

PRESETS = T.StructType([
    T.StructField("preset_id", _L),
    *_strings("preset_name", "targeting_json"),
])

ORDER_SHEET_COLUMNS = (
    "status", "order_name", "advertiser_name", "salesperson_name", "trafficker_name",
    "order_id", "advertiser_id", "salesperson_id", "trafficker_id", "order_url", "comments",
    "update_date",
)

LINE_ITEM_SHEET_COLUMNS = (
    "status", "order_name", "order_id", "line_item_name", "start_date", "start_time",
    "end_date", "end_time", "line_item_type", "cpm", "goal", "expected_creatives", "ad_unit",
    "devices", "geography", "geography_exclude", "creative_ids", "ad_type", "line_item_id",
    "line_item_url", "comments", "update_date",
)

REGULAR_SHEET_COLUMNS = LINE_ITEM_SHEET_COLUMNS + (
    "delivery_rate_type", "ad_unit_exclude", "preset", "segmento",
)

EVENT_SHEET_COLUMNS = LINE_ITEM_SHEET_COLUMNS + (
    "advertiser", "torneo", "boletin", "jornada", "local_team", "visitante", "tipo_evento",
    "dia", "contracted_units",
)

ORDER_SHEET = T.StructType([T.StructField("row_no", _L), *_strings(*ORDER_SHEET_COLUMNS)])
REGULAR_SHEET = T.StructType([T.StructField("row_no", _L), *_strings(*REGULAR_SHEET_COLUMNS)])
EVENT_SHEET = T.StructType([T.StructField("row_no", _L), *_strings(*EVENT_SHEET_COLUMNS)])

CATALOG_TABS = T.StructType([
    T.StructField("tab", _S),
    T.StructField("row_no", _L),
    T.StructField("order_id", _L),
    *_strings("order_name", "advertiser_name"),
    T.StructField("advertiser_id", _L),
    T.StructField("line_item_id", _L),
    T.StructField("line_item_name", _S),
    T.StructField("creative_id", _L),
    *_strings("creative_name", "order_start_date", "order_end_date", "line_item_start_date",
              "line_item_end_date", "line_item_goal_quantity", "line_item_cost_type"),
    T.StructField("line_item_cost_per_unit", T.DoubleType()),
    *_strings("line_item_sponsorship_goal_percentage", "short_campaign_name",
              "short_segment_name", "short_creative_name"),
])

SCHEMAS: dict[str, T.StructType] = {
    "delivery": DELIVERY,
    "ad_orders": AD_ORDERS,
    "ad_line_items": AD_LINE_ITEMS,
    "ad_creatives": AD_CREATIVES,
    "directory": DIRECTORY,
    "ad_unit_export": AD_UNIT_EXPORT,
    "geo_places": GEO_PLACES,
    "presets": PRESETS,
    "order_sheet": ORDER_SHEET,
    "regular_sheet": REGULAR_SHEET,
    "event_sheet": EVENT_SHEET,
    "catalog_tabs": CATALOG_TABS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def file_position(export: DataFrame) -> Column:
    """Position of a row in its export: file, then row inside the file.

    Exports such as the ad-unit list carry no row number, yet "the row latest
    in the file wins" is part of their meaning; Parquet's row index keeps
    that order without a single-partition scan.  Readers of other formats add
    it as the column ``file_order``.
    """
    if "file_order" in export.columns:
        return F.col("file_order")
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


class Tables:
    """Lazy access to the tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    @property
    def settled(self) -> DataFrame:
        """Settled delivery.

        When the session names a published settled table for this folder
        (``adcast.settled.path``, written by ``ingest_delivery``, with the folder
        in ``adcast.settled.root``), its latest version is read, so date-ranged
        reports prune day partitions;
        otherwise the raw rows are settled on the fly.
        """
        path = self.spark.conf.get("adcast.settled.path", None)
        if path and self.spark.conf.get("adcast.settled.root", None) == self.root:
            from adcast.sources import versioned
            published = versioned.read_latest(self.spark, path, DELIVERY)
            if published is not None:
                return published.select(*[f.name for f in DELIVERY.fields])
        from adcast.operators.settle import settle
        return settle(self.delivery)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
