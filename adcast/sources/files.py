"""File formats around the ad server and the spreadsheets.

* Sheet exports (CSV): row 1 names the columns, row 2 describes them, data
  starts at row 3.  Rows keep their sheet row number as ``row_no``.
* Delivery reports (CSV, often gzip): headers ``<Prefix>.<NAME>``.
* The ad-unit export (CSV, all strings) and place lists (JSON objects keyed
  by place name).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcast.functions.text import fold_key


def read_config_table(spark: SparkSession, path: str) -> DataFrame:
    """A sheet export as strings plus ``row_no`` (sheet row; data from 3).

    ``path`` may hold many exports.  Files are read whole (multi-line CSV is not
    split), so a row's place after its file's first row is its position in the
    sheet.  The description row is dropped.  The CSV reader gives null for
    an empty cell; a cell is restored to '' when a later cell of its row
    holds a value, because only trailing cells of a sheet row are truly
    absent.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(path))
    cols = raw.columns
    # Small files can share a partition, so rows are counted from the first one of their file.
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    first = F.min("_at").over(Window.partitionBy("_file"))
    rows = placed.select(*cols, (F.col("_at") - first + 2).alias("row_no")).filter(F.col("row_no") >= 3)
    restored = []
    for i, c in enumerate(cols):
        later = [F.col(x).isNotNull() for x in cols[i + 1:]]
        has_later = later[0] if later else F.lit(False)
        for cond in later[1:]:
            has_later = has_later | cond
        restored.append(F.when(F.col(c).isNull() & has_later, F.lit("")).otherwise(F.col(c)).alias(c))
    return rows.select("row_no", *restored)


def descriptions_of(spark: SparkSession, path: str) -> dict[str, str]:
    """The description row of a sheet export (a single row read to the driver)."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .csv(path))
    first = raw.limit(1).collect()
    return {c: (first[0][c] if first else None) for c in raw.columns}


def write_config_table(df: DataFrame, columns: Sequence[str], descriptions: Mapping[str, str],
                       path: str) -> None:
    """Write a sheet back: header, description row, then rows in row_no order.

    Derived columns are dropped and everything is written as text.  A sheet
    is one file with one header, so the sorted rows go to a single writer;
    a spreadsheet's own size limit bounds that file.
    """
    spark = df.sparkSession
    head = spark.createDataFrame(
        [(2, *[descriptions.get(c) for c in columns])],
        T.StructType([T.StructField("row_no", T.LongType())]
                     + [T.StructField(c, T.StringType()) for c in columns]))
    body = df.select("row_no", *[F.col(c).cast("string").alias(c) for c in columns])
    (head.unionByName(body).orderBy("row_no").coalesce(1).drop("row_no")
     .write.mode("overwrite").option("header", True).option("escape", '"').csv(path))


REPORT_TYPES = {
    "ORDER_ID": "long", "LINE_ITEM_ID": "long", "CREATIVE_ID": "long", "ADVERTISER_ID": "long",
    "LINE_ITEM_COST_PER_UNIT": "long", "TOTAL_LINE_ITEM_LEVEL_IMPRESSIONS": "long",
}


def strip_report_prefixes(df: DataFrame, drop_metric: bool = True) -> DataFrame:
    """Rename ``<Prefix>.<NAME>`` headers to NAME; drop the trailing metric column."""
    names = [c.split(".", 1)[1] if "." in c else c for c in df.columns]
    renamed = df.toDF(*names)
    return renamed.drop(names[-1]) if drop_metric else renamed


def read_report(spark: SparkSession, path: str, keep_metric: bool = False) -> DataFrame:
    """Delivery report CSV files (plain or gzip) with typed ids and metrics."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    df = strip_report_prefixes(raw, drop_metric=not keep_metric)
    return df.select(*[F.col(c).try_cast(REPORT_TYPES[c]).alias(c) if c in REPORT_TYPES
                       else F.col(c) for c in df.columns])


def read_ad_units(spark: SparkSession, path: str) -> DataFrame:
    """The ad-unit export: path, id text and impressions text, all strings, and ``file_order``."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    return raw.select("*", order.alias("file_order")).toDF("ad_unit", "ad_unit_code", "total_impressions", "file_order")


_PLACE = T.StructType([T.StructField("id", T.LongType()), T.StructField("type", T.StringType()),
                       T.StructField("canonicalParentId", T.LongType()),
                       T.StructField("displayName", T.StringType())])


def read_locations(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Place lists as rows; the n-th file is tier n (states and country, then cities)."""
    out = None
    for tier, path in enumerate(paths, start=1):
        try:
            doc = spark.read.text(path, wholetext=True)
        except AnalysisException:
            # A tier whose file is missing (often the city list) is optional.
            continue
        rows = doc.select(F.explode(F.from_json("value", T.MapType(T.StringType(), _PLACE)))
                          .alias("name", "place"))
        part = rows.select(F.lit(tier).alias("tier"), fold_key("name").alias("place_key"),
                           F.col("place.id").alias("location_id"),
                           F.col("place.type").alias("location_type"),
                           F.col("place.canonicalParentId").alias("canonical_parent_id"),
                           F.coalesce("place.displayName", "name").alias("display_name"))
        out = part if out is None else out.unionByName(part)
    return out


def read_catalog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A catalog tab with its declared schema; a missing tab reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table without rewriting it."""
    df.write.mode("append").parquet(path)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Create a named group of new tables, failing if any already exists."""
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(root, name)
        df.write.mode("errorifexists").parquet(paths[name])
    return paths
