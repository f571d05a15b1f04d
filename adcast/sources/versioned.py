"""Versioned tables on plain Parquet.

A table is a folder of immutable version folders plus an append-only
manifest.  A writer fills a new version folder and, only after Spark has
committed it, appends one manifest row naming it; readers follow the newest
manifest row.  Readers therefore never see a half-written version, a job
never overwrites the version it reads, and an interrupted writer leaves only
an unpublished folder behind.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
_MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


def new_version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(table_root: str, version: str) -> str:
    return os.path.join(table_root, f"version={version}")


def manifest(spark: SparkSession, table_root: str) -> DataFrame:
    path = os.path.join(table_root, MANIFEST)
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)


def published(spark: SparkSession, table_root: str, version: str) -> str | None:
    """Path of ``version`` if it has been published, else None."""
    rows = manifest(spark, table_root).filter(F.col("version") == version).limit(1).collect()
    return rows[0]["path"] if rows else None


def latest(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest published version, or None for a new table."""
    rows = (manifest(spark, table_root)
            .orderBy(F.desc("published_at"), F.desc("version")).limit(1).collect())
    return rows[0]["path"] if rows else None


def publish(df: DataFrame, table_root: str, version: str | None = None,
            partition_by: list[str] | None = None, label: str = "") -> str:
    """Write ``df`` as a new version of the table and publish it.

    With an explicit ``version`` the call is idempotent: an already published
    version is returned as is, and an unpublished folder of that name (left
    by an interrupted run) is replaced.
    """
    spark = df.sparkSession
    version = version or new_version_id()
    done = published(spark, table_root, version)
    if done:
        return done
    path = version_path(table_root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = spark.createDataFrame(
        [(version, path, label, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        _MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(table_root, MANIFEST))
    return path


def read_latest(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = latest(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
