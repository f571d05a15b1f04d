"""Streaming jobs: same result as the batch statement, whatever the batching or restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adcast.plans import delivery_jobs, stream_jobs
from tests.compare import assert_same

STREAMS = [
    (stream_jobs.stream_settle_delivery, delivery_jobs.SETTLED_DELIVERY_SQL),
    (stream_jobs.stream_daily_line_item_totals, stream_jobs.DAILY_LINE_ITEM_TOTALS_SQL),
    (stream_jobs.stream_active_line_items, stream_jobs.ACTIVE_LINE_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_stream_matches_sql(spark, tables_root, scratch, job, sql):
    assert_same(job(spark, tables_root, out_dir=scratch), tables_root, sql)


def _split_delivery(spark, root: str, folder: str, parts: int) -> list[str]:
    """Write the delivery rows as ``parts`` files in shuffled arrival order."""
    rows = spark.read.parquet(os.path.join(root, "delivery.parquet"))
    shuffled = rows.withColumn("_part", (F.xxhash64(*rows.columns) % parts + parts) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _land(paths: list[str], inbox: str, first: int) -> None:
    """Move the written part files into the streamed folder, as new report files."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths, start=first):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(inbox, f"delivery-{i:03d}.parquet"))


def test_bucketed_settle_stream_matches(spark, small_root, scratch):
    # Several buckets per day: late rows rewrite only the buckets they touch.
    out = stream_jobs.stream_settle_delivery(spark, small_root, out_dir=scratch, buckets=4)
    assert_same(out, small_root, delivery_jobs.SETTLED_DELIVERY_SQL)
    assert any(name.startswith("bucket=") for day in os.listdir(os.path.join(scratch, "settled"))
               if day.startswith("day=")
               for name in os.listdir(os.path.join(scratch, "settled", day)))


@pytest.mark.parametrize("job,sql", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_stream_survives_batching_and_restart(spark, small_root, scratch, job, sql):
    parts = _split_delivery(spark, small_root, os.path.join(scratch, "parts"), 6)
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "out")
    _land(parts[:3], inbox, 0)
    job(spark, inbox, out_dir=out, max_files_per_trigger=1)
    # A restart with the rest of the files processes only what is new.
    _land(parts[3:], inbox, 3)
    result = job(spark, inbox, out_dir=out, max_files_per_trigger=2)
    assert_same(result, small_root, sql)
