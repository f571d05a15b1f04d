"""Streaming jobs over the delivery table, run until the available input is processed.

Each job streams the delivery table of ``root`` (new files as they land),
keeps its state in day-partitioned tables under ``out_dir`` (by default a
fresh folder in the session's shared folder) and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcast.plans.sheet_sql import digits
from adcast.session import job_dir
from adcast.sources.tables import Tables
from adcast.streaming import delivery_stream as S
from adcast.streaming import milestones as M

DAILY_LINE_ITEM_TOTALS_SQL = """
WITH acc AS (
  SELECT * FROM delivery
  WHERE day IS NOT NULL AND order_id IS NOT NULL AND line_item_id IS NOT NULL
    AND creative_id IS NOT NULL AND ad_unit_id IS NOT NULL AND device_category_id IS NOT NULL
    AND impressions IS NOT NULL AND reported_at IS NOT NULL AND impressions >= 0
    AND reported_at <= day::TIMESTAMP + INTERVAL 4 DAY),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id,
                   location_id
      ORDER BY reported_at DESC, impressions DESC) AS rn FROM acc)
  WHERE rn = 1)
SELECT day, line_item_id, sum(impressions)::BIGINT AS impressions FROM s GROUP BY ALL
"""

ACTIVE_LINE_ITEMS_SQL = """
WITH p AS (SELECT DISTINCT day, line_item_id, order_id FROM delivery
           WHERE day IS NOT NULL AND line_item_id IS NOT NULL),
d AS (SELECT DISTINCT day FROM p)
SELECT d.day, count(DISTINCT p.line_item_id) AS active_line_items,
       count(DISTINCT p.order_id) AS active_orders
FROM d JOIN p ON p.day BETWEEN d.day - INTERVAL 8 DAY AND d.day
GROUP BY 1
"""

# The total at each report time, added up from the reports that were the last ones of their grains then.
GOAL_MILESTONES_SQL = f"""
WITH v AS (
  SELECT day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id, location_id, reported_at, max(impressions) AS n
  FROM delivery WHERE day IS NOT NULL AND order_id IS NOT NULL AND line_item_id IS NOT NULL AND creative_id IS NOT NULL
    AND ad_unit_id IS NOT NULL AND device_category_id IS NOT NULL AND reported_at IS NOT NULL AND impressions >= 0 GROUP BY ALL),
e AS (SELECT *, lead(reported_at) OVER (PARTITION BY day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id, location_id
                                        ORDER BY reported_at) AS until FROM v),
x AS (SELECT line_item_id, reported_at AS ts, n FROM e UNION ALL SELECT line_item_id, until, -n FROM e WHERE until IS NOT NULL),
t AS (SELECT DISTINCT line_item_id, ts, sum(n) OVER (PARTITION BY line_item_id ORDER BY ts) AS total FROM x),
g AS (SELECT line_item_id, {digits("goal_quantity")} AS goal, unnest([25, 50, 75, 100])::INT AS milestone FROM ad_line_items)
SELECT line_item_id, milestone, goal, min(ts) AS reached_at, arg_min(total, ts)::BIGINT AS impressions
FROM t JOIN g USING (line_item_id) WHERE goal > 0 AND total * 100 >= goal::HUGEINT * milestone GROUP BY ALL
"""


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or job_dir(spark, name)


def stream_settle_delivery(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           buckets: int = 1) -> DataFrame:
    """Settle delivery continuously into an upserted table partitioned by day and bucket."""
    out = _out(spark, out_dir, "stream_settle_delivery")
    table = S.settle_stream(S.read_delivery_stream(spark, root, max_files_per_trigger), out,
                            buckets)
    return spark.read.schema(S.SETTLED_TABLE_SCHEMA).parquet(table).select(
        *[f.name for f in S.SETTLED_SCHEMA.fields])


def stream_daily_line_item_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                                  lateness_days: int = 3,
                                  max_files_per_trigger: int | None = None,
                                  buckets: int = 1, ended: bool = True) -> DataFrame:
    """Daily impressions per line item from rows reported before their day closed.

    Scheduled runs over a table that still grows pass ``ended=False``, so that no
    open day is published.
    """
    out = _out(spark, out_dir, "stream_daily_line_item_totals")
    table = S.daily_totals_stream(S.read_delivery_stream(spark, root, max_files_per_trigger),
                                  out, lateness_days, buckets, ended)
    totals = S.read_table(spark, table, S.TOTALS_SCHEMA)
    totals = totals if totals is not None else spark.createDataFrame([], S.TOTALS_SCHEMA)  # no day has closed yet
    return totals.select(
        "day", "line_item_id", "impressions")


def stream_active_line_items(spark: SparkSession, root: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Active line items and orders in the nine-day window ending on each delivery day."""
    out = _out(spark, out_dir, "stream_active_line_items")
    table = S.active_line_items_stream(S.read_delivery_stream(spark, root, max_files_per_trigger),
                                       out)
    return spark.read.schema(S.ACTIVE_SCHEMA).parquet(table).select(
        "day", "active_line_items", "active_orders")


def stream_goal_milestones(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """When each line item reached a quarter, half, three quarters and all of its goal."""
    out = _out(spark, out_dir, "stream_goal_milestones")
    log = M.goal_milestones_stream(S.read_delivery_stream(spark, root, max_files_per_trigger), Tables(spark, root).ad_line_items, out)
    alerts = S.read_table(spark, log, M.ALERTS_SCHEMA)
    return M.standing_alerts(alerts if alerts is not None else spark.createDataFrame([], M.ALERTS_SCHEMA))
