"""Jobs for planning: fix names before an upload, check what can be booked, review what was delivered.

Beside the jobs is SQL that states the same result the long way round, over all
pairs or day by day; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.periods import NAMED_RANGES
from adcast.operators import corrections, forecast, hierarchy, inventory, performance, resolve
from adcast.plans import analysis_jobs, sheet_jobs
from adcast.plans import defaults as D
from adcast.plans.delivery_jobs import SETTLED_CTE
from adcast.plans.sheet_sql import AD_UNIT_DIM, GEO_DIM, digits, fold, order_ids, trim_ws
from adcast.sources.tables import Tables


def latest_day(t: Tables) -> dt.date:
    """The latest day in delivery."""
    return forecast.default_cutoff(t.delivery, 0)


# --------------------------------------------------------------------------
# suggest_sheet_corrections

def suggest_sheet_corrections(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """The nearest known names for every name in the sheets that no lookup finds."""
    t = Tables(spark, root)
    channels, geo = resolve.ad_unit_dim(t.ad_unit_export, D.NETWORK), resolve.geo_dim(t.geo_places)
    unknown = corrections.unknown_names(t.order_sheet, t.regular_sheet, t.event_sheet, t.ad_orders, t.directory, channels, geo)
    return corrections.suggest_corrections(unknown, corrections.known_names(t.ad_orders, t.directory, channels, geo), max_distance)


def _split(cell: str, sheet: str, column: str, folded: str) -> str:
    return f"SELECT '{sheet}' AS sheet, row_no, unnest(string_split({folded}, ',')) AS token FROM {sheet}_sheet WHERE {column} {cell}"


_CHANNEL_TOKENS = " UNION ALL ".join(_split("NOT IN ('', '-')", s, c, f"replace(lower({c}), ' ', '')")
                                     for s, c in (("regular", "ad_unit"), ("regular", "ad_unit_exclude"), ("event", "ad_unit")))
_PLACE_TOKENS = " UNION ALL ".join(_split("IS NOT NULL", s, c, fold(c)) for s in ("regular", "event") for c in ("geography", "geography_exclude"))

SHEET_CORRECTIONS_SQL = f"""
WITH lost AS (
  SELECT 'CHANNEL' AS kind, sheet, row_no, token FROM ({_CHANNEL_TOKENS}) WHERE token NOT IN (SELECT key FROM {AD_UNIT_DIM})
  UNION ALL SELECT 'PLACE', sheet, row_no, token FROM ({_PLACE_TOKENS}) WHERE token NOT IN (SELECT place_key FROM {GEO_DIM})
  UNION ALL SELECT 'ORDER', 'regular', row_no, order_name FROM regular_sheet JOIN {order_ids('regular_sheet')} USING (row_no) WHERE source = 'NOT_FOUND'
  UNION ALL SELECT 'ORDER', 'event', row_no, order_name FROM event_sheet JOIN {order_ids('event_sheet')} USING (row_no) WHERE source = 'NOT_FOUND'
  UNION ALL SELECT 'ADVERTISER', 'orders', row_no, advertiser_name FROM order_sheet
  WHERE {digits('advertiser_id')} IS NULL AND NOT EXISTS (
    SELECT 1 FROM directory d WHERE d.kind = 'COMPANY' AND d.name = {trim_ws('order_sheet.advertiser_name')})),
unknown AS (SELECT kind, {fold(trim_ws('token'))} AS name, count(DISTINCT (sheet, row_no)) AS sheet_rows FROM lost GROUP BY 1, 2 HAVING name <> ''),
known AS (
  SELECT 'CHANNEL' AS kind, key AS suggestion FROM {AD_UNIT_DIM} UNION SELECT 'PLACE', place_key FROM {GEO_DIM}
  UNION SELECT 'ORDER', order_name FROM ad_orders UNION SELECT 'ADVERTISER', name FROM directory WHERE kind = 'COMPANY'),
pairs AS (SELECT u.kind, u.name, k.suggestion, levenshtein(u.name, {fold('k.suggestion')}) AS distance,
                 min(distance) OVER (PARTITION BY u.kind, u.name) AS nearest
          FROM unknown u JOIN known k USING (kind))
SELECT u.kind, u.name, p.suggestion, p.distance::INTEGER AS distance, u.sheet_rows
FROM unknown u LEFT JOIN (SELECT * FROM pairs WHERE distance = nearest AND distance <= 2) p USING (kind, name)
"""


# --------------------------------------------------------------------------
# booking_feasibility

def booking_feasibility(spark: SparkSession, root: str, last_day: dt.date | None = None, history_days: int = 28) -> DataFrame:
    """Whether past delivery that fits each ready line item's targeting would cover its goal."""
    t = Tables(spark, root)
    units = hierarchy.ad_unit_nodes(t.ad_unit_export)
    places = t.geo_places.dropDuplicates(["location_id"]).select(F.col("location_id").alias("node_id"), F.col("canonical_parent_id").alias("parent_id"))
    return inventory.booking_feasibility(sheet_jobs.line_item_payloads(spark, root), t.settled, units, places, last_day or latest_day(t), history_days)


# --------------------------------------------------------------------------
# channel_sell_through

def channel_sell_through(spark: SparkSession, root: str, cutoff: dt.date | None = None, horizon: int = 14) -> DataFrame:
    """Share of each channel's forecast daily impressions that running line items have booked."""
    t = Tables(spark, root)
    return inventory.channel_sell_through(analysis_jobs.forecast_daily_impressions(spark, root, cutoff, horizon), t.ad_line_items, t.ad_orders)


# --------------------------------------------------------------------------
# order_performance_by_period

def order_performance_by_period(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each order's delivery in the ad server's named date ranges, beside the period before."""
    t = Tables(spark, root)
    return performance.order_performance_by_period(t.settled, as_of or latest_day(t), NAMED_RANGES)


ORDER_PERFORMANCE_SQL = f"""
WITH {SETTLED_CTE}, a AS (SELECT max(day) AS d FROM delivery),
r AS (
  SELECT 'TODAY' AS range, d AS s, d AS e, d - 1 AS ps, d - 1 AS pe FROM a
  UNION ALL SELECT 'YESTERDAY', d - 1, d - 1, d - 2, d - 2 FROM a
  UNION ALL SELECT 'LAST_WEEK', w - 7, w - 1, w - 14, w - 8 FROM (SELECT date_trunc('week', d)::DATE AS w FROM a)
  UNION ALL SELECT 'LAST_MONTH', m - INTERVAL 1 MONTH, m - 1, m - INTERVAL 2 MONTH, m - INTERVAL 1 MONTH - INTERVAL 1 DAY
  FROM (SELECT date_trunc('month', d)::DATE AS m FROM a)
  UNION ALL SELECT 'LAST_3_MONTHS', m - INTERVAL 3 MONTH, m - 1, m - INTERVAL 6 MONTH, m - INTERVAL 3 MONTH - INTERVAL 1 DAY
  FROM (SELECT date_trunc('month', d)::DATE AS m FROM a))
SELECT range, order_id, s::DATE AS start_day, e::DATE AS end_day,
       coalesce(sum(impressions) FILTER (WHERE day BETWEEN s AND e), 0)::BIGINT AS impressions,
       coalesce(sum(impressions) FILTER (WHERE day BETWEEN ps AND pe), 0)::BIGINT AS previous_impressions,
       (sum(impressions) FILTER (WHERE day BETWEEN s AND e)).coalesce(0) / nullif(sum(impressions) FILTER (WHERE day BETWEEN ps AND pe), 0) - 1 AS change
FROM settled JOIN r ON day BETWEEN ps AND e GROUP BY ALL
"""


# --------------------------------------------------------------------------
# creative_rotation_skew

def creative_rotation_skew(spark: SparkSession, root: str, min_skew: float = 0.3) -> DataFrame:
    """Line items whose creatives deliver far from an even rotation."""
    return performance.creative_rotation_skew(Tables(spark, root).settled, min_skew)


CREATIVE_ROTATION_SQL = f"""
WITH {SETTLED_CTE},
c AS (SELECT line_item_id, creative_id, min(day) AS f, max(day) AS l, sum(impressions) AS actual FROM settled GROUP BY ALL),
d AS (SELECT line_item_id, day, sum(impressions) AS total FROM settled GROUP BY ALL),
s AS (SELECT c.*, total / count(*) OVER (PARTITION BY line_item_id, day) AS part FROM d JOIN c USING (line_item_id) WHERE day BETWEEN f AND l),
x AS (SELECT line_item_id, creative_id, any_value(actual) AS actual, sum(part) AS expected FROM s GROUP BY ALL)
SELECT line_item_id, count(*) AS creatives, sum(actual)::BIGINT AS impressions, sum(abs(actual - expected)) / 2 / sum(actual) AS skew,
       arg_max(creative_id, (round(actual - expected, 6), -creative_id)) AS top_creative_id,
       arg_max(actual, (round(actual - expected, 6), -creative_id))::BIGINT AS top_impressions,
       arg_max(expected, (round(actual - expected, 6), -creative_id)) AS top_expected
FROM x GROUP BY 1 HAVING sum(actual) > 0 AND count(*) > 1 AND skew >= 0.3
"""
