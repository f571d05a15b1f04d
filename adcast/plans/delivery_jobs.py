"""Delivery jobs: settle the facts and report on them.

Each job takes a Spark session and the folder holding the tables, and
returns its result as a DataFrame.  Beside each job is the SQL that states
the same result over the raw tables; the test suite runs it in DuckDB and
compares.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions.periods import named_range
from adcast.operators import approx, audit, delivery, hierarchy
from adcast.operators.settle import (SETTLED_COLUMNS, quarantined_rows, settle,
                                     settle_for_day_files)
from adcast.plans import defaults as D
from adcast.session import shared_dir
from adcast.sources import versioned
from adcast.sources.tables import DELIVERY, Tables

# Settled delivery in SQL: valid rows only, the last report per grain, ties
# on report time taking the larger count.
SETTLED_CTE = """
settled AS (
  SELECT day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id,
         location_id, impressions, reported_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY day, order_id, line_item_id, creative_id, ad_unit_id,
                   device_category_id, location_id
      ORDER BY reported_at DESC, impressions DESC) AS rn
    FROM delivery
    WHERE day IS NOT NULL AND order_id IS NOT NULL AND line_item_id IS NOT NULL
      AND creative_id IS NOT NULL AND ad_unit_id IS NOT NULL
      AND device_category_id IS NOT NULL AND impressions IS NOT NULL
      AND reported_at IS NOT NULL AND impressions >= 0)
  WHERE rn = 1)
"""


def settled_delivery(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).settled


# --------------------------------------------------------------------------
# ingest_delivery

SETTLED_DELIVERY_SQL = f"""
WITH {SETTLED_CTE}
SELECT day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id,
       location_id, impressions, reported_at
FROM settled
"""


def ingest_delivery(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load raw delivery into the settled, day-partitioned fact table.

    Invalid rows go to a quarantine table with their reason.  Both tables are
    published as new versions (see :mod:`adcast.sources.versioned`), so a
    stopped run leaves nothing visible and a rerun over the same input
    publishes the same rows again.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "adcast", "delivery")
    raw = spark.read.schema(DELIVERY).parquet(os.path.join(root, "delivery.parquet"))
    version = versioned.new_version_id()
    versioned.publish(quarantined_rows(raw), os.path.join(out_dir, "quarantine"), version)
    path = versioned.publish(settle_for_day_files(raw),
                             os.path.join(out_dir, "settled"), version,
                             partition_by=["day"])
    return spark.read.schema(DELIVERY).parquet(path).select(*SETTLED_COLUMNS)


# --------------------------------------------------------------------------
# delivery_report

DELIVERY_REPORT_SQL = f"""
WITH {SETTLED_CTE},
t AS (SELECT order_id, line_item_id, creative_id, sum(impressions)::BIGINT AS impressions
      FROM settled WHERE day IS NOT NULL
      GROUP BY ALL)
SELECT t.order_id, t.line_item_id, t.creative_id, o.order_name, l.line_item_name,
       c.creative_name, t.impressions
FROM t LEFT JOIN ad_orders o USING (order_id)
       LEFT JOIN ad_line_items l USING (line_item_id)
       LEFT JOIN ad_creatives c USING (creative_id)
"""


def delivery_report(spark: SparkSession, root: str, start: dt.date | None = None,
                    end: dt.date | None = None, period: str | None = None, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Settled impressions by order, line item and creative over [start, end], by default all days.

    ``period`` instead names a range seen from ``as_of``, such as LAST_MONTH
    (see :mod:`adcast.functions.periods`).
    """
    t = Tables(spark, root)
    if period:
        start, end = named_range(period, as_of)
    return delivery.delivery_report(t.settled, t.ad_orders, t.ad_line_items,
                                    t.ad_creatives, start, end)


# --------------------------------------------------------------------------
# active_entities

ACTIVE_ENTITIES_SQL = f"""
WITH {SETTLED_CTE}
SELECT order_id, line_item_id, creative_id, sum(impressions)::BIGINT AS impressions_in_window
FROM settled
WHERE day BETWEEN DATE '{D.AS_OF}' - INTERVAL 8 DAY AND DATE '{D.AS_OF}'
GROUP BY ALL
"""


def active_entities(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                    days: int = 8) -> DataFrame:
    """What delivered in the recent window that catalog refreshes re-read."""
    return delivery.active_entities(settled_delivery(spark, root), as_of, days)


# --------------------------------------------------------------------------
# daily_delivery_by_channel

CHANNEL_NAMES_CTE = """
names AS (
  SELECT try_cast(ad_unit_code AS BIGINT) AS ad_unit_id,
         arg_max(trim(split_part(string_split(ad_unit, '»')[-1], '(', 1)), rn) AS channel
  FROM (SELECT *, row_number() OVER () AS rn FROM ad_unit_export)
  WHERE try_cast(ad_unit_code AS BIGINT) IS NOT NULL
  GROUP BY 1)
"""

DAILY_DELIVERY_BY_CHANNEL_SQL = f"""
WITH {SETTLED_CTE}, {CHANNEL_NAMES_CTE}
SELECT s.day, s.ad_unit_id, n.channel, sum(s.impressions)::BIGINT AS impressions,
       count(DISTINCT s.line_item_id) AS line_items
FROM settled s LEFT JOIN names n USING (ad_unit_id)
GROUP BY s.day, s.ad_unit_id, n.channel
"""


def daily_delivery_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions and distinct line items per TV channel."""
    t = Tables(spark, root)
    return delivery.daily_delivery_by_channel(t.settled, t.ad_unit_export)


# --------------------------------------------------------------------------
# delivery_by_state_device

DELIVERY_BY_STATE_DEVICE_SQL = f"""
WITH {SETTLED_CTE},
g AS (SELECT DISTINCT ON (location_id) * FROM geo_places),
r AS (
  SELECT CASE WHEN g.location_type = 'STATE' THEN g.location_id
              WHEN g.location_type = 'CITY' THEN g.canonical_parent_id END AS state_id,
         s.device_category_id, s.impressions
  FROM settled s LEFT JOIN g USING (location_id)
  WHERE s.day IS NOT NULL),
a AS (SELECT state_id, device_category_id, sum(impressions)::BIGINT AS impressions
      FROM r GROUP BY ALL)
SELECT a.state_id, g.display_name AS state_name, a.device_category_id, a.impressions,
       CASE WHEN sum(a.impressions) OVER () = 0 THEN NULL
            ELSE a.impressions / sum(a.impressions) OVER () END AS share
FROM a LEFT JOIN g ON g.location_id = a.state_id
"""


def delivery_by_state_device(spark: SparkSession, root: str, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Impressions by state and device; cities count in their state."""
    t = Tables(spark, root)
    return delivery.delivery_by_state_device(t.settled, t.geo_places, start, end)


# --------------------------------------------------------------------------
# top_channels_by_month

TOP_CHANNELS_BY_MONTH_SQL = f"""
WITH {SETTLED_CTE},
m AS (SELECT date_trunc('month', day)::DATE AS month, ad_unit_id,
             sum(impressions)::BIGINT AS impressions
      FROM settled GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY impressions DESC, ad_unit_id)
             AS rank FROM m)
SELECT month, rank::INTEGER AS rank, ad_unit_id, impressions FROM r WHERE rank <= 5
"""


def top_channels_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five channels with most settled impressions in each month."""
    return delivery.top_channels_by_month(settled_delivery(spark, root), k)


# --------------------------------------------------------------------------
# advertiser_share_by_channel

ADVERTISER_SHARE_BY_CHANNEL_SQL = f"""
WITH {SETTLED_CTE},
a AS (SELECT date_trunc('month', s.day)::DATE AS month, s.ad_unit_id, o.advertiser_id,
             sum(s.impressions)::BIGINT AS impressions
      FROM settled s JOIN ad_orders o USING (order_id) GROUP BY ALL)
SELECT month, ad_unit_id, advertiser_id, impressions,
       CASE WHEN sum(impressions) OVER (PARTITION BY month, ad_unit_id) = 0 THEN NULL
            ELSE impressions / sum(impressions) OVER (PARTITION BY month, ad_unit_id) END AS share
FROM a
"""


def advertiser_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of voice: each advertiser's part of a channel's monthly impressions."""
    t = Tables(spark, root)
    return delivery.advertiser_share_by_channel(t.settled, t.ad_orders)


# --------------------------------------------------------------------------
# creative_share_by_line_item

CREATIVE_SHARE_BY_LINE_ITEM_SQL = f"""
WITH {SETTLED_CTE},
a AS (SELECT line_item_id, creative_id, sum(impressions)::BIGINT AS impressions
      FROM settled GROUP BY ALL)
SELECT a.line_item_id, a.creative_id, c.creative_name, a.impressions,
       CASE WHEN sum(a.impressions) OVER (PARTITION BY a.line_item_id) = 0 THEN NULL
            ELSE a.impressions / sum(a.impressions) OVER (PARTITION BY a.line_item_id) END AS share
FROM a LEFT JOIN ad_creatives c USING (creative_id)
"""


def creative_share_by_line_item(spark: SparkSession, root: str) -> DataFrame:
    """How each line item's impressions split across its creatives."""
    t = Tables(spark, root)
    return delivery.creative_share_by_line_item(t.settled, t.ad_creatives)


# --------------------------------------------------------------------------
# order_delivery_totals

ORDER_DELIVERY_TOTALS_SQL = f"""
WITH {SETTLED_CTE},
li AS (SELECT s.order_id, s.line_item_id, sum(s.impressions) AS impressions
       FROM settled s GROUP BY ALL),
rev AS (SELECT li.order_id, sum(li.impressions)::BIGINT AS impressions,
               count(*) AS line_items,
               sum(CASE WHEN l.cost_type = 'CPM'
                        THEN li.impressions / 1000.0 * l.cost_per_unit_micros / 1000000.0
                        ELSE 0 END)::DOUBLE AS revenue
        FROM li LEFT JOIN ad_line_items l USING (line_item_id) GROUP BY 1),
days AS (SELECT order_id, count(DISTINCT day) AS active_days FROM settled GROUP BY 1)
SELECT o.order_id, o.order_name, o.advertiser_id, d.name AS advertiser_name,
       coalesce(rev.impressions, 0) AS impressions, coalesce(days.active_days, 0) AS active_days,
       coalesce(rev.line_items, 0) AS line_items, coalesce(rev.revenue, 0.0) AS revenue
FROM ad_orders o LEFT JOIN rev USING (order_id) LEFT JOIN days USING (order_id)
     LEFT JOIN directory d ON d.party_id = o.advertiser_id
"""


def order_delivery_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime impressions, active days, line items and revenue per order."""
    t = Tables(spark, root)
    return delivery.order_delivery_totals(t.settled, t.ad_orders, t.ad_line_items,
                                          t.directory)


# --------------------------------------------------------------------------
# line_item_pacing

LINE_ITEM_PACING_SQL = f"""
WITH {SETTLED_CTE},
d AS (SELECT line_item_id, sum(impressions)::BIGINT AS delivered FROM settled
      WHERE day <= DATE '{D.AS_OF}' GROUP BY 1),
f AS (SELECT line_item_id, order_id,
             CASE WHEN regexp_full_match(goal_quantity, '[0-9]+')
                  THEN try_cast(goal_quantity AS BIGINT) END AS goal,
             try_cast(split_part(line_item_start, 'T', 1) AS DATE) AS start_date,
             try_cast(split_part(line_item_end, 'T', 1) AS DATE) AS end_date
      FROM ad_line_items),
e AS (SELECT f.*, coalesce(d.delivered, 0) AS delivered,
             CASE WHEN end_date IS NULL OR start_date IS NULL THEN NULL
                  WHEN end_date - start_date + 1 = 0 THEN NULL
                  ELSE greatest(0.0, least(1.0,
                       (least(DATE '{D.AS_OF}', end_date) - start_date + 1)::DOUBLE
                       / (end_date - start_date + 1))) END AS elapsed
      FROM f LEFT JOIN d USING (line_item_id))
SELECT line_item_id, order_id, delivered, goal, start_date, end_date, elapsed,
       CASE WHEN goal IS NULL OR elapsed IS NULL OR goal * elapsed = 0 THEN NULL
            ELSE delivered / (goal * elapsed) END AS pacing
FROM e
"""


def line_item_pacing(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Delivery to date against the booked goal and the flight's elapsed share."""
    t = Tables(spark, root)
    return delivery.line_item_pacing(t.settled, t.ad_line_items, as_of)


# --------------------------------------------------------------------------
# flight_violations

FLIGHT_VIOLATIONS_SQL = f"""
WITH {SETTLED_CTE},
daily AS (SELECT line_item_id, day, sum(impressions) AS impressions FROM settled GROUP BY ALL),
f AS (SELECT line_item_id,
             try_cast(split_part(line_item_start, 'T', 1) AS DATE) AS s,
             try_cast(split_part(line_item_end, 'T', 1) AS DATE) AS e
      FROM ad_line_items)
SELECT line_item_id,
       count(*) FILTER (WHERE day < s) AS days_before,
       count(*) FILTER (WHERE e IS NOT NULL AND day > e) AS days_after,
       sum(impressions)::BIGINT AS impressions
FROM daily JOIN f USING (line_item_id)
WHERE day < s OR (e IS NOT NULL AND day > e)
GROUP BY 1
"""


def flight_violations(spark: SparkSession, root: str) -> DataFrame:
    """Delivery on days outside the line item's flight."""
    t = Tables(spark, root)
    return delivery.flight_violations(t.settled, t.ad_line_items)


# --------------------------------------------------------------------------
# off_target_delivery

OFF_TARGET_DELIVERY_SQL = f"""
WITH {SETTLED_CTE},
g AS (SELECT DISTINCT ON (location_id) location_id, canonical_parent_id FROM geo_places),
x AS (
  SELECT s.line_item_id, s.impressions,
         NOT coalesce(list_contains(l.targeted_ad_unit_ids, s.ad_unit_id), false) AS c,
         NOT coalesce(list_contains(l.device_category_ids, s.device_category_id), false) AS d,
         len(l.location_ids) > 0 AND (s.location_id IS NULL OR NOT (
             coalesce(list_contains(l.location_ids, s.location_id), false)
             OR coalesce(list_contains(l.location_ids, g.canonical_parent_id), false))) AS p
  FROM settled s JOIN ad_line_items l USING (line_item_id)
       LEFT JOIN g ON g.location_id = s.location_id)
SELECT line_item_id,
       sum(CASE WHEN c THEN impressions ELSE 0 END)::BIGINT AS off_channel_impressions,
       sum(CASE WHEN d THEN impressions ELSE 0 END)::BIGINT AS off_device_impressions,
       sum(CASE WHEN p THEN impressions ELSE 0 END)::BIGINT AS off_place_impressions,
       sum(impressions)::BIGINT AS total_impressions
FROM x GROUP BY 1 HAVING bool_or(c OR d OR p)
"""


def off_target_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivery outside a line item's channel, device or place targeting."""
    t = Tables(spark, root)
    return delivery.off_target_delivery(t.settled, t.ad_line_items, t.geo_places)


# --------------------------------------------------------------------------
# late_delivery_rows

LATE_DELIVERY_ROWS_SQL = f"""
WITH {SETTLED_CTE}
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE reported_at > day::TIMESTAMP + INTERVAL 4 DAY) AS late_rows,
       sum(CASE WHEN reported_at > day::TIMESTAMP + INTERVAL 4 DAY THEN impressions ELSE 0 END)::BIGINT
         AS late_impressions,
       max(trunc(epoch(reported_at - day::TIMESTAMP) / 3600))::BIGINT AS max_lag_hours
FROM settled GROUP BY 1
"""


def late_delivery_rows(spark: SparkSession, root: str, lag_days: int = 3) -> DataFrame:
    """How late delivery arrives, per day."""
    return delivery.late_delivery_rows(settled_delivery(spark, root), lag_days)


# --------------------------------------------------------------------------
# delivery_restatements

DELIVERY_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM delivery)
SELECT day, line_item_id, creative_id, ad_unit_id, device_category_id, location_id, order_id,
       count(*) AS versions,
       arg_min(impressions, (reported_at, impressions)) AS first_impressions,
       arg_max(impressions, (reported_at, impressions)) AS last_impressions,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM v
GROUP BY day, order_id, line_item_id, creative_id, ad_unit_id, device_category_id, location_id
HAVING count(*) >= 2
"""


def delivery_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Grains reported more than once with different counts."""
    return audit.delivery_restatements(Tables(spark, root).delivery)


# --------------------------------------------------------------------------
# orphan_delivery_keys

ORPHAN_DELIVERY_KEYS_SQL = """
WITH v AS (SELECT DISTINCT * FROM delivery),
units AS (SELECT DISTINCT try_cast(ad_unit_code AS BIGINT) AS id FROM ad_unit_export),
p AS (
  SELECT 'ORDER' AS problem, v.order_id AS id, v.impressions FROM v
    WHERE v.order_id NOT IN (SELECT order_id FROM ad_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'LINE_ITEM', v.line_item_id, v.impressions FROM v
    WHERE v.line_item_id NOT IN (SELECT line_item_id FROM ad_line_items WHERE line_item_id IS NOT NULL)
  UNION ALL
  SELECT 'ORDER_MISMATCH', v.line_item_id, v.impressions FROM v
    JOIN ad_line_items l USING (line_item_id) WHERE l.order_id IS DISTINCT FROM v.order_id
  UNION ALL
  SELECT 'CREATIVE', v.creative_id, v.impressions FROM v
    WHERE v.creative_id NOT IN (SELECT creative_id FROM ad_creatives WHERE creative_id IS NOT NULL)
  UNION ALL
  SELECT 'AD_UNIT', v.ad_unit_id, v.impressions FROM v
    WHERE v.ad_unit_id NOT IN (SELECT id FROM units WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'LOCATION', v.location_id, v.impressions FROM v
    WHERE v.location_id IS NOT NULL
      AND v.location_id NOT IN (SELECT location_id FROM geo_places WHERE location_id IS NOT NULL))
SELECT problem, id, count(*) AS rows, sum(impressions)::BIGINT AS impressions
FROM p GROUP BY ALL
"""


def orphan_delivery_keys(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows whose ids are unknown to the ad-server tables or dimensions."""
    t = Tables(spark, root)
    return audit.orphan_delivery_keys(t.delivery, t.ad_orders, t.ad_line_items, t.ad_creatives,
                                      t.ad_unit_export, t.geo_places)


# --------------------------------------------------------------------------
# ambiguous_order_names

AMBIGUOUS_ORDER_NAMES_SQL = r"""
WITH p AS (SELECT DISTINCT regexp_replace(order_name, '^\s+|\s+$', '', 'g') AS order_name, order_id
           FROM ad_orders)
SELECT order_name, count(*) AS orders, min(order_id) AS chosen_order_id,
       list_sort(list(order_id)) AS order_ids
FROM p GROUP BY 1 HAVING count(*) >= 2
"""


def ambiguous_order_names(spark: SparkSession, root: str) -> DataFrame:
    """Order names several orders share, which make name lookups ambiguous."""
    return audit.ambiguous_order_names(Tables(spark, root).ad_orders)


# --------------------------------------------------------------------------
# stale_catalog_rows

STALE_CATALOG_ROWS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (line_item_id) line_item_id, line_item_end_date
           FROM catalog_tabs WHERE tab = 'LineItems' AND line_item_id IS NOT NULL
           ORDER BY line_item_id, row_no),
last AS (SELECT line_item_id, max(day) AS last_day FROM delivery
         WHERE day <= DATE '{D.AS_OF}' GROUP BY 1)
SELECT c.line_item_id, c.line_item_end_date, last.last_day
FROM c LEFT JOIN last USING (line_item_id)
WHERE regexp_full_match(c.line_item_end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_cast(c.line_item_end_date AS DATE) < DATE '{D.AS_OF}'
  AND (last.last_day IS NULL OR last.last_day < DATE '{D.AS_OF}' - INTERVAL 30 DAY)
"""


def stale_catalog_rows(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF,
                       quiet_days: int = 30) -> DataFrame:
    """Ended catalog line items without recent delivery: archiving candidates."""
    t = Tables(spark, root)
    return audit.stale_catalog_rows(t.catalog_tabs, t.delivery, as_of, quiet_days)


# --------------------------------------------------------------------------
# catalog_drift

CATALOG_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT ON (line_item_id) * FROM catalog_tabs
           WHERE tab = 'LineItems' AND line_item_id IS NOT NULL ORDER BY line_item_id, row_no),
s AS (SELECT l.line_item_id, o.order_name AS s_order_name, l.line_item_name AS s_line_item_name,
             split_part(l.line_item_start, 'T', 1) AS s_start,
             split_part(l.line_item_end, 'T', 1) AS s_end,
             coalesce(l.goal_quantity, '0') AS s_goal
      FROM ad_line_items l LEFT JOIN ad_orders o USING (order_id)),
j AS (SELECT c.*, s.*, s.line_item_id IS NOT NULL AS known
      FROM c LEFT JOIN s ON s.line_item_id = c.line_item_id)
SELECT c_id AS line_item_id, field, catalog_value, server_value FROM (
  SELECT line_item_id AS c_id, 'MISSING' AS field, NULL::VARCHAR AS catalog_value,
         NULL::VARCHAR AS server_value FROM j WHERE NOT known
  UNION ALL SELECT line_item_id, 'order_name', order_name, s_order_name FROM j
    WHERE known AND order_name IS DISTINCT FROM s_order_name
  UNION ALL SELECT line_item_id, 'line_item_name', line_item_name, s_line_item_name FROM j
    WHERE known AND line_item_name IS DISTINCT FROM s_line_item_name
  UNION ALL SELECT line_item_id, 'line_item_start_date', line_item_start_date, s_start FROM j
    WHERE known AND line_item_start_date IS DISTINCT FROM s_start
  UNION ALL SELECT line_item_id, 'line_item_end_date', line_item_end_date, s_end FROM j
    WHERE known AND line_item_end_date IS DISTINCT FROM s_end
  UNION ALL SELECT line_item_id, 'line_item_goal_quantity', line_item_goal_quantity, s_goal FROM j
    WHERE known AND line_item_goal_quantity IS DISTINCT FROM s_goal)
"""


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Catalog line-item fields that no longer match the ad server."""
    t = Tables(spark, root)
    return audit.catalog_drift(t.catalog_tabs, t.ad_line_items, t.ad_orders)


# --------------------------------------------------------------------------
# approximate summaries

def approx_distinct_creatives_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct creatives per channel and month (HyperLogLog++)."""
    return approx.approx_distinct_creatives_by_channel(Tables(spark, root).delivery)


IMPRESSION_QUANTILES_SQL = f"""
WITH {SETTLED_CTE},
daily AS (SELECT line_item_id, day, sum(impressions)::DOUBLE AS v FROM settled GROUP BY ALL),
r AS (SELECT line_item_id, v, row_number() OVER (PARTITION BY line_item_id ORDER BY v) AS k,
             count(*) OVER (PARTITION BY line_item_id) AS n FROM daily)
SELECT line_item_id, any_value(n) AS days,
       max(CASE WHEN k = ceil(0.5 * n) THEN v END) AS p50,
       max(CASE WHEN k = ceil(0.95 * n) THEN v END) AS p95
FROM r GROUP BY 1
"""


def approx_impression_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each line item's daily impressions."""
    return approx.approx_impression_quantiles(settled_delivery(spark, root))


HEAVY_LINE_ITEMS_SQL = f"""
WITH {SETTLED_CTE},
m AS (SELECT date_trunc('month', day)::DATE AS month, line_item_id, sum(impressions) AS imp
      FROM settled GROUP BY ALL),
t AS (SELECT month, sum(imp) AS total FROM m GROUP BY 1)
SELECT month, line_item_id, imp::DOUBLE AS impressions_estimate,
       (imp / total)::DOUBLE AS share_estimate
FROM m JOIN t USING (month) WHERE total > 0 AND imp >= total * 0.01
"""


def approx_heavy_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Line items taking at least one percent of a month's impressions."""
    return approx.heavy_line_items(settled_delivery(spark, root))


# --------------------------------------------------------------------------
# revenue_by_month

REVENUE_BY_MONTH_SQL = f"""
WITH {SETTLED_CTE},
li AS (SELECT date_trunc('month', day)::DATE AS month, order_id, line_item_id,
              sum(impressions) AS impressions
       FROM settled GROUP BY ALL)
SELECT li.month, o.advertiser_id, sum(li.impressions)::BIGINT AS impressions,
       sum(CASE WHEN l.cost_type = 'CPM'
                THEN li.impressions / 1000.0 * l.cost_per_unit_micros / 1000000.0
                ELSE 0 END)::DOUBLE AS revenue,
       count(DISTINCT li.order_id) AS orders
FROM li JOIN ad_orders o USING (order_id) LEFT JOIN ad_line_items l USING (line_item_id)
GROUP BY 1, 2
"""


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Booked CPM revenue and impressions per advertiser and calendar month."""
    t = Tables(spark, root)
    return delivery.revenue_by_month(t.settled, t.ad_orders, t.ad_line_items)


# --------------------------------------------------------------------------
# hierarchies

def ad_unit_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Own and subtree impressions of every network, section and channel node."""
    t = Tables(spark, root)
    nodes = hierarchy.ad_unit_nodes(t.ad_unit_export)
    own = (t.settled.groupBy(F.col("ad_unit_id").alias("node_id"))
           .agg(F.sum("impressions").alias("own_impressions")))
    rolled = hierarchy.rollup_tree(nodes.select("node_id", "parent_id"), own)
    return (nodes.join(rolled, "node_id")
            .select(F.col("node_id").alias("ad_unit_id"), "name", "parent_id", "depth",
                    "own_impressions", "total_impressions"))


def place_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Own and subtree impressions of every place, city to state to country."""
    t = Tables(spark, root)
    places = (t.geo_places.dropDuplicates(["location_id"])
              .select(F.col("location_id").alias("node_id"), "display_name", "location_type",
                      "canonical_parent_id"))
    ids = places.select(F.col("node_id").alias("canonical_parent_id"),
                        F.lit(True).alias("_is_node"))
    nodes = (places.join(ids, "canonical_parent_id", "left")
             .select("node_id", F.when(F.col("_is_node") & (F.col("canonical_parent_id") != F.col("node_id")),
                                       F.col("canonical_parent_id")).alias("parent_id")))
    own = (t.settled.filter(F.col("location_id").isNotNull())
           .groupBy(F.col("location_id").alias("node_id"))
           .agg(F.sum("impressions").alias("own_impressions")))
    rolled = hierarchy.rollup_tree(nodes, own)
    return (places.join(rolled, "node_id")
            .select(F.col("node_id").alias("location_id"), "display_name", "location_type",
                    "levels", "own_impressions", "total_impressions"))
