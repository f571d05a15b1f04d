"""SQL statements of the catalog jobs, for checking them in DuckDB.

The short-name rules are written as staged subqueries: each stage adds one
column computed from the previous stage, mirroring the steps of
:mod:`adcast.functions.names`.
"""

from __future__ import annotations

from collections.abc import Sequence

from adcast.functions.names import LAYOUTS, month_year_codes
from adcast.plans import defaults as D

ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _list(items: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{i}'" for i in items) + "]"


def _words_sql(t: str) -> str:
    s = f"regexp_split_to_array({t}, '[_-]')"
    caps = (f"list_transform(list_slice({s}, 2, len({s}) - 1), "
            f"lambda p: upper(p[1]) || lower(p[2:]))")
    words = f"list_filter(regexp_split_to_array(array_to_string({caps}, ' '), '\\s+'), lambda w: w <> '')"
    return f"array_to_string(list_filter({words}, lambda w, i: list_position({words}, w) = i), ' ')"


def short_name_stages(source: str, name: str, kind: str, out: str,
                      context: Sequence[str] = (), stop_codes: Sequence[str] = D.STOP_CODES) -> str:
    """A query over ``source`` adding column ``out``: the short name of ``name``."""
    dashes, field = LAYOUTS[kind]
    codes = _list([f"-{c.upper()}-" for c in [*stop_codes, *month_year_codes()]])
    cleaned = (f"regexp_replace("
               f"list_reduce({codes}, lambda acc, c: replace(acc, c, '-'), "
               f"upper(replace({name}, ' ', ''))), '[(]COP(IA|Y)([0-9]|10)?[)]', '', 'g')")
    q = f"(SELECT *, {cleaned} AS _c0 FROM {source})"
    prev = "_c0"
    for i, p in enumerate(context, start=1):
        q = (f"(SELECT *, CASE WHEN {p} IS NULL OR {prev} = upper(replace({p}, ' ', '')) "
             f"THEN {prev} ELSE list_reduce(string_split(upper({p}), ' '), "
             f"lambda acc, w: replace(acc, w, ''), {prev}) END AS _c{i} FROM {q})")
        prev = f"_c{i}"
    result = _words_sql(prev)
    if context:
        result = f"CASE WHEN length({result}) < 2 THEN {_words_sql('_c0')} ELSE {result} END"
    positional = (f"CASE WHEN length({name}) - length(replace({name}, '-', '')) = {dashes} "
                  f"THEN string_split({name}, '-')[{field + 1}] ELSE {result} END")
    drop = ", ".join(f"_c{i}" for i in range(len(context) + 1))
    return f"(SELECT * EXCLUDE ({drop}), {positional} AS {out} FROM {q})"


SHORT_CAMPAIGN_NAMES_SQL = f"""
SELECT order_name, short_campaign_name FROM
{short_name_stages("(SELECT DISTINCT order_name FROM ad_orders)", "order_name", "order",
                   "short_campaign_name")}
"""

SHORT_CREATIVE_NAMES_SQL = f"""
SELECT creative_name, short_creative_name FROM
{short_name_stages("(SELECT DISTINCT creative_name FROM ad_creatives)", "creative_name",
                   "creative", "short_creative_name")}
"""

_SEGMENT_INPUT = f"""(
  SELECT l.line_item_id, l.line_item_name, d.name AS advertiser_name, c.short_campaign_name
  FROM ad_line_items l
  LEFT JOIN ad_orders o USING (order_id)
  LEFT JOIN directory d ON d.party_id = o.advertiser_id
  LEFT JOIN {short_name_stages("(SELECT DISTINCT order_name FROM ad_orders)", "order_name",
                               "order", "short_campaign_name")} c ON c.order_name = o.order_name)"""

SHORT_SEGMENT_NAMES_SQL = f"""
SELECT line_item_id, short_segment_name FROM
{short_name_stages(_SEGMENT_INPUT, "line_item_name", "line_item", "short_segment_name",
                   ["advertiser_name", "short_campaign_name"])}
"""

DEDUPE_CATALOG_ROWS_SQL = """
SELECT tab, row_no, order_id, line_item_id, creative_id, order_name, line_item_name,
       creative_name, short_campaign_name, short_segment_name, short_creative_name,
       line_item_goal_quantity
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tab, CASE WHEN tab = 'OrderData' THEN order_id ELSE line_item_id END,
                 CASE WHEN tab = 'CreativeTab' THEN creative_id END
    ORDER BY row_no) AS k
  FROM catalog_tabs
  WHERE (tab = 'OrderData' AND order_id IS NOT NULL)
     OR (tab = 'LineItems' AND line_item_id IS NOT NULL)
     OR (tab = 'CreativeTab' AND line_item_id IS NOT NULL AND creative_id IS NOT NULL))
WHERE k = 1
"""

_CLASSES = f"""
classes AS (
  SELECT order_name, order_end_date,
         CASE WHEN order_end_date = 'Unlimited' THEN 'UNLIMITED'
              WHEN regexp_full_match(order_end_date, {ISO})
                   AND try_cast(order_end_date AS DATE) > DATE '{D.AS_OF}' THEN 'RUNNING'
              ELSE 'STORED' END AS refresh_class
  FROM (SELECT order_name, arg_min(order_end_date, row_no) AS order_end_date
        FROM catalog_tabs WHERE tab = 'LineItems' AND order_name IS NOT NULL GROUP BY 1))
"""

CLASSIFY_REFRESH_SQL = f"WITH {_CLASSES} SELECT * FROM classes"

SPLIT_BY_REFRESH_SQL = f"""
WITH {_CLASSES}
SELECT c.row_no, c.line_item_id, c.order_name,
       CASE WHEN k.refresh_class IN ('RUNNING', 'UNLIMITED') THEN 'REFETCH' ELSE 'CARRY' END AS part
FROM catalog_tabs c LEFT JOIN classes k USING (order_name)
WHERE c.tab = 'LineItems'
"""

_SCOPE = f"""
li_tab AS (SELECT * FROM catalog_tabs WHERE tab = 'LineItems'),
scope_start AS (
  SELECT greatest(DATE '{D.MIN_DATE}', coalesce(min(CASE WHEN regexp_full_match(order_start_date, {ISO})
                   THEN try_cast(order_start_date AS DATE) END), DATE '{D.MIN_DATE}')) AS s
  FROM li_tab JOIN classes USING (order_name) WHERE refresh_class = 'RUNNING'),
scope_ids AS (
  SELECT DISTINCT order_id FROM li_tab JOIN classes USING (order_name)
  WHERE refresh_class IN ('RUNNING', 'UNLIMITED') AND order_id IS NOT NULL)
"""

REFRESH_SCOPE_SQL = f"""
WITH {_CLASSES}, {_SCOPE}
SELECT order_id, s AS range_start, DATE '{D.AS_OF}' AS range_end FROM scope_ids, scope_start
"""

_REAL_ORDERS = "SELECT order_id FROM ad_orders WHERE NOT contains(lower(order_name), 'test')"


def _keys(cols: str, start: str | None = None, end: str | None = None, orders: str | None = None) -> str:
    limit = f" AND order_id IN ({orders})" if orders else ""
    days = f"BETWEEN {start} AND {end}" if start else "IS NOT NULL"
    return (f"SELECT DISTINCT {cols} FROM delivery WHERE day {days}"
            f" AND order_id IN ({_REAL_ORDERS}){limit}")


ROLLUP_ORDER_GOALS_SQL = f"""
WITH k AS ({_keys("order_id, line_item_id")})
SELECT o.order_name, o.order_id, split_part(o.order_start, 'T', 1) AS order_start_date,
       split_part(o.order_end, 'T', 1) AS order_end_date,
       sum(CASE WHEN l.goal_quantity IS NULL THEN 0 WHEN l.goal_quantity = 'Unlimited' THEN -1
                ELSE try_cast(l.goal_quantity AS BIGINT) END)::BIGINT AS goal_total
FROM k JOIN ad_orders o USING (order_id) LEFT JOIN ad_line_items l USING (line_item_id)
GROUP BY ALL
"""


def _line_item_rows(keys: str) -> str:
    return f"""(
  SELECT k.line_item_id, k.order_id, o.order_name, l.line_item_name, d.name AS advertiser_name,
         o.advertiser_id, split_part(o.order_start, 'T', 1) AS order_start_date,
         split_part(o.order_end, 'T', 1) AS order_end_date,
         split_part(l.line_item_start, 'T', 1) AS line_item_start_date,
         split_part(l.line_item_end, 'T', 1) AS line_item_end_date,
         coalesce(l.goal_quantity, '0') AS line_item_goal_quantity,
         l.cost_type AS line_item_cost_type,
         l.cost_per_unit_micros / 1000000.0 AS line_item_cost_per_unit,
         CASE WHEN l.sponsorship_goal_pct = '-' THEN '0' ELSE l.sponsorship_goal_pct END
           AS line_item_sponsorship_goal_percentage
  FROM ({keys}) k JOIN ad_orders o USING (order_id) LEFT JOIN ad_line_items l USING (line_item_id)
  LEFT JOIN directory d ON d.party_id = o.advertiser_id)"""


CLEAN_LINE_ITEM_REPORT_SQL = f"""
SELECT * FROM {_line_item_rows(_keys("order_id, line_item_id"))}
"""


def _named_line_items(keys: str) -> str:
    with_campaign = short_name_stages(_line_item_rows(keys), "order_name", "order",
                                      "short_campaign_name")
    return short_name_stages(with_campaign, "line_item_name", "line_item", "short_segment_name",
                             ["advertiser_name", "short_campaign_name"])


def _named_creatives(keys: str) -> str:
    rows = f"""(
  SELECT k.line_item_id, k.creative_id, k.order_id, o.order_name, l.line_item_name,
         c.creative_name, split_part(o.order_start, 'T', 1) AS order_start_date,
         split_part(o.order_end, 'T', 1) AS order_end_date,
         split_part(l.line_item_start, 'T', 1) AS line_item_start_date,
         split_part(l.line_item_end, 'T', 1) AS line_item_end_date
  FROM ({keys}) k JOIN ad_orders o USING (order_id) LEFT JOIN ad_line_items l USING (line_item_id)
  LEFT JOIN ad_creatives c USING (creative_id))"""
    q = short_name_stages(rows, "order_name", "order", "short_campaign_name")
    q = short_name_stages(q, "line_item_name", "line_item", "short_segment_name",
                          ["short_campaign_name"])
    return short_name_stages(q, "creative_name", "creative", "short_creative_name")


def _merge(key: list[str], frozen: list[str], updatable: list[str], a: str, f: str, e: str) -> str:
    cols = ", ".join([*key, *frozen, *updatable])
    part = ", ".join(key)
    on = " AND ".join(f"u.{k} IS NOT DISTINCT FROM z.{k}" for k in key)
    sel = ", ".join([f"u.{k}" for k in key] + [f"z.{c}" for c in frozen] + [f"u.{c}" for c in updatable])
    return f"""
stack AS (
  SELECT 0 AS rk, 0 AS rn, {cols} FROM {a}
  UNION ALL SELECT 1, 0, {cols} FROM {f}
  UNION ALL SELECT 2, row_no, {cols} FROM {e}),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY rk, rn) AS w
                     FROM stack) WHERE w = 1),
z AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY rk DESC, rn DESC) AS w
                     FROM stack) WHERE w = 1)
SELECT {sel} FROM u JOIN z ON {on}
"""


def _history_start(tab: str) -> str:
    return (f"(SELECT greatest(DATE '{D.MIN_DATE}', coalesce(min(CASE WHEN regexp_full_match("
            f"order_start_date, {ISO}) THEN try_cast(order_start_date AS DATE) END), "
            f"DATE '{D.MIN_DATE}')) FROM {tab})")


_RECENT = (f"DATE '{D.AS_OF}' - INTERVAL 8 DAY", f"DATE '{D.AS_OF}'")

REFRESH_ORDER_CATALOG_SQL = f"""
WITH e AS (SELECT * FROM catalog_tabs WHERE tab = 'OrderData' AND order_id IS NOT NULL),
ak AS ({_keys("order_id, line_item_id", *_RECENT)}),
fk AS ({_keys("order_id, line_item_id", _history_start("e"), f"DATE '{D.AS_OF}'",
              "SELECT order_id FROM e")}),
rep AS (
  SELECT src, o.order_id, o.order_name, split_part(o.order_start, 'T', 1) AS order_start_date,
         split_part(o.order_end, 'T', 1) AS order_end_date,
         sum(CASE WHEN l.goal_quantity IS NULL THEN 0 WHEN l.goal_quantity = 'Unlimited' THEN -1
                  ELSE try_cast(l.goal_quantity AS BIGINT) END)::BIGINT::VARCHAR
           AS line_item_goal_quantity
  FROM (SELECT 0 AS src, * FROM ak UNION ALL SELECT 1, * FROM fk) k
  JOIN ad_orders o USING (order_id) LEFT JOIN ad_line_items l USING (line_item_id)
  GROUP BY ALL),
a AS (SELECT * FROM rep WHERE src = 0), f AS (SELECT * FROM rep WHERE src = 1),
{_merge(["order_id"], ["line_item_goal_quantity"],
        ["order_name", "order_start_date", "order_end_date"], "a", "f", "e")}
"""

LINE_ITEM_FROZEN = ["order_id", "short_campaign_name", "short_segment_name"]
LINE_ITEM_UPDATABLE = ["order_name", "line_item_name", "advertiser_name", "advertiser_id",
                       "order_start_date", "order_end_date", "line_item_start_date",
                       "line_item_end_date", "line_item_goal_quantity", "line_item_cost_type",
                       "line_item_cost_per_unit", "line_item_sponsorship_goal_percentage"]

REFRESH_LINE_ITEM_CATALOG_SQL = f"""
WITH e AS (SELECT * FROM catalog_tabs WHERE tab = 'LineItems' AND line_item_id IS NOT NULL),
a AS (SELECT * FROM {_named_line_items(_keys("order_id, line_item_id", *_RECENT))}),
f AS (SELECT * FROM {_named_line_items(_keys("order_id, line_item_id", _history_start("e"),
                                             f"DATE '{D.AS_OF}'", "SELECT order_id FROM e"))}),
{_merge(["line_item_id"], LINE_ITEM_FROZEN, LINE_ITEM_UPDATABLE, "a", "f", "e")}
"""

INCREMENTAL_CATALOG_REFRESH_SQL = f"""
WITH {_CLASSES}, {_SCOPE},
e AS (SELECT * FROM catalog_tabs WHERE tab = 'LineItems' AND line_item_id IS NOT NULL),
a AS (SELECT * FROM {_named_line_items(_keys("order_id, line_item_id", *_RECENT))}),
f AS (SELECT * FROM {_named_line_items(_keys("order_id, line_item_id", "(SELECT s FROM scope_start)",
                                             f"DATE '{D.AS_OF}'", "SELECT order_id FROM scope_ids"))}),
m AS (WITH {_merge(["line_item_id"], LINE_ITEM_FROZEN, LINE_ITEM_UPDATABLE, "a", "f", "e")})
SELECT line_item_id, order_id, order_name, line_item_name, order_end_date,
       line_item_goal_quantity, short_campaign_name, short_segment_name FROM m
"""

CREATIVE_FROZEN = ["order_id", "short_campaign_name", "short_segment_name", "short_creative_name"]
CREATIVE_UPDATABLE = ["order_name", "line_item_name", "creative_name", "order_start_date",
                      "order_end_date", "line_item_start_date", "line_item_end_date"]

REFRESH_CREATIVE_CATALOG_SQL = f"""
WITH e AS (SELECT * FROM catalog_tabs WHERE tab = 'CreativeTab' AND line_item_id IS NOT NULL
           AND creative_id IS NOT NULL),
a AS (SELECT * FROM {_named_creatives(_keys("order_id, line_item_id, creative_id", *_RECENT))}),
f AS (SELECT * FROM {_named_creatives(_keys("order_id, line_item_id, creative_id",
                                            _history_start("e"), f"DATE '{D.AS_OF}'",
                                            "SELECT order_id FROM e"))}),
{_merge(["line_item_id", "creative_id"], CREATIVE_FROZEN, CREATIVE_UPDATABLE, "a", "f", "e")}
"""

ALL_CATALOG_COLUMNS = [
    "tab", "order_id", "line_item_id", "creative_id", "order_name", "line_item_name",
    "creative_name", "advertiser_name", "advertiser_id", "order_start_date", "order_end_date",
    "line_item_start_date", "line_item_end_date", "line_item_goal_quantity",
    "line_item_cost_type", "line_item_cost_per_unit", "line_item_sponsorship_goal_percentage",
    "short_campaign_name", "short_segment_name", "short_creative_name"]


def _stacked(order_sql: str, line_item_sql: str, creative_sql: str, cols: list[str]) -> str:
    def pick(available: list[str], tab: str, sql: str) -> str:
        sel = ", ".join(f"'{tab}' AS tab" if c == "tab" else (c if c in available else f"NULL AS {c}")
                        for c in cols)
        return f"SELECT {sel} FROM ({sql})"
    order_cols = ["order_id", "line_item_goal_quantity", "order_name", "order_start_date",
                  "order_end_date"]
    li_cols = ["line_item_id", *LINE_ITEM_FROZEN, *LINE_ITEM_UPDATABLE]
    cr_cols = ["line_item_id", "creative_id", *CREATIVE_FROZEN, *CREATIVE_UPDATABLE]
    return " UNION ALL ".join([pick(order_cols, "OrderData", order_sql),
                               pick(li_cols, "LineItems", line_item_sql),
                               pick(cr_cols, "CreativeTab", creative_sql)])


REFRESH_ALL_CATALOGS_SQL = _stacked(REFRESH_ORDER_CATALOG_SQL, REFRESH_LINE_ITEM_CATALOG_SQL,
                                    REFRESH_CREATIVE_CATALOG_SQL, ALL_CATALOG_COLUMNS)

RESTART_COLUMNS = ["tab", "order_id", "line_item_id", "creative_id", "order_name",
                   "line_item_goal_quantity", "short_campaign_name", "short_segment_name"]

CATALOG_REFRESH_RESTART_SQL = _stacked(REFRESH_ORDER_CATALOG_SQL, REFRESH_LINE_ITEM_CATALOG_SQL,
                                       REFRESH_CREATIVE_CATALOG_SQL, RESTART_COLUMNS)
