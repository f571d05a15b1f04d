"""SQL statements of the sheet jobs, for checking them in DuckDB."""

from __future__ import annotations

from adcast.plans import defaults as D
from adcast.sources.tables import EVENT_SHEET_COLUMNS, REGULAR_SHEET_COLUMNS
from adcast.operators.sheets import EVENT_OPTIONAL, ORDER_REQUIRED, REGULAR_OPTIONAL


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def digits(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN try_cast({x} AS BIGINT) END)"


def fold(x: str) -> str:
    return f"replace(lower(strip_accents({x})), ' ', '')"


def ts(d: str, t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"THEN try_strptime({d} || ' ' || {t}, '%d/%m/%Y %H:%M:%S') END)")


def plain_decimal(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN try_cast({t} AS DOUBLE) END)")


def whole(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END)"


ACTIONABLE = "(status IS NOT NULL AND status NOT IN ('OK', 'CANCELED', 'IGNORE', ''))"
SKIP = "(status IN ('OK', 'CANCELED', 'IGNORE', ''))"


def _missing(required: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in required)
    return f"list_filter([{items}], lambda m: m IS NOT NULL)"


def _filled(columns, optional) -> str:
    return ", ".join(f"coalesce({c}, '') AS {c}" if c in optional else c for c in columns)


REGULAR_REQUIRED = [c for c in REGULAR_SHEET_COLUMNS if c not in REGULAR_OPTIONAL]
EVENT_REQUIRED = [c for c in EVENT_SHEET_COLUMNS if c not in EVENT_OPTIONAL]

LOAD_ORDER_SHEET_SQL = f"""
SELECT row_no, len({_missing(list(ORDER_REQUIRED))}) = 0 AS accepted,
       {_missing(list(ORDER_REQUIRED))} AS missing, status, order_name,
       coalesce(order_id, '') AS order_id, coalesce(advertiser_id, '') AS advertiser_id,
       coalesce(comments, '') AS comments
FROM order_sheet
"""

# Loaded sheets: optional cells filled, accepted flag, flight timestamps.
REGULAR_LOADED = f"""(
  SELECT row_no, {_filled(REGULAR_SHEET_COLUMNS, REGULAR_OPTIONAL)},
         len({_missing(REGULAR_REQUIRED)}) = 0 AS accepted,
         {ts('start_date', 'start_time')} AS start_ts, {ts('end_date', 'end_time')} AS end_ts
  FROM regular_sheet)"""

EVENT_LOADED = f"""(
  SELECT row_no, {_filled(EVENT_SHEET_COLUMNS, EVENT_OPTIONAL)},
         len({_missing(EVENT_REQUIRED)}) = 0 AS accepted,
         {ts('start_date', 'start_time')} AS start_ts, {ts('end_date', 'end_time')} AS end_ts
  FROM event_sheet)"""

LOAD_REGULAR_SHEET_SQL = f"""
SELECT row_no, accepted, start_ts, end_ts, replace(goal, ',', '') AS goal,
       upper(replace(line_item_type, ' ', '')) AS line_item_type
FROM {REGULAR_LOADED}
"""

LOAD_EVENT_SHEET_SQL = f"""
SELECT row_no, accepted, start_ts, end_ts, upper(replace(line_item_type, ' ', '')) AS line_item_type,
       line_item_name
FROM {EVENT_LOADED}
"""

PENDING_PREVIEW_SQL = """
SELECT * FROM (
  SELECT 'orders' AS sheet, row_no, status, order_name, NULL::VARCHAR AS line_item_name FROM order_sheet
  UNION ALL SELECT 'regular', row_no, status, order_name, line_item_name FROM regular_sheet
  UNION ALL SELECT 'events', row_no, status, order_name, line_item_name FROM event_sheet)
WHERE status IS NULL OR status NOT IN ('OK', 'IGNORE')
"""

PLAN_CHANGES_SQL = f"""
SELECT row_no, CASE WHEN line_item_id IS NULL OR line_item_id = '' THEN 'CREATE' ELSE 'UPDATE' END AS action,
       {digits(trim_ws('line_item_id'))} AS line_item_id
FROM regular_sheet WHERE {ACTIONABLE}
"""

_DAYS = (f"floor((epoch_us(start_ts) - epoch_us(TIMESTAMP '{D.SHEET_AS_OF}')) / 86400000000.0)"
         f"::BIGINT")

DUE_LINE_ITEMS_SQL = f"""
SELECT sheet, row_no, {_DAYS} AS days_to_start, {_DAYS} <= {D.LEAD_DAYS} AS due FROM (
  SELECT 'regular' AS sheet, row_no, status, accepted, start_ts FROM {REGULAR_LOADED}
  UNION ALL SELECT 'events', row_no, status, accepted, start_ts FROM {EVENT_LOADED})
WHERE accepted AND start_ts IS NOT NULL AND {ACTIONABLE}
"""

CREATIVE_LINKS_SQL = f"""
WITH r AS (
  SELECT 'regular' AS sheet, row_no, status, creative_ids, line_item_id FROM regular_sheet
  UNION ALL SELECT 'events', row_no, status, creative_ids, line_item_id FROM event_sheet),
t AS (SELECT sheet, row_no, line_item_id, unnest(l) AS token, generate_subscripts(l, 1) AS pos
      FROM (SELECT *, string_split(replace(creative_ids, ' ', ''), ',') AS l FROM r
            WHERE {ACTIONABLE} AND creative_ids IS NOT NULL AND creative_ids <> ''))
SELECT sheet, row_no, pos::INTEGER AS pos, {digits('line_item_id')} AS line_item_id,
       {digits('token')} AS creative_id,
       CASE WHEN {digits('token')} IS NULL THEN 'BAD_CREATIVE_ID' END AS error
FROM t
"""

AD_UNIT_DIM = f"""(
  SELECT key, arg_max(ad_unit_id, rn) AS ad_unit_id FROM (
    SELECT replace(lower(split_part(string_split(ad_unit, '»')[-1], '(', 1)), ' ', '') AS key,
           try_cast(ad_unit_code AS BIGINT) AS ad_unit_id, rn
    FROM (SELECT *, row_number() OVER () AS rn FROM ad_unit_export)
    WHERE contains(ad_unit, '{D.NETWORK}'))
  GROUP BY 1)"""

BUILD_AD_UNIT_DIM_SQL = f"SELECT key, ad_unit_id FROM {AD_UNIT_DIM}"

GEO_DIM = """(
  SELECT DISTINCT ON (place_key) place_key, location_id, location_type, canonical_parent_id,
         display_name, tier
  FROM geo_places ORDER BY place_key, tier, location_id)"""

BUILD_GEO_DIM_SQL = f"SELECT * FROM {GEO_DIM}"

_KNOWN_KEYS = "('inventoryTargeting', 'geoTargeting', 'technologyTargeting')"

PARSED_PRESETS = f"""(
  SELECT preset_id, preset_name, j IS NOT NULL AS parsed,
         CASE WHEN j IS NOT NULL THEN list_transform(
           coalesce(json_extract_string(j, '$.inventoryTargeting.targetedAdUnits[*].adUnitId'), []),
           lambda s: try_cast(s AS BIGINT)) END AS ad_unit_ids,
         CASE WHEN j IS NOT NULL THEN list_transform(
           coalesce(json_extract_string(j, '$.geoTargeting.targetedLocations[*].id'), []),
           lambda s: try_cast(s AS BIGINT)) END AS location_ids,
         CASE WHEN j IS NOT NULL THEN list_transform(
           coalesce(json_extract_string(j, '$.technologyTargeting.deviceCategoryTargeting.targetedDeviceCategories[*].id'), []),
           lambda s: try_cast(s AS BIGINT)) END AS device_ids,
         (SELECT json_group_object(k, j -> k)::VARCHAR FROM (SELECT unnest(json_keys(j)) AS k)
          WHERE k NOT IN {_KNOWN_KEYS}) AS extra_json
  FROM (SELECT *, CASE WHEN json_valid(targeting_json) AND json_type(targeting_json) = 'OBJECT'
                       THEN targeting_json::JSON END AS j FROM presets))"""

PARSE_PRESETS_SQL = f"SELECT * FROM {PARSED_PRESETS}"

PRESETS_BY_NAME = f"""(
  SELECT p.preset_name, p.preset_id, x.ad_unit_ids, x.location_ids, x.device_ids
  FROM (SELECT preset_name, min(preset_id) AS preset_id FROM presets GROUP BY 1) p
  JOIN {PARSED_PRESETS} x USING (preset_id))"""

APPLY_PRESETS_SQL = f"""
SELECT r.row_no, p.preset_id, p.ad_unit_ids, p.location_ids, p.device_ids,
       CASE WHEN p.preset_id IS NOT NULL THEN 'VIDEO_PLAYER' END AS platform
FROM regular_sheet r LEFT JOIN {PRESETS_BY_NAME} p ON p.preset_name = r.preset
WHERE r.preset IS NOT NULL AND r.preset <> ''
"""


def channels(source: str, column: str, out: str) -> str:
    """(row_no, <out>_ids, <out>_error) of a channel list column."""
    return f"""(
  WITH r AS (SELECT row_no, {column} AS cell FROM {source} WHERE {column} IS NOT NULL),
  t AS (SELECT row_no, unnest(l) AS tok, generate_subscripts(l, 1) AS pos
        FROM (SELECT row_no, string_split(replace(lower(cell), ' ', ''), ',') AS l FROM r
              WHERE cell NOT IN ('', '-'))),
  g AS (SELECT t.row_no, count(*) FILTER (WHERE d.ad_unit_id IS NULL) AS unk,
               list(d.ad_unit_id ORDER BY t.pos) AS ids
        FROM t LEFT JOIN {AD_UNIT_DIM} d ON d.key = t.tok GROUP BY 1)
  SELECT row_no, CASE WHEN unk = 0 THEN ids END AS {out}_ids,
         CASE WHEN unk > 0 THEN 'UNKNOWN_CHANNEL' END AS {out}_error FROM g
  UNION ALL
  SELECT row_no, CASE WHEN cell = '' THEN []::BIGINT[] ELSE [-1]::BIGINT[] END, NULL
  FROM r WHERE cell IN ('', '-'))"""


def locations(source: str, column: str, out: str) -> str:
    return f"""(
  WITH r AS (SELECT row_no, {column} AS cell FROM {source} WHERE {column} IS NOT NULL),
  t AS (SELECT row_no, unnest(l) AS tok, generate_subscripts(l, 1) AS pos
        FROM (SELECT row_no, string_split({fold('cell')}, ',') AS l FROM r)),
  g AS (SELECT t.row_no, count(*) FILTER (WHERE d.location_id IS NULL) AS unk,
               list(d.location_id ORDER BY t.pos) AS ids
        FROM t LEFT JOIN {GEO_DIM} d ON d.place_key = t.tok WHERE t.tok <> '' GROUP BY 1)
  SELECT r.row_no, CASE WHEN g.unk IS NULL THEN []::BIGINT[] WHEN g.unk = 0 THEN g.ids END AS {out}_ids,
         CASE WHEN g.unk > 0 THEN 'UNKNOWN_LOCATION' END AS {out}_error
  FROM r LEFT JOIN g USING (row_no))"""


def devices(source: str, out: str) -> str:
    ids = (f"list_transform(string_split({fold('devices')}, ','), lambda t: CASE t "
           "WHEN 'desktop' THEN 30000 WHEN 'smartphone' THEN 30001 WHEN 'tablet' THEN 30002 "
           "WHEN 'connectedtv' THEN 30004 WHEN 'settopbox' THEN 30006 END)")
    return f"""(
  SELECT row_no, CASE WHEN list_bool_or(list_transform(l, lambda x: x IS NULL)) THEN NULL
                      ELSE l END::INTEGER[] AS {out}_ids,
         CASE WHEN list_bool_or(list_transform(l, lambda x: x IS NULL)) THEN 'UNKNOWN_DEVICE' END
           AS {out}_error
  FROM (SELECT row_no, {ids} AS l FROM {source} WHERE devices IS NOT NULL))"""


def order_ids(source: str) -> str:
    return f"""(
  SELECT s.row_no, coalesce({digits(trim_ws('s.order_id'))}, n.id) AS order_id,
         CASE WHEN {digits(trim_ws('s.order_id'))} IS NOT NULL THEN 'GIVEN'
              WHEN n.id IS NOT NULL THEN 'NAME' ELSE 'NOT_FOUND' END AS source
  FROM {source} s
  LEFT JOIN (SELECT order_name, min(order_id) AS id FROM ad_orders GROUP BY 1) n
    ON n.order_name = {trim_ws('s.order_name')})"""


RESOLVE_AD_UNITS_SQL = f"""
SELECT row_no, ad_unit_ids, ad_unit_error AS error FROM {channels('regular_sheet', 'ad_unit', 'ad_unit')}
"""

RESOLVE_LOCATIONS_SQL = f"""
SELECT row_no, geo_ids AS location_ids, geo_error AS error FROM {locations('regular_sheet', 'geography', 'geo')}
"""

RESOLVE_DEVICES_SQL = f"""
SELECT row_no, device_ids, device_error AS error FROM {devices('regular_sheet', 'device')}
"""

RESOLVE_ORDER_IDS_SQL = f"""
SELECT 'regular' AS sheet, * FROM {order_ids('regular_sheet')}
UNION ALL SELECT 'events', * FROM {order_ids('event_sheet')}
"""


def _party(party: str, kind: str) -> str:
    return (f"coalesce({digits(trim_ws(f's.{party}_id'))}, "
            f"(SELECT min(party_id) FROM directory d WHERE d.kind = '{kind}' "
            f"AND d.name = {trim_ws(f's.{party}_name')}))")


PARTIES_SQL = f"""(
  SELECT s.*, {_party('advertiser', 'COMPANY')} AS advertiser_resolved,
         {_party('salesperson', 'USER')} AS salesperson_resolved,
         {_party('trafficker', 'USER')} AS trafficker_resolved
  FROM order_sheet s)"""

RESOLVE_PARTIES_SQL = f"""
SELECT row_no, advertiser_resolved AS advertiser_id, salesperson_resolved AS salesperson_id,
       trafficker_resolved AS trafficker_id
FROM {PARTIES_SQL}
"""

PRESET_USAGE_SQL = f"""
WITH u AS (SELECT preset AS preset_name, count(*) AS rows,
                  count(*) FILTER (WHERE {ACTIONABLE}) AS actionable_rows
           FROM regular_sheet WHERE preset IS NOT NULL AND preset <> '' GROUP BY 1),
k AS (SELECT preset_name, min(preset_id) AS preset_id, count(*) AS n FROM presets GROUP BY 1)
SELECT u.preset_name, u.rows, u.actionable_rows, k.preset_id, coalesce(k.n, 0) AS presets_with_name
FROM u LEFT JOIN k USING (preset_name)
"""

LOOKUP_LINE_ITEMS_BY_NAME_SQL = f"""
SELECT s.row_no, l.line_item_id, l.order_id
FROM regular_sheet s JOIN ad_line_items l ON l.line_item_name = {trim_ws('s.line_item_name')}
"""


def _size_part(text: str, i: int) -> str:
    parts = f"string_split({text}, 'x')"
    return f"(CASE WHEN len({parts}) >= 2 THEN {whole(f'{parts}[{i}]')} END)"


def event_terms(source: str) -> str:
    cpm = plain_decimal("string_split(cpm, '$')[-1]")
    goal = whole("split_part(goal, '%', 1)")
    w, h = _size_part("expected_creatives", 1), _size_part("expected_creatives", 2)
    return f"""(
  SELECT row_no, {cpm} AS cpm, {goal} AS goal_units, {w}::INTEGER AS width, {h}::INTEGER AS height,
         upper(replace(line_item_type, ' ', '')) AS line_item_type,
         CASE WHEN {cpm} IS NULL THEN 'BAD_CPM' WHEN {goal} IS NULL THEN 'BAD_GOAL'
              WHEN {w} IS NULL OR {h} IS NULL THEN 'BAD_SIZE' END AS error
  FROM {source} WHERE cpm IS NOT NULL AND goal IS NOT NULL AND expected_creatives IS NOT NULL)"""


def regular_terms(source: str) -> str:
    cpm = plain_decimal("replace(cpm, '$', '')")
    goal = whole("regexp_replace(goal, '[,%]', '', 'g')")
    w, h = _size_part("lower(expected_creatives)", 1), _size_part("lower(expected_creatives)", 2)
    rate = "replace(delivery_rate_type, ' ', '')"
    return f"""(
  SELECT row_no, {cpm} AS cpm, {goal} AS goal_units, {w}::INTEGER AS width, {h}::INTEGER AS height,
         CASE WHEN {rate} <> '' THEN {rate} END AS delivery_rate_type,
         upper(replace(line_item_type, ' ', '')) AS line_item_type,
         CASE WHEN {cpm} IS NULL THEN 'BAD_CPM' WHEN {goal} IS NULL THEN 'BAD_GOAL'
              WHEN {w} IS NULL OR {h} IS NULL THEN 'BAD_SIZE' END AS error
  FROM {source} WHERE cpm IS NOT NULL AND goal IS NOT NULL AND expected_creatives IS NOT NULL)"""


PARSE_TERMS_EVENT_SQL = f"SELECT * FROM {event_terms('event_sheet')}"
PARSE_TERMS_REGULAR_SQL = f"SELECT * FROM {regular_terms('regular_sheet')}"

_MONTHS = "['ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV', 'DEC']"
_DEVICE_CODE = ("CASE WHEN contains(devices, ',') THEN 'ALL' ELSE CASE devices WHEN 'All' THEN 'ALL' "
                "WHEN 'Desktop' THEN 'DSK' WHEN 'App' THEN 'APP' WHEN 'Set Top Box' THEN 'SB' "
                "WHEN 'Tablet' THEN 'TBT' WHEN 'Smartphone' THEN 'SMT' END END")

STANDARD_NAMES = f"""(
  WITH codes AS (SELECT DISTINCT strip_accents(key) AS k, upper(strip_accents(key)) AS code
                 FROM {AD_UNIT_DIM}),
  r AS (SELECT e.*, coalesce(boletin, '') AS b, coalesce(jornada, '') AS j,
               coalesce(visitante, '') AS v, {ts('start_date', 'start_time')} AS st,
               CASE WHEN contains(ad_unit, ',') THEN 'MIX' ELSE c.code END AS channel,
               {_DEVICE_CODE} AS device
        FROM event_sheet e LEFT JOIN codes c ON c.k = {fold('e.ad_unit')}
        WHERE ad_unit IS NOT NULL AND advertiser IS NOT NULL AND torneo IS NOT NULL
          AND local_team IS NOT NULL AND start_date IS NOT NULL AND start_time IS NOT NULL
          AND devices IS NOT NULL AND tipo_evento IS NOT NULL)
  SELECT row_no,
         CASE WHEN channel IS NOT NULL AND st IS NOT NULL AND device IS NOT NULL THEN
           concat_ws('-', '{D.MEDIA}', channel, advertiser,
             replace(strip_accents(CASE WHEN b <> '' THEN 'Boletin' || b || '_' ELSE '' END
                                   || CASE WHEN torneo <> '' THEN torneo || '_' ELSE '' END || j), ' ', ''),
             replace(strip_accents(local_team || CASE WHEN v <> '' THEN '_vs_' || v ELSE '' END), ' ', ''),
             list_extract({_MONTHS}, month(st)) || strftime(st, '%y'),
             'VD', device, 'NC', 'ROS', 'IMP', 'CPM', tipo_evento) END AS generated_name,
         CASE WHEN channel IS NULL THEN 'NO_CHANNEL_CODE' WHEN st IS NULL THEN 'BAD_START'
              WHEN device IS NULL THEN 'NO_DEVICE_CODE' END AS error
  FROM r)"""

NAME_EVENT_LINE_ITEMS_SQL = f"SELECT * FROM {STANDARD_NAMES}"

REFRESHED_NAMES = f"""(
  SELECT e.row_no,
         CASE WHEN {ACTIONABLE.replace('status', 'e.status')}
                   AND (e.line_item_name IS NULL OR e.line_item_name = '' OR e.status IN ('FAIL', 'UPDATE'))
                   AND n.generated_name IS NOT NULL THEN n.generated_name ELSE e.line_item_name END
           AS line_item_name,
         coalesce({ACTIONABLE.replace('status', 'e.status')}
                  AND (e.line_item_name IS NULL OR e.line_item_name = '' OR e.status IN ('FAIL', 'UPDATE'))
                  AND n.generated_name IS NOT NULL, false) AS renamed,
         coalesce({ACTIONABLE.replace('status', 'e.status')}
                  AND (e.line_item_name IS NULL OR e.line_item_name = '' OR e.status IN ('FAIL', 'UPDATE'))
                  AND n.generated_name IS NULL, false) AS name_failed,
         n.error AS name_error
  FROM event_sheet e LEFT JOIN {STANDARD_NAMES} n USING (row_no))"""

REFRESH_EVENT_NAMES_SQL = f"SELECT row_no, line_item_name, renamed FROM {REFRESHED_NAMES}"

REGULAR_CHECKED = f"""(
  SELECT l.*, a.ad_unit_ids, a.ad_unit_error, x.ad_unit_exclude_ids, x.ad_unit_exclude_error,
         dv.device_ids, dv.device_error, g.geo_ids, g.geo_error, gx.geo_exclude_ids,
         gx.geo_exclude_error, o.order_id AS resolved_order_id, t.cpm AS cpm_value, t.goal_units, t.width,
         t.height, t.delivery_rate_type AS rate, t.error AS terms_error, p.preset_id AS preset_found
  FROM {REGULAR_LOADED} l
  LEFT JOIN {channels(REGULAR_LOADED, 'ad_unit', 'ad_unit')} a USING (row_no)
  LEFT JOIN {channels(REGULAR_LOADED, 'ad_unit_exclude', 'ad_unit_exclude')} x USING (row_no)
  LEFT JOIN {devices(REGULAR_LOADED, 'device')} dv USING (row_no)
  LEFT JOIN {locations(REGULAR_LOADED, 'geography', 'geo')} g USING (row_no)
  LEFT JOIN {locations(REGULAR_LOADED, 'geography_exclude', 'geo_exclude')} gx USING (row_no)
  LEFT JOIN {order_ids(REGULAR_LOADED)} o USING (row_no)
  LEFT JOIN {regular_terms(REGULAR_LOADED)} t USING (row_no)
  LEFT JOIN {PRESETS_BY_NAME} p ON p.preset_name = l.preset AND l.preset <> '')"""

EVENT_CHECKED = f"""(
  SELECT l.*, a.ad_unit_ids, a.ad_unit_error, dv.device_ids, dv.device_error, g.geo_ids,
         g.geo_error, gx.geo_exclude_ids, gx.geo_exclude_error, o.order_id AS resolved_order_id,
         t.cpm AS cpm_value, t.goal_units, t.width, t.height, t.error AS terms_error,
         n.line_item_name AS refreshed_name, n.name_failed, n.name_error
  FROM {EVENT_LOADED} l
  LEFT JOIN {channels(EVENT_LOADED, 'ad_unit', 'ad_unit')} a USING (row_no)
  LEFT JOIN {devices(EVENT_LOADED, 'device')} dv USING (row_no)
  LEFT JOIN {locations(EVENT_LOADED, 'geography', 'geo')} g USING (row_no)
  LEFT JOIN {locations(EVENT_LOADED, 'geography_exclude', 'geo_exclude')} gx USING (row_no)
  LEFT JOIN {order_ids(EVENT_LOADED)} o USING (row_no)
  LEFT JOIN {event_terms(EVENT_LOADED)} t USING (row_no)
  LEFT JOIN {REFRESHED_NAMES} n USING (row_no))"""

_DEFER = f"{_DAYS} > {D.LEAD_DAYS}"
_NO_PRESET = "(preset = '')"

VALIDATE_REGULAR_ROWS_SQL = f"""
SELECT row_no, CASE WHEN error IS NULL AND outcome = 'INVALID' THEN 'VALID' ELSE outcome END AS outcome,
       error FROM (
  SELECT row_no,
    CASE WHEN {SKIP} THEN 'SKIP' WHEN start_ts IS NULL OR end_ts IS NULL THEN 'INVALID'
         WHEN {_DEFER} THEN 'DEFER' ELSE 'INVALID' END AS outcome,
    CASE WHEN {SKIP} THEN NULL WHEN start_ts IS NULL OR end_ts IS NULL THEN 'BAD_DATES'
         WHEN {_DEFER} THEN NULL
         WHEN ad_unit_error IS NOT NULL THEN 'UNKNOWN_CHANNEL'
         WHEN ad_unit_exclude_error IS NOT NULL THEN 'UNKNOWN_CHANNEL'
         WHEN {_NO_PRESET} AND device_error IS NOT NULL THEN 'UNKNOWN_DEVICE'
         WHEN {_NO_PRESET} AND geo_error IS NOT NULL THEN 'UNKNOWN_LOCATION'
         WHEN {_NO_PRESET} AND geo_exclude_error IS NOT NULL THEN 'UNKNOWN_LOCATION'
         WHEN resolved_order_id IS NULL THEN 'ORDER_NOT_FOUND'
         ELSE terms_error END AS error
  FROM {REGULAR_CHECKED} WHERE accepted)
"""

VALIDATE_EVENT_ROWS_SQL = f"""
SELECT row_no, CASE WHEN error IS NULL AND outcome = 'INVALID' THEN 'VALID' ELSE outcome END AS outcome,
       error FROM (
  SELECT row_no,
    CASE WHEN {SKIP} THEN 'SKIP' WHEN start_ts IS NULL OR end_ts IS NULL THEN 'INVALID'
         WHEN name_failed THEN 'INVALID' WHEN {_DEFER} THEN 'DEFER' ELSE 'INVALID' END AS outcome,
    CASE WHEN {SKIP} THEN NULL WHEN start_ts IS NULL OR end_ts IS NULL THEN 'BAD_DATES'
         WHEN name_failed THEN coalesce(name_error, 'NO_NAME')
         WHEN {_DEFER} THEN NULL
         WHEN ad_unit_error IS NOT NULL THEN 'UNKNOWN_CHANNEL'
         WHEN device_error IS NOT NULL THEN 'UNKNOWN_DEVICE'
         WHEN geo_error IS NOT NULL THEN 'UNKNOWN_LOCATION'
         WHEN geo_exclude_error IS NOT NULL THEN 'UNKNOWN_LOCATION'
         WHEN resolved_order_id IS NULL THEN 'ORDER_NOT_FOUND'
         ELSE terms_error END AS error
  FROM {EVENT_CHECKED} WHERE accepted)
"""

BUILD_EVENT_LINE_ITEM_RECORDS_SQL = f"""
SELECT row_no, {digits('line_item_id')} AS line_item_id, resolved_order_id AS order_id,
       refreshed_name AS name, upper(replace(line_item_type, ' ', '')) AS line_item_type,
       start_ts, end_ts, trunc(1000000.0::DOUBLE * cpm_value)::BIGINT AS cost_micros, 'DAILY' AS goal_type,
       goal_units, width, height, 0::BIGINT AS contracted_units, 'MXN' AS currency,
       NULL::VARCHAR AS delivery_rate_type
FROM {EVENT_CHECKED}
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND ad_unit_ids IS NOT NULL
  AND device_ids IS NOT NULL AND geo_ids IS NOT NULL AND geo_exclude_ids IS NOT NULL
  AND resolved_order_id IS NOT NULL AND refreshed_name IS NOT NULL AND refreshed_name <> ''
  AND cpm_value IS NOT NULL AND terms_error IS NULL
"""

BUILD_REGULAR_LINE_ITEM_RECORDS_SQL = f"""
SELECT row_no, {digits('line_item_id')} AS line_item_id, resolved_order_id AS order_id,
       line_item_name AS name, upper(replace(line_item_type, ' ', '')) AS line_item_type,
       start_ts, end_ts, trunc(1000000.0::DOUBLE * cpm_value)::BIGINT AS cost_micros, 'LIFETIME' AS goal_type,
       goal_units, width, height, rate AS delivery_rate_type, preset_found AS preset_id,
       ({_NO_PRESET} OR preset_found IS NOT NULL) AS has_targeting
FROM {REGULAR_CHECKED}
WHERE accepted AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND ad_unit_ids IS NOT NULL
  AND ad_unit_exclude_ids IS NOT NULL
  AND (NOT {_NO_PRESET} OR (device_ids IS NOT NULL AND geo_ids IS NOT NULL AND geo_exclude_ids IS NOT NULL))
  AND resolved_order_id IS NOT NULL AND cpm_value IS NOT NULL AND terms_error IS NULL
"""

ORDER_PLAN = f"""(
  SELECT row_no, upper(replace(replace(order_name, ' ', '_'), '''', '')) AS order_name,
    CASE WHEN NOT accepted THEN 'REJECT' WHEN {SKIP} THEN 'SKIP'
         WHEN advertiser_resolved IS NULL OR salesperson_resolved IS NULL
              OR trafficker_resolved IS NULL THEN 'FAIL'
         WHEN order_id_cell <> '' THEN 'UPDATE' ELSE 'CREATE' END AS action,
    CASE WHEN NOT accepted THEN 'MISSING' WHEN {SKIP} THEN NULL
         WHEN advertiser_resolved IS NULL THEN 'ADVERTISER_NOT_FOUND'
         WHEN salesperson_resolved IS NULL THEN 'SALESPERSON_NOT_FOUND'
         WHEN trafficker_resolved IS NULL THEN 'TRAFFICKER_NOT_FOUND' END AS error,
    advertiser_resolved, salesperson_resolved, trafficker_resolved, order_id_cell
  FROM (SELECT p.*, len({_missing(list(ORDER_REQUIRED))}) = 0 AS accepted,
               coalesce(p.order_id, '') AS order_id_cell
        FROM {PARTIES_SQL} p))"""

SYNC_ORDERS_SQL = f"""
SELECT row_no, order_name, action, error,
       CASE WHEN action IN ('CREATE', 'UPDATE') THEN advertiser_resolved END AS advertiser_id,
       CASE WHEN action IN ('CREATE', 'UPDATE') THEN salesperson_resolved END AS salesperson_id,
       CASE WHEN action IN ('CREATE', 'UPDATE') THEN trafficker_resolved END AS trafficker_id
FROM {ORDER_PLAN}
"""

BUILD_ORDER_RECORDS_SQL = f"""
SELECT row_no, {{'id': CASE WHEN action = 'UPDATE' THEN {digits(trim_ws('order_id_cell'))} END,
                 'name': order_name, 'advertiser_id': advertiser_resolved,
                 'trafficker_id': trafficker_resolved, 'salesperson_id': salesperson_resolved}} AS record
FROM {ORDER_PLAN} WHERE action IN ('CREATE', 'UPDATE')
"""
