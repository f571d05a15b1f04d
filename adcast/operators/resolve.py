"""Dimensions and lookups: channel, place, device, party, order and preset.

Sheets name things as people type them; these operators turn the names into
ad-server ids with equi-joins.  No join carries a broadcast hint: adaptive
execution measures each materialized side and broadcasts the channel and
place dimensions only when they are under its broadcast threshold, falling
back to a sort-merge join when a dimension has outgrown it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcast.functions.text import col, digits_to_long, fold_key, remove_spaces, trim_ws, trimmed_digits_to_long
from adcast.sources.tables import file_position

# Device categories of the ad server by folded name.
DEVICE_IDS = {"desktop": 30000, "smartphone": 30001, "tablet": 30002,
              "connectedtv": 30004, "settopbox": 30006}


# --------------------------------------------------------------------------
# dimensions

def ad_unit_dim(export: DataFrame, network: str, overrides: Sequence[tuple[str, int]] = ()) -> DataFrame:
    """Folded channel key -> ad-unit id for the network's ad units.

    The key is the last path segment before its '(', lower-cased without
    spaces; accents are kept.  The export row latest in file order wins a
    repeated key, and an override beats every export row.
    """
    last = F.substring_index("ad_unit", "»", -1)
    rows = export.filter(F.col("ad_unit").contains(network)).select(
        remove_spaces(F.lower(F.substring_index(last, "(", 1))).alias("key"),
        F.col("ad_unit_code").try_cast("long").alias("ad_unit_id"),
        F.struct(F.lit(0).alias("tier"), file_position(export).alias("pos")).alias("_rank"))
    if overrides:
        spark = export.sparkSession
        extra = spark.createDataFrame([(k, int(v)) for k, v in overrides], "key string, ad_unit_id long")
        rows = rows.unionByName(extra.select(
            "key", "ad_unit_id",
            F.struct(F.lit(1).alias("tier"),
                     F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("row")).alias("pos"))
            .alias("_rank")))
    return rows.groupBy("key").agg(F.max_by("ad_unit_id", "_rank").alias("ad_unit_id"))


def geo_dim(places: DataFrame) -> DataFrame:
    """One place per folded key: the lowest tier wins, then the lowest id."""
    cols = ["location_id", "location_type", "canonical_parent_id", "display_name", "tier"]
    return (places.groupBy("place_key")
            .agg(F.min_by(F.struct(*cols), F.struct("tier", "location_id")).alias("w"))
            .select("place_key", *[F.col(f"w.{c}").alias(c) for c in cols]))


def parse_presets(presets: DataFrame) -> DataFrame:
    """Typed id lists of each saved targeting preset; unknown keys kept as JSON."""
    v = F.try_parse_json("targeting_json")
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    known = ["inventoryTargeting", "geoTargeting", "technologyTargeting"]

    def ids(path: str, field: str, kind: str) -> Column:
        items = F.try_variant_get(v, path, f"array<struct<{field}:string>>")
        lst = F.transform(F.coalesce(items, F.array()), lambda x: x[field].try_cast(kind))
        return F.when(obj.isNotNull(), lst)

    extra = F.map_filter(obj, lambda k, _: ~k.isin(*known))
    return presets.select(
        "preset_id", "preset_name", obj.isNotNull().alias("parsed"),
        ids("$.inventoryTargeting.targetedAdUnits", "adUnitId", "long").alias("ad_unit_ids"),
        ids("$.geoTargeting.targetedLocations", "id", "long").alias("location_ids"),
        ids("$.technologyTargeting.deviceCategoryTargeting.targetedDeviceCategories", "id",
            "long").alias("device_ids"),
        F.when(F.size(extra) > 0, F.to_json(extra)).alias("extra_json"))


# --------------------------------------------------------------------------
# list lookups

def _resolve_tokens(rows: DataFrame, keys: Sequence[str], tokens: Column, dim: DataFrame,
                    dim_key: str, dim_value: str, skip_empty: bool) -> DataFrame:
    """Map each row's token list through ``dim``, keeping order and repeats.

    Returns the keys, ``ids`` (null if any token is unknown) and ``_unknown``.
    """
    exploded = rows.select(*keys, F.posexplode(tokens).alias("_pos", "_token"))
    if skip_empty:
        exploded = exploded.filter(F.col("_token") != "")
    lookup = dim.select(F.col(dim_key).alias("_token"), F.col(dim_value).alias("_id"))
    grouped = (exploded.join(lookup, "_token", "left")
               .groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.struct("_pos", "_id"))).alias("_l"),
                    F.count(F.when(F.col("_id").isNull(), 1)).alias("_unknown")))
    return grouped.select(*keys, F.when(F.col("_unknown") == 0,
                                        F.transform("_l", lambda x: x["_id"])).alias("ids"),
                          "_unknown")


def resolve_channels(rows: DataFrame, column: str, dim: DataFrame,
                     keys: Sequence[str] = ("row_no",), lone_dash: bool = True,
                     drop_unknown: bool = False) -> DataFrame:
    """Channel list of ``column`` as ad-unit ids: (keys, ids, error).

    '' gives an empty list and a lone '-' gives [-1].  Otherwise the text is
    lower-cased, loses its spaces and is split on ','; every token, empty
    ones included, must be a channel key, else the row gets null ids and
    UNKNOWN_CHANNEL.  ``drop_unknown`` instead leaves unknown tokens out.
    """
    keys = list(keys)
    cell = F.col(column)
    present = rows.filter(cell.isNotNull())
    special = present.filter((cell == "") | ((cell == "-") & F.lit(lone_dash)))
    general = present.filter(~((cell == "") | ((cell == "-") & F.lit(lone_dash))))
    tokens = F.split(remove_spaces(F.lower(cell)), ",", -1)
    resolved = _resolve_tokens(general, keys, tokens, dim, "key", "ad_unit_id", skip_empty=False)
    if drop_unknown:
        exploded = general.select(*keys, F.posexplode(tokens).alias("_pos", "_token"))
        lookup = dim.select(F.col("key").alias("_token"), F.col("ad_unit_id").alias("_id"))
        kept = (exploded.join(lookup, "_token")
                .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pos", "_id"))).alias("_l")))
        known = general.select(*keys).join(kept, keys, "left").select(
            *keys, F.coalesce(F.transform("_l", lambda x: x["_id"]),
                              F.array().cast("array<bigint>")).alias("ids"),
            F.lit(None).cast("string").alias("error"))
        out = known
    else:
        out = resolved.select(*keys, "ids", F.when(F.col("_unknown") > 0, F.lit("UNKNOWN_CHANNEL"))
                              .alias("error"))
    fixed = special.select(*keys, F.when(cell == "", F.array().cast("array<bigint>"))
                           .otherwise(F.array(F.lit(-1).cast("long"))).alias("ids"),
                           F.lit(None).cast("string").alias("error"))
    return out.unionByName(fixed)


def resolve_locations(rows: DataFrame, column: str, geo: DataFrame,
                      keys: Sequence[str] = ("row_no",)) -> DataFrame:
    """Place list of ``column`` as location ids: (keys, ids, error).

    The text is folded (no accents, lower case, no spaces) and split on ',';
    empty tokens are skipped and a blank cell gives an empty list.  An
    unknown place gives null ids and UNKNOWN_LOCATION.
    """
    keys = list(keys)
    present = rows.filter(F.col(column).isNotNull())
    tokens = F.split(fold_key(column), ",", -1)
    resolved = _resolve_tokens(present, keys, tokens, geo, "place_key", "location_id",
                               skip_empty=True)
    out = present.select(*keys).join(resolved, keys, "left")
    return out.select(*keys,
                      F.when(F.col("_unknown").isNull(), F.array().cast("array<bigint>"))
                      .otherwise(F.col("ids")).alias("ids"),
                      F.when(F.col("_unknown") > 0, F.lit("UNKNOWN_LOCATION")).alias("error"))


def device_ids(c: str | Column) -> Column:
    """Device text as category ids, or null when any token is unknown or empty."""
    lookup = F.create_map(*[x for k, v in DEVICE_IDS.items() for x in (F.lit(k), F.lit(v))])
    ids = F.transform(F.split(fold_key(col(c)), ",", -1), lambda t: F.try_element_at(lookup, t))
    return F.when(~F.exists(ids, lambda i: i.isNull()), ids)


def resolve_devices(rows: DataFrame, column: str = "devices",
                    keys: Sequence[str] = ("row_no",)) -> DataFrame:
    ids = device_ids(column)
    return (rows.filter(F.col(column).isNotNull())
            .select(*keys, ids.alias("ids"),
                    F.when(ids.isNull(), F.lit("UNKNOWN_DEVICE")).alias("error")))


# --------------------------------------------------------------------------
# entity lookups

def order_ids_by_name(orders: DataFrame) -> DataFrame:
    """Lowest order id per exact ad-server order name (a name lookup's pick)."""
    return orders.groupBy("order_name").agg(F.min("order_id").alias("_by_name"))


def resolve_order_ids(rows: DataFrame, orders: DataFrame, keys: Sequence[str] = ("row_no",)) -> DataFrame:
    """The row's order: a given all-digit id, else the order named exactly like it."""
    keys = list(keys)
    given = trimmed_digits_to_long("order_id")
    named = (rows.select(*keys, given.alias("_given"), trim_ws("order_name").alias("order_name"))
             .join(order_ids_by_name(orders), "order_name", "left"))
    return named.select(
        *keys,
        F.coalesce("_given", "_by_name").alias("order_id"),
        F.when(F.col("_given").isNotNull(), F.lit("GIVEN"))
        .when(F.col("_by_name").isNotNull(), F.lit("NAME"))
        .otherwise(F.lit("NOT_FOUND")).alias("source"))


PARTIES = (("advertiser", "COMPANY"), ("salesperson", "USER"), ("trafficker", "USER"))


def resolve_parties(sheet: DataFrame, directory: DataFrame, trim_ids: bool = True) -> DataFrame:
    """Advertiser, salesperson and trafficker ids of each order row.

    A given all-digit id is used unchecked; otherwise the trimmed name must
    equal a directory name of the party's kind exactly, lowest id first.
    Without ``trim_ids``, an id with white space around it doesn't count.
    """
    given = trimmed_digits_to_long if trim_ids else digits_to_long
    out = sheet
    for party, kind in PARTIES:
        names = (directory.filter(F.col("kind") == kind)
                 .groupBy(F.col("name").alias(f"_{party}_name"))
                 .agg(F.min("party_id").alias(f"_{party}_found")))
        out = (out.withColumn(f"_{party}_name", trim_ws(f"{party}_name"))
               .join(names, f"_{party}_name", "left")
               .withColumn(f"{party}_resolved",
                           F.coalesce(given(f"{party}_id"), F.col(f"_{party}_found")))
               .drop(f"_{party}_name", f"_{party}_found"))
    return out


def apply_presets(rows: DataFrame, presets: DataFrame) -> DataFrame:
    """Targeting of rows naming a preset: the preset's lists, platform VIDEO_PLAYER.

    Several presets of one name take the lowest id; an unknown name gives no
    targeting at all, with no fallback to the row's own columns.
    """
    parsed = parse_presets(presets)
    chosen = (presets.groupBy("preset_name").agg(F.min("preset_id").alias("preset_id"))
              .join(parsed.drop("preset_name"), "preset_id"))
    named = rows.filter(~(F.col("preset").isNull() | (F.col("preset") == "")))
    return (named.join(chosen, named["preset"] == chosen["preset_name"], "left")
            .select("row_no", chosen["preset_id"], "ad_unit_ids", "location_ids", "device_ids",
                    F.when(chosen["preset_id"].isNotNull(), F.lit("VIDEO_PLAYER")).alias("platform")))


def preset_usage(rows: DataFrame, presets: DataFrame) -> DataFrame:
    """How many sheet rows name each preset text, and whether it is a known preset.

    One row per distinct non-blank preset cell: rows naming it, actionable
    rows among them, the preset it resolves to (lowest id of that exact
    name) and how many presets share the name.
    """
    from adcast.functions.text import blank, status_actionable
    named = rows.filter(~blank("preset"))
    usage = named.groupBy(F.col("preset").alias("preset_name")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(status_actionable("status"), 1)).alias("actionable_rows"))
    known = presets.groupBy("preset_name").agg(F.min("preset_id").alias("preset_id"),
                                               F.count("*").alias("presets_with_name"))
    return (usage.join(known, "preset_name", "left")
            .select("preset_name", "rows", "actionable_rows", "preset_id",
                    F.coalesce("presets_with_name", F.lit(0)).alias("presets_with_name")))


def lookup_line_items_by_name(rows: DataFrame, line_items: DataFrame) -> DataFrame:
    """Every ad-server line item named exactly like the row's trimmed name."""
    keyed = rows.select("row_no", trim_ws("line_item_name").alias("line_item_name")) \
        .filter(F.col("line_item_name").isNotNull())
    return (keyed.join(line_items.select("line_item_id", "order_id", "line_item_name"),
                       "line_item_name")
            .select("row_no", "line_item_id", "order_id"))
