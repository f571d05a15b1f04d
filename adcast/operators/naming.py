"""Standard line-item names for sports-event rows.

A standard name has thirteen fields joined by '-':
media, channel, advertiser, order, detail, start month, 'VD', device, 'NC',
'ROS', 'IMP', 'CPM' and the event type.  Channel codes come from a lookup
table; the device code from a fixed list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.functions.names import standard_month
from adcast.functions.terms import first_error
from adcast.functions.text import blank, fold_key, status_actionable, strip_accents
from adcast.functions.timeparse import day_first_timestamp

# Device codes of the standard name, by the device cell exactly as typed.
DEVICE_CODES = {"All": "ALL", "Desktop": "DSK", "App": "APP", "Set Top Box": "SB",
                "Tablet": "TBT", "Smartphone": "SMT"}

NAME_CELLS = ("ad_unit", "advertiser", "torneo", "local_team", "start_date", "start_time",
              "devices", "tipo_evento")


def default_channel_codes(ad_unit_dim: DataFrame) -> DataFrame:
    """Each channel key without accents, coded as itself in upper case."""
    return (ad_unit_dim.select(strip_accents("key").alias("channel_key"))
            .distinct()
            .withColumn("code", F.upper("channel_key")))


def standard_names(events: DataFrame, channel_codes: DataFrame, media: str = "NET",
                   space: str = "") -> DataFrame:
    """(row_no, generated_name, error) for event rows whose name cells are all present.

    ``space`` replaces spaces inside the order and detail fields ('' removes
    them).  error is the first of NO_CHANNEL_CODE, BAD_START, NO_DEVICE_CODE.
    """
    rows = events
    for c in NAME_CELLS:
        rows = rows.filter(F.col(c).isNotNull())
    b, j, v = (F.coalesce(F.col(c), F.lit("")) for c in ("boletin", "jornada", "visitante"))
    order = F.concat(F.when(b != "", F.concat(F.lit("Boletin"), b, F.lit("_"))).otherwise(""),
                     F.when(F.col("torneo") != "", F.concat("torneo", F.lit("_"))).otherwise(""), j)
    detail = F.concat(F.col("local_team"),
                      F.when(v != "", F.concat(F.lit("_vs_"), v)).otherwise(""))
    codes = channel_codes.select(F.col("channel_key").alias("_key"), F.col("code").alias("_code"))
    keyed = rows.withColumn("_key", fold_key("ad_unit")).join(codes, "_key", "left")
    devices = F.create_map(*[x for k, c in DEVICE_CODES.items() for x in (F.lit(k), F.lit(c))])
    channel = F.when(F.col("ad_unit").contains(","), F.lit("MIX")).otherwise(F.col("_code"))
    device = F.when(F.col("devices").contains(","), F.lit("ALL")) \
        .otherwise(F.try_element_at(devices, F.col("devices")))
    start = day_first_timestamp("start_date", "start_time")
    error = first_error((channel.isNull(), "NO_CHANNEL_CODE"), (start.isNull(), "BAD_START"),
                        (device.isNull(), "NO_DEVICE_CODE"))
    name = F.concat_ws("-", F.lit(media), channel, F.col("advertiser"),
                       F.replace(strip_accents(order), F.lit(" "), F.lit(space)),
                       F.replace(strip_accents(detail), F.lit(" "), F.lit(space)),
                       standard_month(start), F.lit("VD"), device, F.lit("NC"), F.lit("ROS"),
                       F.lit("IMP"), F.lit("CPM"), F.col("tipo_evento"))
    return keyed.select("row_no", F.when(error.isNull(), name).alias("generated_name"),
                        error.alias("error"))


def refresh_event_names(events: DataFrame, names: DataFrame) -> DataFrame:
    """The generated name on actionable rows with a blank name or a FAIL/UPDATE status."""
    wants = status_actionable("status") & (blank("line_item_name")
                                           | F.col("status").isin("FAIL", "UPDATE"))
    joined = events.select("row_no", "status", "line_item_name").join(names, "row_no", "left")
    renamed = wants & F.col("generated_name").isNotNull()
    return joined.select("row_no",
                         F.when(renamed, F.col("generated_name"))
                         .otherwise(F.col("line_item_name")).alias("line_item_name"),
                         renamed.alias("renamed"),
                         (wants & F.col("generated_name").isNull()).alias("_name_failed"),
                         F.col("error").alias("_name_error"))
