"""Suggestions for names in the sheets that no lookup finds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.text import fold_key, remove_spaces, trim_ws
from adcast.operators import resolve


def _tokens(sheet: DataFrame, name: str, columns: list[str], tokens) -> DataFrame:
    """Each row's tokens in ``columns``."""
    cells = F.array(*[tokens(c) for c in columns])
    return sheet.select(F.lit(name).alias("sheet"), "row_no", F.explode(F.flatten(F.filter(cells, lambda c: c.isNotNull()))).alias("token"))


def _channel_tokens(column: str) -> Column:
    return F.when(~F.col(column).isin("", "-"), F.split(remove_spaces(F.lower(F.col(column))), ",", -1))


def unknown_names(order_sheet: DataFrame, regular: DataFrame, events: DataFrame, orders: DataFrame, directory: DataFrame,
                  ad_unit_dim: DataFrame, geo: DataFrame) -> DataFrame:
    """``kind``, folded ``name`` and ``sheet_rows`` of every channel, place, order and advertiser that isn't known."""
    both = ["geography", "geography_exclude"]
    channels = _tokens(regular, "regular", ["ad_unit", "ad_unit_exclude"], _channel_tokens).unionByName(
        _tokens(events, "events", ["ad_unit"], _channel_tokens))
    places = _tokens(regular, "regular", both, lambda c: F.split(fold_key(c), ",", -1)).unionByName(
        _tokens(events, "events", both, lambda c: F.split(fold_key(c), ",", -1)))

    def missing_orders(sheet: DataFrame, name: str) -> DataFrame:
        lost = resolve.resolve_order_ids(sheet, orders).filter(F.col("source") == "NOT_FOUND")
        return sheet.join(lost.select("row_no"), "row_no", "left_semi").select(F.lit(name).alias("sheet"), "row_no", F.col("order_name").alias("token"))
    parties = resolve.resolve_parties(order_sheet, directory, trim_ids=False).filter(F.col("advertiser_resolved").isNull())
    found = {
        "CHANNEL": channels.join(ad_unit_dim.select(F.col("key").alias("token")), "token", "left_anti"),
        "PLACE": places.join(geo.select(F.col("place_key").alias("token")), "token", "left_anti"),
        "ORDER": missing_orders(regular, "regular").unionByName(missing_orders(events, "events")),
        "ADVERTISER": parties.select(F.lit("orders").alias("sheet"), "row_no", F.col("advertiser_name").alias("token"))}
    names = None
    for kind, rows in found.items():
        part = rows.select(F.lit(kind).alias("kind"), fold_key(trim_ws("token")).alias("name"), "sheet", "row_no")
        names = part if names is None else names.unionByName(part)
    return (names.filter(F.col("name") != "").distinct().groupBy("kind", "name").agg(F.count("*").alias("sheet_rows")))


def known_names(orders: DataFrame, directory: DataFrame, ad_unit_dim: DataFrame, geo: DataFrame) -> DataFrame:
    """``kind`` and ``suggestion``: every name that a lookup finds, as stored."""
    parts = {"CHANNEL": ad_unit_dim.select("key"), "PLACE": geo.select("place_key"), "ORDER": orders.select("order_name"),
             "ADVERTISER": directory.filter(F.col("kind") == "COMPANY").select("name")}
    out = None
    for kind, names in parts.items():
        part = names.select(F.lit(kind).alias("kind"), F.col(names.columns[0]).alias("suggestion"))
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("suggestion").isNotNull()).distinct()


def shortened(name: str, most: int) -> Column:
    """Hashes of ``name`` and of all it can become by deleting up to ``most`` characters."""
    forms = F.array(name)
    for _ in range(most):
        fewer = F.transform(forms, lambda s: F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(
            F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(fewer)))
    return F.transform(forms, lambda s: F.xxhash64(s))


def _forms(names: DataFrame, name: str, most: int, key: str) -> DataFrame:
    """``form`` and ``key``, the hash of kind and ``name``, for every shortened form of the distinct ``names``.

    A name has hundreds of forms, so few names are much work: they are dealt to
    all tasks, and a form carries numbers only.
    """
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (names.withColumn(key, F.xxhash64("kind", name)).repartition(parts, key)
            .select(key, "kind", F.explode(shortened(name, most)).alias("form"))
            .select(key, F.xxhash64("kind", "form").alias("form")))


def nearest_names(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """``kind``, ``name``, ``suggestion`` and ``distance``: the known names nearest to each unknown one, within ``max_distance``.

    Two names within that distance become equal after at most as many deletions in
    each, so names are joined on their shortened forms, and only those pairs are measured.
    The forms are far larger than the names that they are made from, so their join is
    never a broadcast.
    """
    folded = known.withColumn("folded", fold_key("suggestion"))
    index, asked = folded.select("kind", "folded").distinct(), unknown.select("kind", "name").distinct()
    near = (_forms(asked, "name", max_distance, "asked").join(_forms(index, "folded", max_distance, "found").hint("merge"), "form")
            .select("asked", "found").distinct())
    pairs = (near.join(asked.withColumn("asked", F.xxhash64("kind", "name")), "asked")
             .join(index.withColumn("found", F.xxhash64("kind", "folded")), ["found", "kind"])
             .select("kind", "name", "folded", F.levenshtein("name", "folded").alias("distance")).filter(F.col("distance") <= max_distance))
    nearest = F.min("distance").over(Window.partitionBy("kind", "name"))
    return (pairs.withColumn("nearest", nearest).filter("distance = nearest")
            .join(folded, ["kind", "folded"]).select("kind", "name", "suggestion", "distance"))


def suggest_corrections(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every unknown name with its nearest known names; one row without a suggestion if none is near."""
    return (unknown.join(nearest_names(unknown, known, max_distance), ["kind", "name"], "left")
            .select("kind", "name", "suggestion", "distance", "sheet_rows"))
