"""Daily impression forecasts per channel and an under-delivery risk model.

Forecasting: each channel's daily series (zeros on days without delivery) is
predicted by one of a few seasonal rules - last week's same weekday, or the
mean of the last two or four same weekdays.  Each channel picks the rule
with the lowest absolute error when replayed on the two weeks before the
cutoff, so the choice uses no data after the cutoff.  Everything is joins and
aggregates over (channel, day) keys.

Risk: finished line items teach a logistic regression (Spark ML, trained
distributed) whether a line item misses its goal, from features of its
first week of delivery; the model then scores line items still running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = {"last_week": 1, "mean_2_weeks": 2, "mean_4_weeks": 4}


def daily_by_channel(settled: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(ad_unit_id, day, impressions) for start..end, zeros filled on silent days.

    Only channels with any row in the range appear.
    """
    actual = (settled.filter(F.col("day").between(F.lit(start), F.lit(end)))
              .groupBy("ad_unit_id", "day").agg(F.sum("impressions").alias("impressions")))
    grid = (actual.select("ad_unit_id").distinct()
            .select("ad_unit_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")))
    return (grid.join(actual, ["ad_unit_id", "day"], "left")
            .withColumn("impressions", F.coalesce("impressions", F.lit(0)).cast("double")))


def _predict(history: DataFrame, units: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Predictions of every rule for days cutoff+1 .. cutoff+horizon from history up to cutoff."""
    targets = units.select("ad_unit_id", F.explode(F.sequence(
        F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=horizon)))).alias("day"))
    ahead = F.datediff("day", F.lit(cutoff))
    first_week_back = F.ceil(ahead / 7.0).cast("int")
    lags = targets.select("ad_unit_id", "day", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(max(RULES.values()) - 1)),
        lambda k: F.date_sub("day", (k + first_week_back) * 7))).alias("k", "past"))
    joined = lags.join(history.withColumnRenamed("day", "past"), ["ad_unit_id", "past"], "left") \
        .withColumn("impressions", F.coalesce("impressions", F.lit(0.0)))
    aggs = [F.avg(F.when(F.col("k") < n, F.col("impressions"))).alias(rule)
            for rule, n in RULES.items()]
    return joined.groupBy("ad_unit_id", "day").agg(*aggs)


def forecast_daily_impressions(settled: DataFrame, cutoff: dt.date, horizon: int = 14,
                               min_active_days: int = 28, lookback: int = 56) -> DataFrame:
    """(ad_unit_id, day, predicted) for channels active on min_active_days of the lookback."""
    span = lookback + 14 + 7 * max(RULES.values())
    history = daily_by_channel(settled, cutoff - dt.timedelta(days=span), cutoff)
    recent_from = cutoff - dt.timedelta(days=lookback - 1)
    units = (settled.filter(F.col("day").between(F.lit(recent_from), F.lit(cutoff)))
             .select("ad_unit_id", "day").distinct()
             .groupBy("ad_unit_id").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= min_active_days).select("ad_unit_id"))
    # Replay every rule on the two weeks before the cutoff and keep the best per channel.
    replay_cutoff = cutoff - dt.timedelta(days=14)
    replay = _predict(history.filter(F.col("day") <= F.lit(replay_cutoff)), units,
                      replay_cutoff, 14).join(history, ["ad_unit_id", "day"])
    errors = replay.groupBy("ad_unit_id").agg(*[
        F.sum(F.abs(F.col(rule) - F.col("impressions"))).alias(rule) for rule in RULES])
    best = errors.select("ad_unit_id", F.array_min(F.array(*[
        F.struct(F.col(rule).alias("err"), F.lit(i).alias("rank"), F.lit(rule).alias("rule"))
        for i, rule in enumerate(RULES)])).getField("rule").alias("rule"))
    preds = _predict(history, units, cutoff, horizon).join(best, "ad_unit_id")
    chosen = F.coalesce(*[F.when(F.col("rule") == rule, F.col(rule)) for rule in RULES])
    return preds.select("ad_unit_id", "day", F.greatest(chosen, F.lit(0.0)).alias("predicted"))


def default_cutoff(delivery: DataFrame, days_before_end: int = 14) -> dt.date:
    """Latest delivery day minus ``days_before_end`` (one small aggregate)."""
    latest = delivery.agg(F.max("day").alias("d")).first()["d"]
    return latest - dt.timedelta(days=days_before_end)
