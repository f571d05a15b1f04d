"""Planning jobs: channel forecasts and under-delivery risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adcast.operators import forecast, risk
from adcast.plans import defaults as D
from adcast.sources.tables import Tables


def forecast_daily_impressions(spark: SparkSession, root: str, cutoff: dt.date | None = None,
                               horizon: int = 14) -> DataFrame:
    """Each active channel's daily impressions for the horizon after the cutoff.

    The cutoff defaults to 14 days before the latest delivery day, so the
    forecast can be checked against the delivery that followed.
    """
    t = Tables(spark, root)
    cutoff = cutoff or forecast.default_cutoff(t.delivery)
    return forecast.forecast_daily_impressions(t.settled, cutoff, horizon)


def underdelivery_risk(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF) -> DataFrame:
    """Miss probability of line items from their first week, learned from ended ones."""
    t = Tables(spark, root)
    return risk.underdelivery_risk(t.settled, t.ad_line_items, as_of)
