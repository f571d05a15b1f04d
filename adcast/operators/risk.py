"""Under-delivery risk from a line item's first week of delivery.

Features come from settled delivery and the line item's flight and goal;
line items whose flight ended before ``as_of`` are labelled (missed their
goal or not) and train a logistic regression with Spark ML; the model then
scores every eligible line item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcast.functions.text import cut_date, digits_to_long, iso_date
from adcast.session import checkpointed

FEATURES = ["log_first_week", "log_goal", "log_flight_days", "first_week_days",
            "pace", "expected_share"]


def first_week_features(settled: DataFrame, line_items: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per line item with a numeric goal, a flight end and delivery."""
    daily = (settled.groupBy("line_item_id", "day")
             .agg(F.sum("impressions").alias("impressions")))
    first = daily.groupBy("line_item_id").agg(F.min("day").alias("first_day"),
                                              F.sum("impressions").alias("delivered"))
    week = (daily.join(first, "line_item_id")
            .filter(F.col("day") <= F.date_add("first_day", 6))
            .groupBy("line_item_id")
            .agg(F.sum("impressions").alias("first_week_impressions"),
                 F.count("*").alias("first_week_days")))
    flights = line_items.select(
        "line_item_id", digits_to_long("goal_quantity").alias("goal"),
        iso_date(cut_date("line_item_start")).alias("start_date"),
        iso_date(cut_date("line_item_end")).alias("end_date"))
    flight_days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(1))
    expected = F.least(F.lit(1.0), F.lit(7.0) / flight_days)
    rows = (flights.filter((F.col("goal") > 0) & F.col("end_date").isNotNull()
                           & F.col("start_date").isNotNull())
            .join(first, "line_item_id").join(week, "line_item_id")
            # A line item is judged only once its first week is over.
            .filter(F.date_add("first_day", 6) <= F.lit(as_of)))
    return rows.select(
        "line_item_id", "goal", "first_week_impressions",
        F.col("first_week_days").cast("double").alias("first_week_days"),
        F.log1p("first_week_impressions").alias("log_first_week"),
        F.log1p("goal").alias("log_goal"),
        F.log1p(flight_days).alias("log_flight_days"),
        expected.alias("expected_share"),
        (F.col("first_week_impressions") / F.col("goal") / expected).alias("pace"),
        (F.col("end_date") < F.lit(as_of)).alias("ended"),
        F.when(F.col("end_date") < F.lit(as_of),
               (F.col("delivered") < F.col("goal")).cast("double")).alias("missed"))


def train(features: DataFrame):
    """Fit a logistic regression on ended line items.

    The regression standardizes its features internally, so no separate
    scaling pass over the training rows is needed.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="missed", maxIter=25,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[assembler, model]).fit(features.filter("ended"))


def score(model, features: DataFrame) -> DataFrame:
    """Miss probability and predicted miss of each featured line item."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features)
    return scored.select(
        "line_item_id", F.when(F.col("ended"), F.lit("ENDED")).otherwise(F.lit("RUNNING")).alias("state"),
        "goal", "first_week_impressions", "pace",
        vector_to_array("probability")[1].alias("miss_probability"),
        (F.col("prediction") == 1.0).alias("predicted_miss"),
        (F.col("missed") == 1.0).alias("missed"))


def underdelivery_risk(settled: DataFrame, line_items: DataFrame, as_of: dt.date) -> DataFrame:
    """Miss probability of every line item past its first week of delivery.

    While finished line items have all met their goal, or all missed it, the
    first week tells nothing apart, and each line item gets their smoothed share
    of misses as its probability.
    """
    features = checkpointed(first_week_features(settled, line_items, as_of))
    ended = features.filter("ended").agg(F.count("*").alias("n"), F.coalesce(F.sum("missed"), F.lit(0.0)).alias("missed")).first()
    if 0 < ended["missed"] < ended["n"]:
        return score(train(features), features)
    share = (ended["missed"] + 1) / (ended["n"] + 2)
    return features.select(
        "line_item_id", F.when(F.col("ended"), F.lit("ENDED")).otherwise(F.lit("RUNNING")).alias("state"),
        "goal", "first_week_impressions", "pace", F.lit(share).alias("miss_probability"),
        F.lit(share > 0.5).alias("predicted_miss"), (F.col("missed") == 1.0).alias("missed"))
