"""Which shoppers will buy soon, learned from what shoppers did before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

WINDOWS = (7, 14, 28)  # days before the cutoff
_INPUTS = ["total", "recency", "age", "bought", *(f"{kind}_{days}" for kind in ("rows", "orders", "carts") for days in WINDOWS)]


def _midnight(day: date) -> Column:
    return F.timestamp_micros(F.unix_date(F.lit(day)).cast("long") * F.lit(86_400_000_000))


def shopper_history(events: DataFrame, cutoff: date) -> DataFrame:
    """One row per user seen before the cutoff: how much they did, how lately, and how often they bought."""
    end = _midnight(cutoff)
    ago = (F.unix_micros(end) - F.unix_micros("event_datetime")) / F.lit(86_400_000_000.0)
    rows = events.where(F.col("event_datetime") < end).select("user_id", "event", ago.alias("ago"))
    many = lambda condition: F.log1p(F.count_if(condition))
    recent = [many((F.col("ago") <= days) & chosen).alias(f"{kind}_{days}") for kind, chosen in (
        ("rows", F.lit(True)), ("orders", F.col("event") == "purchase"), ("carts", F.col("event") == "add_to_cart")) for days in WINDOWS]
    return rows.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("total"), F.log1p(F.min("ago")).alias("recency"), F.log1p(F.max("ago")).alias("age"),
        many(F.col("event") == "purchase").alias("bought"), *recent)


def buyers(events: DataFrame, start: date, days: int = 7) -> DataFrame:
    """The users with a purchase in the ``days`` days from ``start`` on."""
    time = F.col("event_datetime")
    return events.where((F.col("event") == "purchase") & (time >= _midnight(start)) & (time < _midnight(start + timedelta(days=days)))
                        ).select("user_id").distinct()


def _labelled(events: DataFrame, cutoff: date) -> DataFrame:
    bought = buyers(events, cutoff).withColumn("label", F.lit(1.0))
    return shopper_history(events, cutoff).join(bought, "user_id", "left").fillna(0.0, ["label"])


def fit_buyers(events: DataFrame, cutoff: date, weeks: int = 3) -> PipelineModel | None:
    """Learns from the ``weeks`` weeks before the cutoff who bought in each, given what was known before it.

    Nothing from the cutoff on is looked at. Returns None if all of these users bought, or none did.
    """
    known = events.where(F.col("event_datetime") < _midnight(cutoff))
    examples = None
    for k in range(1, weeks + 1):
        own = _labelled(known, cutoff - timedelta(days=7 * k))
        examples = own if examples is None else examples.union(own)
    examples = examples.orderBy("user_id", *_INPUTS).persist()
    try:
        if examples.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            VectorAssembler(inputCols=_INPUTS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.001, maxIter=200)]).fit(examples)
    finally:
        examples.unpersist()


def score_buyers(events: DataFrame, cutoff: date, model: PipelineModel | None) -> DataFrame:
    """The chance that each user seen before the cutoff buys in the week from then on: ``user_id``, ``score``. Without a model, 0.5."""
    users = shopper_history(events, cutoff)
    if model is None:
        return users.select("user_id", F.lit(0.5).alias("score"))
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("score"))
