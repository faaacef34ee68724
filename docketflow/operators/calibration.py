"""What a confidence score says about the chance of a further purchase."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.operators.activity import next_times
from docketflow.session import written


def purchase_outcomes(events: DataFrame, purchases: DataFrame, until: datetime, days: int = 30) -> DataFrame:
    """Per score: the distinct observations of a client, and those that a purchase followed.

    Observations up to ``until`` count; ``days`` later their outcome is known.
    A score of zero stands for a missing one.
    """
    score = F.col("confidence_score")
    finite = (score > 0) & (score < float("inf"))  # NaN is greater than every number
    seen = events.where(finite & (F.col("event_timestamp") <= F.lit(until)))
    seen = seen.select("client_id", "event_timestamp", "confidence_score").distinct()
    # One look at the purchases per client and time, whatever the number of scores.
    moments = seen.select("client_id", "event_timestamp").distinct()
    followed = next_times(moments, purchases, ["client_id"], "event_timestamp", "purchased_at", "_bought")
    in_time = F.unix_micros("_bought") - F.unix_micros("event_timestamp") <= days * 86_400_000_000
    return (
        seen.join(followed, ["client_id", "event_timestamp"])
        .groupBy("confidence_score").agg(F.count("*").alias("observations"), F.count_if(in_time).alias("hits"))
    )


def calibrated(outcomes: DataFrame) -> DataFrame:
    """``outcomes`` with ``chance``: the share of hits, smoothed so that it never falls as the score rises.

    The fit takes one weighted row per score, and its driver keeps the steps of
    the curve only.
    """
    outcomes = written(outcomes, "score-outcomes")
    if outcomes.isEmpty():
        return outcomes.withColumn("chance", F.lit(None).cast("double"))
    rows = outcomes.select(
        "*",
        F.col("confidence_score").cast("double").alias("_score"),
        (F.col("hits") / F.col("observations")).alias("_share"),
        F.col("observations").cast("double").alias("_weight"),
    )
    fit = IsotonicRegression(featuresCol="_score", labelCol="_share", weightCol="_weight", predictionCol="chance").fit(rows)
    return fit.transform(rows).drop("_score", "_share", "_weight")
