"""Case activity from small summaries per day, and what followed a reminder.

A busy case may hold a large share of all events.  Its rows are reduced to one
summary a day before anything looks at a whole case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.times import utc_date

CASE = ["case_id", "client_id"]
#: Quiet time that ends a burst of activity.
QUIET_SECONDS = 86_400


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per type and day: the number of events and a mergeable sketch of their cases.

    A sketch counts exactly up to 4,096 cases and within about 1.6 % (one
    standard error) beyond.
    """
    day = utc_date(F.col("event_timestamp")).alias("event_date")
    return events.groupBy("type", day).agg(F.count("*").alias("events"), F.theta_sketch_agg("case_id").alias("cases"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per type and day from those of several loads."""
    return summaries.groupBy("type", "event_date").agg(F.sum("events").alias("events"), F.theta_union_agg("cases").alias("cases"))


def active_cases(summaries: DataFrame, days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct cases in the periods that end with each summarised day, from the sketches alone."""
    # One row per type and day is left.
    by_day = Window.partitionBy("type").orderBy(F.unix_date("event_date"))
    cases = lambda n: F.theta_sketch_estimate(F.theta_union_agg("cases").over(by_day.rangeBetween(1 - n, 0)))
    return summaries.select("type", "event_date", "events", *(cases(n).alias(f"cases_{n}d") for n in days))


def day_bursts(events: DataFrame) -> DataFrame:
    """Each case's activity by day.  Events of one day always belong to one burst."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(*CASE, utc_date(F.col("event_timestamp")).alias("_day")).agg(
        F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"), F.count("*").alias("events")
    ).drop("_day")


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Join the bursts of each case that lie less than a day apart or overlap."""
    along = Window.partitionBy(*CASE).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(along.rowsBetween(Window.unboundedPreceding, -1))
    quiet = F.unix_micros("started_at") - F.unix_micros(before) >= QUIET_SECONDS * 1_000_000
    new = F.when(before.isNull() | quiet, 1).otherwise(0)
    numbered = bursts.withColumn("_new", new).withColumn("_number", F.sum("_new").over(along))
    return numbered.groupBy(*CASE, "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events")
    ).drop("_number")


def next_times(asked: DataFrame, points: DataFrame, keys: list[str], at: str, time: str, name: str) -> DataFrame:
    """``asked`` with ``name``: the first ``time`` among ``points`` with the
    same keys that is later than ``at``, or null.

    Times meet inside days.  A day with questions also gets the first point
    that comes after it.
    """
    day = utc_date(F.timestamp_micros("_at")).alias("_day")
    times = points.select(*keys, F.unix_micros(time).alias("_at")).dropna()
    rest = [c for c in asked.columns if c not in keys]
    questions = asked.select(*keys, F.unix_micros(at).alias("_at"), F.struct(*rest).alias("_asked"))
    point = F.when(F.col("_asked").isNull(), F.col("_at"))
    days = (
        times.unionByName(questions, allowMissingColumns=True)
        .groupBy(*keys, day)
        .agg(F.min(point).alias("_first"), F.count("_asked").alias("_questions"))
    )
    following = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    after = days.withColumn("_at", F.min("_first").over(following)).where("_questions > 0 and _day is not null and _at is not null")
    moments = times.distinct().unionByName(questions, allowMissingColumns=True).select("*", day)
    later = Window.partitionBy(*keys, "_day").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        moments.unionByName(after.select(*keys, "_at", "_day"), allowMissingColumns=True)
        .withColumn("_next", F.min(point).over(later))
        .where("_asked is not null")
        .select(*keys, "_asked.*", F.timestamp_micros("_next").alias(name))
    )


def reminder_responses(attempts: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each delivered reminder with the case's next event and the client's next purchase."""
    sent = attempts.where("ok").groupBy(*S.REMINDER_KEY).agg(F.min("attempted_at").alias("sent_at"))
    bought = next_times(sent, purchases, ["client_id"], "sent_at", "purchased_at", "next_purchase_at")
    answered = next_times(bought, events, CASE, "sent_at", "event_timestamp", "next_event_at")
    return answered.select(*S.REMINDER_KEY, "sent_at", "next_event_at", "next_purchase_at")
