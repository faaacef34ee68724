"""What held at a moment: joins and periods along a case's history.

One case may hold a large share of all events, so nothing here gathers a
case's history in one task.  Histories are cut into days.  Moments inside a day
are matched there, and what a day starts with comes from one summary row per
case and day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.text import source_name
from docketflow.functions.times import micros_of
from docketflow.operators.state import winner
from docketflow.operators.timeline import neighbour_times

CASE = ["case_id", "client_id"]


def status_at_send(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Each send attempt with the status that its case had at that moment.

    That is the status of the greatest row, in the winner order, among the
    case's events up to the attempt; ``status_time`` is the time of that row.
    """
    day = lambda time: F.date_trunc("day", time).alias("_day")
    # Later columns of the winner order cannot change which status and time win.
    order = S.WINNER_ORDER[: max(map(S.WINNER_ORDER.index, ("status", "event_timestamp"))) + 1]
    happened = events.dropna(subset=[*CASE, "event_timestamp"]).select(
        *CASE, day("event_timestamp"), F.col("event_timestamp").alias("_time"), F.struct(*order).alias("_won")
    )
    asked = attempts.select(*CASE, day("attempted_at"), F.col("attempted_at").alias("_time"), F.struct("attempt_id", "ok").alias("_asked"))
    points = happened.unionByName(asked, allowMissingColumns=True)
    # What each day starts with: the winner of all days before it.
    days = points.groupBy(*CASE, "_day").agg(F.max("_won").alias("_won"), F.count("_asked").alias("_attempts"))
    earlier = Window.partitionBy(*CASE).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.withColumn("_won", F.max("_won").over(earlier)).where("_attempts > 0 and _won is not null")
    starts = starts.select(*CASE, "_day", F.col("_day").alias("_time"), "_won")
    # Up to each moment of the day, that moment included.
    so_far = Window.partitionBy(*CASE, "_day").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = points.unionByName(starts, allowMissingColumns=True).withColumn("_won", F.max("_won").over(so_far))
    return known.where("_asked is not null").select(
        "_asked.attempt_id",
        *CASE,
        F.col("_time").alias("attempted_at"),
        "_asked.ok",
        F.col("_won.status").alias("status"),
        F.col("_won.event_timestamp").alias("status_time"),
    )


def _stretches(rows: DataFrame, part: str) -> DataFrame:
    """The rows of each part of a case at which ``_starts`` holds, ``events``
    summed up to the next of them; ``_closes`` marks the last one of its part."""
    along = Window.partitionBy(*CASE, part).orderBy("event_timestamp")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = rows.withColumn("_before", F.sum("events").over(along) - F.col("events")).withColumn("_total", F.sum("events").over(whole))
    until = counted.where("_starts").withColumn("_until", F.lead("_before").over(along))
    return until.select(
        *[c for c in rows.columns if c not in ("events", "_starts")],
        (F.coalesce("_until", "_total") - F.col("_before")).alias("events"),
        F.col("_until").isNull().alias("_closes"),
    )


def assignment_periods(events: DataFrame) -> DataFrame:
    """Who was in charge of each case, as consecutive periods.

    Attorneys are told apart by their address in lower case, without spaces
    at its ends.  At each event time the winning row names the one in charge.
    ``events`` counts the rows of a period; the last one of a case is open.
    """
    attorney = F.btrim(F.lower("attorney_email"), F.lit(" "))
    # Rows that compete share their time, so the order does without it.
    order = F.struct(winner().dropFields("event_timestamp").alias("row"), attorney.alias("attorney"))
    moments = (
        events.dropna(subset=[*CASE, "event_timestamp"])
        .groupBy(*CASE, "event_timestamp")
        .agg(F.max(order)["attorney"].alias("attorney"), F.count("*").alias("events"))
    )
    # First inside each day, which leaves one row per stretch under one attorney.
    daily = Window.partitionBy(*CASE, "_day").orderBy("event_timestamp")
    days = (
        moments.withColumn("_day", F.date_trunc("day", "event_timestamp"))
        .withColumn("_opens", F.lag("event_timestamp").over(daily).isNull())
        .withColumn("_starts", F.col("_opens") | (F.col("attorney") != F.lag("attorney").over(daily)))
        .withColumn("_latest", F.last("attorney").over(daily.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    # Only the first and last stretch of a day can go on in another one, so only they meet across the days.
    edge = F.col("_opens") | F.col("_closes")
    across = Window.partitionBy(*CASE, "_inside").orderBy("event_timestamp")
    first = F.lag("event_timestamp").over(across).isNull()
    stretches = (
        _stretches(days, "_day")
        .withColumn("_inside", F.when(~edge, F.col("_day")))
        .withColumn("_starts", ~F.col("_opens") | first | (F.col("attorney") != F.lag("_latest").over(across)))
    )
    periods = _stretches(stretches.drop("_day", "_closes"), "_inside").select(*CASE, "attorney", "event_timestamp", "events")
    return neighbour_times(periods, CASE, "event_timestamp").select(
        *CASE,
        "attorney",
        F.col("event_timestamp").alias("assigned_from"),
        F.col("next_time").alias("assigned_until"),
        "events",
    )


def quiet_time_curves(events: DataFrame, as_of: datetime) -> DataFrame:
    """Per event type, the chance that a business key is still quiet after so many hours.

    A spell of quiet runs from one event time of a key to its next; the last one
    is still open at ``as_of`` and counts as long as it has lasted (the
    product-limit estimate).  One row for each age at which a spell ended.
    """
    now = F.timestamp_micros(F.lit(micros_of(as_of)))
    times = events.where(F.col("event_timestamp") <= now).select(*S.BUSINESS_KEY, "event_timestamp").distinct()
    spells = neighbour_times(times, S.BUSINESS_KEY, "event_timestamp")
    lasted = F.unix_seconds(F.coalesce("next_time", now)) - F.unix_seconds("event_timestamp")
    ages = spells.groupBy("type", F.floor(lasted / 3600).alias("age_hours")).agg(
        F.count("*").alias("spells"), F.count("next_time").alias("ended")
    )
    # One row per type and age in hours is left.
    by_age = Window.partitionBy("type").orderBy("age_hours")
    at_risk = ages.withColumn("at_risk", F.sum("spells").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    left = at_risk.where("ended > 0").withColumn("_left", 1 - F.col("ended") / F.col("at_risk"))
    # A product over the ages so far; once everything has ended it stays zero.
    logs = F.sum(F.when(F.col("_left") > 0, F.log("_left")).otherwise(0.0)).over(by_age)
    still = F.when(F.min("_left").over(by_age) <= 0, 0.0).otherwise(F.exp(logs))
    return left.select("type", "age_hours", "at_risk", "ended", still.alias("still_quiet"))


def source_silence(landing: DataFrame, now: datetime) -> DataFrame:
    """Hours in which a source delivered less than half of what is usual.

    ``usual`` is the median of the same hour one to four weeks earlier; hours
    without any row count as zero.  Only hours that are over at ``now`` are judged.
    """
    hours = landing.groupBy(source_name(F.col("source_system")).alias("source"), F.date_trunc("hour", "event_time").alias("hour"))
    counts = hours.agg(F.count("*").alias("rows"))
    # Each count bears on its own hour and on the same hour of the next four weeks.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(4)))
    spread = counts.select("source", "hour", "rows", weeks.alias("week"))
    at = F.timestamp_seconds(F.unix_seconds("hour") + F.col("week") * 7 * 86_400)
    earlier = F.array_sort(F.concat(F.collect_list(F.when(F.col("week") > 0, F.col("rows"))), F.array_repeat(F.lit(0).cast("long"), 4)))
    judged = spread.groupBy("source", at.alias("hour")).agg(
        F.coalesce(F.max(F.when(F.col("week") == 0, F.col("rows"))), F.lit(0)).alias("rows"), earlier.alias("_all")
    )
    # Zeros stand for missing weeks, so the four greatest values are those of the four weeks.
    top = F.slice("_all", -4, 4)
    usual = (top[1] + top[2]) / 2
    over = F.unix_seconds("hour") + 3600 <= micros_of(now) // 1_000_000
    return judged.select("source", "hour", "rows", usual.alias("usual")).where(over & (F.col("usual") > 0) & (F.col("rows") < F.col("usual") / 2))
