"""Per-key timelines: neighbouring event times without hot-key windows.

A window partitioned by a key sends every row of that key to one task, and
one case may hold a large share of all events.  ``neighbour_times`` instead
cuts each key's distinct (key, time) points into fixed time slices, so a hot
key is spread over many tasks, computes previous/next times inside each
slice, and then fixes the first and last point of every slice in a second
window where a key's edge points (at most two per slice) meet in one group.

Canonical times are whole seconds, so an hour's slice of one key holds at
most 3,600 distinct points.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.times import micros_of
from docketflow.operators.reminders import attach_intervals
from docketflow.operators.state import winner


def _cut(micros, width: int):
    """Index of the ``width``-microsecond slice holding ``micros``."""
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def neighbour_times(
    points: DataFrame,
    keys: Sequence[str],
    ts: str,
    slice_seconds: int = 3600,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_time`` and ``next_time`` to distinct (keys, ts) points,
    and ``prev_<c>`` / ``next_<c>`` for every column ``c`` in ``carry``
    (taken from the neighbouring points).

    ``points`` must hold each (keys, ts) once and no null ``ts``; other
    columns are carried along.  Points are cut into fixed time slices of
    ``slice_seconds`` per key; the slice is a pure function of the time, so
    every evaluation (and every retried task) cuts the same way.
    """
    keys = list(keys)
    carry = list(carry)
    width = int(slice_seconds) * 1_000_000
    micros = F.unix_micros(ts)
    sliced = points.withColumn("_slice", _cut(micros, width))
    row = ts
    if carry:
        # A point's time and carried values travel as one struct; times are
        # distinct per key, so the struct orders like the time.
        row = "_row"
        sliced = sliced.withColumn(row, F.struct(F.col(ts).alias("t"), *[F.col(c).alias(c) for c in carry]))
    inner = Window.partitionBy(*keys, "_slice").orderBy(ts)
    local = sliced.withColumn("_prev", F.lag(row).over(inner)).withColumn("_next", F.lead(row).over(inner))
    # Points with both neighbours in their own slice are done.  The others
    # (at most the first and last of each slice) find the missing neighbour
    # among themselves: ordered by time per key, the point before a slice's
    # first point is the previous slice's last one, and likewise forwards.
    # One window does both: edge points of a key share one group (bucket
    # null), every other point stays in its slice's group.
    edge = F.col("_prev").isNull() | F.col("_next").isNull()
    bucketed = local.withColumn("_bucket", F.when(~edge, F.col("_slice")))
    across = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    joined = bucketed.select(
        *points.columns,
        F.coalesce(F.col("_prev"), F.lag(row).over(across)).alias("_p"),
        F.coalesce(F.col("_next"), F.lead(row).over(across)).alias("_n"),
    )
    if not carry:
        return joined.withColumnRenamed("_p", "prev_time").withColumnRenamed("_n", "next_time")
    return joined.select(
        *points.columns,
        F.col("_p.t").alias("prev_time"),
        F.col("_n.t").alias("next_time"),
        *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in carry],
        *[F.col(f"_n.{c}").alias(f"next_{c}") for c in carry],
    )


def case_activity_gaps(events: DataFrame) -> DataFrame:
    """Each case's distinct event times with their row count and the quiet
    seconds since the case's previous distinct time (null for the first)."""
    points = events.groupBy("case_id", "event_timestamp").agg(F.count(F.lit(1)).cast("long").alias("events"))
    timed = neighbour_times(points, ["case_id"], "event_timestamp")
    return timed.select(
        "case_id",
        "event_timestamp",
        "events",
        (F.unix_seconds("event_timestamp") - F.unix_seconds("prev_time")).cast("long").alias("gap_seconds"),
    )


def case_status_transitions(events: DataFrame) -> DataFrame:
    """Each change of a case's status between consecutive event times.

    A case's status at an event time is the status of its winning row at
    that time (the order used for the latest state).  A row is returned for
    every event time whose status differs (nulls included) from the status
    at the case's previous event time.
    """
    at_time = (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy("case_id", "event_timestamp")
        .agg(F.max(winner()).alias("_w"))
        .select("case_id", "event_timestamp", F.col("_w.status").alias("status"))
    )
    timed = neighbour_times(at_time, ["case_id"], "event_timestamp", carry=["status"])
    return timed.where(F.col("prev_time").isNotNull() & ~F.col("prev_status").eqNullSafe(F.col("status"))).select(
        "case_id",
        F.col("event_timestamp").alias("changed_at"),
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("prev_time").alias("previous_at"),
    )


def reminder_replay(
    events: DataFrame,
    ledger: DataFrame,
    intervals: DataFrame,
    start: datetime,
    end: datetime,
    every: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Replay the reminder schedule (runs at ``start``, ``start + every``, …,
    up to ``end``) without running it once per tick.

    At a run ``t`` a key's current time is its newest event at or before
    ``t``, and only the delay, not the attributes, decides whether it is
    sent.  So each distinct event time ``e`` of a key is sent exactly once,
    at the first run ``t >= max(start, e + delay)``, provided that run comes
    before the key's next event time, is not after ``end`` and the reminder
    key (key, e) is not already in the ledger.
    """
    step = int(every.total_seconds() * 1_000_000)
    first = micros_of(start)
    last = micros_of(end)
    points = (
        events.where(F.col("event_timestamp") <= F.timestamp_micros(F.lit(last)))
        .select(*S.BUSINESS_KEY, "event_timestamp")
        .distinct()
    )
    timed = attach_intervals(neighbour_times(points, S.BUSINESS_KEY, "event_timestamp"), intervals)
    e = F.unix_micros("event_timestamp")
    delay = F.greatest(F.col("interval_minutes").cast("long") * F.lit(60_000_000), F.lit(0))
    threshold = F.greatest(e + delay, F.lit(first))
    run = F.lit(first) + F.ceil((threshold - F.lit(first)) / F.lit(step)).cast("long") * F.lit(step)
    sends = timed.select(*S.REMINDER_KEY, "next_time", run.alias("_run")).where(
        (F.col("_run") <= F.lit(last))
        & (F.col("next_time").isNull() | (F.unix_micros("next_time") > F.col("_run")))
    )
    unsent = sends.join(ledger.select(*S.REMINDER_KEY), S.REMINDER_KEY, "left_anti")
    return unsent.select(*S.REMINDER_KEY, F.timestamp_micros("_run").alias("sent_at"))
