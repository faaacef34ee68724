"""Audits: whether reminders went out when they should, and where personal data sits."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docketflow import schema as S
from docketflow.functions.times import micros_of
from docketflow.operators.reminders import attach_intervals
from docketflow.operators.timeline import neighbour_times

#: How late a reminder may go out and still count as on time: one step of the schedule.
SCHEDULE_STEP_MINUTES = 5

#: What counts as personal data.  A text holds an address if it holds its
#: shortest form, so one character before the @ and two after the dot suffice.
PERSONAL_DATA = {
    "email": r"[A-Za-z0-9._%+'-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "phone": r"(?<![0-9])(?:[0-9]{3}|\([0-9]{3}\))[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}


def _after(time: str, minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + minutes * F.lit(60_000_000))


def follow_up_audit(
    events: DataFrame, intervals: DataFrame, ledger: DataFrame, attempts: DataFrame, as_of: datetime
) -> DataFrame:
    """Each reminder expected by ``as_of``, with when it fell due, when it was
    first delivered and the outcome.

    A reminder is expected for every event time of a business key after which
    the key stayed quiet for the whole delay.  Outcomes are ``early``,
    ``on_time`` and ``late`` for delivered ones; others are ``recorded`` if
    the ledger holds them and ``missing`` if not.
    """
    now = F.timestamp_micros(F.lit(micros_of(as_of)))
    delivered = attempts.where(F.col("ok") & (F.col("attempted_at") <= now)).select(*S.REMINDER_KEY, "attempted_at")
    # A ledger row is a send of unknown time.  Sends with a null in their key match no event.
    sends = delivered.unionByName(ledger.select(*S.REMINDER_KEY), allowMissingColumns=True).dropna(subset=S.REMINDER_KEY)
    # Events and sends have the same key, so one aggregation finds the distinct event times and their sends.
    points = (
        events.select(*S.REMINDER_KEY, F.lit(True).alias("_happened"))
        .unionByName(sends.withColumn("_known", F.lit(True)), allowMissingColumns=True)
        .groupBy(*S.REMINDER_KEY)
        .agg(F.min("attempted_at").alias("sent_at"), F.max("_known").alias("_known"), F.max("_happened").alias("_happened"))
        .where("_happened")
    )
    timed = neighbour_times(points.drop("_happened"), S.BUSINESS_KEY, "event_timestamp")
    delay = F.greatest(F.col("interval_minutes"), F.lit(0)).cast("long")
    expected = (
        attach_intervals(timed.drop("prev_time"), intervals)
        .withColumn("due_at", _after("event_timestamp", delay))
        .where((F.col("due_at") <= now) & (F.col("next_time").isNull() | (F.col("next_time") > F.col("due_at"))))
    )
    sent = F.col("sent_at")
    outcome = (
        F.when(sent < F.col("due_at"), "early")
        .when(sent <= _after("due_at", F.lit(SCHEDULE_STEP_MINUTES)), "on_time")
        .when(sent.isNotNull(), "late")
        .when(F.col("_known"), "recorded")
        .otherwise("missing")
    )
    return expected.select(*S.REMINDER_KEY, "due_at", "sent_at", outcome.alias("outcome"))


def personal_data_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every text column of the tables and every kind of personal data:
    the table's rows, and those whose value holds at least one match.

    Each table is scanned once, whatever its number of columns.
    """
    parts = []
    for name, table in tables.items():
        columns = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
        found = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("kind"),
                F.count_if(F.col(column).rlike(pattern)).alias("affected"),
            )
            for column in columns
            for kind, pattern in PERSONAL_DATA.items()
        ]
        counted = table.agg(F.count(F.lit(1)).alias("total"), F.array(*found).alias("found"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "total", F.inline("found")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "column_name", "kind", "total", "affected")
