"""Reminders that leave at the moment their delay ends, straight from the stream.

A business key only ever waits for its newest known event: an older one that
comes late finds a newer one known, and a newer one replaces it.  So a key's
memory is one event and the moment of its reminder, which is also its alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.reminders import attach_intervals, build_messages
from docketflow.plans.reminder_job import with_idempotency_key
from docketflow.sinks.warehouse import LEDGER, OUTBOX, SENT_TIMES, Warehouse
from docketflow.streaming.ingest import stream_identity
from docketflow.streaming.keyed import Moment, micros, remember, remember_each, streamed_events

#: Newest event, the moment of its reminder, and whether that has passed.
Pending = tuple[int, int, bool]


def _step(kept: Pending | None, row: tuple[int, int, int]) -> tuple[Pending, list[tuple]]:
    known, event, moment = row
    # What fell due before this row came is sent, even if the row is newer.
    sent = [kept[:2]] if kept and not kept[2] and kept[1] < known else []
    if kept is None or event > kept[0]:
        return (event, moment, False), sent
    return (*kept[:2], kept[2] or bool(sent)), sent


def timed_reminders(events: DataFrame, intervals: DataFrame, moment: Moment) -> DataFrame:
    """Reminder key and ``sent_at`` of each reminder, put out once its moment has come.

    ``events`` are a micro-batch's canonical events with ``received_at``.  A reminder is
    sent at its event's time plus the delay of its type, or when the event becomes
    known if that is later, unless its business key has a newer event by then.
    """
    delay = F.greatest(F.col("interval_minutes").cast("long"), F.lit(0)) * 60_000_000
    known, event = micros("received_at"), micros("event_timestamp")
    rows = attach_intervals(events, intervals).select(
        *S.BUSINESS_KEY, "received_at", known.alias("known"), event.alias("event"), F.greatest(event + delay, known).alias("moment")
    )
    sent = remember(
        rows,
        moment,
        S.BUSINESS_KEY,
        ["known", "event", "moment"],
        "event long, moment long, passed boolean",
        "event long, moment long",
        _step,
        lambda kept: None if kept[2] else kept[1],
        lambda kept: ((*kept[:2], True), [kept[:2]]),
    )
    return sent.select(
        *S.BUSINESS_KEY, F.timestamp_micros("event").alias("event_timestamp"), F.timestamp_micros("moment").alias("sent_at")
    )


def run_reminder_timers(warehouse: Warehouse, deliveries: DataFrame, intervals: DataFrame, checkpoint: str) -> None:
    """Send the reminders of all deliveries that have arrived, and stop.

    Each micro-batch writes its reminders with their times, the outbox and the
    ledger as loads named after stream and batch, so a repeated one replaces its own
    rows.  Writing the outbox counts as delivery.  Reminders that other jobs
    recorded in the ledger are left out.
    """
    stream = stream_identity(warehouse.spark, checkpoint)

    def write(batch: DataFrame, moment: Moment) -> None:
        load = f"timers-{stream}-{moment.number}"
        reminders = timed_reminders(streamed_events(batch), intervals, moment)
        sent = warehouse.read(LEDGER, without_load=load)
        if not warehouse.append(reminders.join(sent, S.REMINDER_KEY, "left_anti"), SENT_TIMES, load):
            return
        due = warehouse.read_load(SENT_TIMES, load)
        age = F.unix_seconds("sent_at") - F.unix_seconds("event_timestamp")
        messages = build_messages(due.withColumn("age_seconds", age)).withColumn("occurrence", F.lit(1))
        warehouse.append(with_idempotency_key(messages), OUTBOX, load)
        warehouse.append(due, LEDGER, load)

    remember_each(deliveries, write, checkpoint)
