"""Repeat signals and single deliveries, straight from the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.records import stream_records
from docketflow.sinks.warehouse import SIGNALS, Warehouse
from docketflow.streaming.ingest import stream_identity
from docketflow.streaming.keyed import DAY, Moment, micros, remember, remember_each, streamed_events

CASE_KEY = ["case_id", "client_id", "attorney_email"]
CLOSURE, LIKELY = "Service Closure", "Likely to Repeat"
#: How far apart a closure and a likely-to-repeat status may come in.
SIGNAL_REACH = 30 * DAY
#: How long a delivered record is remembered.
REDELIVERY_REACH = DAY


def _signal_step(kept: tuple | None, row: tuple[int, bool, int]) -> tuple[tuple, list[tuple]]:
    """Memory: the last likely-to-repeat status, and the waiting closures with their last receipts."""
    now, is_closure, event = row
    likely, waiting, receipts = kept or (None, [], [])
    closures = {c: r for c, r in zip(waiting, receipts) if r >= now - SIGNAL_REACH}
    if not is_closure:
        return (now, [], []), [(c, now) for c in closures]
    if likely is not None and likely >= now - SIGNAL_REACH:
        return (likely, [], []), [(event, now)]
    closures[event] = now
    return (likely, [*closures], [*closures.values()]), []


def _signal_alarm(kept: tuple) -> int:
    return max(x for x in (kept[0], *kept[2]) if x is not None) + SIGNAL_REACH + 1


def repeat_signals(events: DataFrame, moment: Moment) -> DataFrame:
    """A micro-batch's closures that met a likely-to-repeat status of the same case,
    client and attorney within 30 days, by the times they came in.

    ``closed_at`` is the closure's event time, ``signalled_at`` when both had come.
    A closure that comes again can be put out again.
    """
    closure = (F.col("source_system") == S.MONGO) & (F.col("status") == CLOSURE)
    likely = (F.col("source_system") == S.SALESFORCE) & (F.col("status") == LIKELY)
    rows = events.where(closure | likely).select(
        *CASE_KEY, "received_at", micros("received_at").alias("known"), closure.alias("closure"), micros("event_timestamp").alias("event")
    )
    met = remember(
        rows,
        moment,
        CASE_KEY,
        ["known", "closure", "event"],
        "likely long, waiting array<long>, receipts array<long>",
        "closed long, met long",
        _signal_step,
        _signal_alarm,
        lambda kept: (None, []),
    )
    return met.select(*CASE_KEY, F.timestamp_micros("closed").alias("closed_at"), F.timestamp_micros("met").alias("signalled_at"))


def run_repeat_signals(warehouse: Warehouse, deliveries: DataFrame, checkpoint: str) -> None:
    """Raise the signals of all deliveries that have arrived, and stop.  Each
    closure is written once, with its first signal; a repeated micro-batch replaces its own rows."""
    stream = stream_identity(warehouse.spark, checkpoint)

    def write(batch: DataFrame, moment: Moment) -> None:
        load = f"signals-{stream}-{moment.number}"
        first = repeat_signals(streamed_events(batch), moment).groupBy(*CASE_KEY, "closed_at").agg(F.min("signalled_at").alias("signalled_at"))
        known = warehouse.read(SIGNALS, without_load=load).drop("signalled_at")
        warehouse.append(first.join(known, [*CASE_KEY, "closed_at"], "left_anti"), SIGNALS, load)

    remember_each(deliveries, write, checkpoint)


def _delivery_step(kept: tuple | None, row: tuple) -> tuple[tuple, list[tuple]]:
    """Memory: when the record last passed, and in which delivery."""
    now, batch = row[:2]
    if kept and (batch == kept[1] or now - kept[0] <= REDELIVERY_REACH):
        return kept, []
    return (now, batch), [row[1:]]


def unique_deliveries(deliveries: DataFrame, moment: Moment) -> DataFrame:
    """The records of a micro-batch of deliveries without those that passed already
    in the last 24 hours.  Records without a sequence number always pass."""
    records = stream_records(deliveries)
    alone = F.concat_ws(":", F.lit("none"), "batch_id", "position")
    rows = records.select(
        F.coalesce(F.concat(F.lit("="), "sequence_number"), alone).alias("record"),
        "received_at",
        micros("received_at").alias("known"),
        "batch_id",
        "position",
        "data",
        micros("arrived_at").alias("arrived"),
    )
    passed = remember(
        rows,
        moment,
        ["record"],
        ["known", "batch_id", "position", "data", "arrived"],
        "passed long, batch_id long",
        "batch_id long, position int, data string, arrived long",
        _delivery_step,
        lambda kept: kept[0] + REDELIVERY_REACH + 1,
        lambda kept: (None, []),
    )
    number = F.when(F.col("record").startswith("="), F.substring("record", 2, 2**31 - 1))
    arrived = F.timestamp_micros("arrived").alias("arrived_at")
    return passed.select("batch_id", "position", number.alias("sequence_number"), "data", arrived)


def run_unique_deliveries(deliveries: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Write the unique records of all deliveries that have arrived to ``path``, one folder a micro-batch; returns them."""

    def write(batch: DataFrame, moment: Moment) -> None:
        unique_deliveries(batch, moment).write.mode("overwrite").parquet(f"{path}/batch={moment.number}")

    remember_each(deliveries, write, checkpoint)
    schema = stream_records(deliveries).drop("received_at").schema
    return deliveries.sparkSession.read.schema(schema).parquet(f"{path}/batch=*")
