"""The scheduled reminder job: select, write the outbox, send, record.

Selection is one lazy plan.  Its result is written to the outbox before any
message is sent, the send results are written once, and the ledger is
appended from those written results, so the ledger (an input of the
selection) is never read and written by the same plan.

Every attempt is a load of its own, so a retry never replaces what an earlier
attempt recorded.  Delivery is at least once: a crash while sending can send
again on the next run.  Every message carries an idempotency key derived
from its reminder key so that the mail service can drop repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from docketflow import schema as S
from docketflow.functions.messages import idempotency_key
from docketflow.operators.reminders import (
    attach_intervals,
    build_messages,
    due_reminders,
    due_reminders_from_latest,
    occurrence,
    purchases_since,
    with_age,
)
from docketflow.operators.state import latest_state
from docketflow.session import new_work_dir, path_exists
from docketflow.sinks.warehouse import (
    EVENTS,
    LEDGER,
    OCCURRENCES,
    OUTBOX,
    SEND_RESULTS,
    Warehouse,
    new_load_id,
    write_snapshot,
)

# A sender gets the e-mail ({'from', 'to', 'subject', 'body'}) and the
# idempotency key, and returns True when the mail service accepted it, or
# False or the service's message when it did not.  'event_timestamp' of the
# e-mail is the time of the event that it reminds of.
Sender = Callable[[dict, str], bool | str]

def with_idempotency_key(messages: DataFrame) -> DataFrame:
    """Messages with the key by which the mail service knows a repeat: a hash
    of the reminder key and, from the second reminder of an event on, its ``occurrence``."""
    key = [*(F.col(c) for c in S.BUSINESS_KEY), F.unix_micros("event_timestamp")]
    name = idempotency_key(*key)
    if "occurrence" in messages.columns:
        name = F.when(F.col("occurrence") > 1, idempotency_key(*key, F.col("occurrence"))).otherwise(name)
    return messages.withColumn("idempotency_key", name)


def dispatch_outbox(outbox: DataFrame, sender: Sender | None = None) -> DataFrame:
    """Send every outbox message; one result row per message.

    Without a sender, writing the outbox counts as delivery.  A sender that
    returns a false value or raises marks the message as failed.
    """
    key_cols = [*S.REMINDER_KEY, *(c for c in ("occurrence",) if c in outbox.columns), "idempotency_key"]
    if sender is None:
        return outbox.select(*key_cols, F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            oks: list[bool] = []
            errors: list[str | None] = []
            for rec in pdf.itertuples(index=False):
                message = {
                    "from": rec.sender,
                    "to": rec.recipient,
                    "subject": rec.subject,
                    "body": rec.body,
                    "event_timestamp": rec.event_timestamp,
                }
                try:
                    answer = sender(message, rec.idempotency_key)
                    error = answer if isinstance(answer, str) else None if answer else "rejected by sender"
                except Exception as exc:  # a raising sender is a failed send
                    error = str(exc) or type(exc).__name__
                oks.append(error is None)
                errors.append(error)
            out = pdf[key_cols].copy()
            out["ok"] = oks
            out["error"] = errors
            yield out

    messages = outbox.select(*key_cols, "sender", "recipient", "subject", "body")
    keys = [StructField(c, outbox.schema[c].dataType) for c in key_cols]
    results = StructType([*keys, StructField("ok", BooleanType()), StructField("error", StringType())])
    return messages.mapInPandas(send_all, results)


def confirmed_keys(results: DataFrame) -> DataFrame:
    """Reminder keys the sender confirmed; these go to the ledger."""
    return results.where(F.col("ok") == F.lit(True)).select(*S.REMINDER_KEY)


def sent_keys(warehouse: Warehouse) -> DataFrame:
    """Reminder keys known as sent: those of the ledger, and confirmed ones
    that a crash kept out of it."""
    return warehouse.read(LEDGER).unionByName(confirmed_keys(warehouse.read(SEND_RESULTS)))


def _attempt_id(warehouse: Warehouse, load_id: str) -> str:
    """``load_id``, or a new name derived from it if an earlier attempt used it."""
    used = path_exists(warehouse.spark, warehouse.load_path(OUTBOX, load_id))
    return new_load_id(load_id) if used else load_id


def deliver(warehouse: Warehouse, messages: DataFrame, sender: Sender | None, load_id: str) -> bool:
    """Write messages to the outbox, send them once, and record what was
    confirmed in the ledger; false if there was nothing to send.  A message
    without ``occurrence`` is the first of its event."""
    if "occurrence" not in messages.columns:
        messages = messages.withColumn("occurrence", F.lit(1).cast("long"))
    if not warehouse.append(with_idempotency_key(messages), OUTBOX, load_id):
        return False
    warehouse.append(dispatch_outbox(warehouse.read_load(OUTBOX, load_id), sender), SEND_RESULTS, load_id)
    warehouse.append(confirmed_keys(warehouse.read_load(SEND_RESULTS, load_id)), LEDGER, load_id)
    return True


def reminder_run(
    warehouse: Warehouse,
    intervals: DataFrame,
    as_of: datetime,
    sender: Sender | None = None,
    load_id: str | None = None,
    latest: DataFrame | None = None,
) -> str:
    """Run the reminder job once at ``as_of``; returns its load id.

    Outbox, send results and ledger rows of the run are stored as that load
    of their tables.  A retry under the same ``load_id`` gets an id of its own
    and sends only what is still unsent.  ``latest``, when given, is a
    latest-state table kept current by the streaming upsert; the run then
    selects from it instead of aggregating the whole canonical history.
    """
    load_id = _attempt_id(warehouse, load_id or new_load_id("reminders"))
    current = latest_state(warehouse.read(EVENTS)) if latest is None else latest
    deliver(warehouse, due_reminders_from_latest(current, sent_keys(warehouse), intervals, as_of), sender, load_id)
    return load_id


def suppressing_reminder_run(
    warehouse: Warehouse,
    intervals: DataFrame,
    purchases: DataFrame,
    as_of: datetime,
    sender: Sender | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """The reminder job without clients who purchased since the event.

    Returns every due reminder with ``purchased_at``, the purchase that held
    it back, and ``sent``.  Suppressed reminders stay out of outbox and ledger.
    """
    load_id = _attempt_id(warehouse, load_id or new_load_id("suppressing"))
    due = due_reminders(warehouse.read(EVENTS), sent_keys(warehouse), intervals, as_of)
    # Kept, because the run itself changes what is due.
    judged = write_snapshot(purchases_since(due, purchases, as_of), new_work_dir(warehouse.spark, "judged-reminders"))
    deliver(warehouse, judged.where(F.col("purchased_at").isNull()).drop("purchased_at"), sender, load_id)
    sent = confirmed_keys(warehouse.read_load(SEND_RESULTS, load_id)).withColumn("sent", F.lit(True))
    return judged.join(sent, S.REMINDER_KEY, "left").select(
        *S.REMINDER_KEY, "purchased_at", F.coalesce("sent", F.lit(False)).alias("sent")
    )


def recurring_reminder_run(
    warehouse: Warehouse,
    intervals: DataFrame,
    as_of: datetime,
    sender: Sender | None = None,
    load_id: str | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Remind again after each further full delay without activity.

    Every sent occurrence is recorded, and only greater ones are due later; a
    plain ledger row counts as the first.  Each occurrence has its own
    idempotency key, and confirmed send results count as recorded, so a run
    that follows a crash repeats nothing.  Returns the reminder keys and
    occurrences that this run sent.  ``latest``: see ``reminder_run``.
    """
    load_id = _attempt_id(warehouse, load_id or new_load_id("recurring"))
    confirmed = warehouse.read(SEND_RESULTS).where("ok").select(*S.REMINDER_KEY, "occurrence")
    recorded = (
        warehouse.read(LEDGER)
        .withColumn("occurrence", F.lit(1).cast("long"))
        .unionByName(confirmed)
        .unionByName(warehouse.read(OCCURRENCES))
        .groupBy(*S.REMINDER_KEY)
        .agg(F.max("occurrence").alias("recorded"))
    )
    current = latest_state(warehouse.read(EVENTS)) if latest is None else latest
    keys = current.select(*S.REMINDER_KEY)
    counted = with_age(attach_intervals(keys, intervals), as_of).withColumn("occurrence", occurrence())
    due = (
        counted.where("occurrence >= 1")
        .join(recorded, S.REMINDER_KEY, "left")
        .where(F.col("occurrence") > F.coalesce("recorded", F.lit(0)))
    )
    deliver(warehouse, build_messages(due, extra=("occurrence",)), sender, load_id)
    sent = warehouse.read_load(SEND_RESULTS, load_id).where("ok").select(*S.REMINDER_KEY, "occurrence")
    warehouse.append(sent, OCCURRENCES, load_id)
    return warehouse.read_load(OCCURRENCES, load_id)


def drill_sender(attempt: int) -> Sender:
    """A mail service for delivery drills, with failures that depend on the
    event's seconds: below 6 it always rejects, below 12 the first attempt
    times out, and all else is accepted."""

    def send(message: dict, key: str) -> bool | str:
        seconds = message["event_timestamp"].second
        if 6 <= seconds < 12 and attempt == 1:
            raise TimeoutError("timeout")
        return "rejected" if seconds < 6 else True

    return send


def delivery_drill(warehouse: Warehouse, intervals: DataFrame, as_of: datetime) -> DataFrame:
    """The reminder job and its one retry against the drill's mail service:
    one row per call with ``attempt``, ``ok`` and ``error``."""
    calls = []
    for attempt in (1, 2):
        load = reminder_run(warehouse, intervals, as_of, drill_sender(attempt), load_id="drill")
        calls.append(warehouse.read_load(SEND_RESULTS, load).withColumn("attempt", F.lit(attempt)))
    return calls[0].unionByName(calls[1]).select(*S.REMINDER_KEY, "attempt", "ok", "error")


def append_ledger(warehouse: Warehouse, attempts: DataFrame, load_id: str | None = None) -> str:
    """Record the reminder key of every confirmed send attempt, unchanged."""
    load_id = load_id or new_load_id("ledger")
    warehouse.append(confirmed_keys(attempts), LEDGER, load_id)
    return load_id


def compact_ledger(warehouse: Warehouse) -> DataFrame:
    """Rewrite the ledger with each reminder key once; returns the new ledger."""
    warehouse.rewrite(warehouse.read(LEDGER).distinct(), LEDGER)
    return warehouse.read(LEDGER)
