"""Reminder selection: which business keys are due, and their messages.

The chain is latest state -> drop keys already reminded for their current
time -> attach the delay of their type -> keep those quiet for at least
that delay -> render the e-mail.  The delay filter is a row-wise predicate,
so it runs before the ledger anti-join to shrink that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.messages import reminder_body
from docketflow.functions.times import micros_of
from docketflow.operators.sizing import broadcast_if_small
from docketflow.operators.state import latest_state, winner

# Settings hold one row per event type; beyond this many rows they are
# joined by shuffle instead of broadcast.
MAX_BROADCAST_INTERVALS = 100_000


def unsent_candidates(latest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Latest-state rows whose reminder key (business key + time) is not in
    the ledger.  Keys compare exactly."""
    return latest.join(ledger.select(*S.REMINDER_KEY), S.REMINDER_KEY, "left_anti")


def attach_intervals(
    latest: DataFrame,
    intervals: DataFrame,
    default_minutes: int = S.DEFAULT_INTERVAL_MINUTES,
) -> DataFrame:
    """Add ``interval_minutes`` by exact type, ``default_minutes`` if absent."""
    settings = broadcast_if_small(intervals.select("type", "interval_minutes"), MAX_BROADCAST_INTERVALS)
    return latest.join(settings, "type", "left").select(
        *latest.columns,
        F.coalesce(F.col("interval_minutes"), F.lit(default_minutes)).cast("int").alias("interval_minutes"),
    )


def with_age(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``age_seconds``: whole seconds from the event to ``as_of``."""
    now = F.lit(micros_of(as_of) // 1_000_000)
    return df.withColumn("age_seconds", (now - F.unix_seconds("event_timestamp")).cast("long"))


def is_due() -> Column:
    """Whether a row has been quiet for at least its delay (inclusive); a future row never has."""
    age = F.col("age_seconds")
    return (age >= 0) & (age >= F.col("interval_minutes").cast("long") * 60)


def due_filter(df: DataFrame) -> DataFrame:
    """Rows that are due."""
    return df.where(is_due())


def filter_due(with_intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Rows with a delay whose quiet time at ``as_of`` has reached it."""
    return due_filter(with_age(with_intervals, as_of)).select(
        *S.BUSINESS_KEY, "event_timestamp", "interval_minutes", "age_seconds"
    )


def build_messages(
    due: DataFrame, sender: str = S.SENDER, subject: str = S.SUBJECT, extra: Sequence[str] = ()
) -> DataFrame:
    """One e-mail per due row (needs ``age_seconds``); ``extra`` columns are carried along."""
    return due.select(
        *S.REMINDER_KEY,
        F.lit(sender).alias("sender"),
        F.col("attorney_email").alias("recipient"),
        F.lit(subject).alias("subject"),
        reminder_body(F.col("case_id"), F.col("client_id"), F.col("attorney_email"), F.col("age_seconds")).alias(
            "body"
        ),
        *extra,
    )


def due_candidates(events: DataFrame, intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Latest state with delay and age, kept when due (no ledger check)."""
    return due_from_latest(latest_state(events), intervals, as_of)


def due_from_latest(latest: DataFrame, intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Latest-state rows with delay and age, kept when due (no ledger check)."""
    keys = latest.select(*S.BUSINESS_KEY, "event_timestamp")
    return due_filter(with_age(attach_intervals(keys, intervals), as_of))


def due_reminders(
    events: DataFrame,
    ledger: DataFrame,
    intervals: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Messages for business keys that are due at ``as_of`` and have not been
    reminded for their latest event time."""
    return due_reminders_from_latest(latest_state(events), ledger, intervals, as_of)


def due_reminders_from_latest(
    latest: DataFrame,
    ledger: DataFrame,
    intervals: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """``due_reminders`` over a latest-state table kept current elsewhere
    (such as the streaming upsert), so that a run does not aggregate the
    whole history."""
    due = due_from_latest(latest, intervals, as_of)
    return build_messages(unsent_candidates(due, ledger))


def repeat_signals(
    events: DataFrame,
    closure_source: str = S.MONGO,
    closure_status: str = "Service Closure",
    signal_source: str = S.SALESFORCE,
    signal_status: str = "Likely to Repeat",
) -> DataFrame:
    """(case, client, attorney) groups, type ignored, with a closure event from
    the document store whose winning CRM row says the client will repeat."""
    key = ["case_id", "client_id", "attorney_email"]
    closure = (F.col("source_system") == closure_source) & (F.col("status") == closure_status)
    agg = events.groupBy(*key).agg(
        F.max(closure.cast("int")).alias("_closure"),
        F.max(F.when(F.col("source_system") == signal_source, winner())).alias("_signal"),
    )
    return agg.where((F.col("_closure") == 1) & (F.col("_signal.status") == signal_status)).select(*key)


def repeat_reminders(
    events: DataFrame,
    ledger: DataFrame,
    intervals: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Due reminders restricted to cases carrying the repeat signal."""
    signals = repeat_signals(events)
    due = due_reminders(events, ledger, intervals, as_of)
    return due.join(signals, ["case_id", "client_id", "attorney_email"], "left_semi").select(*S.MESSAGE_COLUMNS)


def superseded_reminders(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Ledger rows whose business key has seen newer activity since."""
    latest = latest_state(events).select(*S.BUSINESS_KEY, F.col("event_timestamp").alias("latest_at"))
    sent = ledger.select(*S.REMINDER_KEY).distinct().withColumnRenamed("event_timestamp", "reminded_at")
    return sent.join(latest, S.BUSINESS_KEY).where(F.col("latest_at") > F.col("reminded_at")).select(
        *S.BUSINESS_KEY, "reminded_at", "latest_at"
    )


def purchase_suppressions(events: DataFrame, purchase_types: tuple[str, ...] = ("payment",)) -> DataFrame:
    """Business keys whose client made a purchase after the key's latest event.

    Reminders for these keys are suppressed.  Purchases are events of a
    purchase type; they are reduced to the latest purchase per client before
    the join, so the join carries one row per client.
    """
    purchases = (
        events.where(F.col("type").isin(list(purchase_types)))
        .groupBy("client_id")
        .agg(F.max("event_timestamp").alias("last_purchase_at"))
    )
    latest = latest_state(events).select(*S.BUSINESS_KEY, "event_timestamp")
    return latest.join(purchases, "client_id").where(F.col("last_purchase_at") > F.col("event_timestamp")).select(
        *S.BUSINESS_KEY, "event_timestamp", "last_purchase_at"
    )


def purchases_since(messages: DataFrame, purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Reminder messages with ``purchased_at``: the client's first purchase
    after the triggering event and up to ``as_of``, or null.

    ``purchases`` holds ``client_id`` and ``purchased_at``.  Times are reduced
    to one sorted list per client before the join.
    """
    until = F.timestamp_micros(F.lit(micros_of(as_of)))
    known = (
        purchases.where(F.col("client_id").isNotNull() & (F.col("purchased_at") <= until))
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_set("purchased_at")).alias("_times"))
    )
    later = F.filter("_times", lambda t: t > F.col("event_timestamp"))
    return messages.join(known, "client_id", "left").select(
        *[messages[c] for c in messages.columns], F.get(later, F.lit(0)).alias("purchased_at")
    )


def occurrence() -> Column:
    """How many full delays have passed since the event; with a delay of zero
    or less, one as soon as the event has happened."""
    age, delay = F.col("age_seconds"), F.col("interval_minutes").cast("long") * 60
    return F.when(delay > 0, F.expr("age_seconds div greatest(interval_minutes * 60L, 1L)")).otherwise(
        (age >= 0).cast("long")
    )


def recurring_reminders(
    events: DataFrame,
    ledger: DataFrame,
    intervals: DataFrame,
    as_of: datetime,
    sent_occurrences: DataFrame | None = None,
) -> DataFrame:
    """Reminders that repeat each time another full delay passes quietly.

    ``occurrence`` = quiet time div delay (1 for the first reminder).  A
    reminder key plus occurrence is sent once: ``sent_occurrences`` holds
    the sent (reminder key, occurrence) pairs; a plain ledger row counts as
    occurrence 1.
    """
    due = due_candidates(events, intervals, as_of).withColumn("occurrence", occurrence())
    sent = ledger.select(*S.REMINDER_KEY).withColumn("occurrence", F.lit(1).cast("long"))
    if sent_occurrences is not None:
        sent = sent.unionByName(sent_occurrences.select(*S.REMINDER_KEY, F.col("occurrence").cast("long")))
    open_ = due.join(sent, [*S.REMINDER_KEY, "occurrence"], "left_anti")
    return build_messages(open_, extra=("occurrence",)).select(
        *S.REMINDER_KEY, "occurrence", "sender", "recipient", "subject", "body"
    )
