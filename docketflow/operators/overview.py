"""One row per case for readers who do not know the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.activity import CASE

COUNTS = ["reminders", "purchases", "notes"]


def case_overview(
    events: DataFrame, ledger: DataFrame, attempts: DataFrame, purchases: DataFrame, notes: DataFrame
) -> DataFrame:
    """Current state, activity, reminders, purchases and notes of every case with events.

    The state comes from the winning row over all event types and sources.
    Purchases belong to a client, so all cases of the client show them.  Each
    table is reduced to one row per case or client before it is joined.
    """
    winner = F.struct(*S.WINNER_ORDER, "attorney_email")
    cases = events.groupBy(*CASE).agg(
        F.max(winner).alias("_w"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count("*").alias("events"),
    )
    reminded = ledger.select(*S.REMINDER_KEY).distinct().groupBy(*CASE).agg(F.count("*").alias("reminders"))
    sent = attempts.where("ok").groupBy(*CASE).agg(F.max("attempted_at").alias("last_sent"))
    bought = purchases.groupBy("client_id").agg(F.count("*").alias("purchases"))
    noted = notes.groupBy("case_id").agg(F.count("*").alias("notes"))
    joined = cases.join(reminded, CASE, "left").join(sent, CASE, "left").join(bought, "client_id", "left").join(noted, "case_id", "left")
    return joined.fillna(0, COUNTS).select(
        *CASE, "_w.status", "_w.case_type", "_w.attorney_email",
        "first_event", "last_event", "events", "reminders", "last_sent", "purchases", "notes",
    )
