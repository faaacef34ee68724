"""Rendering of reminder e-mails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_tenths(age_seconds: Column) -> Column:
    """Age in tenths of a minute, rounded half up from whole seconds."""
    return F.floor((age_seconds + F.lit(3)) / F.lit(6)).cast("long")


def minutes_text(age_seconds: Column) -> Column:
    """Age in minutes with one decimal, e.g. 3615 s -> '60.3'."""
    tenths = age_tenths(age_seconds)
    return F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string"))


def reminder_body(case_id: Column, client_id: Column, email: Column, age_seconds: Column) -> Column:
    return F.concat(
        F.lit("[REMINDER] Case: "),
        case_id,
        F.lit(" for client "),
        client_id,
        F.lit(" → Send to "),
        email,
        F.lit(" (last update "),
        minutes_text(age_seconds),
        F.lit(" mins ago)"),
    )


def idempotency_key(*cols: Column) -> Column:
    """Stable hash of a reminder key, handed to the mail sender."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)
