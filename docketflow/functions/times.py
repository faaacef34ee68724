"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T' or space, time, optional fraction, optional
# 'Z' or +HH:MM / -HH:MM offset.  Text without a zone is UTC.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_event_time(text: Column) -> Column:
    """Timestamp for accepted time text, microsecond precision; null otherwise.

    Fractions beyond microseconds are cut off.  Impossible dates and times
    (30 February, 25:00, second 60) give null.  Once the text matches the
    pattern, date and clock fields sit at fixed positions.
    """

    def digits(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    fraction = F.rpad(F.substring(F.regexp_extract(text, r"\.(\d+)", 1), 1, 6), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    offset = F.substring(text, -6, 6)
    zone = F.when(
        (F.length(text) >= 25) & F.substring(text, -6, 1).isin("+", "-"),
        offset,
    ).otherwise(F.lit("UTC"))
    built = F.try_make_timestamp(digits(1, 4), digits(6, 2), digits(9, 2), digits(12, 2), digits(15, 2), seconds, zone)
    accepted = text.rlike(EVENT_TIME_PATTERN) & (digits(18, 2) < 60)
    return F.when(accepted, built)


def truncate_to_second(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def week_start(date: Column) -> Column:
    """Monday of the ISO week holding ``date``."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + F.lit(5), F.lit(7)))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, plus '.ffffff' when the fraction is nonzero."""
    seconds = F.unix_seconds(ts)
    of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(of_day / 3600)),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        two(F.pmod(of_day, F.lit(60))),
    )
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock, fraction)


def micros_of(moment: datetime) -> int:
    from datetime import timezone

    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond
