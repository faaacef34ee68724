"""Helpers to build small inputs in tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema as S


def at(text: str) -> datetime:
    """UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Canonical events; unspecified columns take simple defaults."""
    defaults = {
        "source_system": "mongo",
        "type": "attorney actions",
        "case_id": "CASE-1",
        "client_id": "CLIENT-1",
        "attorney_email": "a@example.com",
        "status": "Open",
        "confidence_score": 0.5,
        "case_type": "Probate",
        "case_last_action": "called",
        "version": 1,
    }
    full = []
    for r in rows:
        row = {**defaults, **r}
        row["event_timestamp"] = at(row["event_timestamp"]) if isinstance(row["event_timestamp"], str) else row["event_timestamp"]
        full.append(tuple(row[c] for c in S.EVENT_COLUMNS))
    return spark.createDataFrame(full, S.EVENTS_SCHEMA)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"type": "attorney actions", "case_id": "CASE-1", "client_id": "CLIENT-1", "attorney_email": "a@example.com"}
    full = []
    for r in rows:
        row = {**defaults, **r}
        full.append(tuple(at(row[c]) if c == "event_timestamp" else row[c] for c in S.REMINDER_KEY))
    return spark.createDataFrame(full, S.LEDGER_SCHEMA)


def intervals(spark: SparkSession, rows: list[tuple[str, int]] = ()) -> DataFrame:
    return spark.createDataFrame(list(rows), S.INTERVALS_SCHEMA)


def landing(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame([(s, at(t), e) for s, t, e in rows], S.LANDING_SCHEMA)


def seconds(df: DataFrame, column: str) -> list[int]:
    return [r[0] for r in df.select(F.unix_seconds(column)).collect()]


def plan_of(df: DataFrame) -> str:
    """The physical plan before it runs, with every scan and exchange."""
    return df._jdf.queryExecution().executedPlan().toString()
