"""Jobs that bring in records the hourly ingest passed over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.text import source_name
from docketflow.functions.times import truncate_to_second
from docketflow.operators import normalize as N
from docketflow.operators import wrap as W
from docketflow.plans.ingest import dead_letter_rows, new_letters
from docketflow.session import new_work_dir
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, Warehouse, new_load_id, write_snapshot


def _not_known(mapped: DataFrame, known: DataFrame) -> DataFrame:
    """Mapped rows that equal no known row in all canonical columns, and all rows that failed."""
    same = F.col("m.reason").isNull()
    for column in S.EVENT_COLUMNS:
        same = same & (F.col(f"m.{column}") == F.col(f"k.{column}"))
    return mapped.alias("m").join(known.alias("k"), same, "left_anti")


def _quarantine(warehouse: Warehouse, mapped: DataFrame, load_id: str) -> None:
    failures = mapped.where(F.col("reason").isNotNull()).select("event", "reason")
    letters = new_letters(failures, warehouse.read(DEAD_LETTERS, without_load=load_id))
    warehouse.append(dead_letter_rows(letters), DEAD_LETTERS, load_id)


def backfill_late_records(
    warehouse: Warehouse, documents: DataFrame, crm_records: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Land source records that arrived behind the landing mark, where the
    incremental pull never looks.

    A record is missing if neither the history nor any landed row holds its
    canonical row.  Missing records before their source's canonical mark also go
    to the history, and are returned; the next transform takes the later ones.
    Records that fail mapping are quarantined.  No mark moves.
    """
    load_id = load_id or new_load_id("backfill")
    landing, history = (warehouse.read(t, without_load=load_id) for t in (LANDING, EVENTS))
    landed, moved = (warehouse.marks(t, without_load=load_id) for t in (LANDING, EVENTS))

    def passed(records: DataFrame, source: str) -> DataFrame:
        mark = F.timestamp_micros(F.lit(landed[source]))
        return records.where(truncate_to_second(F.col("event_timestamp")) <= mark)

    raw = W.union_sources(
        W.wrap_documents(passed(documents, S.MONGO)), W.wrap_crm(passed(crm_records, S.SALESFORCE))
    )
    known = history.select(*S.EVENT_COLUMNS).unionByName(N.normalize_events(landing))
    found = write_snapshot(_not_known(N.split_landing(raw), known), new_work_dir(warehouse.spark, "late-records"))
    missing = found.where(F.col("reason").isNull())
    before = F.lit(False)
    for source, micros in moved.items():
        earlier = F.col("event_timestamp") < F.timestamp_micros(F.lit(micros))
        before = before | ((F.col("source_system") == source) & earlier)
    warehouse.append(missing.select("source_system", "event_time", "event"), LANDING, load_id)
    warehouse.append(missing.where(before), EVENTS, load_id)
    _quarantine(warehouse, found, load_id)
    return warehouse.read_load(EVENTS, load_id)


def onboard_sources(warehouse: Warehouse, sources: Sequence[str], load_id: str | None = None) -> DataFrame:
    """Admit new source systems: map all their landed payloads, so far
    rejected as unknown, into the history.

    Returns the rows added, repeats included.  Rows that still fail are
    quarantined with their new reason, and letters that called a now mapped
    payload's source unknown are retired.
    """
    load_id = load_id or new_load_id("onboard")
    rows = warehouse.read(LANDING).where(source_name(F.col("source_system")).isin(list(sources)))
    mapped = write_snapshot(
        N.split_landing(rows, {s: N.DEFAULT_MAPPING for s in sources}), new_work_dir(warehouse.spark, "onboarded")
    )
    good = mapped.where(F.col("reason").isNull())
    history = warehouse.read(EVENTS, without_load=load_id).where(F.col("source_system").isin(list(sources)))
    warehouse.append(_not_known(good, history), EVENTS, load_id)
    _quarantine(warehouse, mapped, load_id)

    letters = warehouse.read(DEAD_LETTERS)
    payloads = good.select(F.col("event").alias("payload"), F.lit(S.UNKNOWN_SOURCE).alias("reason")).distinct()
    if not letters.join(payloads, ["payload", "reason"], "left_semi").isEmpty():
        warehouse.rewrite(letters.join(payloads, ["payload", "reason"], "left_anti"), DEAD_LETTERS)
    return warehouse.read_load(EVENTS, load_id)
