"""Jobs that repair, separate or erase stored data.  All payloads and people are made up."""

from __future__ import annotations

import base64
import json

from docketflow import queries as Q
from docketflow import schema as S
from docketflow.operators import normalize as N
from docketflow.plans.ingest import retry_dead_letters
from docketflow.plans.reminder_job import compact_ledger
from docketflow.plans.repair import backfill_late_records, onboard_sources
from docketflow.plans.service import follow_up_cycle
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, LEDGER, Warehouse
from docketflow.sources.tables import Tables
from tests.compare import spark_rows
from tests.util import at, events, landing, ledger


def payload(case: str, when: str, **more) -> str:
    return json.dumps({"event_timestamp": when, "case_id": case, "client_id": "K", "attorney_email": "a@b.example", **more})


def document(number: int, when: str, case: str | None) -> tuple:
    return (f"{number:024x}", "mongo", "client call", at(when), case, "K", "a@b.example", None, None, None, None, 1)


def letters(spark, *rows: tuple[str, str, str]):
    return spark.createDataFrame(rows, "message_id string, payload string, reason string")


def cases(rows) -> list[str]:
    return sorted(r.case_id for r in rows.collect())


def test_late_records_are_landed_once(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    wh.append(landing(spark, [("mongo", "2025-03-05 00:00:00", payload("newest", "2025-03-05 00:00:00"))]), LANDING, "seed")
    wh.append(events(spark, [{"event_timestamp": "2025-03-03 00:00:00", "case_id": "moved"}]), EVENTS, "seed")
    days = {"early": 1, "after the canonical mark": 4, "not late": 6, None: 2}
    rows = [document(i, f"2025-03-0{day} 00:00:00", case) for i, (case, day) in enumerate(days.items())]
    documents = spark.createDataFrame(rows, S.DOCUMENTS_SCHEMA)
    crm = spark.createDataFrame([], S.CRM_SCHEMA)
    assert cases(backfill_late_records(wh, documents, crm)) == ["early"]
    assert wh.read(LANDING).count() == 3
    assert [r.reason for r in wh.read(DEAD_LETTERS).collect()] == ["missing_key"]
    assert backfill_late_records(wh, documents, crm).count() == 0
    assert (wh.read(LANDING).count(), wh.read(EVENTS).count(), wh.read(DEAD_LETTERS).count()) == (3, 2, 1)


def test_new_sources_join_the_history(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    good, broken, other = payload("A", "2025-03-01 00:00:00"), payload("", "2025-03-01 00:00:00"), payload("B", "2025-03-01 00:00:00")
    rows = [(" HubSpot", good), ("hubspot", good), ("hubspot", broken), ("elsewhere", other), ("mongo", other)]
    wh.append(landing(spark, [(s, "2025-03-01 00:00:00", p) for s, p in rows]), LANDING, "seed")
    wh.append(letters(spark, ("1", good, "unknown_source"), ("2", other, "unknown_source")), DEAD_LETTERS, "seed")
    added = onboard_sources(wh, ["hubspot"]).collect()
    assert [(r.source_system, r.case_id) for r in added] == [("hubspot", "A")] * 2
    for _ in range(2):
        kept = {(r.payload, r.reason) for r in wh.read(DEAD_LETTERS).collect()}
        assert kept == {(other, "unknown_source"), (broken, "missing_key")}
        assert onboard_sources(wh, ["hubspot"]).count() == 0


def test_recovered_letters_leave_the_quarantine(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    good = payload("A", "2025-03-01 00:00:00", source="Mongo ")
    rows = [("1", good, "write_error"), ("2", base64.b64encode(good.encode()).decode(), "bad_json"), ("3", "{cut", "write_error")]
    wh.append(letters(spark, *rows), DEAD_LETTERS, "seed")
    assert sorted(r.message_id for r in retry_dead_letters(wh).collect()) == ["1", "2"]
    for _ in range(2):
        assert [(r.message_id, r.reason) for r in wh.read(DEAD_LETTERS).collect()] == [("3", "bad_base64")]
        assert cases(wh.read(EVENTS)) == ["A", "A"]
        assert retry_dead_letters(wh).count() == 0


def test_the_compacted_ledger_replaces_the_old_one(spark, scratch):
    old = Warehouse(spark, f"{scratch}/old").create()
    sent = {"event_timestamp": "2025-03-01 00:00:00"}
    old.append(ledger(spark, [sent, sent]), LEDGER, "seed")
    wh = Warehouse(spark, f"{scratch}/new", {LEDGER: [old.load_path(LEDGER, "seed")]})
    wh.append(ledger(spark, [sent, {**sent, "case_id": "case-1"}]), LEDGER, "more")
    assert cases(compact_ledger(wh)) == cases(wh.read(LEDGER)) == ["CASE-1", "case-1"]
    wh.append(ledger(spark, [sent]), LEDGER, "later")
    assert wh.read(LEDGER).count() == 3
    assert compact_ledger(wh).count() == 2


def test_a_second_cycle_adds_and_sends_nothing(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    base = {LANDING: "landing_events", EVENTS: "case_events", DEAD_LETTERS: "failed_payloads", LEDGER: "reminder_ledger"}
    wh = Warehouse(spark, scratch, {table: [t.path(name)] for table, name in base.items()})
    args = wh, t.case_documents, t.crm_records, small_dir, t.reminder_intervals, Q.PRESENT, "stream_batches.parquet*"
    sent = follow_up_cycle(*args)
    assert sent.columns == S.MESSAGE_COLUMNS and sent.count() > 0
    size = wh.read(EVENTS).count()
    assert follow_up_cycle(*args).count() == 0
    assert wh.read(EVENTS).count() == size


def test_backfilled_rows_are_new_to_landing_and_history(spark, odd_dir):
    t = Tables(spark, odd_dir)
    added = spark_rows(Q.backfill_late_records(spark, odd_dir))
    known = spark_rows(t.case_events.select(*S.EVENT_COLUMNS)) + spark_rows(N.normalize_events(t.landing_events))
    assert added and not set(added) & set(known)
