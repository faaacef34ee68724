"""Queries over tables written by the test, with every expected row stated.
All payloads, cases and people are made up."""

from __future__ import annotations

import base64
import json
from datetime import date

import pytest

from docketflow import queries as Q
from docketflow import schema as S
from tests.util import at

DAY = "2025-03-01"
CASE = {"case_id": "C", "client_id": "K", "attorney_email": "a@b.example"}
FLAT = {**CASE, "event_timestamp": f"{DAY} 08:00:00"}
NESTED = {**CASE, "event_type": "hearing", "timestamp": f"{DAY}T09:00:00Z", "attributes": {"status": "Open"}, "version": 3}
DOCUMENT = {**FLAT, "type": "call", "status": "Closed", "version": 2}
CUT = '{"case_id": "C'


def record(sequence: int, data: str) -> tuple:
    return (f"e{sequence}", "stream", ("p", str(sequence), data, at(f"{DAY} 10:00:00")))


def encoded(payload: dict) -> str:
    return base64.b64encode(json.dumps(payload).encode()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    landed = [("mongo", 8, DOCUMENT), ("salesforce", 8, FLAT), (" Salesforce", 9, NESTED), ("hubspot", 9, FLAT)]
    old = ("mongo", "call", "C", "K", "a@b.example", at(f"{DAY} 07:00:00"), "", 0.0, "", "", 1)
    sends = [("call", f"C{i}", "K", "a", at(f"{DAY} 08:00:00"), "a", at(f"{DAY} 08:{i:02}:00"), i > 0, None) for i in range(4)]
    document = lambda i, hour: (f"{i}", "mongo", "call", at(f"{DAY} {hour}:00:00"), "D", "K", "a@b.example", None, None, None, None, 5)
    crm = ("r", at(f"{DAY} 12:00:00"), "F", "K", "ATT-1", "a@b.example", None, None, None, None)
    tables = {
        "landing_events": (
            S.LANDING_SCHEMA,
            [*((s, at(f"{DAY} 0{h}:00:00"), json.dumps(p)) for s, h, p in landed), ("mongo", at(f"{DAY} 09:00:00"), CUT)],
        ),
        "case_events": (S.EVENTS_SCHEMA, [old, old, (*old[:2], "C2", *old[3:])]),
        "failed_payloads": (S.FAILED_PAYLOADS_SCHEMA, [("m", CUT, "bad_json", at(f"{DAY} 10:00:00"))]),
        "case_documents": (S.DOCUMENTS_SCHEMA, [document(1, "09"), document(2, "11"), document(3, "11")]),
        "crm_records": (S.CRM_SCHEMA, [crm]),
        "send_attempts": (S.SEND_ATTEMPTS_SCHEMA, [(i, *row) for i, row in enumerate([*sends, sends[3]])]),
        "stream_batches": (
            S.STREAM_BATCH_SCHEMA,
            [
                (1, "s", at(f"{DAY} 10:00:00"), [record(1, encoded({**DOCUMENT, "source": "Mongo"})), record(2, "%")]),
                (2, "s", at(f"{DAY} 11:00:00"), [record(3, encoded({**FLAT, "case_id": "", "source": "salesforce"}))]),
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_each_source_maps_its_own_payloads(spark, folder):
    columns = "source_system", "type", "status", "version"
    assert found(Q.normalize_documents(spark, folder), *columns) == [("mongo", "call", "Closed", 2)]
    flat = ("salesforce", "attorney actions", "", int(at(f"{DAY} 08:00:00").timestamp()) * 1_000_000)
    assert found(Q.normalize_crm(spark, folder), *columns) == [flat, ("salesforce", "hearing", "Open", 3)]


def test_only_records_after_the_mark_are_landed(spark, folder):
    new = found(Q.union_sources(spark, folder), "source_system")
    assert new == [("mongo",), ("mongo",), ("salesforce",)]
    assert Q.append_landing(spark, folder).count() == 5 + len(new)


def test_mapped_rows_reach_the_history(spark, folder):
    expected = [("mongo", "call"), ("salesforce", "attorney actions"), ("salesforce", "hearing")]
    assert found(Q.append_events(spark, folder), "source_system", "type") == expected
    assert found(Q.rebuild_events(spark, folder), "source_system", "type") == expected


def test_known_letters_are_not_repeated(spark, folder):
    assert found(Q.dead_letters(spark, folder), "payload", "reason") == [(json.dumps(FLAT), "unknown_source")]


def test_both_ways_in_feed_one_history(spark, folder):
    rows = found(Q.hybrid_ingest(spark, folder), "source_system", "type", "case_id")
    # The two equal documents are one event, and the streamed one has landed before.
    assert rows == [
        ("mongo", "call", "C"),
        ("mongo", "call", "D"),
        ("salesforce", "attorney actions", "C"),
        ("salesforce", "attorney actions", "F"),
        ("salesforce", "hearing", "C"),
    ]


def test_stream_records_are_landed_or_quarantined(spark, folder):
    assert found(Q.land_payloads(spark, folder), "source_system") == [("mongo",), ("salesforce",)]
    assert found(Q.stream_failures(spark, folder), "batch_id", "reason") == [(1, "bad_base64"), (2, "missing_key")]


def test_the_latest_state_is_streamed(spark, folder):
    assert found(Q.upsert_latest_state(spark, folder), "case_id") == [("C",), ("C2",)]


def test_quality_report_counts_outcomes(spark, folder):
    day = date(2025, 3, 1)
    assert found(Q.ingest_quality_report(spark, folder), "source", "event_date", "outcome", "rows") == [
        ("hubspot", day, "unknown_source", 1),
        ("mongo", day, "bad_json", 1),
        ("mongo", day, "ok", 1),
        ("salesforce", day, "ok", 2),
    ]


def test_field_profile_counts_fields_of_whole_payloads(spark, folder):
    rows = {(r.source, r.field): (r.rows, r.share) for r in Q.payload_field_profile(spark, folder).collect()}
    assert rows["salesforce", "case_id"] == (2, 1.0)
    assert rows["salesforce", "attributes.status"] == rows["salesforce", "event_type"] == (1, 0.5)
    assert rows["mongo", "status"] == (1, 1.0)
    assert len(rows) == len(FLAT) + len(DOCUMENT) + len({**FLAT, **NESTED}) + 1


def test_latency_counts_first_deliveries(spark, folder):
    assert found(Q.reminder_latency_quantiles(spark, folder), "type", "keys", "p50", "p99") == [("call", 3, 2.0, 3.0)]


def test_active_cases_are_distinct(spark, folder):
    rows = found(Q.weekly_active_cases_approx(spark, folder), "attorney_email", "week_start", "cases")
    assert rows == [("a@b.example", date(2025, 2, 24), 2)]
