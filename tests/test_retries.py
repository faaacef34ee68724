"""What happens on a retry: nothing is sent twice, lost or stored twice."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docketflow import queries as Q
from docketflow import schema as S
from docketflow.operators import normalize as N
from docketflow.operators.privacy import mask_payload
from docketflow.plans.hybrid import merge_new_events
from docketflow.plans.ingest import batch_ingest, rebuild_events
from docketflow.plans.reminder_job import recurring_reminder_run, reminder_run, suppressing_reminder_run
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, LEDGER, OUTBOX, Warehouse
from tests.util import at, events, intervals, landing

AS_OF = at("2025-01-01 12:00:00")


def seeded(spark, scratch, *cases: str) -> Warehouse:
    wh = Warehouse(spark, scratch).create()
    wh.append(events(spark, [{"event_timestamp": "2025-01-01 08:00:00", "case_id": c} for c in cases]), EVENTS, "seed")
    return wh


def test_every_message_is_sent_once(spark, scratch, tmp_path_factory):
    calls = tmp_path_factory.mktemp("calls") / "log"
    wh = seeded(spark, scratch, *(f"C{i}" for i in range(20)))

    def sender(message, key):
        with calls.open("a") as log:
            log.write(key + "\n")
        return True

    reminder_run(wh, intervals(spark), AS_OF, sender)
    sent = calls.read_text().split()
    assert len(sent) == len(set(sent)) == 20


def test_a_retry_keeps_what_the_first_attempt_recorded(spark, scratch):
    wh = seeded(spark, scratch, "A", "B", "C")
    reminder_run(wh, intervals(spark), AS_OF, lambda m, k: "down" if " A" in m["body"] else True, load_id="run")
    first = {r.case_id for r in wh.read(LEDGER).collect()}
    again = reminder_run(wh, intervals(spark), AS_OF, load_id="run")
    assert {r.case_id for r in wh.read_load(LEDGER, again).collect()} == {"A", "B", "C"} - first
    assert sorted(r.case_id for r in wh.read(LEDGER).collect()) == ["A", "B", "C"]


def test_an_empty_batch_leaves_no_folder(spark, scratch):
    wh = seeded(spark, scratch, "A")
    assert not wh.append(wh.read(EVENTS).limit(0), EVENTS, "nothing")
    assert wh.read_load(EVENTS, "nothing").count() == 0
    assert not Path(wh.load_path(EVENTS, "nothing")).exists()


def document(number: int, when: str) -> tuple:
    return (f"{number:024x}", "mongo", "client call", at(when), f"CASE-{number}", "CLIENT", "a@b.example", None, None, None, None, None)


def test_a_retried_ingest_rebuilds_its_whole_load(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    crm = spark.createDataFrame([], S.CRM_SCHEMA)
    rows = [document(1, "2025-01-02 08:00:00"), document(2, "2025-01-02 09:00:00")]
    batch_ingest(wh, spark.createDataFrame(rows, S.DOCUMENTS_SCHEMA), crm, "hour")
    rows.append(document(3, "2025-01-02 10:00:00"))
    batch_ingest(wh, spark.createDataFrame(rows, S.DOCUMENTS_SCHEMA), crm, "hour")
    assert wh.read(LANDING).count() == 3
    assert sorted(r.case_id for r in wh.read(EVENTS).collect()) == ["CASE-1", "CASE-2", "CASE-3"]


def test_a_crm_event_that_arrives_in_both_shapes_is_stored_once(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    base = {"case_id": "C", "client_id": "K", "attorney_email": "a@b.example", "status": "Open"}
    flat = {**base, "event_timestamp": "2025-01-02T08:00:00Z"}
    nested = {**base, "timestamp": "2025-01-02T08:00:00Z", "event_type": "client call", "version": 4}
    other = {**nested, "status": "Closed"}
    one = lambda payload: N.normalize_events(landing(spark, [("salesforce", "2025-01-02 08:00:00", json.dumps(payload))]))
    assert merge_new_events(wh, one(flat), "a")
    assert not merge_new_events(wh, one(nested), "b")
    assert merge_new_events(wh, one(other), "c")
    assert wh.read(EVENTS).count() == 2


def test_hybrid_ingest_quarantines_what_it_cannot_map(spark, small_dir):
    added = Q.hybrid_ingest(spark, small_dir)
    assert added.count() == added.distinct().count() > 0


def test_loose_payloads_are_rejected(spark, scratch):
    good = {"type": "t", "event_timestamp": "2025-01-02 08:00:00", "case_id": "C", "client_id": "K", "attorney_email": "e"}
    text = json.dumps(good)
    cases = {
        text: None,
        text + "  ": None,
        text[:-1] + ', "type": "u"}': None,
        text + " junk": "bad_json",
        text + "],[2": "bad_json",
        text + ", 1": "bad_json",
        "": "bad_json",
        json.dumps({**good, "event_timestamp": "2025-01-02 08:00:00+02:00\n"}): "bad_timestamp",
    }
    rows = landing(spark, [("mongo", "2025-01-02 08:00:00", t) for t in cases] + [(None, "2025-01-02 08:00:00", text)])
    found = [(r.event, r.reason) for r in N.split_landing(rows).collect()]
    assert found == [*cases.items(), (text, "unknown_source")]
    mapped, letters = rebuild_events(rows, f"{scratch}/rebuilt")
    assert mapped.count() == 3 and letters.count() == 6


def test_cut_off_payloads_keep_no_part_of_an_address(spark):
    # Made-up addresses, cut at every place.
    text = '{"case_id": "C", "attorney_email": "lead.counsel@firm.example", "case_last_action": "wrote to kim.lee@home.example'
    cuts = spark.createDataFrame([(text[:n],) for n in range(40, len(text) + 1)], "t string")
    for r in cuts.select(mask_payload(F.col("t"), "key").alias("m")).collect():
        assert not any(part in r.m for part in ("lead", "counsel", "firm", "kim", "lee", "home")), r.m


def test_purchases_hold_reminders_back(spark, scratch):
    wh = seeded(spark, scratch, "A")
    client = wh.read(EVENTS).first().client_id
    bought = [(client, at("2025-01-01 07:00:00")), (client, at("2025-01-01 10:00:00")), (client, at("2025-01-01 09:00:00")), (None, AS_OF)]
    purchases = spark.createDataFrame(bought, "client_id string, purchased_at timestamp")
    for _ in range(2):
        rows = suppressing_reminder_run(wh, intervals(spark), purchases, AS_OF).collect()
        assert [(r.purchased_at, r.sent) for r in rows] == [(at("2025-01-01 09:00:00").replace(tzinfo=None), False)]
    assert wh.read(OUTBOX).count() == wh.read(LEDGER).count() == 0
    assert [r.sent for r in suppressing_reminder_run(wh, intervals(spark), purchases.limit(1), AS_OF).collect()] == [True]
    assert suppressing_reminder_run(wh, intervals(spark), purchases.limit(1), AS_OF).count() == 0


def test_each_full_delay_is_reminded_of_once(spark, scratch):
    wh = seeded(spark, scratch, "A")
    settings = intervals(spark)
    counts = []
    for hours in (0, 0, 1, 5, 5):
        counts.append([r.occurrence for r in recurring_reminder_run(wh, settings, AS_OF + timedelta(hours=hours)).collect()])
    assert counts == [[4], [], [5], [9], []]
    at_once = wh.read(EVENTS).select("type", F.lit(0).alias("interval_minutes")).distinct()
    other = Warehouse(spark, f"{scratch}-zero", {EVENTS: [wh.load_path(EVENTS, "seed")]})
    assert [r.occurrence for r in recurring_reminder_run(other, at_once, AS_OF).collect()] == [1]
    assert recurring_reminder_run(other, at_once, AS_OF).count() == 0


def test_every_occurrence_passes_a_sender_that_drops_repeats(spark, scratch, tmp_path_factory, monkeypatch):
    seen = tmp_path_factory.mktemp("seen")
    wh = seeded(spark, scratch, "A", "B")

    def sender(message, key):
        """Delivers a key once, and says yes to a repeat as well."""
        with (seen / key).open("a") as log:
            log.write("call\n")
        return True

    run = lambda hours: recurring_reminder_run(wh, intervals(spark), AS_OF + timedelta(hours=hours), sender).count()
    assert [run(0), run(1), run(1)] == [2, 2, 0]
    assert len([*seen.iterdir()]) == 4

    def crash(*_):
        raise RuntimeError("lost before anything was recorded")

    with monkeypatch.context() as broken:
        broken.setattr("docketflow.plans.reminder_job.confirmed_keys", crash)
        with pytest.raises(RuntimeError):
            run(2)
    assert run(2) == 0
    assert len([*seen.iterdir()]) == 6 and all(f.read_text() == "call\n" for f in seen.iterdir())


def test_the_drill_retries_only_what_failed(spark, small_dir):
    calls = Q.dispatch_outbox_with_sender(spark, small_dir).collect()
    due = Q.due_reminders(spark, small_dir).count()
    for r in calls:
        seconds = r.event_timestamp.second
        expected = "rejected" if seconds < 6 else "timeout" if seconds < 12 and r.attempt == 1 else None
        assert (r.ok, r.error) == (expected is None, expected)
    first = [r for r in calls if r.attempt == 1]
    assert len(first) == due and len(calls) - due == sum(not r.ok for r in first)


def test_dead_letters_stay_single_on_a_retry(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    wh.append(landing(spark, [("mongo", "2025-01-02 08:00:00", "{cut")]), LANDING, "seed")
    nothing = spark.createDataFrame([], S.DOCUMENTS_SCHEMA), spark.createDataFrame([], S.CRM_SCHEMA)
    for _ in range(2):
        batch_ingest(wh, *nothing, "hour")
    assert wh.read(DEAD_LETTERS).count() == 1
